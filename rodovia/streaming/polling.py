"""A job that keeps looking for delivered files and loads each one once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodovia.plans.accidents import SOURCE_FIELDS
from rodovia.plans.loads import LOADS, LOADS_SCHEMA, load_rows
from rodovia.sources.delimited import delivered_lines, rows_by_header
from rodovia.sources.versions import VersionedLake
from rodovia.streaming.files import SEEN_FILE_MEMORY

BATCH = "lote"


class DeliveryLoader:
    """``foreachBatch`` handler that loads a batch of delivered lines into a versioned lake.

    All tables of the lake change with one version, which also remembers the batch. A batch
    that is run again after a failure is therefore either not in the lake or left out. Files
    that lack a field are listed in the lake's table ``incompletos`` instead.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lake = VersionedLake(lines.sparkSession, self.root)
        if lake.version()["state"].get(BATCH, -1) < batch_id:
            rows, incomplete = rows_by_header(lines, SOURCE_FIELDS)
            load_rows(lake, rows, incomplete, **{BATCH: batch_id})


def watch_deliveries(
    spark: SparkSession, landing: str, lake_root: str, checkpoint: str, interval: str = "10 seconds"
) -> StreamingQuery:
    """Start loading the files that land in ``landing``, looking for new ones at each ``interval``.

    The job runs until it is stopped; started again with the same ``checkpoint`` it goes on
    where it was. A file delivered again under a name already taken is ignored.
    """
    lines = delivered_lines(spark.readStream.option("maxFileAge", SEEN_FILE_MEMORY).text(landing))
    return (
        lines.writeStream.foreachBatch(DeliveryLoader(lake_root))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def load_log(lake: VersionedLake, deliveries: DataFrame) -> DataFrame:
    """(arquivo, linhas, em_silver, ignoradas): what was loaded of each file, and its ignored deliveries."""
    again = deliveries.groupBy("arquivo").agg((F.count("*") - 1).alias("ignoradas"))
    return lake.read(LOADS, LOADS_SCHEMA).join(again, "arquivo")
