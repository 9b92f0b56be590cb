"""Where accidents concentrate: chains along highways and hotspots on the map.

Both jobs first reduce the rows to their distinct places (a kilometre mark of
a highway, or a grid cell), with counts and deaths summed in a partial
aggregate. The number of places is bounded by geography, not by the number
of accidents, so the windows and joins that follow work on a small table even
when one highway or one town holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.plans.accidents import SILVER_SQL, accidents_silver
from rodovia.plans.audits import LATITUDE_RANGE, LONGITUDE_RANGE

CHAIN_GAP_KM = 1.0
CELL_DEGREES = 0.25
MIN_SHARE = 0.002  # of all located accidents


def segment_chains(silver: DataFrame, gap: float = CHAIN_GAP_KM) -> DataFrame:
    """Chains of accidents along each state's highway, consecutive marks at most ``gap`` km apart.

    Rows are reduced to one per (state, highway, mark) before sorting, so a
    window group is as large as the number of distinct marks of a highway.
    """
    marks = (
        silver.where(F.col("UF").isNotNull() & F.col("br").isNotNull() & F.col("km").isNotNull())
        .groupBy("UF", "br", "km")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("mortos"), F.lit(0)).alias("m"))
    )
    w = Window.partitionBy("UF", "br").orderBy("km")
    step = F.col("km").cast("double") - F.lag(F.col("km").cast("double")).over(w)
    starts = F.when(step.isNull() | (step > gap), 1).otherwise(0)
    chained = marks.withColumn("_novo", starts).withColumn(
        "_cadeia", F.sum("_novo").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return chained.groupBy("UF", "br", "_cadeia").agg(
        F.min("km").alias("inicio_km"),
        F.max("km").alias("fim_km"),
        F.sum("n").cast("bigint").alias("acidentes"),
        F.sum("m").cast("bigint").alias("mortos"),
    ).drop("_cadeia")


def _cells(silver: DataFrame, size: float) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE)
    return silver.where(inside).groupBy(F.floor(lat / size).alias("cy"), F.floor(lon / size).alias("cx")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("mortos"), F.lit(0)).alias("m"),
        F.sum(lat).alias("slat"),
        F.sum(lon).alias("slon"),
    )


def _with_peaks(cells: DataFrame) -> DataFrame:
    """``cells`` with their link ``centre`` followed to the cell that links to itself.

    Each round doubles the length of the links, so that the rounds grow with the logarithm
    of the longest chain of cells, which the map bounds.
    """
    while True:
        cells = cells.checkpoint()
        links = cells.select(F.struct("own.n", "cy", "cx").alias("centre"), F.col("centre").alias("next"))
        followed = cells.join(links, "centre")
        if followed.filter("next != centre").isEmpty():
            return cells
        cells = followed.select("cy", "cx", "own", F.col("next").alias("centre"))


def hotspots(silver: DataFrame, size: float = CELL_DEGREES, min_share: float = MIN_SHARE) -> DataFrame:
    """Hotspots: busy grid cells, each with the cells around it that lead up to it.

    Coordinates inside the country are snapped to cells of ``size`` degrees. Each cell
    joins the busiest cell of the 3 x 3 block around it (ties go to the greater row, then
    column), and with it the cell that this one joins, up to a peak that is busier than all
    its neighbours. So every located accident belongs to exactly one group. A group is a
    hotspot if it holds at least ``min_share`` of all located accidents, a threshold that means the same for one month as for all years. Each hotspot
    reports the mean position of its accidents and the extent of its cells, and is
    numbered by deaths. All steps after the first aggregate run on rows per cell, whose
    number is bounded by the map.
    """
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    cell = F.struct("n", "cy", "cx", "m", "slat", "slon")
    own = F.when((F.col("o.y") == 0) & (F.col("o.x") == 0), F.col("cell"))
    joined = (
        _cells(silver, size)
        .select(cell.alias("cell"), F.explode(around).alias("o"))
        .groupBy((F.col("cell.cy") + F.col("o.y")).alias("cy"), (F.col("cell.cx") + F.col("o.x")).alias("cx"))
        .agg(F.max(own).alias("own"), F.max(F.struct("cell.n", "cell.cy", "cell.cx")).alias("centre"))
        .where(F.col("own").isNotNull())
    )
    groups = _with_peaks(joined).groupBy("centre").agg(
        (F.sum("own.slat") / F.sum("own.n")).alias("latitude"),
        (F.sum("own.slon") / F.sum("own.n")).alias("longitude"),
        F.round(F.min("cy") * size, 6).alias("lat_min"),
        F.round((F.max("cy") + 1) * size, 6).alias("lat_max"),
        F.round(F.min("cx") * size, 6).alias("lon_min"),
        F.round((F.max("cx") + 1) * size, 6).alias("lon_max"),
        F.count(F.lit(1)).alias("celulas"),
        F.sum("own.n").cast("bigint").alias("acidentes"),
        F.sum("own.m").cast("bigint").alias("mortos"),
    )
    located = F.sum("acidentes").over(Window.partitionBy())
    found = groups.withColumn("located", located).where(F.col("acidentes") >= min_share * F.col("located"))
    order = Window.orderBy(F.desc("mortos"), F.desc("acidentes"), "centre")
    return found.withColumn("hotspot", F.row_number().over(order)).select(
        "hotspot", "latitude", "longitude", "lat_min", "lat_max", "lon_min", "lon_max", "celulas", "acidentes", "mortos"
    )


def highway_segment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial job: :func:`segment_chains` over the silver rows."""
    return segment_chains(accidents_silver(spark, data_dir))


def accident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial job: :func:`hotspots` over the silver rows."""
    return hotspots(accidents_silver(spark, data_dir))


# Equivalent SQL (DuckDB, over a view named acidentes).
HIGHWAY_SEGMENT_CHAINS_SQL = f"""
WITH k AS (SELECT "UF", br, km, count(*) AS n, coalesce(sum(mortos), 0) AS m FROM ({SILVER_SQL}) AS s
           WHERE "UF" IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(km) OVER w IS NULL
                       OR CAST(km AS DOUBLE) - CAST(lag(km) OVER w AS DOUBLE) > {CHAIN_GAP_KM}
                     THEN 1 ELSE 0 END AS novo
      FROM k WINDOW w AS (PARTITION BY "UF", br ORDER BY km)),
c AS (SELECT *, sum(novo) OVER (PARTITION BY "UF", br ORDER BY km ROWS UNBOUNDED PRECEDING) AS cadeia FROM f)
SELECT "UF", br, min(km) AS inicio_km, max(km) AS fim_km, CAST(sum(n) AS BIGINT) AS acidentes,
       CAST(sum(m) AS BIGINT) AS mortos
FROM c GROUP BY "UF", br, cadeia"""
