"""Remove lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS, fresh_name, identity, replace_columns
from rodovia.sources.tables import load_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster, but also changes letters beyond A-Z.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """``docs`` without the lines that many documents hold.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stays only in the one with the largest id; lines are compared by ``line_key``. The text
    column keeps its place; ``n_lines`` and ``n_dropped`` count each text's lines before and
    the dropped ones, and replace columns of these names. A null or empty text is one empty
    line; null becomes empty. Rows that share an id count as one document. A row without an
    id counts as no document, and loses every line that is too common.

    Lines travel as 128-bit hashes with the document's id; only the last join moves texts.
    """
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    t1, t2 = identity(text)
    lines = (
        docs.select(docs[f"`{id_col}`"].alias("id"), t1.alias("t1"), t2.alias("t2"), F.posexplode(F.split(text, "\n")))
        .withColumn("line", line_key(F.col("col")))
        .filter(F.char_length("line") >= min_chars)
    )
    h1, h2 = identity(F.col("line"))
    lines = lines.select("id", "t1", "t2", "pos", h1.alias("h1"), h2.alias("h2"))
    common = (
        lines.filter("id is not null")
        .select("h1", "h2", "id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("found"), F.max("id").alias("keeper"))
        .filter(F.col("found") >= min_docs)
    )
    dropped = (
        lines.join(common, ["h1", "h2"])
        .filter("id is null or id < keeper")
        .groupBy("id", "t1", "t2")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    a, b, c, gone, parts = (fresh_name(docs, f"line_{n}") for n in ("id", "t1", "t2", "dropped", "parts"))
    dropped = dropped.toDF(a, b, c, gone)
    same = docs[f"`{id_col}`"].eqNullSafe(dropped[a]) & (t1 == dropped[b]) & (t2 == dropped[c])
    split = docs.join(dropped, same, "left").select(*docs.columns, gone, F.split(text, "\n").alias(parts))
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(gone))
    kept = F.when(F.col(gone).isNull(), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).otherwise(
        F.array_join(F.transform(places, lambda i: F.get(F.col(parts), i)), "\n")
    )
    counts = {
        "n_lines": F.size(parts).cast("bigint"),
        "n_dropped": F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("bigint"),
    }
    return replace_columns(split.withColumn(text_col, kept), counts).drop(gone, parts)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that is kept."""
    docs = load_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
