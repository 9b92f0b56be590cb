"""Lake layers: publishing in place, completion markers and empty reads."""

from __future__ import annotations

import os

import pytest

from rodovia.sources.lake import SUCCESS_MARKER, child_names, publish_layer, read_layer

SCHEMA = "id string, n int, ano int"


def test_publish_creates_folders_replaces_whole_and_marks_completion(spark, scratch):
    root = os.path.join(scratch, "deep", "lake")
    # Invented rows in two years, then a second publish with one other year only.
    first = spark.createDataFrame([("a", 1, 2020), ("b", 2, 2021), ("b", 2, 2021)], SCHEMA)
    got = publish_layer(first, root, "silver", "t", ("ano",))
    assert sorted(map(tuple, got.collect())) == [("a", 1, 2020), ("b", 2, 2021), ("b", 2, 2021)]
    table = os.path.join(root, "silver", "t")
    assert SUCCESS_MARKER in os.listdir(table)
    again = publish_layer(first, root, "silver", "t", ("ano",))
    assert again.count() == 3
    other = spark.createDataFrame([("c", 3, 2022)], SCHEMA)
    publish_layer(other, root, "silver", "t", ("ano",))
    assert sorted(d for d in child_names(spark, table) if d.startswith("ano=")) == ["ano=2022"]


def test_reading_a_missing_or_empty_layer_gives_no_rows(spark, scratch):
    missing = read_layer(spark, os.path.join(scratch, "nothing", "here"), spark.createDataFrame([], SCHEMA).schema)
    assert missing.count() == 0 and missing.columns == ["id", "n", "ano"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_layer(spark, empty, missing.schema).count() == 0


def test_an_unfinished_layer_is_refused_when_completion_is_required(spark, scratch):
    path = os.path.join(scratch, "half")
    spark.createDataFrame([("a", 1, 2020)], SCHEMA).write.parquet(path)
    os.remove(os.path.join(path, SUCCESS_MARKER))
    with pytest.raises(RuntimeError):
        read_layer(spark, path, spark.createDataFrame([], SCHEMA).schema, require_complete=True)


def test_a_missing_layer_is_refused_when_completion_is_required(spark, scratch):
    with pytest.raises(RuntimeError):
        read_layer(spark, os.path.join(scratch, "mistyped"), spark.createDataFrame([], SCHEMA).schema, require_complete=True)
