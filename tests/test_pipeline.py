"""The pipeline on a small delivered file, its storage layout and its physical plan."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest

from rodovia.plans.accidents import (
    bronze_to_silver_layer,
    run_pipeline,
    silver,
    to_bronze,
)
from rodovia.sources.tables import load_table

# A delivered file invented for the test, with one fault per line.
GOLDEN_HEADER = (
    "id;data_inversa;horario;UF;br;km;tipo_acidente;classificacao_acidente;pessoas;mortos;"
    "feridos_leves;feridos_graves;ilesos;ignorados;feridos;veiculos;latitude;longitude"
)
GOLDEN_LINES = [
    "1;05/01/2023;07:30:00;SP;116;12.5;Colisao;Sem Vitimas;2;0;0;0;2;0;0;2;-23,55;-46,63",
    "2;06/01/2023;23:59:59;RJ;101;40;Colisao;NA;3;1;1;0;1;0;1;2;-22,9;-43,2",
    "3;29/02/2024;00:00:00;MG;381;7;Capotamento;NA;2;0;0;1;1;0;1;1;-19,92;-43,94",
    "4;01/03/2024;12:00:00;MG;40;8;Incendio;NA;1;0;0;0;1;0;0;1;-19.5;-43.5",
    "5;02/03/2024;12:00:00;PR;277;123,4;Colisao;Sem Vitimas;4;1;0;0;3;0;0;2;-25,4;-49,2",
    "6;03/03/2024;12:00:00;BA;324;9;Tombamento;Sem Vitimas;0;0;0;0;0;0;0;1;-12,9;-38,5",
    "7;04/03/2024;12:00:00;SP;116;10;;Sem Vitimas;1;0;0;0;1;0;0;1;-23,5;-46,6",
    "8;05/03/2024;12:00:00;;116;11;Colisao;Sem Vitimas;1;0;0;0;1;0;0;1;-23,5;-46,6",
    "9;2024-03-06;12:00:00;SP;116;12;Colisao;Sem Vitimas;1;0;0;0;1;0;0;1;-23,5;-46,6",
    "10;31/02/2024;12:00:00;SP;116;13;Colisao;Sem Vitimas;1;0;0;0;1;0;0;1;-23,5;-46,6",
    "11;07/03/2024;12:00;SP;NA;NA;Colisao;Sem Vitimas;1;0;0;0;1;0;0;1;1.234,5;NA",
    "12;08/03/2024;12:00:00;RJ;101.7;14;Colisao;NA;2;NA;1;0;1;0;1;1;-22,9;-43,2",
    "13;09/03/2024;12:00:00;RJ;101;15;Colisao;NA;2;0;NA;2;0;0;2;1;-22,9;-43,2",
    '14;10/03/2024;12:00:00;RJ;101;16;"Colisao; lateral";na;1;1;0;0;0;0;0;1;-22,9;-43,2',
    "1e+05;11/03/2024;12:00:00;PR;277;17;Colisao;Sem Vitimas;1;0;0;0;1;0;0;1;-25,4;-49,2",
    "16;12/03/2024;12:00:00;PR;277;18;Colisao",
]
FIELDS = GOLDEN_HEADER.split(";")


def ts(*a):
    return dt.datetime(*a)


# id: (br, km, label, data_horario, percentual_fatalidades)
EXPECTED = {
    1: (116, 12.5, "Sem Vitimas", ts(2023, 1, 5, 7, 30), 0.0),
    2: (101, 40.0, "Com Vitimas Fatais", ts(2023, 1, 6, 23, 59, 59), 33.33333333333333),
    3: (381, 7.0, "Com Vitimas Feridas", ts(2024, 2, 29), 0.0),
    4: (40, 8.0, "Sem Vitimas", ts(2024, 3, 1, 12), 0.0),
    5: (277, None, "Sem Vitimas", ts(2024, 3, 2, 12), 25.0),
    6: (324, 9.0, "Sem Vitimas", ts(2024, 3, 3, 12), None),
    11: (None, None, "Sem Vitimas", None, 0.0),
    12: (101, 14.0, "Com Vitimas Feridas", ts(2024, 3, 8, 12), None),
    13: (101, 15.0, "Sem Vitimas", ts(2024, 3, 9, 12), 0.0),
    14: (101, 16.0, "na", ts(2024, 3, 10, 12), 100.0),
    None: (277, 17.0, "Sem Vitimas", ts(2024, 3, 11, 12), 0.0),
}


@pytest.fixture()
def golden(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "acidentes.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([GOLDEN_HEADER] + GOLDEN_LINES) + "\n")
    return folder


def test_empty_input_gives_empty_silver(spark, scratch):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in FIELDS))
    run = run_pipeline(spark, raw, os.path.join(scratch, "lake"))
    assert run.silver.count() == 0
    assert run.silver.columns[-1] == "ano"


def test_refuses_to_overwrite_what_it_reads(spark, scratch):
    path = os.path.join(scratch, "lake", "bronze", "t")
    with pytest.raises(ValueError):
        bronze_to_silver_layer(spark, path, path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_pushes_filters_and_stays_in_the_jvm(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "acidentes.parquet")
    plan = _plan(silver(to_bronze(spark.read.parquet(path))))
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_reports_aggregate_before_the_shuffle(spark, data_root):
    from rodovia.plans import reports

    folder = os.path.join(data_root, "sf0.001")
    for job in (reports.accidents_by_year_state, reports.monthly_deaths_by_state, reports.highway_state_rollup):
        plan = _plan(job(spark, folder))
        assert "partial_count" in plan, job.__name__
        assert "EvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_a_run_keeps_what_silver_leaves_out(spark, data_root, scratch):
    raw = load_table(spark, os.path.join(data_root, "sf0.001"), "acidentes")
    run = run_pipeline(spark, raw, scratch)
    left = spark.read.parquet(run.quarantine_path)
    assert left.count() + run.silver.count() == raw.count()
    assert left.where("size(motivos) = 0").count() == 0
