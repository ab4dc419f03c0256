"""What a stream stores of a few rows is one file, not one for each shuffle partition.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fieldlens.plans.store import Warehouse
from fieldlens.schemas import INPUT_SCHEMAS
from fieldlens.streaming.surveys import run_visit_form_stream

NOW = dt.datetime(2026, 1, 1, 8)


def landed(spark, folder, table, rows):
    spark.createDataFrame(rows, INPUT_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/landing")
    return f"{folder}/landing", Warehouse(spark, f"{folder}/stored")


def test_forms(spark, tmp_path):
    forms = [(i, NOW, "Supervisor", "SV1", "C1", "Shop", 5, []) for i in range(60)]
    stored = run_visit_form_stream(spark, *landed(spark, tmp_path, "visit_forms", forms))
    assert stored.count() == 60
    assert len(stored.inputFiles()) == 1
