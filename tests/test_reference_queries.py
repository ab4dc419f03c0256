"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fieldlens import jobs
from fieldlens.reference_sql import all_reference_sql

from compare import assert_same_rows
from conftest import data_dir

QUERIES = sorted(all_reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, duck, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.sql(all_reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (
        df.columns, rel.columns)
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
