"""Exact copies: one table at once, several deliveries, an index opened again."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import duckdb
import pytest

from fieldlens.llm.exact_copies import DigestIndex, mark_copies, marked_documents

from compare import assert_same_rows
from conftest import data_dir

SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
COLUMNS = "doc_id long, text string, digest int, keep_id string, _part int"


def table(spark, *rows):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_equal_plain_sql(spark, scale):
    con = duckdb.connect()
    con.execute("CREATE VIEW documents AS SELECT * FROM "
                f"read_parquet('{os.path.join(data_dir(scale), 'documents.parquet')}')")
    assert_same_rows(marked_documents(spark, data_dir(scale)).collect(), con.sql(SQL).fetchall())


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " "), (None, "a"), (4, "a"), (None, "b"), (5, "é"),
            (6, "é"), (7, "x" * 3_000_000), (8, "x" * 3_000_000), (8, "x" * 3_000_000)]
    out = mark_copies(table(spark, *rows), DigestIndex(spark, str(tmp_path))).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in out) == Counter([
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (None, 4, 2, False), (4, 4, 2, True),
        (None, None, 1, True), (5, 5, 1, True), (6, 6, 1, True), (7, 8, 3, False),
        (8, 8, 3, True), (8, 8, 3, True)])
    assert {r.text_sha256 for r in out if r.doc_id == 5} == {hashlib.sha256("\u00e9".encode()).hexdigest()}


def test_later_deliveries_meet_the_stored_index(spark, tmp_path):
    first = table(spark, (1, "a"), (2, "a"), (3, "b"))
    mark_copies(first, DigestIndex(spark, str(tmp_path), buckets=3))
    again = DigestIndex(spark, str(tmp_path), buckets=5)  # as a later session would
    assert again.buckets == 3
    later = mark_copies(table(spark, (7, "a"), (8, "c"), (9, "c")), again)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {
        (7, 2, False), (8, 9, False), (9, 9, True)}
    rerun = mark_copies(first, again)  # changes nothing
    assert {r.doc_id for r in rerun.collect() if r.kept} == {2, 3}
    assert again.read().count() == 3
    assert mark_copies(table(spark), again).collect() == []


def test_the_index_is_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    mark_copies(table(spark, (1, "a"), (2, "b")), index)
    new = index.read().limit(1).repartition(4, "digest").hint("merge")
    joined = new.join(index.read(), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    between_scans = plan.split("FileScan")[1]  # the steps over the second scan, the index
    assert "SortMergeJoin" in plan and "Sort" in between_scans
    assert "Exchange" not in between_scans
