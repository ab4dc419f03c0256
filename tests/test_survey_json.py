"""Survey bodies are checked by the JSON grammar.  All bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

from fieldlens.sources import survey_feed
from fieldlens.sources.survey_feed import quarantine_report
from fieldlens.sources.survey_feed import survey_feed_ingest as ingest

GOOD = ["{}", " [1, 2]\r\n", "null", '"text"', "1e5", '{"a": 1, "a": 2}', '{"error": "x"}',
        '"\\ud800"', "9" * 5000, '[{"CustomerCode": "K1"}]',
        '{"value": [{"CustomerCode": "K2", "Rating": 1, "Rating": 8}, 5, {"customerCode": "K3"}]}',
        '[{"CustomerCode": "K4", "Notes": "' + "n" * 5_000_000 + '"}, {"CustomerCode": "K5"}]']
BAD = ["", "  ", '{"value": [', "[1] junk", "[1,]", "{'a': 1}", "[NaN]", "[-Infinity]", "﻿[]",
       "// note\n[]", "[01]", '["\t"]', "{} {}", "tru", '[{"CustomerCode": "K9"}] x']


def documents(spark):
    day = dt.datetime(2026, 1, 1, 23, 59)
    return spark.createDataFrame(
        [(i, day + dt.timedelta(days=i % 2), b) for i, b in enumerate(GOOD + BAD)],
        "doc_id long, fetched_at timestamp_ntz, body string")


def test_only_invalid_documents_are_listed(spark):
    out = quarantine_report(documents(spark)).collect()
    assert {r.doc_id for r in out} == set(range(len(GOOD), len(GOOD + BAD))) and len(out) == len(BAD)
    assert all(r.reason.strip() for r in out)
    for r in out:
        assert r.fetch_day == dt.date(2026, 1, 1 + r.doc_id % 2)
        assert r.day_invalid == sum(x.fetch_day == r.fetch_day for x in out)


def test_records_of_valid_documents_only(spark):
    assert len(GOOD[-1]) > survey_feed.VARIANT_CHARS
    out = {(r.doc_id, r.position, r.customer_code, r.rating) for r in ingest(documents(spark)).collect()}
    assert out == {(9, 0, "K1", 0), (10, 0, "K2", 8), (10, 2, "K3", 0), (11, 0, "K4", 0),
                   (11, 1, "K5", 0)}
