"""Survey ingestion and visit forms, checked against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from fieldlens.operators import surveys as ops
from fieldlens.sources.survey_feed import survey_feed_ingest
from fieldlens.sources.tables import table_scan

from conftest import data_dir

WS = " \t\u00a0\r\n"
FIELDS = [("customer_code", "CustomerCode"), ("customer_name", "CustomerName"),
          ("date_raw", "Date"), ("time_raw", "Time"), ("salesman", "Salesman"),
          ("salesman_code", "SalesmanCode")]


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, Decimal)):
        d = Decimal(str(v)) if not isinstance(v, Decimal) else v
        s = format(d.normalize(), "f")
        return s
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def pick(rec, key):
    for k in (key, key[0].lower() + key[1:]):
        v = as_text(rec.get(k))
        if v is not None and v.strip(WS) != "":
            return v.strip(WS)
    return ""


def brute_force(docs):
    out = []
    for doc_id, body in docs:
        try:
            parsed = json.loads(body, parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(parsed, list):
            elems = parsed
        elif isinstance(parsed, dict) and isinstance(parsed.get("value"), list):
            elems = parsed["value"]
        else:
            elems = []
        for pos, rec in enumerate(elems):
            if not isinstance(rec, dict):
                continue
            row = {k: pick(rec, key) for k, key in FIELDS}
            m = re.match(r"[+-]?\d+", pick(rec, "Rating"))
            row["rating"] = int(m.group(0)) if m else 0
            urls = [as_text(rec.get(f"Photo{i}URL")) for i in range(1, 6)]
            urls = [u for u in urls if u is not None and u.strip(WS) != ""]
            out.append((doc_id, pos, row["customer_code"], row["customer_name"], row["rating"],
                        row["date_raw"], row["time_raw"], row["salesman"], row["salesman_code"],
                        tuple(urls), len(urls)))
    return sorted(out, key=repr)


def spark_rows(df):
    return sorted(((r.doc_id, r.position, r.customer_code, r.customer_name, r.rating, r.date_raw,
                    r.time_raw, r.salesman, r.salesman_code, tuple(r.photo_urls), r.photo_count)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python_reading(spark, scale):
    docs = table_scan(spark, data_dir(scale), "survey_feed")
    expected = brute_force([(r.doc_id, r.body) for r in docs.collect()])
    assert spark_rows(survey_feed_ingest(docs)) == expected


def test_ingest_odd_documents(spark):
    # Made-up survey documents for the test, covering every body shape.
    bodies = [
        (1, '[{"CustomerCode": " C1 ", "customerCode": "C2", "Rating": "8/10", "Time": 0.5}]'),
        (2, '{"value": [{"CustomerCode": "", "customerCode": "C3", "rating": 7.9}, 5, '
            '{"Photo1URL": "a", "Photo2URL": " ", "Photo3URL": null, "Photo4URL": "b"}]}'),
        (3, '{}'),
        (4, '{"error": {"code": "Throttled"}}'),
        (5, '{"value": [{"CustomerCode": "C4"'),
        (6, '{"value": {"CustomerCode": "C5"}}'),
        (7, '[{"Date": 46001.0, "Time": 45976.659028, "Rating": -3}]'),
    ]
    docs = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), b) for i, b in bodies],
                                 "doc_id bigint, fetched_at timestamp_ntz, body string")
    got = spark_rows(survey_feed_ingest(docs))
    assert got == brute_force(bodies)
    by_doc = {(r[0], r[1]): r for r in got}
    assert by_doc[(1, 0)][2] == "C1" and by_doc[(1, 0)][4] == 8 and by_doc[(1, 0)][6] == "0.5"
    assert by_doc[(2, 0)][2] == "C3" and by_doc[(2, 0)][4] == 7
    assert by_doc[(2, 2)][9] == ("a", "b") and by_doc[(2, 2)][10] == 2
    assert by_doc[(7, 0)][5] == "46001" and by_doc[(7, 0)][6] == "45976.659028"
    assert {d for d, _ in by_doc} == {1, 2, 7}


def test_photo_list_renumbers_from_one(spark):
    docs = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1),
          '[{"Photo1URL": "a", "Photo2URL": " ", "Photo3URL": null, "Photo4URL": "b"}]')],
        "doc_id bigint, fetched_at timestamp_ntz, body string")
    got = [tuple(r) for r in ops.survey_photo_list(survey_feed_ingest(docs)).collect()]
    assert sorted(got) == [(1, 0, 1, "a"), (1, 0, 2, "b")]


FORMS = ("form_id bigint, submitted_at timestamp_ntz, supervisor string, supervisor_code string, "
         "customer_code string, customer_name string, rating int, "
         "photos array<struct<name:string,mime:string,data_url:string>>")


def test_validate_and_payload(spark):
    img = ("p.png", "image/png", "data:image/png;base64,QUJD")
    pdf = ("d.pdf", "application/pdf", "data:application/pdf;base64,WFla")
    raw = ("r.jpg", "image/jpeg", "no-comma-here")
    # Made-up visit forms for the test.
    forms = spark.createDataFrame([
        (1, dt.datetime(2025, 3, 7, 9, 5), "Sup \"A\"", "SV1", " C1", "Shop", 7, [img, pdf, raw]),
        (2, dt.datetime(2025, 3, 7, 9, 5), "S", "SV1", "C1", "Shop", 0, [img]),
        (3, dt.datetime(2025, 3, 7, 9, 5), "S", "SV1", "C1", None, 10, [pdf] * 11),
        (4, dt.datetime(2025, 3, 7, 9, 5), "S", "SV1", "C1", "Shop", None, []),
        (5, dt.datetime(2025, 12, 31, 23, 59), None, "SV1", "C1", "Shop", 1, [img] * 10),
    ], FORMS)
    checked = {r.form_id: (r.valid, r.reason, r.image_count)
               for r in ops.survey_validate(forms).collect()}
    assert checked == {1: (True, None, 2), 2: (False, "bad_rating", 1),
                       3: (False, "too_many_photos", 0), 4: (False, "bad_rating", 0),
                       5: (True, None, 10)}
    payloads = dict(ops.survey_payloads(forms).collect())
    assert set(payloads) == {1, 5}
    first = json.loads(payloads[1])
    assert list(first) == ["date", "time", "Supervisor", "SupervisorCode", "customerName",
                           "customerCode", "rating", "photos"]
    assert first["date"] == "07 Mar 2025" and first["time"] == "09:05"
    assert first["Supervisor"] == 'Sup "A"' and first["customerCode"] == " C1"
    assert first["photos"] == [{"name": "p.png", "content": "QUJD"},
                               {"name": "r.jpg", "content": ""}]
    assert payloads[1] == json.dumps(first, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(payloads[5])["Supervisor"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_counts_and_normalized_values(spark, scale):
    folder = data_dir(scale)
    rows = survey_feed_ingest(table_scan(spark, folder, "survey_feed"))
    hist = sorted(ops.survey_history(rows, " K0000001 ").collect(), key=lambda r: r.pos)
    assert [r.pos for r in hist] == list(range(1, len(hist) + 1))
    keys = [(r.doc_id, r.position) for r in hist]
    assert keys == sorted(keys)
    assert all(r.customer_code == "K0000001" for r in hist)
    counts = dict(ops.survey_counts(rows, table_scan(spark, folder, "customers")).collect())
    assert counts.get("K0000001", 0) == len(hist)
    norm = ops.survey_date_time_normalize(rows).collect()
    assert len(norm) == rows.count()
    for r in norm:
        assert not re.fullmatch(r"0?\.\d+", r.visit_time)  # no day fraction is left
        assert not re.fullmatch(r"\d{1,2}:\d{2}:00", r.visit_time)
