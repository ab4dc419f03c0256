"""CSV files imported into the stored tables, against Python's own CSV reader."""

from __future__ import annotations

import csv
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans import csv_import, loads
from fieldlens.plans.store import Warehouse
from fieldlens.sources.csv_records import csv_fields

from conftest import data_dir


def test_fields_follow_the_grammar(spark):
    good = {'a,b': ["a", "b"], '': [""], ',': ["", ""], '"a,b",c': ["a,b", "c"], '""': [""],
            '"say ""hi""",': ['say "hi"', ""], '"""",x\r': ['"', "x"], "a b,\t": ["a b", "\t"],
            '"x"\r': ["x"], '"' + 'long "" text, ' * 20_000 + '"': ['long " text, ' * 20_000]}
    bad = ['"a', 'a"b', '"a"b,c', 'a,"b" ', '"a""', 'x"a"', '"a" "b"', 'a\x1fb']
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "text string")
    out = {r.text: r.fields for r in df.select("text", csv_fields(F.col("text")).alias("fields")).collect()}
    assert out == {**good, **dict.fromkeys(bad)}


def test_sales_files_equal_a_plain_reader(spark):
    lines = pd.read_parquet(os.path.join(data_dir("sf0.01"), "csv_lines.parquet")).drop_duplicates()
    want = {}
    for name, group in lines[lines.file_name.str.startswith("sales_")].groupby("file_name"):
        texts = group.sort_values("line_no").text.str.removesuffix("\r").tolist()
        header, *rows = csv.reader(texts)
        total, counts = Decimal(0), Counter()
        for row in rows:
            values = dict(zip(header, row, strict=False))
            amounts = [values.get(c, "").strip() for c in ("ach_cy", "ach_ly", "act_cy", "act_ly")]
            good = (len(row) == len(header)
                    and all(a == "" or a.lstrip("+-").replace(".", "", 1).isdigit() for a in amounts)
                    and all(values[c] and len(values[c].strip()) <= 50
                            for c in ("customer_code", "salesman_code", "product_id")))
            counts[good] += 1
            if good:
                total += Decimal(amounts[2] or 0).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[name] = ("sales", len(rows), counts[True], counts[False], total)
    out = {r[0]: tuple(r)[1:] for r in jobs.csv_import(spark, data_dir("sf0.01")).collect()
           if r.kind == "sales"}
    assert out == want


# Made up for the test: small files with every kind of fault.
FILES = {
    "users_1.csv": ["role,user_name,user_code\r", "Salesman,Ann,U1\r", "bsm,Bob,U2\r", "bsm,Cy\r"],
    "users_2.csv": ["user_code,user_name,role", "U2,Bob again,bsm", "U3,,bsm", '"U4","D, ""E""",x'],
    "salesmen_1.csv": ["salesman_code,salesman,assigned_sup,route_code,tgt,act_cy,pct_tgt",
                       " S1 ,Ann,SV1,R1,1.005,+2.5 ,12.345", ",No code,SV1,R1,1,1,1",
                       "S2,Bad,SV1,R1,1,1,1e3", "S3,Large,SV1,R1,1,1,1234567.1"],
    "master_1.csv": ["customer_code,act_cy,date", "K1,1.50,2026-02-28", "K1,1,2026-02-30",
                     "K1,.5,2026-01-01", "K2,,2026-1-1", "K3,-4,"],
    "products_1.csv": ["product_id,brand"],
    "notes_1.csv": ["anything"], "users.csv": ["user_code"],
}


def test_odd_files_and_a_second_import(spark, tmp_path):
    rows = [(f, i, t) for f, texts in FILES.items() for i, t in enumerate(texts, 1)]
    sales = "customer_code,salesman_code,product_id,day_date,act_cy"
    rows += [("sales_1.csv", 5, sales), ("sales_1.csv", 7, "K1,S1,P1,2026-01-01,2"),
             ("sales_1.csv", 8, "K1,S1,,2026-01-01,2"), ("sales_1.csv", 9, "K1,S1,P1,2026-01-01,1_0")]
    lines = spark.createDataFrame(rows + rows[:9], "file_name string, line_no long, text string")
    wh = Warehouse(spark, str(tmp_path))
    want = {("users_1.csv", "users", 3, 1, 2, None), ("users_2.csv", "users", 3, 1, 2, None),
            ("salesmen_1.csv", "salesmen", 4, 1, 3, Decimal("2.50")),
            ("master_1.csv", "master", 5, 2, 3, Decimal("-2.50")),
            ("products_1.csv", "products", 0, 0, 0, None),
            ("sales_1.csv", "sales", 3, 1, 2, Decimal("2.00"))}
    for _ in range(2):  # importing again adds nothing
        assert {tuple(r) for r in csv_import.csv_import(lines, wh).collect()} == want
        assert loads.stored_sales(wh).count() == 1
        assert wh.read_files(csv_import.REFUSED).count() == 12
    assert {r.user_code: r.user_name for r in wh.read("users").collect()} == {
        "U1": "Ann", "U4": 'D, "E"'}
    stored = wh.read("salesmen").first()
    assert (stored.id, stored.salesman_code, stored.tgt, stored.pct_tgt) == (
        1, "S1", Decimal("1.01"), Decimal("12.35"))
    reasons = {(r.file_name, r.line_no): r.reason for r in wh.read_files(csv_import.REFUSED).collect()}
    assert reasons["master_1.csv", 3] == "unreadable:date"
    assert reasons["users_1.csv", 4] == "wrong number of fields"
    assert reasons["sales_1.csv", 8] == "null_product_id"
    assert csv_import.csv_import(lines.limit(0), wh).collect() == []
