"""Vector and URL jobs against plain versions of what they compute."""

from __future__ import annotations

import numpy as np

from fieldlens.llm import neighbours, urls, vector_copies
from fieldlens.llm.tables import components, rank_within
from fieldlens.llm.vectors import directions

SCHEMA = "vec_id long, embedding array<float>, rank int, cell long"
ODD = [(9001, None, 0, 0), (9002, [0.0] * 16, 0, 0), (9003, [float("nan")] * 16, 0, 0),
       (9004, [None] * 16, 0, 0), (9005, [1.0], 0, 0), (9006, [float("inf")] * 16, 0, 0)]


def vectors() -> np.ndarray:
    draw = np.random.default_rng(7)
    rows = draw.normal(size=(600, 16))
    rows[100:160] = rows[0] + draw.normal(size=(60, 16)) * 0.15  # a crowd around one vector
    rows[200:203] = rows[1]
    return rows.astype(np.float32)


def table(spark, rows):
    data = [(i, [float(x) for x in r], 0, 0) for i, r in enumerate(rows)]
    return spark.createDataFrame([*data, data[5], *ODD], SCHEMA)


def test_links_equal_all_pairs(spark):
    rows = vectors()
    unit = directions(rows.astype(float))
    linked = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in vector_copies.link_vectors(table(spark, rows)).collect()}
    assert len(got) == len(rows) + len(ODD)
    reach = linked
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    for i in range(len(rows)):
        assert got[i]["n_links"] == linked[i].sum() - 1
        assert got[i]["component_id"] == np.flatnonzero(reach[i])[0]
    assert all(got[v[0]]["kept"] and got[v[0]]["n_links"] == 0 for v in ODD)


def test_neighbours_find_most_of_the_nearest(spark):
    rows = vectors()
    unit = directions(rows.astype(float))
    every = table(spark, rows)
    found = neighbours.nearest(every.where("vec_id % 20 = 0"), every).collect()
    hits = 0
    for q in range(0, 600, 20):
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        near = np.delete(np.arange(600), q)
        best = near[np.lexsort((near, -(unit[near] @ unit[q]).round(12)))][:5]
        hits += len({r["vec_id"] for r in mine} & set(best.tolist()))
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - unit[q] @ unit[r["vec_id"]]) < 1e-12 for r in mine)
    assert hits >= 0.9 * 150


def test_vector_jobs_without_vectors(spark):
    for data in ([], ODD):
        rows = spark.createDataFrame(data, SCHEMA)
        assert neighbours.nearest(rows, rows).count() == 0
        assert vector_copies.link_vectors(rows).count() == len(data)


def test_rules_and_learned_verdicts(spark):
    pages = [(1, "http://WWW.Example.org/en/12?x=1"), (2, "https://example.org"), (3, None),
             (4, "no scheme"), (5, "http://a.com/de/1#top"), (6, "http://b.net/x"),
             (7, "http://notexample.org/es/1"), (8, "http://example.org/es/1")]
    rows = spark.createDataFrame(pages, "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://good{i}.net/{i}", 0) for i in range(50)]
        + [(f"http://bad.biz/{'1234567890' * 3}?a={i}&b=2", 1) for i in range(50)],
        "url string, blocked int")
    more = spark.createDataFrame([(9, "http://bad.biz/123456789012345678901234567890?a=7&b=1")],
                                 rows.schema)
    got = {r["page_id"]: r for r in urls.judge(rows.union(more), labelled).collect()}
    assert (got[1]["host"], got[1]["path"]) == ("www.example.org", "/en/12")
    assert [got[k]["rule"] for k in range(1, 9)] == [
        "example.org/en/1", None, None, None, "com/de/", None, "org/", "example.org/es/"]
    assert [got[k]["verdict"] for k in (1, 5, 6, 7, 8, 9)] == [
        "block", "block", "allow", "allow", "block", "block"]
    assert (got[3]["host"], got[4]["path"]) == ("", "")
    nothing = urls.judge(rows, labelled.limit(0)).where("rule is null").select("verdict")
    assert {r[0] for r in nothing.collect()} == {"allow"}


def test_components_and_ranks(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r["node"]: r["component"]
           for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    rows = spark.range(1000).selectExpr("id", "id % 3 as g")
    ranks = rank_within(rows, ["g"], ["id"], buckets=16).toPandas().groupby("g")["rank"]
    assert all(sorted(r) == list(range(len(r))) for _, r in ranks)
