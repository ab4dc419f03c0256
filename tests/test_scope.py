"""Visibility rules on small hand-built hierarchies, including the odd cases."""

from __future__ import annotations

import pytest

from fieldlens.operators import scope

USERS = "user_code string, user_name string, role string"
SALESMEN = ("salesman_code string, salesman string, assigned_sup string, route_code string, "
            "tgt decimal(18,2), act_cy decimal(18,2), pct_tgt decimal(8,2), line_no bigint")
SUPERVISORS = ("supervisor_code string, supervisor string, route_code string, "
               "assigned_bsm string, tgt decimal(18,2), act_cy decimal(18,2), "
               "pct_tgt decimal(8,2), line_no bigint")
BSMS = ("bsm_code string, branch_manager string, sector string, branch string, "
        "tgt decimal(18,2), act_cy decimal(18,2), pct_tgt decimal(8,2), line_no bigint")
LINES = "file_name string, line_no bigint, salesman_code string, supervisor_code string"


@pytest.fixture()
def org(spark):
    users = spark.createDataFrame([
        ("SM1", "a", "Salesman"), ("SM2 ", "b", "salesman\r"), ("SV1", "c", " Supervisor"),
        ("SV2", "d", "supervisor"), ("BM1", "e", "BSM"), ("MG1", "f", "Management"),
        ("XX1", "g", "Auditor"), ("SM2", "b2", "Salesman"),
    ], USERS)
    salesmen = spark.createDataFrame([
        ("SM1", "a", "SV1", "R1", None, None, None, 1),
        ("SM1", "a", "SV1", "R2", None, None, None, 2),
        (" SM2", "b", "BM1", "R3", None, None, None, 3),
        ("SM3", "c", "SV1\t", "R4", None, None, None, 4),
        ("SM3", "c", "BM1", "R5", None, None, None, 5),
    ], SALESMEN)
    supervisors = spark.createDataFrame([
        ("SV1", "c", "R1", "BM1 ", None, None, None, 1),
        ("SV1", "c", "R2", "BM1", None, None, None, 2),
        ("SV2", "d", "R3", None, None, None, None, 3),
    ], SUPERVISORS)
    bsms = spark.createDataFrame([("BM1", "e", "x", "y", None, None, None, 1),
                                  (" BM1", "e", "z", "y", None, None, None, 2)], BSMS)
    return users, salesmen, supervisors, bsms


def test_users_dedupe_keeps_smallest_stored_code(spark, org):
    users = {r["user_code"]: r for r in scope.users(org[0]).collect()}
    assert users["SM2"]["stored_code"] == "SM2"
    assert users["SM2"]["role"] == "salesman"
    assert users["SV1"]["role"] == "supervisor"


def test_bridge(spark, org):
    users, salesmen, supervisors, _ = org
    got = {tuple(r) for r in scope.org_bridge(scope.users(users), salesmen, supervisors).collect()}
    assert got == {("SM1", "SM1"), ("SM2", "SM2"), ("SV1", "SM1"), ("SV1", "SM3"),
                   ("BM1", "SM1"), ("BM1", "SM2"), ("BM1", "SM3")}


def test_user_scope_rules(spark, org):
    users, salesmen, supervisors, _ = org
    lines = spark.createDataFrame([
        ("f", 1, "SM1", "SV1"),     # team of SV1 and BM1
        ("f", 2, "SM9", "BM1"),     # BM1 by supervisor code only
        ("f", 3, "SM2", "BM1"),     # BM1 both ways: once
        ("f", 4, None, "SV2"),      # nobody but management
        ("f", 5, "SM1", "SV1"),     # identical business line, own number
    ], LINES)
    got = {tuple(r) for r in scope.user_scope(lines, users, salesmen, supervisors).collect()}
    expected = {("SM1", "f", 1), ("SM1", "f", 5), ("SV1", "f", 1), ("SV1", "f", 5),
                ("BM1", "f", 1), ("BM1", "f", 5), ("BM1", "f", 2), ("BM1", "f", 3),
                ("SM2", "f", 3)}
    expected |= {("MG1", "f", n) for n in range(1, 6)}
    assert got == expected
    rows = scope.user_scope(lines, users, salesmen, supervisors).collect()
    assert len(rows) == len(got)


def test_supervisor_without_team_sees_nothing(spark, org):
    users, salesmen, supervisors, _ = org
    lines = spark.createDataFrame([("f", 1, "SM1", "SV2")], LINES)
    got = scope.user_scope(lines, users, salesmen, supervisors).filter("user_code = 'SV2'")
    assert got.count() == 0


def test_bsm_scope_strict_is_subset(spark, org):
    _, salesmen, supervisors, bsms = org
    lines = spark.createDataFrame([("f", 1, "SM1", "SV1"), ("f", 2, "SM2", "X"),
                                   ("f", 3, "SM9", "BM1")], LINES)
    strict = {tuple(r) for r in scope.bsm_scope_strict(lines, bsms, salesmen, supervisors).collect()}
    full = {tuple(r) for r in scope.bsm_scope(lines, bsms, salesmen, supervisors).collect()}
    assert strict == {("BM1", "f", 1)}
    assert full == {("BM1", "f", 1), ("BM1", "f", 2), ("BM1", "f", 3)}
    assert strict <= full


def test_bsm_team_prefers_direct_then_highest_line(spark, org):
    _, salesmen, supervisors, bsms = org
    team = {r["salesman_code"]: r for r in scope.bsm_team(salesmen, supervisors, bsms).collect()}
    assert set(team) == {"SM1", "SM2", "SM3"}
    assert team["SM3"]["line_no"] == 5          # direct row wins over the indirect one
    assert team["SM1"]["line_no"] == 2          # indirect only: highest line_no
    assert team["SM2"]["assigned_sup"] == "BM1"


def test_access_audit(spark):
    users = spark.createDataFrame([("A1", "Ann Lee", "Management"), ("A2", "Bo", "Management "),
                                   ("A3 ", "Cy", "Salesman")], USERS)
    attempts = spark.createDataFrame([
        (1, " ann lee ", "A1"), (2, "Bo", "A2"), (3, "cy", "A3"), (4, "Ann Lee", "a1"),
        (5, None, "A1"), (6, "Nobody", "Z9"),
    ], "attempt_id bigint, user_name string, user_code string")
    got = dict(scope.access_audit(attempts, users).collect())
    assert got == {1: "granted", 2: "denied", 3: "denied", 4: "invalid", 5: "invalid",
                   6: "invalid"}


def test_user_lookup_errors(spark, org):
    with pytest.raises(ValueError):
        scope.user_lookup(org[0], "  ")
    with pytest.raises(LookupError):
        scope.user_lookup(org[0], "NOPE")
    assert scope.user_lookup(org[0], " SM2\r").first()["user_name"] == "b2"


def test_single_code_rules_match_all_users_rules(spark, org):
    users, salesmen, supervisors, bsms = org
    lines = spark.createDataFrame([
        ("f", 1, "SM1", "SV1"), ("f", 2, "SM9", "BM1"), ("f", 3, "SM2", "BM1"),
        ("f", 4, None, "SV2"), ("f", 5, "SM3", "X"),
    ], LINES)
    every = scope.user_scope(lines, users, salesmen, supervisors)

    def keys(df):
        return {(r.file_name, r.line_no) for r in df.collect()}

    def of(user):
        return {(r.file_name, r.line_no) for r in every.filter(f"user_code = '{user}'").collect()}

    assert keys(scope.salesman_scope(lines, "SM1")) == of("SM1")
    assert keys(scope.supervisor_scope(lines, salesmen, "SV1")) == of("SV1")
    assert keys(scope.bsm_scope_of(lines, salesmen, supervisors, "BM1")) == of("BM1")
    indirect = {r.salesman_code.strip() for r in
                scope.bsm_indirect_team(salesmen, supervisors, "BM1").collect()}
    assert indirect == {"SM1", "SM3"}
    assert scope.bsm_targets(bsms, "BM1").count() == 2
    assert scope.bsm_supervisors(supervisors, "BM1").count() == 2
    assert scope.salesman_targets(salesmen, "SM1").count() == 2
