"""Who may see what: users, the sales hierarchy and the visibility rules.

The hierarchy has at most three levels: salesman -> supervisor -> branch
manager ("bsm"); a salesman may also report straight to a bsm.  Instead of
walking it per user, the hierarchy is flattened once into a bridge of
(user_code, salesman_code) pairs for every user, and visibility becomes
equi-joins against that bridge.

Rules (codes compared trimmed and case-sensitively; null never matches):

* salesman   - lines carrying their own salesman code;
* supervisor - lines of salesmen whose ``assigned_sup`` is the supervisor
  (the line's own supervisor_code is ignored);
* bsm        - lines of their direct and indirect salesmen, or whose own
  supervisor_code is the bsm; a line meeting both appears once;
* management - every line; any other role sees nothing.

The "team OR supervisor_code" rule is evaluated as two equi-joins: rows by
salesman through the bridge, plus rows by supervisor_code minus those already
reached through the team (a left-anti join on (user_code, salesman_code)).
An OR inside a join condition would plan as a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.text import EDGE_WHITESPACE, normalize_role, trim_ws

SALESMAN, SUPERVISOR, BSM, MANAGEMENT = "salesman", "supervisor", "bsm", "management"
# Sub-keys the "sees every row" probe is spread over.
EVERYONE_SALTS = 32
HIERARCHY_ROLES = (SALESMAN, SUPERVISOR, BSM)


# ---------------------------------------------------------------- users

def list_users(app_users: DataFrame) -> DataFrame:
    """Code, name and role of every stored user row, nulls shown as ''."""
    return app_users.select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                              for c in ("user_code", "user_name", "role")])


def users(app_users: DataFrame) -> DataFrame:
    """One row per trimmed user code; the smallest stored code wins.

    Columns: user_code (trimmed), user_name (as stored), role (trimmed,
    lower-cased), stored_code.
    """
    picked = (app_users
              .groupBy(trim_ws("user_code").alias("key"))
              .agg(F.min_by(F.struct("user_code", "user_name", "role"),
                            F.col("user_code")).alias("u")))
    return picked.select(
        F.col("key").alias("user_code"),
        F.col("u.user_name").alias("user_name"),
        normalize_role(F.col("u.role")).alias("role"),
        F.col("u.user_code").alias("stored_code"),
    )


def user_lookup(app_users: DataFrame, code: str | None) -> DataFrame:
    """The one user with trimmed code ``code``; raises on a blank or unknown code.

    The check runs eagerly on a one-row result, so a caller gets the error
    before building anything on top of it.
    """
    key = (code or "").strip(EDGE_WHITESPACE)
    if not key:
        raise ValueError("user code is blank")
    found = users(app_users).filter(F.col("user_code") == F.lit(key)).select(
        "user_code", "user_name", "role")
    if not found.take(1):
        raise LookupError(f"unknown user code {key!r}")
    return found


def resolve_role(app_users: DataFrame, code: str | None) -> tuple[str, str]:
    """(trimmed code, normalized role) of one user; raises like :func:`user_lookup`."""
    row = user_lookup(app_users, code).take(1)[0]
    return row["user_code"], row["role"]


# ---------------------------------------------------------------- hierarchy

def hierarchy_edges(salesmen: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Distinct (boss_code, salesman_code, direct) edges of the sales hierarchy.

    direct=True: the salesman's assigned_sup is the boss (a supervisor, or a
    bsm for salesmen reporting straight to one).  direct=False: the boss is
    the bsm of the salesman's supervisor.
    """
    sm = salesmen.select(trim_ws("salesman_code").alias("salesman_code"),
                         trim_ws("assigned_sup").alias("assigned_sup"))
    direct = sm.select(F.col("assigned_sup").alias("boss_code"), "salesman_code",
                       F.lit(True).alias("direct"))
    sup = (supervisors
           .select(trim_ws("supervisor_code").alias("assigned_sup"),
                   trim_ws("assigned_bsm").alias("boss_code"))
           .filter(F.col("boss_code").isNotNull())
           .distinct())
    indirect = sm.join(sup, "assigned_sup").select(
        "boss_code", "salesman_code", F.lit(False).alias("direct"))
    return (direct.unionByName(indirect)
            .filter(F.col("boss_code").isNotNull() & F.col("salesman_code").isNotNull())
            .distinct())


def org_bridge(user_rows: DataFrame, salesmen: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Distinct (user_code, salesman_code) pairs for every salesman, supervisor and bsm.

    ``user_rows`` is the output of :func:`users`.  A salesman gets their own
    code; a supervisor their direct reports; a bsm direct and indirect ones.
    """
    edges = hierarchy_edges(salesmen, supervisors)
    own = (user_rows.filter(F.col("role") == SALESMAN)
           .select("user_code", F.col("user_code").alias("salesman_code")))
    bosses = (user_rows.filter(F.col("role").isin(SUPERVISOR, BSM))
              .select(F.col("user_code").alias("boss_code"), "role"))
    team = (edges.join(bosses, "boss_code")
            .filter(F.col("direct") | (F.col("role") == BSM))
            .select(F.col("boss_code").alias("user_code"), "salesman_code"))
    return own.unionByName(team).distinct()


def bsm_codes(bsms: DataFrame) -> DataFrame:
    """Distinct trimmed codes of the branch managers table, as ``bsm_code``."""
    return bsms.select(trim_ws("bsm_code").alias("bsm_code")).distinct()


def bsm_team_codes(bsm_rows: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                   include_direct: bool = True) -> DataFrame:
    """Distinct (bsm_code, salesman_code) of each bsm's team (indirect, plus direct)."""
    edges = hierarchy_edges(salesmen, supervisors)
    if not include_direct:
        edges = edges.filter(~F.col("direct"))
    return (edges.join(bsm_rows.withColumnRenamed("bsm_code", "boss_code"), "boss_code")
            .select(F.col("boss_code").alias("bsm_code"), "salesman_code")
            .distinct())


# ---------------------------------------------------------------- visibility

def scope_rows(rows: DataFrame, bridge: DataFrame, supervisor_owners: DataFrame,
               owner: str = "user_code", everyone: DataFrame | None = None) -> DataFrame:
    """Rows paired with every owner allowed to see them (adds the ``owner`` column).

    ``rows`` carry salesman_code and supervisor_code (trimmed).  ``bridge``
    holds (owner, salesman_code) team pairs; ``supervisor_owners`` (one
    column, ``owner``) also see rows whose supervisor_code is their own code;
    ``everyone`` (optional, one column) see every row.

    The rows are read once: each row emits one probe key per rule -
    ('sm', salesman_code), ('sv', supervisor_code) and ('all', salt) - and a
    single equi-join meets a grants table holding the same keys per owner.
    A left join against the team pairs then drops 'sv' matches already
    reached through the team, so a row reached both ways appears once.  No
    union of branches re-reads the rows and no OR sits in a join condition.
    """
    grants = bridge.select(owner, F.lit("sm").alias("_kind"), F.col("salesman_code").alias("_key"))
    grants = grants.unionByName(supervisor_owners.select(
        owner, F.lit("sv").alias("_kind"), F.col(owner).alias("_key")))
    probes = [F.struct(F.lit("sm").alias("_kind"), F.col("salesman_code").alias("_key")),
              F.struct(F.lit("sv").alias("_kind"), F.col("supervisor_code").alias("_key"))]
    if everyone is not None:
        # Every row carries this probe, so it is salted: should the grants be
        # too large to broadcast, no single shuffle key holds all rows.
        salts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(EVERYONE_SALTS - 1)),
                                      lambda x: x.cast("string")))
        grants = grants.unionByName(everyone.select(
            owner, F.lit("all").alias("_kind"), salts.alias("_key")))
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(EVERYONE_SALTS)).cast("string")
        probes.append(F.struct(F.lit("all").alias("_kind"), salt.alias("_key")))
    probed = rows.select("*", F.inline(F.array(*probes)))
    hits = probed.join(grants, ["_kind", "_key"])
    team = bridge.select(owner, "salesman_code", F.lit(True).alias("_in_team"))
    keep = (F.col("_kind") != F.lit("sv")) | F.col("_in_team").isNull()
    return (hits.join(team, [owner, "salesman_code"], "left")
            .filter(keep)
            .drop("_kind", "_key", "_in_team"))


def visible_rows(rows: DataFrame, user_rows: DataFrame, bridge: DataFrame,
                 include_management: bool = True) -> DataFrame:
    """Rows paired with every user who may see them (adds ``user_code``).

    Management users see every row when ``include_management`` is set;
    unknown roles see nothing.
    """
    bsm_users = user_rows.filter(F.col("role") == BSM).select("user_code")
    managers = (user_rows.filter(F.col("role") == MANAGEMENT).select("user_code")
                if include_management else None)
    return scope_rows(rows, bridge, bsm_users, everyone=managers)


def rows_for_user(rows: DataFrame, role: str, user_code: str, bridge: DataFrame) -> DataFrame:
    """Rows one user may see, given their role: plain filters and one semi-join.

    Used by the single-user drill-downs, where the user's role is known up
    front; the team of one user is small and joins as a broadcast.
    """
    if role == MANAGEMENT:
        return rows
    if role == SALESMAN:
        return rows.filter(F.col("salesman_code") == F.lit(user_code))
    team = bridge.filter(F.col("user_code") == F.lit(user_code)).select("salesman_code")
    if role == SUPERVISOR:
        return rows.join(team, "salesman_code", "left_semi")
    if role == BSM:
        # One pass: the team is distinct, so the left join never repeats a row.
        marked = rows.join(team.withColumn("_team", F.lit(True)), "salesman_code", "left")
        keep = F.col("_team").isNotNull() | (F.col("supervisor_code") == F.lit(user_code))
        return marked.filter(keep).drop("_team")
    return rows.limit(0)


def user_scope(lines: DataFrame, app_users: DataFrame, salesmen: DataFrame,
               supervisors: DataFrame) -> DataFrame:
    """(user_code, file_name, line_no) for every line every user may see.

    ``lines`` are distinct sales lines with trimmed salesman_code and
    supervisor_code.
    """
    u = users(app_users)
    bridge = org_bridge(u, salesmen, supervisors)
    rows = lines.select("file_name", "line_no", "salesman_code", "supervisor_code")
    return visible_rows(rows, u, bridge).select("user_code", "file_name", "line_no")


def user_lines(lines: DataFrame, app_users: DataFrame, salesmen: DataFrame,
               supervisors: DataFrame, user: str) -> DataFrame:
    """(file_name, line_no) of the lines one user may see; fails on a blank or unknown user.

    The role is resolved first, so the plan is just that role's filter (and
    a semi-join against the user's small team).
    """
    code, role = resolve_role(app_users, user)
    bridge = org_bridge(users(app_users), salesmen, supervisors)
    rows = lines.select("file_name", "line_no", "salesman_code", "supervisor_code")
    return rows_for_user(rows, role, code, bridge).select("file_name", "line_no")


def bsm_scope(lines: DataFrame, bsms: DataFrame, salesmen: DataFrame,
              supervisors: DataFrame) -> DataFrame:
    """(bsm_code, file_name, line_no): lines of each bsm's team or carrying its code."""
    codes = bsm_codes(bsms)
    team = bsm_team_codes(codes, salesmen, supervisors)
    rows = lines.select("file_name", "line_no", "salesman_code", "supervisor_code")
    return (scope_rows(rows, team, codes, owner="bsm_code")
            .select("bsm_code", "file_name", "line_no"))


def bsm_scope_strict(lines: DataFrame, bsms: DataFrame, salesmen: DataFrame,
                     supervisors: DataFrame) -> DataFrame:
    """The older rule: only lines of salesmen whose supervisor reports to the bsm."""
    team = bsm_team_codes(bsm_codes(bsms), salesmen, supervisors, include_direct=False)
    return (lines.select("file_name", "line_no", "salesman_code")
            .join(team, "salesman_code")
            .select("bsm_code", "file_name", "line_no"))


# ---------------------------------------------------------------- one code

def salesman_targets(salesmen: DataFrame, code: str) -> DataFrame:
    """A salesman's own target rows, one per route."""
    return salesmen.filter(trim_ws("salesman_code") == F.lit(code))


def supervisor_team(salesmen: DataFrame, code: str) -> DataFrame:
    """Target rows of the salesmen assigned to ``code`` (a supervisor or a bsm)."""
    return salesmen.filter(trim_ws("assigned_sup") == F.lit(code))


def bsm_supervisors(supervisors: DataFrame, code: str) -> DataFrame:
    """Target rows of the supervisors reporting to bsm ``code``."""
    return supervisors.filter(trim_ws("assigned_bsm") == F.lit(code))


def bsm_targets(bsms: DataFrame, code: str) -> DataFrame:
    """A bsm's own rows, one per sector or branch."""
    return bsms.filter(trim_ws("bsm_code") == F.lit(code))


def bsm_indirect_team(salesmen: DataFrame, supervisors: DataFrame, code: str) -> DataFrame:
    """Target rows of salesmen whose supervisor reports to bsm ``code``."""
    sups = bsm_supervisors(supervisors, code).select(
        trim_ws("supervisor_code").alias("_sup")).distinct()
    return (salesmen.withColumn("_sup", trim_ws("assigned_sup"))
            .join(sups, "_sup", "left_semi").drop("_sup"))


def salesman_scope(lines: DataFrame, code: str) -> DataFrame:
    """Lines carrying salesman ``code``; no hierarchy row is needed."""
    return lines.filter(F.col("salesman_code") == F.lit(code))


def supervisor_scope(lines: DataFrame, salesmen: DataFrame, code: str) -> DataFrame:
    """Lines of the supervisor's salesmen; the line's own supervisor_code is ignored."""
    team = supervisor_team(salesmen, code).select(
        trim_ws("salesman_code").alias("salesman_code")).distinct()
    return lines.join(team, "salesman_code", "left_semi")


def bsm_team_codes_of(salesmen: DataFrame, supervisors: DataFrame, code: str) -> DataFrame:
    """Distinct salesman codes of one bsm's team: direct and indirect."""
    direct = supervisor_team(salesmen, code)
    indirect = bsm_indirect_team(salesmen, supervisors, code)
    return (direct.unionByName(indirect)
            .select(trim_ws("salesman_code").alias("salesman_code")).distinct())


def bsm_scope_of(lines: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                 code: str) -> DataFrame:
    """Lines of one bsm: team members' lines or lines carrying the bsm's code, once."""
    team = bsm_team_codes_of(salesmen, supervisors, code).withColumn("_team", F.lit(True))
    marked = lines.join(team, "salesman_code", "left")
    keep = F.col("_team").isNotNull() | (F.col("supervisor_code") == F.lit(code))
    return marked.filter(keep).drop("_team")


# ---------------------------------------------------------------- targets

def bsm_team(salesmen: DataFrame, supervisors: DataFrame, bsms: DataFrame) -> DataFrame:
    """One target row per (bsm, salesman): direct rows win, then the highest line_no."""
    sm = salesmen.withColumns({"salesman_code": trim_ws("salesman_code"),
                               "assigned_sup": trim_ws("assigned_sup")})
    codes = bsm_codes(bsms)
    direct = (sm.join(codes.withColumnRenamed("bsm_code", "assigned_sup"), "assigned_sup")
              .withColumn("bsm_code", F.col("assigned_sup"))
              .withColumn("direct", F.lit(1)))
    sup = (supervisors.select(trim_ws("supervisor_code").alias("assigned_sup"),
                              trim_ws("assigned_bsm").alias("bsm_code"))
           .join(codes, "bsm_code").distinct())
    indirect = sm.join(sup, "assigned_sup").withColumn("direct", F.lit(0))
    cols = ["salesman", "assigned_sup", "route_code", "tgt", "act_cy", "pct_tgt", "line_no"]
    cand = direct.unionByName(indirect)
    best = (cand.groupBy("bsm_code", "salesman_code")
            .agg(F.max_by(F.struct(*cols), F.struct("direct", "line_no")).alias("r")))
    return best.select("bsm_code", "salesman_code", *[F.col(f"r.{c}").alias(c) for c in cols])


def team_targets(app_users: DataFrame, salesmen: DataFrame, supervisors: DataFrame,
                 bsms: DataFrame) -> DataFrame:
    """Target rows shown at login, per user, section and source table.

    Every candidate row is tagged with the code and role it belongs to, the
    six kinds are unioned, and one join against the users picks the rows
    whose code and role match.
    """
    vals = ["line_no", "tgt", "act_cy", "pct_tgt"]

    def part(df: DataFrame, code: str, role: str, section: str, source: str) -> DataFrame:
        return df.select(trim_ws(code).alias("user_code"), F.lit(role).alias("role"),
                         F.lit(section).alias("section"), F.lit(source).alias("source"), *vals)

    team = bsm_team(salesmen, supervisors, bsms).withColumnRenamed("bsm_code", "user_code")
    rows = (part(salesmen, "salesman_code", SALESMAN, "own", "salesmen")
            .unionByName(part(supervisors, "supervisor_code", SUPERVISOR, "own", "supervisors"))
            .unionByName(part(salesmen, "assigned_sup", SUPERVISOR, "team", "salesmen"))
            .unionByName(part(bsms, "bsm_code", BSM, "own", "bsms"))
            .unionByName(part(supervisors, "assigned_bsm", BSM, "supervisors", "supervisors"))
            .unionByName(part(team, "user_code", BSM, "team", "salesmen")))
    u = users(app_users).select("user_code", "role")
    return rows.join(u, ["user_code", "role"]).select("user_code", "section", "source", *vals)


# ---------------------------------------------------------------- summaries by role

def summary_lookup(summary: DataFrame, app_users: DataFrame, salesmen: DataFrame,
                   supervisors: DataFrame) -> DataFrame:
    """Stored summary rows each salesman, supervisor and bsm may see.

    A bsm also sees rows whose stored supervisor_code is their own, once.
    """
    u = users(app_users)
    bridge = org_bridge(u, salesmen, supervisors)
    rows = visible_rows(summary, u, bridge, include_management=False)
    return rows.select("user_code", "customer_code", "salesman_code", "total_cy",
                       "total_ly", "cnt", "var_pct")


# ---------------------------------------------------------------- admin page

def access_audit(attempts: DataFrame, app_users: DataFrame) -> DataFrame:
    """'granted', 'denied' or 'invalid' per admin-page login attempt.

    A user matches on trimmed code (exact) and trimmed name (any case); if
    several match, the smallest stored code decides.  Only the stored role
    'Management', exactly, is granted.  This records attempts; it is not
    authentication.
    """
    cand = (app_users
            .select(trim_ws("user_code").alias("code"),
                    F.lower(trim_ws("user_name")).alias("name"), "user_code", "role")
            .groupBy("code", "name")
            .agg(F.min_by(F.col("role"), F.col("user_code")).alias("role"),
                 F.lit(True).alias("hit")))
    att = attempts.select("attempt_id", trim_ws("user_code").alias("code"),
                          F.lower(trim_ws("user_name")).alias("name"))
    result = (F.when(F.col("code").isNull() | F.col("name").isNull(), F.lit("invalid"))
              .when(F.col("hit").isNull(), F.lit("invalid"))
              .when(F.col("role") == F.lit("Management"), F.lit("granted"))
              .otherwise(F.lit("denied")))
    return (att.join(cand, ["code", "name"], "left")
            .select("attempt_id", result.alias("result")))
