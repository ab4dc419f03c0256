"""DuckDB reference SQL kept beside the query code.

Each ``<query>.sql`` file states, in plain SQL over the input tables
(registered as views under their own names), what the query of the same
name returns.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("fieldlens.operators", "fieldlens.plans", "fieldlens.sources")


def reference_sql(name: str) -> str | None:
    """The reference SQL for query ``name``, or None when it has none."""
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
