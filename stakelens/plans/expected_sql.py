"""DuckDB statements that state independently what each query returns.

They read the raw tables as views named ``deposits``, ``withdrawals``,
``eth_transactions`` and ``watchlist``; the tests compare the Spark jobs with them.
They are written for one machine and are not part of any job.
Report statements sit in ``stakelens/plans/sql``, ingest statements in
``stakelens/sources/sql``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("stakelens.plans.sql", "stakelens.sources.sql")


def _files() -> dict[str, object]:
    out = {}
    for pkg in _PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p
    return out


def names() -> list[str]:
    """Queries that have a DuckDB statement."""
    return sorted(_files())


def expected_sql(name: str) -> str:
    """The DuckDB statement of query ``name``."""
    return _files()[name].read_text(encoding="utf-8")
