"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file is DuckDB SQL over the raw tables registered as
views under their own names; ``sql/star.sql`` holds the shared first-load
star (cleaning, dimensions, calendar, facts) as common table expressions
that the per-query files build on.  The tests compare each query with its
SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAR_PREFIX = "-- uses: star"


def sql_text(name: str, folder: Path = SQL_DIR) -> str:
    """Full SQL for one query, with the shared star prepended when it uses it."""
    body = (folder / f"{name}.sql").read_text()
    if body.startswith(STAR_PREFIX):
        star = (SQL_DIR / "star.sql").read_text().rstrip()
        rest = body.split("\n", 1)[1]
        joiner = "\n" if rest.lstrip().upper().startswith("SELECT") else ",\n"
        body = star + joiner + rest
    return body


def all_oracles() -> dict[str, str]:
    return {p.stem: sql_text(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "star"}
