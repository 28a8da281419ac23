"""DuckDB reference SQL for the jobs, used to test them.

Each query body lives in ``sql/<job>.sql`` and reads the raw landing tables
(registered as views under their own names) through the common base-table
expressions of ``sql/base_tables.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql") if p.stem != "base_tables")


def reference_sql(name: str) -> str:
    """Standalone SQL of one job: base-table expressions, then its body."""
    base = (_SQL / "base_tables.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text().strip()
    base_ctes = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
    if body.upper().startswith("WITH "):
        return f"WITH {base_ctes},\n{body[5:]}"
    return f"WITH {base_ctes}\n{body}"
