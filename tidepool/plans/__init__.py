"""Jobs over a stored archive.

Each function takes a session and the folder holding the archive's tables
and returns a DataFrame; jobs that must leave tables behind write them under
the session's output folder (see ``tidepool.session.output_root``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
