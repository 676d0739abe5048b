"""SQL statements of what some jobs return, for cross-checking in DuckDB.

Each job with a statement keeps it as a ``.sql`` file beside its operator
module, named after the job; the tables are views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDERS = [Path(__file__).parent / "operators", Path(__file__).parent / "streaming"]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in SQL_FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
