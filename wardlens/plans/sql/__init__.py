"""Reference SQL of the reports, for checking them against DuckDB.

Each ``<name>.sql`` states in plain SQL what one report returns, with the
report's default parameters and the pinned cut-off ``2020-01-01 00:00:00``.
The tables are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
