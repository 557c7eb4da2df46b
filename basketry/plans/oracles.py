"""SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file reads the Parquet tables registered as views
under their table names.  The test suite runs them with DuckDB and compares
the rows with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    """``query name -> SQL`` for every SQL file."""
    return {path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("*.sql"))}
