"""Run result SQL with DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
