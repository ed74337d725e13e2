"""Compare a Spark query with its DuckDB statement over one folder of tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from wordcast.plans import jobs, queries, sql

TABLES = ("corpus_lines", "saved_model", "typing_sessions", "typed_inputs")

# Query names whose function lives in the jobs module under another name.
JOB_FUNCTIONS = {"save_model": "save_model_job"}


def query_function(name: str):
    """The library function of (spark, tables folder) for a query name."""
    if name in JOB_FUNCTIONS:
        return getattr(jobs, JOB_FUNCTIONS[name])
    if hasattr(queries, name):
        return getattr(queries, name)
    return getattr(jobs, name)


def in_library(name: str) -> bool:
    """True when the query's function is part of the library (stream replays are not)."""
    return name in JOB_FUNCTIONS or hasattr(queries, name) or hasattr(jobs, name)


def duckdb_rows(tables_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(tables_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(statement)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark, name: str, tables_dir: str, show: int = 5) -> list[str]:
    """Differences between the Spark query and its statement (empty when equal)."""
    df = query_function(name)(spark, tables_dir)
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    sql_cols, sql_rows = duckdb_rows(tables_dir, sql.all_queries()[name])
    problems = []
    if spark_cols != sql_cols:
        problems.append(f"columns differ: spark {spark_cols} sql {sql_cols}")
        return problems
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a != b:
        only_spark = list((a - b).elements())
        only_sql = list((b - a).elements())
        problems.append(
            f"rows differ: spark {len(spark_rows)} sql {len(sql_rows)}; "
            f"only in spark {len(only_spark)} e.g. {only_spark[:show]}; only in sql {len(only_sql)} e.g. {only_sql[:show]}"
        )
    return problems
