"""Shared test helpers: DuckDB views over a data folder and row comparison."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from stationlake.sources.tables import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def counted(df):
    """`df`, and an accumulator that counts the rows read from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def through(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(through, df.schema), seen


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in t))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, run_date=None):
    if run_date is not None:
        sql = sql.replace("$run_date", run_date.isoformat())
    expected = duck(folder).execute(sql).df()
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not _same(tuple(g), tuple(e)):
        extra = [r for r in g if r not in set(e)][:5]
        missing = [r for r in e if r not in set(g)][:5]
        raise AssertionError(f"columns {cols}; unexpected {extra}; missing {missing}")
