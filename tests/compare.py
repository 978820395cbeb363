"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = [
    "request_records",
    "launches",
    "state_changes",
    "log_files",
    "ledger_stored",
    "ledger_writes",
    "source_rows",
]


def data_dir(scale: str) -> str:
    """Folder of the input tables at one scale, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):  # DuckDB's frames hold decimals as floats
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v) for v in items)
    if isinstance(value, bool):
        return bool(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    rows = df.collect()
    columns = df.columns
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when the Spark result equals the SQL result as a multiset of rows."""
    expected_frame = duckdb_result(folder, sql)
    expected_frame.columns = [c.lower() for c in expected_frame.columns]
    columns = df.columns
    missing = [c for c in columns if c not in expected_frame.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    frame = expected_frame[columns].copy()
    for field in df.schema.fields:
        if field.dataType.typeName() == "date":
            frame[field.name] = pd.to_datetime(frame[field.name]).dt.date
    expected = [
        tuple(_norm(v) for v in rec)
        for rec in frame.astype(object).where(frame.notna(), None).itertuples(
            index=False, name=None
        )
    ]
    expected = sorted(expected, key=repr)
    got = spark_rows(df)
    if got == expected:
        return True, f"{len(got)} rows equal"
    got_set, exp_set = set(got), set(expected)
    only_got = [r for r in got if r not in exp_set][:3]
    only_exp = [r for r in expected if r not in got_set][:3]
    return False, (
        f"spark {len(got)} rows, reference {len(expected)}; "
        f"only spark: {only_got}; only reference: {only_exp}"
    )
