"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "ladderfill" / "plans" / "sql"
TABLES = ["fleet_months", "target_fleet", "archive_spring", "archive_autumn", "imputation_models"]


def expected_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    return a == b


def compare(spark_df, base_dir: str, sql: str, rel: float = 1e-6, absolute: float = 1e-9) -> list[str]:
    """Problems found comparing the Spark result with the SQL result as multisets (empty when equal)."""
    cols, drows = duck_rows(base_dir, sql)
    s_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={cols}")
        return problems
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} sql={len(drows)}")
        return problems
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel, absolute) for x, y in zip(a, b)):
            problems.append(f"row differs: spark={a} sql={b}")
            if len(problems) > 5:
                break
    return problems
