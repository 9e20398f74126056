"""Current-row selection: one row per key from deliveries that repeat, restate and arrive late.

Per key the row with the latest arrival time wins; exact repeats count once; a key whose latest
time holds differing rows is ambiguous and is left out.  The plan is two partial aggregations:
exact repeats collapse map-side on a hash of the whole row, then each key keeps the largest and
smallest row at its latest time (struct ordering), which agree exactly when the latest rows are
the same.  No window sorts whole keys, and a hot key is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _descending(order: Column, kind: str) -> Column:
    if kind == "timestamp":
        return -F.unix_micros(order)
    if kind == "date":
        return -F.unix_date(order)
    return -order


def keyed_versions(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str]) -> DataFrame:
    """Per key: the latest row (``top``), whether the latest rows agree (``valid``), ``versions``
    (distinct rows seen) and ``delivered`` (rows including exact repeats)."""
    kind = df.schema[order_col].dataType.typeName()
    distinct = (df.groupBy(*keys, order_col, *values)
                .agg(F.count(F.lit(1)).alias("_copies")))
    row = F.struct(*[F.col(v) for v in values])
    agg = distinct.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col).alias("t"), row.alias("v"))).alias("_top"),
        F.min(F.struct(_descending(F.col(order_col), kind).alias("t"), row.alias("v"))).alias("_bot"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("delivered"),
    )
    return agg.select(
        *keys,
        F.col("_top.t").alias(order_col),
        F.col("versions"),
        F.col("delivered"),
        F.col("_top.v").eqNullSafe(F.col("_bot.v")).alias("valid"),
        *[F.col(f"_top.v.{v}").alias(v) for v in values],
    )


def current_rows(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str]) -> DataFrame:
    """One row per unambiguous key: keys, the latest ``order_col``, ``versions`` and the values."""
    kv = keyed_versions(df, keys, order_col, values)
    return kv.filter(F.col("valid")).select(*keys, order_col, "versions", *values)
