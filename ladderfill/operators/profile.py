"""Profiles that replace local plots: histograms, binned scatters, metrics and exact ranks.

Each returns a small DataFrame computed by partial aggregation, so no raw rows are collected.
A series is a measured column or a target that the job names.  Its minimum and maximum come back to the
driver as bin edges, so the rows are binned by literal expressions in a single further pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill.sources.storage import materialize


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _bin(v: Column, mn: Column, mx: Column, bins: int) -> Column:
    """Equal-width bin 1..bins from mn to mx; the maximum goes to the last bin; a constant series to 1."""
    w = (mx - mn) / F.lit(float(bins))
    raw = F.floor((v - mn) / w) + F.lit(1)
    return F.when(mx == mn, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def _case(key: Column, values: dict, fallback=None) -> Column:
    out = None
    for k, v in values.items():
        out = F.when(key == F.lit(k), v) if out is None else out.when(key == F.lit(k), v)
    return out if out is not None else F.lit(fallback)


def histogram(long_df: DataFrame, series_col: str, value_col: str, bins: int) -> DataFrame:
    """Equal-width histogram per series: (series, bin, low, high, n), empty bins included.

    A series whose values are all equal gives one bin with low = high; a series without values
    gives no rows; nulls and NaN are ignored.  Two passes: the per-series minimum and maximum
    (one row per series) come back to the driver as bin edges, then one partial aggregation
    counts the bins.
    """
    spark = long_df.sparkSession
    vals = long_df.select(F.col(series_col).alias("series"), F.col(value_col).cast("double").alias("v")) \
        .filter(_finite(F.col("v")))
    stats = vals.groupBy("series").agg(F.min("v").alias("mn"), F.max("v").alias("mx")).collect()
    out_schema = T.StructType([T.StructField(series_col, long_df.schema[series_col].dataType),
                               T.StructField("bin", T.IntegerType()), T.StructField("low", T.DoubleType()),
                               T.StructField("high", T.DoubleType()), T.StructField("n", T.LongType())])
    if not stats:
        return spark.createDataFrame([], out_schema)
    key = F.col("series")
    mn = _case(key, {r["series"]: F.lit(r["mn"]) for r in stats})
    mx = _case(key, {r["series"]: F.lit(r["mx"]) for r in stats})
    counts = (vals.select("series", _bin(F.col("v"), mn, mx, bins).alias("bin"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = []
    for r in stats:
        lo_v, hi_v = r["mn"], r["mx"]
        width = (hi_v - lo_v) / float(bins)
        for b in range(1, (1 if hi_v == lo_v else bins) + 1):
            grid.append((r["series"], b, lo_v + float(b - 1) * width, lo_v + float(b) * width))
    grid_df = spark.createDataFrame(grid, T.StructType(out_schema.fields[:4])).withColumnRenamed(series_col, "series")
    return (grid_df.join(counts, ["series", "bin"], "left")
            .select(F.col("series").alias(series_col), "bin", "low", "high",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def grid2d(df: DataFrame, group_col: str, x: str, y: str, bins: int) -> DataFrame:
    """Binned scatter per group: (group, x_bin, y_bin, n) for non-empty cells.

    Only points with both coordinates present count; each axis gets ``bins`` equal-width bins from
    its own minimum to maximum over those points (edges computed first, one row per group).
    """
    pts = df.select(F.col(group_col).alias("g"), F.col(x).cast("double").alias("x"),
                    F.col(y).cast("double").alias("y")).filter(_finite(F.col("x")) & _finite(F.col("y")))
    stats = pts.groupBy("g").agg(F.min("x").alias("xmn"), F.max("x").alias("xmx"),
                                 F.min("y").alias("ymn"), F.max("y").alias("ymx")).collect()
    key = F.col("g")
    lim = {c: _case(key, {r["g"]: F.lit(r[c]) for r in stats}) for c in ("xmn", "xmx", "ymn", "ymx")}
    binned = pts.select(
        "g",
        _bin(F.col("x"), lim["xmn"], lim["xmx"], bins).alias("x_bin"),
        _bin(F.col("y"), lim["ymn"], lim["ymx"], bins).alias("y_bin"))
    return (binned.groupBy("g", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("g").alias(group_col), "x_bin", "y_bin", "n"))


def regression_metrics(df: DataFrame, group_cols: Sequence[str], label: str, pred: str,
                       all_rows: bool = False) -> DataFrame:
    """(groups..., n, r2, mse, rmse, mae) over rows with label and prediction present.

    With ``all_rows``, ``n`` counts every row with a label, and a group that lacks a prediction for any of
    them has null metrics, so that groups stay comparable.

    ``r2 = 1 - mse / var_pop(label)``, null when the label is constant, as a regression
    evaluator defines it (not the squared correlation).
    """
    e = F.col(label) - F.col(pred)
    scored = _finite(F.col(pred))
    rows = df.filter(_finite(F.col(label)) & (F.lit(all_rows) | scored))
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.every(scored), F.avg(e * e)).alias("mse"),
        F.when(F.every(scored), F.avg(F.abs(e))).alias("mae"),
        F.var_pop(label).alias("_vl"),
    )
    return agg.select(
        *group_cols, "n",
        F.when(F.col("_vl") > 0, F.lit(1.0) - F.col("mse") / F.col("_vl")).alias("r2"),
        "mse", F.sqrt("mse").alias("rmse"), "mae")


def running_sums(rows: DataFrame, group_col: str, value_col: str, sums: Mapping[str, Column],
                 parts: int | None = None) -> DataFrame:
    """Per group and distinct value: the named sums of its rows, each also over all rows up to it and over the group.

    Columns: group, value, and for every name in ``sums`` (aggregates such as ``F.count("*")``) the sum
    itself, ``<name>_cum`` and ``<name>_total``.  Null and NaN values are left out.  Rows are first aggregated
    by value, so a value repeated a billion times is one row.  Those are then ordered by range over
    ``parts`` partitions (by default as many as a shuffle has) and stored with their partition's number;
    partition totals give each its offset, and a running sum inside each finishes the job.  No task ever
    sorts a whole group.
    """
    spark = rows.sparkSession
    value = F.col(value_col).cast("double")
    distinct = (rows.withColumn("_v", value + F.lit(0.0)).filter(_finite(F.col("_v")))
                .groupBy(F.col(group_col).alias("_g"), "_v").agg(*[c.alias(n) for n, c in sums.items()]))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(spark, distinct.repartitionByRange(parts, "_g", "_v")
                          .withColumn("_part", F.spark_partition_id()), "value_ranks")
    by_group = Window.partitionBy("_g")
    offsets = ordered.groupBy("_g", "_part").agg(*[F.sum(n).alias(n) for n in sums]).select(
        "_g", "_part",
        *[(F.sum(n).over(by_group.orderBy("_part")) - F.col(n)).alias(f"_{n}_before") for n in sums],
        *[F.sum(n).over(by_group).alias(f"{n}_total") for n in sums])
    running = Window.partitionBy("_g", "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return ordered.join(offsets, ["_g", "_part"]).select(
        F.col("_g").alias(group_col), F.col("_v").alias(value_col), *sums,
        *[(F.col(f"_{n}_before") + F.sum(n).over(running)).alias(f"{n}_cum") for n in sums],
        *[f"{n}_total" for n in sums])


def cumulative_counts(values: DataFrame, group_col: str, value_col: str, parts: int | None = None) -> DataFrame:
    """Exact rank information for every distinct value: (group, value, n, cum, total).

    ``cum`` counts the rows with a value <= this one within the group; see :func:`running_sums`.
    """
    found = running_sums(values, group_col, value_col, {"n": F.count(F.lit(1))}, parts)
    return found.withColumnsRenamed({"n_cum": "cum", "n_total": "total"})


def largest_gap(rows: DataFrame, group_col: str, value_col: str, side: Column) -> DataFrame:
    """(group, gap): the largest distance between the two sides' shares of values <= x, over all x.

    ``side`` is true for the rows of one side and false for those of the other.  0 means equal
    distributions, 1 that they do not overlap; null where a side has no values.
    """
    found = running_sums(rows, group_col, value_col, {"one": F.count_if(side), "other": F.count_if(~side)})
    gap = F.abs(F.try_divide("one_cum", "one_total") - F.try_divide("other_cum", "other_total"))
    return found.groupBy(group_col).agg(F.max(gap).alias("gap"))
