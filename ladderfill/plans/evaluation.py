"""Evaluation and profiles of the deployed models on the fleets.

The deployed models come as a model table (``imputation_models`` or a stored fit) and are
compiled into Column expressions, so every query here is a scan of the fleet, a generator that
lays the four targets out long, and partial aggregations (two passes for histograms and binned
scatters, whose edges are fixed first).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.models import TargetModel, compile_models
from ladderfill.operators.profile import grid2d, histogram, regression_metrics
from ladderfill.plans.fleet import (
    cleaned_fleet,
    cleaned_target_threshold_fleet,
    fleet_threshold_rows,
    speeding_fleet,
)
from ladderfill.sources.readers import read_imputation_models


def deployed_models(spark: SparkSession, base_dir: str):
    return compile_models(read_imputation_models(spark, base_dir))


def scored_fleet(spark: SparkSession, base_dir: str, with_recorded: bool = False) -> DataFrame:
    """Cleaned training fleet, one row per vehicle-month and threshold target, scored by the deployed models."""
    models = deployed_models(spark, base_dir)
    df = cleaned_fleet(spark, base_dir, keep_counters=with_recorded)
    return fleet_threshold_rows(df, models, with_recorded=with_recorded,
                                keep=("vehicle_id", "fleet_month", "km", "split"))


def _model_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("regime") == C.MODEL)


def holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unclamped accuracy of the deployed models on test vehicles' model rows."""
    rows = _model_rows(scored_fleet(spark, base_dir)).filter(
        F.col("label").isNotNull() & (F.col("split") == "test"))
    return regression_metrics(rows, ["target"], "label", "p")


def cohort_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unclamped accuracy per target, split and extract month."""
    rows = _model_rows(scored_fleet(spark, base_dir)).filter(F.col("label").isNotNull())
    return regression_metrics(rows, ["target", "split", "fleet_month"], "label", "p")


def blended_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy over rule rows plus model rows, pooled two ways.

    ``all`` pools every zero and match row with the test vehicles' model rows; ``test`` keeps
    only test vehicles, of all three kinds.  A row joins each pool it belongs to by a generator,
    so both pools come from one aggregation.
    """
    rows = scored_fleet(spark, base_dir).filter(
        F.col("label").isNotNull() & F.col("regime").isin(C.ZERO, C.MATCH, C.MODEL))
    pred = (F.when(F.col("regime") == C.ZERO, F.lit(0.0))
            .when(F.col("regime") == C.MATCH, F.col("hi")).otherwise(F.col("p")))
    is_rule = F.col("regime").isin(C.ZERO, C.MATCH)
    is_test = F.col("split") == "test"
    pools = F.filter(F.array(F.when(is_rule | is_test, F.lit("all")), F.when(is_test, F.lit("test"))),
                     lambda x: x.isNotNull())
    long = rows.select("target", "label", pred.alias("pred"), F.explode(pools).alias("rule_rows"))
    return regression_metrics(long, ["target", "rule_rows"], "label", "pred")


def out_of_range_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of test model rows whose unclamped estimate leaves [lo, hi]."""
    return every_target(_bounds_report(scored_fleet(spark, base_dir), (F.col("regime") == C.MODEL) & (F.col("split") == "test")))


def every_target(counts: DataFrame) -> DataFrame:
    """A report per threshold target, with zero counts (columns ``n...``) for targets that had no rows at all."""
    targets = counts.sparkSession.createDataFrame([(t.name,) for t in specs.THRESHOLD_TARGETS], "target string")
    return targets.join(F.broadcast(counts), "target", "left").fillna(0, [c for c in counts.columns if c.startswith("n")])


def _bounds_report(rows: DataFrame, counted: Column) -> DataFrame:
    """Out-of-range counts per target over the ``counted`` rows; a target without any has n 0."""
    above, below = counted & (F.col("p") > F.col("hi")), counted & (F.col("p") < F.col("lo"))
    agg = rows.groupBy("target").agg(
        F.count_if(counted).alias("n"), F.count_if(above).alias("n_above"),
        F.count_if(below).alias("n_below"), F.count_if(above | below).alias("_out"))
    return agg.select("target", "n", "n_above", "n_below",
                      F.try_divide(F.col("_out").cast("double"), F.col("n").cast("double")).alias("share"))


def out_of_range_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model row (training and test) whose unclamped estimate leaves [lo, hi]."""
    rows = _model_rows(scored_fleet(spark, base_dir))
    out = rows.filter((F.col("p") > F.col("hi")) | (F.col("p") < F.col("lo")))
    return out.select("vehicle_id", "fleet_month", "target", "hi", "lo", "p",
                      F.when(F.col("p") > F.col("hi"), F.lit("above")).otherwise(F.lit("below")).alias("side"))


def residual_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of recorded minus unclamped estimated rate on test model rows, per target."""
    rows = _model_rows(scored_fleet(spark, base_dir)).filter(
        F.col("label").isNotNull() & (F.col("split") == "test"))
    return histogram(rows.select(F.col("target").alias("series"), C.residual("label", "p").alias("v")),
                     "series", "v", bins)


def prediction_scatter_grid(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Binned scatter of recorded (x) against unclamped estimated (y) rate on test model rows."""
    rows = _model_rows(scored_fleet(spark, base_dir)).filter(
        F.col("label").isNotNull() & (F.col("split") == "test"))
    return grid2d(rows, "target", "label", "p", bins)


def score_training_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped estimates and restored seconds for every cleaned fleet row and target."""
    rows = scored_fleet(spark, base_dir, with_recorded=True)
    return rows.select("vehicle_id", "fleet_month", "target", "regime", "segment", "estimate_rate",
                       C.to_total("estimate_rate", "km", 1000).alias("estimate_seconds"),
                       F.col("recorded_seconds").cast("bigint").alias("recorded_seconds"))


# ---------------------------------------------------------------- regime and segment profiles

_GRID_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("regime", T.StringType())])


def regime_profile(rows: DataFrame) -> DataFrame:
    """(target, regime, n, share_all, share_nonzero) with every regime listed, zero counts included."""
    spark = rows.sparkSession
    counts = rows.groupBy("target", "regime").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(t.name, r) for t in specs.THRESHOLD_TARGETS for r in C.REGIMES], _GRID_SCHEMA)
    full = grid.join(F.broadcast(counts), ["target", "regime"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    totals = full.groupBy("target").agg(
        F.sum("n").alias("_all"), F.sum(F.when(F.col("regime") != C.ZERO, F.col("n"))).alias("_nonzero"))
    joined = full.join(F.broadcast(totals), "target")
    return joined.select(
        "target", "regime", "n",
        F.try_divide(F.col("n").cast("double"), F.col("_all").cast("double")).alias("share_all"),
        F.when(F.col("regime") != C.ZERO,
               F.try_divide(F.col("n").cast("double"), F.col("_nonzero").cast("double"))).alias("share_nonzero"))


def regime_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regime shares of the cleaned training fleet per threshold target."""
    return regime_profile(fleet_threshold_rows(cleaned_fleet(spark, base_dir)))


def row_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned row of each target accounted for as zero, match, model or invalid."""
    rows = fleet_threshold_rows(cleaned_fleet(spark, base_dir))
    reg = F.col("regime")
    return every_target(rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_in"), F.count_if(reg == C.ZERO).alias("n_zero"),
        F.count_if(reg == C.MATCH).alias("n_match"), F.count_if(reg == C.MODEL).alias("n_model"),
        F.count_if(reg == C.INVALID).alias("n_invalid")))


_SEG_GRID = T.StructType([T.StructField("target", T.StringType()), T.StructField("split", T.StringType()),
                          T.StructField("segment", T.StringType())])


def segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows with a label per target, split and segment (the target's own cut), empty ones included."""
    rows = _model_rows(fleet_threshold_rows(cleaned_fleet(spark, base_dir))).filter(F.col("label").isNotNull())
    counts = rows.groupBy("target", "split", "segment").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(t.name, s, g) for t in specs.THRESHOLD_TARGETS for s in ("train", "test")
                                  for g in (C.SMALL, C.LARGE)], _SEG_GRID)
    full = grid.join(F.broadcast(counts), ["target", "split", "segment"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    totals = full.groupBy("target", "split").agg(F.sum("n").alias("_t"))
    return full.join(F.broadcast(totals), ["target", "split"]).select(
        "target", "split", "segment", "n",
        F.try_divide(F.col("n").cast("double"), F.col("_t").cast("double")).alias("share"))


# ---------------------------------------------------------------- distributions

def rate_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of the two target rungs and their neighbours, 12 series."""
    df = cleaned_fleet(spark, base_dir)
    names = [specs.rate_name(k, lv) for k in specs.KINDS for lv in ("35", "361", "40", "45", "472", "50")]
    long = df.select(C.rows_of([F.struct(F.lit(n).alias("series"), F.col(n).alias("v")) for n in names]))
    return histogram(long, "series", "v", bins)


def scatter_grid(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Binned scatter of each target's recorded rate (y) against its upper neighbour (x)."""
    rows = fleet_threshold_rows(cleaned_fleet(spark, base_dir))
    return grid2d(rows, "target", "hi", "label", bins)


def _ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = fleet_threshold_rows(cleaned_fleet(spark, base_dir))
    return rows.select("vehicle_id", "fleet_month", "target",
                       C.ratio("label", "hi").alias("ratio_hi"), C.ratio("label", "lo").alias("ratio_lo"))


def bound_ratio_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    """Histograms of label/hi and label/lo per target (8 series)."""
    r = _ratios(spark, base_dir)
    long = r.select(C.rows_of([
        F.struct(F.concat(F.col("target"), F.lit("/hi")).alias("series"), F.col("ratio_hi").alias("v")),
        F.struct(F.concat(F.col("target"), F.lit("/lo")).alias("series"), F.col("ratio_lo").alias("v"))]))
    return histogram(long, "series", "v", bins)


def ratio_edge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose label/hi ratio is exactly 0 or exactly 1."""
    r = _ratios(spark, base_dir).filter(F.col("ratio_hi").isin(0.0, 1.0))
    return r.select("vehicle_id", "fleet_month", "target", "ratio_hi", "ratio_lo",
                    F.when(F.col("ratio_hi") == 0.0, F.lit("zero")).otherwise(F.lit("one")).alias("edge"))


def preview_ratio_edges(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` edge rows in (vehicle_id, fleet_month, target) order; a top-k, not a sort."""
    return ratio_edge_rows(spark, base_dir).orderBy("vehicle_id", "fleet_month", "target").limit(n)


def sample_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed 5% plotting sample of cleaned rows: every month of a sampled vehicle comes along."""
    df = cleaned_fleet(spark, base_dir)
    pick = C.key_bucket("vehicle_id", specs.SAMPLE_SEED, specs.SAMPLE_MODULUS) < F.lit(specs.SAMPLE_BELOW)
    return df.filter(pick).select(
        "vehicle_id", "fleet_month", "km", "acc_ge35_per_1000km", "acc_ge40_per_1000km", "acc_ge361_per_1000km",
        "brake_ge35_per_1000km", "brake_ge40_per_1000km", "brake_ge361_per_1000km")


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the four target rates, rank error far below 1% (one pass, mergeable sketches)."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    df = cleaned_fleet(spark, base_dir)
    names = [t.label for t in specs.THRESHOLD_TARGETS]
    long = df.select(C.rows_of([F.struct(F.lit(n).alias("series"), F.col(n).alias("v")) for n in names]))
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    agg = long.groupBy("series").agg(F.percentile_approx("v", qs, 10000).alias("values"))
    grid = spark.createDataFrame([(n,) for n in names], "series string")
    out = grid.join(F.broadcast(agg), "series", "left").select(
        "series", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "values")
    return out.select("series", "q", F.col("values")[F.col("_i")].alias("value"))


# ---------------------------------------------------------------- the second fleet

def target_fleet_rows(spark: SparkSession, base_dir: str, with_models: bool = False) -> DataFrame:
    models = deployed_models(spark, base_dir) if with_models else None
    df = cleaned_target_threshold_fleet(spark, base_dir)
    return fleet_threshold_rows(df, models, keep=("vehicle_id", "km"))


def target_fleet_regime_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regime shares of the cleaned second fleet, every target from the same rows."""
    return regime_profile(target_fleet_rows(spark, base_dir))


def cross_fleet_out_of_range_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the second fleet's model rows whose unclamped estimate leaves [lo, hi]."""
    return every_target(_bounds_report(target_fleet_rows(spark, base_dir, with_models=True), F.col("regime") == C.MODEL))


def predicted_rate(models: Mapping[str, TargetModel]) -> Column:
    """Each row's unclamped prediction by the model of its ``target``, from the bounds ``hi`` and ``lo``."""
    by_target = []
    for t in specs.THRESHOLD_TARGETS:
        bounds = {t.hi: F.col("hi"), t.lo: F.col("lo")}
        by_target.append(F.when(F.col("target") == t.name, models[t.name].predict_col(bounds)))
    return F.coalesce(*by_target)


def validate_cross_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of rules plus unclamped models in reproducing the second fleet's recorded rates."""
    rows = target_fleet_rows(spark, base_dir)
    pred = (F.when(F.col("hi") == 0, F.lit(0.0)).when(F.col("hi") == F.col("lo"), F.col("hi"))
            .otherwise(predicted_rate(deployed_models(spark, base_dir))))
    return regression_metrics(rows.select("target", "label", pred.alias("pred")), ["target"], "label", "pred")


def speeding_total_scale_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the two deployed speeding models on test vehicles, on rates and on restored totals."""
    models = deployed_models(spark, base_dir)
    fleet = speeding_fleet(spark, base_dir).filter(F.col("split") == "test")
    structs = []
    for t in specs.SPEEDING_TARGETS:
        m = models[t.name]
        p = m.predict_col()
        feats_ok = None
        for f in t.features:
            ok = F.col(f).isNotNull() & ~F.isnan(f)
            feats_ok = ok if feats_ok is None else feats_ok & ok
        for scale in ("rate", "total"):
            label = F.col(t.label) if scale == "rate" else F.col(_total_col(t))
            pred = p if scale == "rate" else p * F.col("km")
            structs.append(F.struct(F.lit(t.name).alias("target"), F.lit(scale).alias("scale"),
                                    label.alias("label"), F.when(feats_ok, pred).alias("pred")))
    long = fleet.select(C.rows_of(structs)).filter(F.col("pred").isNotNull())
    return regression_metrics(long, ["target", "scale"], "label", "pred")


def _total_col(t: specs.SpeedingTarget) -> str:
    return "seconds_over75" if t.name == "seconds_over75" else "meters_over75"
