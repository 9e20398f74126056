"""Model fitting: the four two-segment threshold models, the two speeding models and their variants.

Every fit of one job comes from a single aggregation (see ``operators.least_squares``): rows of
all targets and segments are laid out long, grouped, and reduced to a few sufficient statistics.
Fitted models are stored as model tables (features, split feature and cut included) under the
shared folder so that a separate scoring job can load them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.least_squares import Fit, fit_groups, group_moments, merge_moments, solve
from ladderfill.operators.models import load_models, model_rows, models_frame, save_models
from ladderfill.operators.profile import cumulative_counts, regression_metrics
from ladderfill.plans.fleet import cleaned_fleet, fleet_threshold_rows, speeding_fleet
from ladderfill.sources.readers import read_imputation_models
from ladderfill.sources.storage import materialize, new_run_dir

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("n_rows", T.LongType())])


def _targets(names: Sequence[str] | None) -> list[specs.ThresholdTarget]:
    return [specs.THRESHOLD_BY_NAME[n] for n in names] if names else list(specs.THRESHOLD_TARGETS)


def threshold_fit_rows(cleaned: DataFrame, targets: Sequence[specs.ThresholdTarget]) -> DataFrame:
    """Training-vehicle model rows with a recorded label, segmented by each target's own cut."""
    rows = fleet_threshold_rows(cleaned, targets=targets)
    return rows.filter((F.col("regime") == C.MODEL) & F.col("label").isNotNull()
                       & (F.col("split") == "train"))


def fit_threshold_targets(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None,
                          weight: str | None = None, routed: DataFrame | None = None,
                          pooled: bool = False) -> dict[tuple, Fit]:
    """Fit every (target, segment) of the named threshold targets in one pass.

    ``routed`` may supply the cleaned fleet already laid out per target (as from
    :func:`fleet_threshold_rows`) when a job reuses it.  ``pooled`` adds each target's fit over
    both segments, keyed ``(target, None)``, from the same aggregation.
    """
    targets = _targets(names)
    if routed is None:
        rows = threshold_fit_rows(cleaned_fleet(spark, base_dir), targets)
    else:
        rows = routed.filter((F.col("regime") == C.MODEL) & F.col("label").isNotNull() & (F.col("split") == "train"))
    fits = fit_groups(rows, ["target", "segment"], ["hi", "lo"], "label", weight=weight, rollup=pooled)
    return {f.group: f for f in fits}


def coefficient_rows(fits: dict[tuple, Fit], groups: Sequence[tuple], terms: Sequence[str],
                     names: Sequence[str] | None = None) -> list[tuple]:
    """(group..., term, estimate, n_rows) for every expected group; empty groups get null estimates."""
    out = []
    names = list(names or terms)
    for g in groups:
        f = fits.get(g)
        est = f.estimates() if f is not None and f.ok else {}
        n = f.n if f is not None else 0
        for term, name in zip(["intercept", *terms], ["intercept", *names]):
            out.append((*g, name, est.get(term), int(n)))
    return out


def threshold_models(spark: SparkSession, fits: dict[tuple, Fit],
                     targets: Sequence[specs.ThresholdTarget], fallback: str | None = None) -> DataFrame:
    """The fitted threshold models as a model table (features, split feature and cut included).

    With ``fallback="pooled"``, a segment that could not be fitted (too few rows, singular design)
    takes the target's pooled fit, the ``(target, None)`` entry of a rolled-up fit.
    """
    rows = []
    for t in targets:
        for seg in (C.SMALL, C.LARGE):
            f = fits.get((t.name, seg))
            if (f is None or not f.ok) and fallback == "pooled":
                f = fits.get((t.name, None))
            ok = f is not None and f.ok
            rows.append(model_rows(t.name, seg, t.split_feature, t.cut,
                                   f.intercept if ok else None, [t.hi, t.lo],
                                   list(f.coefficients) if ok else [None, None]))
    return models_frame(spark, rows)


FIT_REPORT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("status", T.StringType())])


def fit_report(spark: SparkSession, fits: dict[tuple, Fit], targets: Sequence[specs.ThresholdTarget],
               fallback: str | None = None) -> DataFrame:
    """Per target and segment: fit rows and whether the stored model is its own fit, the pooled
    fit of the target, or missing."""
    rows = []
    for t in targets:
        for seg in (C.SMALL, C.LARGE):
            f = fits.get((t.name, seg))
            pooled = fits.get((t.name, None))
            if f is not None and f.ok:
                status = "fitted"
            elif fallback == "pooled" and pooled is not None and pooled.ok:
                status = "pooled"
            else:
                status = "unfitted"
            rows.append((t.name, seg, int(f.n) if f is not None else 0, status))
    return spark.createDataFrame(rows, FIT_REPORT_SCHEMA)


def train_threshold(spark: SparkSession, base_dir: str, name: str, model_dir: str | None = None) -> DataFrame:
    """Fit one target's two-segment model; store it and the cleaned fleet's regime counts.

    Returns (target, segment, term, estimate, n_rows) for the small and large segments and the
    terms intercept, hi and lo.
    """
    t = specs.THRESHOLD_BY_NAME[name]
    routed = materialize(spark, fleet_threshold_rows(cleaned_fleet(spark, base_dir), targets=[t]),
                         f"train_{name}_rows")
    fits = fit_threshold_targets(spark, base_dir, [name], routed=routed)
    out_dir = model_dir or new_run_dir(spark, f"train_{name}")
    save_models(threshold_models(spark, fits, [t]), f"{out_dir}/models")
    routed.groupBy("target", "regime").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out_dir}/regime_counts")
    rows = coefficient_rows(fits, [(t.name, C.SMALL), (t.name, C.LARGE)], ["hi", "lo"])
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def train_acc_ge361(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceleration 3.61 m/s² from the 3.5 (hi) and 4.0 (lo) rates, segmented on hi at 42.3."""
    return train_threshold(spark, base_dir, "acc_ge361")


def train_acc_ge472(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceleration 4.72 m/s² from the 4.5 (hi) and 5.0 (lo) rates, segmented on lo at 11.05."""
    return train_threshold(spark, base_dir, "acc_ge472")


def train_brake_ge361(spark: SparkSession, base_dir: str) -> DataFrame:
    """Braking 3.61 m/s² from the 3.5 (hi) and 4.0 (lo) rates, segmented on hi at 60.18."""
    return train_threshold(spark, base_dir, "brake_ge361")


def train_brake_ge472(spark: SparkSession, base_dir: str) -> DataFrame:
    """Braking 4.72 m/s² from the 4.5 (hi) and 5.0 (lo) rates, segmented on hi at 10.69."""
    return train_threshold(spark, base_dir, "brake_ge472")


SIGNIFICANCE_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t", T.DoubleType()),
    T.StructField("p_value", T.DoubleType())])


def coefficient_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard error, t and two-sided p-value of every term of the four threshold models."""
    fits = fit_threshold_targets(spark, base_dir)
    rows = []
    for t in specs.THRESHOLD_TARGETS:
        for seg in (C.SMALL, C.LARGE):
            f = fits.get((t.name, seg))
            for i, term in enumerate(specs.THRESHOLD_TERMS):
                if f is None or not f.ok:
                    rows.append((t.name, seg, term, None, None, None, None))
                    continue
                est = f.estimates()[term]
                se = f.std_errors[i] if f.std_errors else None
                tv = f.t_values[i] if f.t_values else None
                pv = f.p_values[i] if f.p_values else None
                rows.append((t.name, seg, term, est, se, tv, pv))
    return spark.createDataFrame(rows, SIGNIFICANCE_SCHEMA)


SEGMENT_FIT_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("n_rows", T.LongType())])


def weighted_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Braking 3.61 two-segment fit with every row weighted by its upper rate ``hi``."""
    fits = fit_threshold_targets(spark, base_dir, ["brake_ge361"], weight="hi")
    rows = coefficient_rows(fits, [("brake_ge361", C.SMALL), ("brake_ge361", C.LARGE)], ["hi", "lo"])
    return spark.createDataFrame([r[1:] for r in rows], SEGMENT_FIT_SCHEMA)


# ---------------------------------------------------------------- speeding

def speeding_fit(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None) -> dict[tuple, Fit]:
    """Fit the unsegmented speeding rate models on training vehicles in one pass."""
    targets = [specs.SPEEDING_BY_NAME[n] for n in names] if names else list(specs.SPEEDING_TARGETS)
    fleet = speeding_fleet(spark, base_dir).filter(F.col("split") == "train")
    structs = [F.struct(F.lit(t.name).alias("target"), F.lit("all").alias("segment"),
                        F.col(t.rate80).alias("x0"), F.col("distance_per_trip").alias("x1"),
                        F.col("mean_speed").alias("x2"), F.col(t.label).alias("y")) for t in targets]
    rows = fleet.select(C.rows_of(structs))
    fits = fit_groups(rows, ["target", "segment"], ["x0", "x1", "x2"], "y")
    return {f.group: f for f in fits}


def speeding_models(spark: SparkSession, fits: dict[tuple, Fit], names: Sequence[str]) -> DataFrame:
    rows = []
    for n in names:
        t = specs.SPEEDING_BY_NAME[n]
        f = fits.get((n, "all"))
        ok = f is not None and f.ok
        rows.append(model_rows(n, "all", None, None, f.intercept if ok else None, list(t.features),
                               list(f.coefficients) if ok else [None] * 3))
    return models_frame(spark, rows)


def train_speeding(spark: SparkSession, base_dir: str, name: str, model_dir: str | None = None) -> DataFrame:
    """Fit one speeding model, store it with its feature order and return its terms."""
    t = specs.SPEEDING_BY_NAME[name]
    fits = speeding_fit(spark, base_dir, [name])
    out_dir = model_dir or new_run_dir(spark, f"train_{name}")
    save_models(speeding_models(spark, fits, [name]), f"{out_dir}/models")
    rows = coefficient_rows(fits, [(name, "all")], ["x0", "x1", "x2"], list(t.features))
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def train_speeding_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds over 75 mph per km from the 80 mph rate, distance per trip and mean speed."""
    return train_speeding(spark, base_dir, "seconds_over75")


def train_speeding_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meters over 75 mph per km from the 80 mph rate, distance per trip and mean speed."""
    return train_speeding(spark, base_dir, "meters_over75")


def piecewise_fit_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-segment fit of total seconds over 75 mph on seconds over 80 mph and meters driven."""
    cuts = specs.SPEEDING_CUTS["seconds"]["seg3"]
    rows = (speeding_fleet(spark, base_dir).filter(F.col("split") == "train")
            .select(C.segment("seconds_over80", cuts).alias("segment"),
                    F.col("seconds_over80").alias("seconds_over80"), F.col("meters").alias("meters"),
                    F.col("seconds_over75").alias("y")))
    fits = {f.group: f for f in fit_groups(rows, ["segment"], ["seconds_over80", "meters"], "y")}
    out = coefficient_rows(fits, [(C.SMALL,), (C.MEDIUM,), (C.LARGE,)], ["seconds_over80", "meters"])
    return spark.createDataFrame(out, SEGMENT_FIT_SCHEMA)


def piecewise_fit_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-segment speeding rate fit: rate and mean speed below the cut, rate alone above it."""
    cut = specs.SPEEDING_CUTS["seconds"]["rate"]
    rows = (speeding_fleet(spark, base_dir)
            .filter((F.col("split") == "train") & F.col("seconds_over80_per_km").isNotNull())
            .select(C.segment("seconds_over80_per_km", cut).alias("segment"),
                    F.col("seconds_over80_per_km").alias("rate"), F.col("mean_speed").alias("speed"),
                    F.col("seconds_over75_per_km").alias("y")))
    by_group = {(C.SMALL,): ["rate", "speed"], (C.LARGE,): ["rate"]}
    fits = {f.group: f for f in fit_groups(rows, ["segment"], ["rate", "speed"], "y", terms_by_group=by_group)}
    out = (coefficient_rows(fits, [(C.SMALL,)], ["rate", "speed"])
           + coefficient_rows(fits, [(C.LARGE,)], ["rate"]))
    return spark.createDataFrame(out, SEGMENT_FIT_SCHEMA)


# ---------------------------------------------------------------- cut search

CUT_SEARCH_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("cut", T.DoubleType()),
    T.StructField("n_small", T.LongType()), T.StructField("n_large", T.LongType()),
    T.StructField("sse", T.DoubleType()), T.StructField("best", T.BooleanType())])


def quantile_candidates(values: DataFrame, group_col: str, value_col: str, steps: int = 20) -> DataFrame:
    """Per group, for q = 1/steps .. (steps-1)/steps: the smallest value with at least q·N values <= it.

    Exact, from :func:`cumulative_counts`; repeated candidates appear once.
    """
    cum = cumulative_counts(values, group_col, value_col)
    k_lo = F.expr(f"((cum - n) * {steps}) div total") + F.lit(1)
    k_hi = F.least(F.expr(f"(cum * {steps}) div total"), F.lit(steps - 1))
    return (cum.filter(k_lo <= k_hi)
            .select(group_col, F.col(value_col).alias("cut")).distinct())


def search_cuts(spark: SparkSession, rows: DataFrame, terms: Sequence[str], label: str, steps: int = 20) -> DataFrame:
    """Two-segment squared error at every 1/steps quantile of ``x``, per ``target``.

    ``rows`` has columns target, x (the split value), the ``terms`` and the ``label``.  The candidates
    of a target cut its rows into at most ``steps`` intervals.  One aggregation gives each interval's
    moments; those left and right of a candidate, added up, give its two fits.
    """
    cuts: dict[str, list[float]] = {}
    for r in quantile_candidates(rows, "target", "x", steps).orderBy("target", "cut").collect():
        cuts.setdefault(r["target"], []).append(r["cut"])
    interval = F.coalesce(*[F.when(F.col("target") == t, reduce(add, [(F.col("x") > c).cast("int") for c in cs]))
                            for t, cs in cuts.items()], F.lit(None).cast("int"))
    placed = rows.withColumn("interval", interval).filter(F.col("interval").isNotNull())
    moments: dict[str, dict[int, dict]] = {}
    for r in group_moments(placed, ["target", "interval"], terms, label).collect():
        moments.setdefault(r["target"], {})[r["interval"]] = r.asDict()
    out = []
    for target, by_interval in moments.items():
        for i, cut in enumerate(cuts[target]):
            sides = ([m for k, m in by_interval.items() if k <= i], [m for k, m in by_interval.items() if k > i])
            fits = [solve((target, cut), list(terms), list(range(len(terms))), reduce(merge_moments, side))
                    for side in sides if side]
            sse = sum(f.rss for f in fits) if len(fits) == 2 and all(f.ok for f in fits) else None
            out.append([target, float(cut), *[sum(m["n"] for m in side) for side in sides], sse, False])
    for target in {r[0] for r in out}:
        scored = [r for r in out if r[0] == target and r[4] is not None]
        if scored:
            min(scored, key=lambda r: (r[4], r[1]))[5] = True
    return spark.createDataFrame([tuple(r) for r in out], CUT_SEARCH_SCHEMA)


def cut_search(spark: SparkSession, base_dir: str, steps: int = 20) -> DataFrame:
    """For each threshold target, the two-segment squared error at every 5% quantile of its split bound."""
    targets = list(specs.THRESHOLD_TARGETS)
    rows = materialize(spark, threshold_fit_rows(cleaned_fleet(spark, base_dir), targets), "cut_search_rows")
    split_x = None
    for t in targets:
        x = F.col(t.split)
        split_x = F.when(F.col("target") == t.name, x) if split_x is None else split_x.when(F.col("target") == t.name, x)
    return search_cuts(spark, rows.withColumn("x", split_x), ["hi", "lo"], "label", steps)


def speeding_cut_search(spark: SparkSession, base_dir: str, steps: int = 20) -> DataFrame:
    """Cut search for the segmented speeding design: total 75 mph counter on the 80 mph counter and km.

    For each family (seconds, meters) the split value is the 80 mph counter, as in the two-segment
    design of the model search; fit rows are the second fleet's training vehicles with every input.
    The best cut re-derives the speeding cut point from the data.
    """
    fleet = speeding_fleet(spark, base_dir).filter(F.col("split") == "train")
    structs = []
    for fam, (raw, _rate, label75) in FAMILY_COLUMNS.items():
        structs.append(F.struct(F.lit(fam).alias("target"), F.col(raw).alias("x"), F.col(raw).alias("raw"),
                                F.col("km").alias("km"), F.col(label75).alias("label")))
    rows = materialize(spark, fleet.select(C.rows_of(structs)), "speeding_cut_rows")
    return search_cuts(spark, rows, ["raw", "km"], "label", steps)


# ---------------------------------------------------------------- speeding model search

SELECTION_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("candidate", T.StringType()),
    T.StructField("segment", T.StringType()), T.StructField("b0", T.DoubleType()),
    T.StructField("b1", T.DoubleType()), T.StructField("b2", T.DoubleType()),
    T.StructField("b3", T.DoubleType()), T.StructField("b4", T.DoubleType())])

FAMILY_COLUMNS = {
    "seconds": ("seconds_over80", "seconds_over80_per_km", "seconds_over75"),
    "meters": ("meters_over80", "meters_over80_per_km", "meters_over75"),
}


def speeding_candidates() -> list[dict]:
    """Candidate designs for the 75 mph counters: label scale, inputs and segmentation."""
    out = []
    for fam in ("seconds", "meters"):
        cuts = specs.SPEEDING_CUTS[fam]
        out += [
            dict(family=fam, candidate="total_raw", scale="total", terms=["raw"]),
            dict(family=fam, candidate="rate_rate", scale="rate", terms=["rate"]),
            dict(family=fam, candidate="total_raw_km", scale="total", terms=["raw", "km"]),
            dict(family=fam, candidate="rate_rate_dpt_speed", scale="rate", terms=["rate", "dpt", "speed"]),
            dict(family=fam, candidate="total_raw_km_seg2", scale="total", terms=["raw", "km"],
                 on="raw", cuts=cuts["seg2"]),
            dict(family=fam, candidate="total_raw_m_seg3", scale="total", terms=["raw", "meters"],
                 on="raw", cuts=cuts["seg3"]),
        ]
        if fam == "seconds":
            out += [
                dict(family=fam, candidate="total_raw_km_dpt_speed", scale="total",
                     terms=["raw", "km", "dpt", "speed"]),
                dict(family=fam, candidate="rate_seg2", scale="rate", terms=["rate"], on="rate",
                     cuts=cuts["rate"]),
                dict(family=fam, candidate="rate_mixed", scale="rate", terms=["rate", "speed"], on="rate",
                     cuts=cuts["rate"], by_segment={C.SMALL: ["rate", "speed"], C.LARGE: ["rate"]}),
            ]
    return out


def _segments(c: dict) -> list[str]:
    if "cuts" not in c:
        return ["all"]
    return [C.SMALL, C.LARGE] if len(c["cuts"]) == 1 else [C.SMALL, C.MEDIUM, C.LARGE]


def speeding_candidate_rows(fleet: DataFrame, candidates: list[dict]) -> DataFrame:
    """One row per vehicle and candidate with generic slots x0..x3, label y and the total label."""
    structs = []
    for c in candidates:
        raw, rate, label75 = FAMILY_COLUMNS[c["family"]]
        src = {"raw": F.col(raw), "rate": F.col(rate), "km": F.col("km"), "dpt": F.col("distance_per_trip"),
               "speed": F.col("mean_speed"), "meters": F.col("meters")}
        y = F.col(label75) if c["scale"] == "total" else F.try_divide(F.col(label75), F.col("km"))
        seg = C.segment(src[c["on"]], c["cuts"]) if "cuts" in c else F.lit("all")
        slots = [src[t] for t in c["terms"]] + [F.lit(0.0)] * (4 - len(c["terms"]))
        structs.append(F.struct(F.lit(c["family"]).alias("family"), F.lit(c["candidate"]).alias("candidate"),
                                seg.alias("segment"), *[s.alias(f"x{i}") for i, s in enumerate(slots)],
                                y.alias("y"), F.col(label75).alias("label_total"),
                                F.lit(c["scale"]).alias("scale")))
    return fleet.select("split", "km", C.rows_of(structs))


def speeding_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit every candidate design on training vehicles and measure each on test vehicles' totals.

    Each design is fitted on all training rows that have its own inputs.  Test rows are those with
    every input present, the same for all candidates, so the metrics compare like for like.  A design
    with a segment that could not be fitted but has test rows gets null metrics.  Fitting is one
    aggregation over all candidates and segments; the fitted coefficients (a few rows per candidate)
    are broadcast back to score the test rows.
    """
    cands = speeding_candidates()
    fleet = speeding_fleet(spark, base_dir)
    complete = None
    need = ["km", "meters", "distance_per_trip", "mean_speed", "seconds_over80", "seconds_over80_per_km",
            "seconds_over75", "meters_over80", "meters_over80_per_km", "meters_over75"]
    for c in need:
        cond = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = cond if complete is None else complete & cond
    long = speeding_candidate_rows(fleet.filter(complete | (F.col("split") == "train")), cands)
    by_group = {}
    for c in cands:
        for seg in _segments(c):
            own = c.get("by_segment", {}).get(seg, c["terms"])
            by_group[(c["family"], c["candidate"], seg)] = [f"x{c['terms'].index(t)}" for t in own]
    fits = fit_groups(long.filter((F.col("split") == "train") & F.col("segment").isNotNull()), ["family", "candidate", "segment"],
                      ["x0", "x1", "x2", "x3"], "y", terms_by_group=by_group)
    coef_rows = []
    for f in fits:
        if not f.ok:
            continue
        est = dict(zip(f.terms, f.coefficients))
        coef_rows.append((*f.group, f.intercept, *[est.get(f"x{i}", 0.0) for i in range(4)]))
    coefs = spark.createDataFrame(coef_rows, SELECTION_SCHEMA)
    test = long.filter(F.col("split") == "test").join(
        F.broadcast(coefs), ["family", "candidate", "segment"], "left")
    p = F.col("b0") + F.col("b1") * F.col("x0") + F.col("b2") * F.col("x1") + F.col("b3") * F.col("x2") \
        + F.col("b4") * F.col("x3")
    pred_total = F.when(F.col("scale") == "rate", p * F.col("km")).otherwise(p)
    scored = test.select("family", "candidate", F.col("label_total").alias("label"), pred_total.alias("pred"))
    return regression_metrics(scored, ["family", "candidate"], "label", "pred", all_rows=True)


# ---------------------------------------------------------------- regression trees

BREAKPOINT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("node", T.IntegerType()), T.StructField("depth", T.IntegerType()),
    T.StructField("threshold", T.DoubleType())])

_SPLIT_LINE = re.compile(r"^(\s*)If \(feature (\d+) <= ([-0-9.eE+]+)\)")


def tree_splits(debug: str) -> list[tuple[int, int, float]]:
    """(node, depth, threshold) of every split in a tree's debug text, nodes numbered in preorder."""
    out, node = [], 0
    for line in debug.splitlines():
        m = _SPLIT_LINE.match(line)
        if m:
            out.append((node, len(m.group(1)) - 1, float(m.group(3))))
            node += 1
    return out


def tree_breakpoints(spark: SparkSession, base_dir: str, depth: int = 2) -> DataFrame:
    """Depth-2 regression trees of each target on its split feature, as a table of split points.

    Threshold targets use their training model rows (label on the split bound); the speeding
    counters use the second fleet's training vehicles (75 mph counter on the 80 mph counter and on
    its per-km rate).  MLlib fits each tree as a distributed job.
    """
    jobs = []
    rows = materialize(spark, threshold_fit_rows(cleaned_fleet(spark, base_dir), list(specs.THRESHOLD_TARGETS)),
                       "tree_rows")
    for t in specs.THRESHOLD_TARGETS:
        jobs.append((t.name, t.split_feature, rows.filter(F.col("target") == t.name)
                     .select(F.col(t.split).alias("x"), F.col("label").alias("y"))))
    sp = materialize(spark, speeding_fleet(spark, base_dir).filter(F.col("split") == "train"), "tree_speeding_rows")
    for name, x, y in (("seconds_over75", "seconds_over80", "seconds_over75"),
                       ("seconds_over75", "seconds_over80_per_km", "seconds_over75_per_km"),
                       ("meters_over75", "meters_over80", "meters_over75")):
        jobs.append((name, x, sp.select(F.col(x).alias("x"), F.col(y).alias("y"))))
    out = []
    for target, feature, data in jobs:
        for node, d, thr in fit_tree_splits(data, "x", "y", depth):
            out.append((target, feature, node, d, thr))
    return spark.createDataFrame(out, BREAKPOINT_SCHEMA)


def fit_tree_splits(data: DataFrame, x: str, y: str, depth: int = 2) -> list[tuple[int, int, float]]:
    """(node, depth, threshold) of a regression tree of ``y`` on the single feature ``x``."""
    rows = data.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    if rows.isEmpty():
        return []
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = DecisionTreeRegressor(maxDepth=depth, labelCol="y", featuresCol="features").fit(vec)
    return tree_splits(model.toDebugString)


def persist_and_reload_models(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Store every model of the model table (one folder per target, routing included) and load them back."""
    path = path or f"{new_run_dir(spark, 'models')}/models"
    save_models(read_imputation_models(spark, base_dir), path)
    return load_models(spark, path)


def train_imputation_models(spark: SparkSession, base_dir: str, path: str | None = None,
                            fallback: str | None = None) -> DataFrame:
    """Fit all six production models and store them as one model table, ready for scoring.

    The four threshold models come from one aggregation over the training fleet and the two
    speeding models from one over the second fleet.  With ``fallback="pooled"`` a segment too thin
    to fit takes its target's pooled fit; a fit report beside the models records which segments
    did.  Returns the stored table read back.
    """
    path = path or f"{new_run_dir(spark, 'models')}/models"
    names = [t.name for t in specs.SPEEDING_TARGETS]
    fits = fit_threshold_targets(spark, base_dir, pooled=fallback == "pooled")
    models = threshold_models(spark, fits, specs.THRESHOLD_TARGETS, fallback) \
        .unionByName(speeding_models(spark, speeding_fit(spark, base_dir), names))
    save_models(models, path)
    fit_report(spark, fits, specs.THRESHOLD_TARGETS, fallback).write.parquet(f"{path}_fit_report")
    return load_models(spark, path)
