"""Refits with a fallback for thin segments, and their comparison with the deployed models before release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.least_squares import Fit, fit_groups
from ladderfill.operators.models import compile_models, load_models, model_rows, models_frame, save_models
from ladderfill.operators.profile import regression_metrics
from ladderfill.plans.evaluation import deployed_models, predicted_rate, target_fleet_rows
from ladderfill.plans.fleet import SEGMENTS, cleaned_fleet, fleet_threshold_rows, target_fleet_filled
from ladderfill.plans.training import fit_report, fit_threshold_targets, threshold_fit_rows, threshold_models
from ladderfill.sources.storage import new_run_dir


def chosen_fit(fits: Mapping[tuple, Fit], own: tuple, pooled: tuple) -> tuple[str, Fit | None]:
    """A segment's own fit where there is one, else the pooled one: ('own' | 'pooled' | 'none', fit)."""
    for kind, key in (("own", own), ("pooled", pooled)):
        if key in fits and fits[key].ok:
            return kind, fits[key]
    return "none", None


def segment_fallback_fits(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Refit the four two-segment threshold models; a segment too thin to fit takes its target's pooled fit.

    All fits come from one aggregation.  The models are stored at ``path`` with split feature and cut, and
    the kind of each fit beside them in ``<path>_fit_report``.  Returns every term's estimate with the kind of
    fit, the segment's own rows and the rows behind the estimate (0 without one).
    """
    path = path or f"{new_run_dir(spark, 'refit')}/models"
    fits = fit_threshold_targets(spark, base_dir, pooled=True)
    save_models(threshold_models(spark, fits, specs.THRESHOLD_TARGETS, "pooled"), path)
    fit_report(spark, fits, specs.THRESHOLD_TARGETS, "pooled").write.parquet(f"{path}_fit_report")
    rows = []
    for t in specs.THRESHOLD_TARGETS:
        for segment in (C.SMALL, C.LARGE):
            kind, fit = chosen_fit(fits, (t.name, segment), (t.name, None))
            own = fits.get((t.name, segment))
            rows += [(t.name, segment, term, fit and fit.estimates()[term], kind, own.n if own else 0, fit.n if fit else 0)
                     for term in specs.THRESHOLD_TERMS]
    return spark.createDataFrame(rows, "target string, segment string, term string, estimate double, fit string, "
                                       "n_rows long, n_fitted long")


def compare_refits(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Accuracy of refitted and deployed threshold models on the same rows, before the refit is released.

    The fleets of ``base_dir`` may be Parquet or CSV tables.  The refitted models are stored at ``path`` and
    loaded from there, as a scoring job would.  Cohort ``holdout`` has the test vehicles' model rows,
    ``second_fleet`` all rows of the second fleet, with exact rules where they apply.  Predictions are not
    clamped.  Rows that the refitted models cannot predict count for neither.
    """
    path = path or f"{new_run_dir(spark, 'refit')}/models"
    segment_fallback_fits(spark, base_dir, path)
    models = {"refitted": compile_models(load_models(spark, path)), "deployed": deployed_models(spark, base_dir)}
    rule = F.when(F.col("hi") == 0, F.lit(0.0)).when(F.col("hi") == F.col("lo"), F.col("hi"))
    holdout = fleet_threshold_rows(cleaned_fleet(spark, base_dir)).filter((F.col("regime") == C.MODEL) & (F.col("split") == "test"))
    parts = [rows.select("target", "label", F.lit(cohort).alias("cohort"), *[
                F.coalesce(rules, predicted_rate(m)).alias(name) for name, m in models.items()])
             for cohort, rows, rules in (("holdout", holdout, F.lit(None)), ("second_fleet", target_fleet_rows(spark, base_dir), rule))]
    long = parts[0].unionByName(parts[1]).filter("refitted is not null").select(
        "target", "cohort", "label", C.rows_of([F.struct(F.lit(m).alias("model"), F.col(m).alias("pred")) for m in models]))
    found = regression_metrics(long, ["target", "cohort", "model"], "label", "pred")
    grid = spark.createDataFrame([(t.name, c, m) for t in specs.THRESHOLD_TARGETS for c in ("holdout", "second_fleet") for m in models],
                                 "target string, cohort string, model string")
    return grid.join(found, grid.columns, "left").fillna(0, "n").select(*grid.columns, "n", "r2", "mse", "rmse", "mae")


def impute_brake_three_segments(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Fit the three-segment braking 3.61 model and estimate the second fleet's seconds, next to the recorded ones.

    A segment too thin to fit takes the fit over all three.  The models are stored at ``path`` with both
    cuts and loaded from there.  One row per vehicle with 100 < km < 10000; estimates are clamped.
    """
    t, cuts = specs.THRESHOLD_BY_NAME["brake_ge361"], specs.BRAKE_361_CUTS
    path = path or f"{new_run_dir(spark, 'brake-three-segments')}/models"
    rows = threshold_fit_rows(cleaned_fleet(spark, base_dir), [t]).withColumn("segment", C.segment("hi", cuts))
    fits = {f.group: f for f in fit_groups(rows, ["segment"], ["hi", "lo"], "label", rollup=True)}
    stored = []
    for segment, cut in zip(SEGMENTS, [*cuts, cuts[-1]]):
        _, fit = chosen_fit(fits, (segment,), (None,))
        stored.append(model_rows(t.name, segment, t.hi, cut, fit and fit.intercept, [t.hi, t.lo],
                                 fit.coefficients if fit else [None, None]))
    save_models(models_frame(spark, stored), path)
    km = C.to_km("MetersDistanceTraveled")
    levels = dict(zip(specs.LEVELS, specs.TARGET_FLEET_LEVELS))
    rates = [C.per_distance(specs.fleet_counter(t.kind, levels[lv]), km, 1000).alias(specs.rate_name(t.kind, lv))
             for lv in (t.hi_level, t.lo_level, t.level)]
    fleet = (target_fleet_filled(spark, base_dir).select("vehicle_id", km.alias("km"), t.fleet_counter, *rates)
             .filter(C.within("km", specs.KM_LOW, specs.KM_HIGH)))
    scored = fleet_threshold_rows(fleet, compile_models(load_models(spark, path)), ["vehicle_id", "km"], [t], with_recorded=True)
    return scored.select("vehicle_id", "regime", "segment", "estimate_rate",
                         C.to_total("estimate_rate", "km", 1000).alias("estimate_seconds"), "recorded_seconds")
