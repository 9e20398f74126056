"""Refits with fallbacks, drift, claims by driving band and export corrections against plain recomputations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.operators.profile import largest_gap
from ladderfill.plans import archives, evaluation, portfolio, refits
from ladderfill.plans.fleet import cleaned_fleet, load_target_fleet
from ladderfill.plans.training import threshold_fit_rows


def least_squares(rows):
    """Intercept and slopes of label on hi and lo, None for under 3 rows or a singular design."""
    x = np.array([(1.0, r.hi, r.lo) for r in rows])
    if len(rows) < 3 or np.linalg.matrix_rank(x) < 3:
        return None
    return np.linalg.lstsq(x, np.array([r.label for r in rows]), rcond=None)[0]


@pytest.fixture(scope="module", params=["whole", "thin"])
def folder(request, spark, small_dir, tmp_path_factory):
    """The small tables, and a copy whose fleet is so thin that some segments cannot be fitted."""
    if request.param == "whole":
        return small_dir
    path = tmp_path_factory.mktemp("thin")
    fleet = spark.read.parquet(f"{small_dir}/fleet_months.parquet")
    fleet.where("crc32(cast(vehicle_id as string)) % 9 = 0").write.parquet(f"{path}/fleet_months.parquet")
    for name in ("target_fleet", "imputation_models"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_thin_segments_take_the_pooled_fit(spark, folder):
    by_target = defaultdict(list)
    for r in threshold_fit_rows(cleaned_fleet(spark, folder), list(specs.THRESHOLD_TARGETS)).collect():
        by_target[r.target].append(r)
    got = refits.segment_fallback_fits(spark, folder).collect()
    assert len(got) == 24
    for r in got:
        pool = by_target[r.target]
        own = [x for x in pool if x.segment == r.segment]
        fit, rows = next(((k, x) for k, x in (("own", own), ("pooled", pool)) if least_squares(x) is not None), ("none", []))
        assert (r.fit, r.n_rows, r.n_fitted) == (fit, len(own), len(rows))
        expected = None if fit == "none" else least_squares(rows)[specs.THRESHOLD_TERMS.index(r.term)]
        assert r.estimate == (None if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-8))
    assert folder.endswith("sf0.001") or {r.fit for r in got} > {"own"}


def test_three_braking_segments(spark, folder):
    t = specs.THRESHOLD_BY_NAME["brake_ge361"]
    low, high = specs.BRAKE_361_CUTS

    def segment(hi):
        return "small" if hi <= low else "medium" if hi <= high else "large"

    pool = threshold_fit_rows(cleaned_fleet(spark, folder), [t]).collect()
    fits = {s: least_squares([r for r in pool if segment(r.hi) == s]) for s in ("small", "medium", "large")}
    fits = {s: least_squares(pool) if f is None else f for s, f in fits.items()}
    got = {r.vehicle_id: r for r in refits.impute_brake_three_segments(spark, folder).collect()}
    fleet = load_target_fleet(spark, folder).where("km > 100 and km < 10000").collect()
    assert got.keys() == {r.vehicle_id for r in fleet}
    for r in fleet:
        hi, lo, own = r[t.hi], r[t.lo], got[r.vehicle_id]
        regime = "zero" if hi == 0 else "invalid" if hi < 0 else "match" if hi == lo else "model"
        p = None
        if regime == "model":
            p = float(fits[segment(hi)] @ (1, hi, lo))
            p = lo if p < lo else hi if p > hi else p
        rate = {"zero": 0.0, "match": hi, "model": p, "invalid": None}[regime]
        assert (own.regime, own.segment) == (regime, segment(hi) if regime == "model" else None)
        assert own.estimate_seconds == (None if rate is None else pytest.approx(rate * r.km / 1000, rel=1e-6, abs=1e-9))


def test_refits_are_compared_on_the_same_rows(spark, folder):
    got = {(r.target, r.cohort, r.model): r for r in refits.compare_refits(spark, folder).collect()}
    assert len(got) == 16
    for t in specs.THRESHOLD_TARGETS:
        for cohort in ("holdout", "second_fleet"):
            assert got[t.name, cohort, "refitted"].n == got[t.name, cohort, "deployed"].n
    if folder.endswith("sf0.001"):
        for cohort, metrics in (("holdout", evaluation.holdout_metrics), ("second_fleet", evaluation.validate_cross_fleet)):
            for r in metrics(spark, folder).collect():
                own = got[r.target, cohort, "deployed"]
                assert (own.n, own.mse, own.mae) == (r.n, pytest.approx(r.mse), pytest.approx(r.mae))


def test_largest_gap_with_ties_and_empty_sides(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v), bool(s)) for v, s in zip(rng.integers(0, 9, 200), rng.random(200) < 0.3)]
    rows += [("same", float(v), s) for v in range(5) for s in (True, False)] + [("apart", 1.0, True), ("apart", 2.0, False)]
    rows += [("empty", 1.0, True), ("empty", None, False), ("zero", 0.0, True), ("zero", -0.0, False)]
    df = spark.createDataFrame(rows, "g string, v double, s boolean")
    got = dict(map(tuple, largest_gap(df, "g", "v", F.col("s")).collect()))
    sides = [[v for g, v, s in rows if g == "a" and s == side] for side in (True, False)]
    expected = max(abs(np.mean([v <= x for v in sides[0]]) - np.mean([v <= x for v in sides[1]])) for x in range(9))
    assert got == {"a": pytest.approx(expected), "same": 0, "apart": 1, "empty": None, "zero": 0}


def test_drift_of_every_input(spark, small_dir):
    got = portfolio.scoring_drift_check(spark, small_dir).collect()
    assert len(got) == 24 and all(0 <= r["shift"] <= 1 for r in got)
    rows = spark.read.parquet(f"{small_dir}/archive_spring.parquet")
    speed = next(r for r in got if (r.archive, r.input) == ("spring", "mean_speed"))
    assert (speed.n_scored, speed.n_missing) == (rows.where("meanavespeed is not null").count(), rows.where("meanavespeed is null").count())


def test_claims_by_band_match_ranks_of_all_rows(spark, small_dir):
    rows = archives.enriched_archives(spark, small_dir).collect()
    rows = list({(r.archive, *[r[c] for c in archives.ARCHIVE_COLUMNS]): r for r in rows}.values())
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for target, column in (archives.ESTIMATE_COLUMNS | archives.SPEED75_COLUMNS).items():
        rates = sorted(r[column] for r in rows if r[column] is not None)
        for r in rows:
            band = 0 if r[column] is None else 1 + int(10 * np.searchsorted(rates, r[column]) // len(rates))
            for k, v in enumerate((1, r.exposure, r.at_fault_bipd_all_cnt, r.at_fault_bipd_all_amt)):
                expected[target, band][k] += v or 0
    got = portfolio.claims_by_driving_band(spark, small_dir).collect()
    assert {(r.target, r.band): [r.n, r.exposure, r.claims, r.claim_cost] for r in got} == {
        k: [v[0], pytest.approx(v[1]), v[2], pytest.approx(v[3])] for k, v in expected.items()}
    assert all(r.severity is None if r.claims == 0 else r.severity == pytest.approx(r.claim_cost / r.claims) for r in got)


def test_corrected_exports_are_the_current_estimates(spark, small_dir):
    t = specs.THRESHOLD_BY_NAME["brake_ge472"]
    scored = archives.score_threshold_targets(spark, small_dir).where(
        f"target = 'brake_ge472' and regime = 'model' and (hi <= {t.cut}) <> (lo <= {t.cut})")
    got = portfolio.brake_export_correction(spark, small_dir)
    keys = ["archive", "vin", "score_dt", "hi", "lo"]
    corrected = got.select(*keys, "corrected_segment", "corrected_seconds").collect()
    assert len(corrected) > 0
    assert sorted(map(tuple, corrected)) == sorted(map(tuple, scored.select(*keys, "segment", "estimate_seconds").collect()))
    assert got.where("exported_segment = corrected_segment or exported_seconds is null").count() == 0
