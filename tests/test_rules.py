"""Row rules on hand-made rows: regimes, clamping, distance filter, rates and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.models import SegmentModel, TargetModel
from ladderfill.operators.profile import histogram, regression_metrics
from ladderfill.plans.fleet import route, threshold_struct
from ladderfill.sources.readers import SchemaMismatch, union_aligned

SMALL = SegmentModel("small", "hi", 40.0, -1.0, ("hi", "lo"), (0.5, 0.5))
LARGE = SegmentModel("large", "hi", 40.0, 2.0, ("hi", "lo"), (0.5, 0.5))
MODEL = TargetModel("acc_ge361", (SMALL, LARGE))

# (case, hi, lo, regime, segment, p, estimate)
CASES = [
    ("no events", 0.0, 0.0, "zero", None, None, 0.0),
    ("zero rule ignores lo", 0.0, None, "zero", None, None, 0.0),
    ("equal bounds", 7.0, 7.0, "match", None, None, 7.0),
    ("inside the bounds", 10.0, 4.0, "model", "small", 6.0, 6.0),
    ("exactly on the cut", 40.0, 20.0, "model", "small", 29.0, 29.0),
    ("above the cut", 50.0, 20.0, "model", "large", 37.0, 37.0),
    ("clamped up", 3.0, 2.0, "model", "small", 1.5, 2.0),
    ("clamped down", 50.0, 49.0, "model", "large", 51.5, 50.0),
    ("inverted, p below lo", 4.0, 6.0, "model", "small", 4.0, 6.0),
    ("inverted, p at or above lo", 50.0, 51.0, "model", "large", 52.5, 50.0),
    ("null hi", None, 1.0, "invalid", None, None, None),
    ("negative hi", -1.0, 0.0, "invalid", None, None, None),
    ("null lo", 5.0, None, "invalid", None, None, None),
    ("NaN hi counts as missing", float("nan"), 1.0, "invalid", None, None, None),
]


def test_threshold_rules(spark):
    df = spark.createDataFrame([(c[0], c[1], c[2]) for c in CASES], "case string, hi double, lo double")
    cols = {"hi": F.col("hi"), "lo": F.col("lo")}
    t = specs.THRESHOLD_BY_NAME["acc_ge361"]
    rows = route(df.select("case", C.rows_of([threshold_struct(t, F.col("hi"), F.col("lo"), None, MODEL, cols)])))
    got = {r["case"]: r for r in rows.collect()}
    for case, _hi, _lo, regime, segment, p, est in CASES:
        r = got[case]
        assert r["regime"] == regime, case
        assert r["segment"] == segment, case
        assert (r["p"] is None and p is None) or math.isclose(r["p"], p), case
        assert (r["estimate_rate"] is None and est is None) or math.isclose(r["estimate_rate"], est), case


def test_distance_filter_excludes_both_ends_and_null(spark):
    df = spark.createDataFrame([(100000.0,), (100001.0,), (9999999.0,), (10000000.0,), (None,)], "m double")
    kept = [r.m for r in df.filter(C.within(C.to_km("m"), 100, 10000)).collect()]
    assert sorted(kept) == [100001.0, 9999999.0]


def test_rates_scaling_zero_distance_and_overflow(spark):
    df = spark.createDataFrame([(5, 500000.0), (5, 0.0), (3_000_000, 1000.0), (None, 1000.0)],
                               "s int, m double")
    rows = df.select(C.per_distance("s", C.to_km("m"), 1000).alias("per_1000"),
                     C.per_distance("s", C.to_km("m"), 1).alias("per_1")).collect()
    assert rows[0].per_1000 == pytest.approx(10.0) and rows[0].per_1 == pytest.approx(0.01)
    assert rows[1].per_1000 is None and rows[1].per_1 is None
    assert rows[2].per_1000 == pytest.approx(3_000_000_000.0)
    assert rows[3].per_1000 is None


def test_restore_totals_inverts_rates(spark):
    df = spark.createDataFrame([(17, 1234567.0)], "s long, m double")
    r = df.select(C.to_total(C.per_distance("s", C.to_km("m"), 1000), C.to_km("m"), 1000).alias("t")).first()
    assert r.t == pytest.approx(17.0, rel=1e-12)


def test_union_aligns_by_name_drops_extras_and_rejects_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2, 9.0)], "v string, k int, extra double")
    u = union_aligned([a, b])
    assert u.columns == ["k", "v"]
    assert sorted(u.collect()) == [(1, "x"), (2, "y")]
    c = spark.createDataFrame([(3,)], "k int")
    with pytest.raises(SchemaMismatch):
        union_aligned([a, c])


def test_metrics_follow_the_evaluator_definition(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)], "label double, pred double")
    r = regression_metrics(df, [], "label", "pred").first()
    assert r.n == 4 and r.r2 == pytest.approx(0.2) and r.mse == pytest.approx(1.0)
    assert r.rmse == pytest.approx(1.0) and r.mae == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, pred double")
    assert regression_metrics(const, [], "label", "pred").first().r2 is None


def test_histogram_edges_last_bin_and_constant_series(spark):
    import numpy as np

    vals = [0.0, 1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("c", 7.0), ("c", 7.0), ("n", None)],
                               "series string, v double")
    rows = {(r.series, r.bin): r for r in histogram(df, "series", "v", 2).collect()}
    counts, edges = np.histogram(vals, bins=2)
    assert [rows[("a", 1)].n, rows[("a", 2)].n] == list(counts) == [2, 3]
    assert rows[("a", 1)].low == edges[0] and rows[("a", 2)].high == edges[2]
    assert rows[("c", 1)].n == 2 and rows[("c", 1)].low == rows[("c", 1)].high == 7.0
    assert ("c", 2) not in rows and not any(k[0] == "n" for k in rows)


def test_key_bucket_depends_on_the_key_only(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "vehicle_id")
    a = {r.vehicle_id: r.b for r in df.select("vehicle_id", C.key_bucket("vehicle_id", 100, 100).alias("b")).collect()}
    b = {r.vehicle_id: r.b for r in df.repartition(7).orderBy(F.rand(5))
         .select("vehicle_id", C.key_bucket("vehicle_id", 100, 100).alias("b")).collect()}
    assert a == b and min(a.values()) >= 0 and max(a.values()) < 100
    import hashlib
    assert a[42] == int(hashlib.md5(b"100:42").hexdigest()[:8], 16) % 100


def test_split_override_reroutes_braking_472(spark):
    small = SegmentModel("small", "brake_ge45_per_1000km", 10.69, 0.0, ("brake_ge45_per_1000km", "brake_ge50_per_1000km"), (0.5, 0.5))
    large = SegmentModel("large", "brake_ge45_per_1000km", 10.69, 1.0, ("brake_ge45_per_1000km", "brake_ge50_per_1000km"), (0.5, 0.5))
    model = TargetModel("brake_ge472", (small, large))
    df = spark.createDataFrame([(12.0, 5.0)], "brake_ge45_per_1000km double, brake_ge50_per_1000km double")
    default = df.select(model.segment_col().alias("s")).first().s
    override = df.select(model.with_split_feature("brake_ge50_per_1000km").segment_col().alias("s")).first().s
    assert (default, override) == ("large", "small")


def test_invalid_rows_kept_by_default_and_dropped_on_request(spark, small_dir):
    from ladderfill.plans import archives

    source = archives.load_archives(spark, small_dir)
    models = archives.deployed_models(spark, small_dir)
    kept = archives.enrich(source, models)
    dropped = archives.enrich(source, models, on_invalid="drop")
    n_invalid_rows = kept.filter(
        F.col("PerKMSecondsAccMeterPerSecSquaredGe361").isNull() | F.col("PerKMSecondsAccMeterPerSecSquaredGe472").isNull()
        | F.col("PerKMSecondsBrakeMeterPerSecSquaredGe361").isNull()
        | F.col("PerKMSecondsBrakeMeterPerSecSquaredGe472").isNull()).count()
    assert kept.count() == source.count()
    assert dropped.count() == source.count() - n_invalid_rows
    assert dropped.columns == kept.columns


def test_speeding_floor_is_optional(spark, small_dir):
    from ladderfill.plans import archives

    source = archives.load_archives(spark, small_dir)
    models = archives.deployed_models(spark, small_dir)
    plain = archives.enrich(source, models)
    floored = archives.enrich(source, models, speeding_floor="counter80")
    assert floored.filter(F.col("PerKMSecondsOverMph75") < F.col("PerKMSecondsOverMph80")).count() == 0
    assert floored.filter(F.col("PerKMMetersOverMph75") < F.col("PerKMMetersOverMph80")).count() == 0
    assert plain.count() == floored.count()
    unchanged = plain.filter(F.col("PerKMSecondsOverMph75") >= F.col("PerKMSecondsOverMph80")).count()
    kept = floored.filter(F.col("PerKMSecondsOverMph75") > F.col("PerKMSecondsOverMph80")).count()
    assert kept <= unchanged
