"""Properties of the routing rules over generated ladders."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.models import SegmentModel, TargetModel
from ladderfill.plans.fleet import route, threshold_struct

MODEL = TargetModel("acc_ge361", (
    SegmentModel("small", "hi", 40.0, -3.0, ("hi", "lo"), (0.9, 0.4)),
    SegmentModel("large", "hi", 40.0, 5.0, ("hi", "lo"), (0.3, 0.2))))

rates = st.one_of(st.none(), st.floats(min_value=-5, max_value=500, allow_nan=False))
ladders = st.lists(st.tuples(rates, rates), min_size=1, max_size=60)


def _route(spark, rows):
    df = spark.createDataFrame(rows, "hi double, lo double")
    cols = {"hi": F.col("hi"), "lo": F.col("lo")}
    t = specs.THRESHOLD_BY_NAME["acc_ge361"]
    return route(df.select(C.rows_of([threshold_struct(t, F.col("hi"), F.col("lo"), None, MODEL, cols)]))).collect()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ladders)
def test_every_row_gets_one_regime_and_monotone_rows_stay_in_bounds(spark, rows):
    out = _route(spark, rows)
    assert len(out) == len(rows)
    for r in out:
        assert r.regime in C.REGIMES
        if r.regime == C.INVALID:
            assert r.estimate_rate is None
        elif r.regime == C.ZERO:
            assert r.estimate_rate == 0.0
        elif r.hi >= r.lo:
            assert r.lo <= r.estimate_rate <= r.hi
        if r.regime == C.MODEL:
            assert r.segment == ("small" if r.hi <= 40.0 else "large")
        else:
            assert r.segment is None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**7), st.floats(min_value=1.0, max_value=1e7)),
                min_size=1, max_size=40))
def test_rate_then_total_is_the_identity(spark, rows):
    df = spark.createDataFrame([(int(s), float(m)) for s, m in rows], "s long, m double")
    km = C.to_km("m")
    back = df.select("s", C.to_total(C.per_distance("s", km, 1000), km, 1000).alias("t")).collect()
    for r in back:
        assert abs(r.t - r.s) <= 1e-9 * max(1.0, r.s)
