"""Fits for groups from the data, incomplete candidates, pooled models and three-segment routing."""

import pytest
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.least_squares import fit_groups, fit_table
from ladderfill.operators.models import SegmentModel, TargetModel
from ladderfill.operators.profile import regression_metrics
from ladderfill.plans import archives
from ladderfill.plans.fleet import route, threshold_struct


def test_fit_table_gives_the_fits_of_fit_groups(spark):
    rows = spark.range(600).select((F.col("id") % 150).alias("g"), F.rand(1).alias("x"), F.rand(2).alias("y"))
    rows = rows.union(spark.createDataFrame([(900, 1.0, 2.0)], rows.schema))
    expected = {f.group[0]: f for f in fit_groups(rows, ["g"], ["x"], "y")}
    got = {r.g: r for r in fit_table(rows, ["g"], ["x"], "y").collect()}
    assert got.keys() == expected.keys()
    assert got[900].intercept is None and got[900].reason == "too_few_rows"
    for g, f in expected.items():
        if f.ok:
            assert [got[g].intercept, *got[g].coefficients] == pytest.approx([f.intercept, *f.coefficients])


def test_a_group_lacking_predictions_has_no_metrics(spark):
    df = spark.createDataFrame([("a", 1.0, 1.5), ("a", 2.0, None), ("b", 1.0, 1.0), ("b", 3.0, 2.0)],
                               "g string, y double, p double")
    got = {r.g: r for r in regression_metrics(df, ["g"], "y", "p", all_rows=True).collect()}
    assert (got["a"].n, got["a"].mse, got["a"].r2, got["a"].mae) == (2, None, None, None)
    assert (got["b"].n, got["b"].mse) == (2, 0.5)
    assert {r.g: r.n for r in regression_metrics(df, ["g"], "y", "p").collect()} == {"a": 1, "b": 2}


def test_trained_models_estimate_every_model_row(spark, small_dir):
    expected = archives.enriched_archives(spark, small_dir).agg(*[F.count(c) for c in archives.APPENDED]).first()
    got = archives.enrich_with_trained_models(spark, small_dir).agg(*[F.count(c) for c in archives.APPENDED]).first()
    assert tuple(got) == tuple(expected)


def test_three_segments_route_in_the_long_form(spark):
    cuts = {C.SMALL: 10.0, C.MEDIUM: 20.0, C.LARGE: 20.0}
    model = TargetModel("brake_ge361", tuple(
        SegmentModel(s, "hi", cut, float(i), ("hi",), (0.5,)) for i, (s, cut) in enumerate(cuts.items())))
    rows = spark.createDataFrame([(8.0, 1.0), (16.0, 1.0), (32.0, 1.0)], "hi double, lo double")
    t = specs.THRESHOLD_BY_NAME["brake_ge361"]
    struct = threshold_struct(t, F.col("hi"), F.col("lo"), None, model, {"hi": F.col("hi")})
    got = route(rows.select(C.rows_of([struct]))).orderBy("hi").collect()
    assert [(r.segment, r.p) for r in got] == [(C.SMALL, 4.0), (C.MEDIUM, 9.0), (C.LARGE, 18.0)]
