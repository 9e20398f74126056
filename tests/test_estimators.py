"""The estimator classes agree with the query functions built on the same fits."""

import pytest
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.operators.piecewise import PiecewiseRegression, ThresholdImputer, ThresholdImputerModel
from ladderfill.plans import training
from ladderfill.plans.fleet import cleaned_fleet, fleet_threshold_rows, speeding_fleet


def _as_dict(df, key_cols, value_col):
    return {tuple(r[k] for k in key_cols): r[value_col] for r in df.collect()}


def test_threshold_imputer_matches_training_query(spark, small_dir):
    fleet = cleaned_fleet(spark, small_dir)
    model = ThresholdImputer("acc_ge472").fit(fleet)
    expected = _as_dict(training.train_acc_ge472(spark, small_dir), ["segment", "term"], "estimate")
    for seg in model.model.segments:
        got = {(seg.segment, "intercept"): seg.intercept, (seg.segment, "hi"): seg.coefficients[0],
               (seg.segment, "lo"): seg.coefficients[1]}
        for k, v in got.items():
            assert (v is None and expected[k] is None) or v == pytest.approx(expected[k], rel=1e-9, abs=1e-12)


def test_threshold_imputer_scores_like_the_routed_rows(spark, small_dir, tmp_path):
    fleet = cleaned_fleet(spark, small_dir)
    model = ThresholdImputer("brake_ge361").fit(fleet)
    path = str(tmp_path / "brake_model")
    model.save_table(path)
    reloaded = ThresholdImputerModel.from_table(spark, path, "brake_ge361")
    scored = reloaded.transform(fleet).select("vehicle_id", "fleet_month", "brake_ge361_regime",
                                              "brake_ge361_segment", "brake_ge361_estimate")
    routed = fleet_threshold_rows(fleet, {"brake_ge361": model.model},
                                  targets=[specs.THRESHOLD_BY_NAME["brake_ge361"]])
    a = sorted(map(tuple, scored.collect()), key=str)
    b = sorted(map(tuple, routed.select("vehicle_id", "fleet_month", "regime", "segment", "estimate_rate").collect()),
               key=str)
    assert a == b


def test_three_segment_regression_matches_query(spark, small_dir):
    rows = speeding_fleet(spark, small_dir).filter(F.col("split") == "train")
    model = PiecewiseRegression(["seconds_over80", "meters"], "seconds_over75", "seconds_over80", [681.0, 2845.0]).fit(rows)
    terms = _as_dict(model.terms(spark), ["segment", "term"], "estimate")
    expected = _as_dict(training.piecewise_fit_three(spark, small_dir), ["segment", "term"], "estimate")
    assert set(terms) == set(expected)
    for k, v in expected.items():
        assert (v is None and terms[k] is None) or terms[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    scored = model.transform(rows)
    assert {"segment", "prediction"} <= set(scored.columns) and scored.count() == rows.count()


def test_tree_finds_a_planted_breakpoint(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    x = rng.uniform(0, 100, 2000)
    y = np.where(x <= 40, 1.0, 11.0) + rng.normal(0, 0.5, 2000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    splits = training.fit_tree_splits(df, "x", "y", depth=2)
    root = [s for s in splits if s[0] == 0][0]
    assert root[1] == 1 and abs(root[2] - 40) < 3


def test_model_search_matches_numpy(spark, data_root):
    """Some vehicles have no trips: they count for the designs that do not use distance per trip."""
    import numpy as np

    tables = str(data_root / "sf0.01")
    fleet = speeding_fleet(spark, tables).toPandas()
    need = ["km", "meters", "distance_per_trip", "mean_speed", "seconds_over80", "seconds_over80_per_km",
            "seconds_over75", "meters_over80", "meters_over80_per_km", "meters_over75"]
    own = [c for c in need if c != "distance_per_trip"]
    train, test = fleet[fleet.split == "train"].dropna(subset=own), fleet[fleet.split == "test"].dropna(subset=need)
    assert len(train) > len(train.dropna(subset=need))

    def fit(df, cols, y):
        X = np.column_stack([np.ones(len(df))] + [df[c].to_numpy() for c in cols])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        return beta

    def pred(df, cols, beta):
        return np.column_stack([np.ones(len(df))] + [df[c].to_numpy() for c in cols]) @ beta

    got = {(r.family, r.candidate): r for r in training.speeding_model_selection(spark, tables).collect()}
    # rate_rate: label75 / km on the 80 mph rate, measured on totals
    beta = fit(train, ["seconds_over80_per_km"], (train.seconds_over75 / train.km).to_numpy())
    p = pred(test, ["seconds_over80_per_km"], beta) * test.km.to_numpy()
    e = test.seconds_over75.to_numpy() - p
    r = got[("seconds", "rate_rate")]
    assert r.n == len(test)
    assert r.mse == pytest.approx(float(np.mean(e * e)), rel=1e-6)
    assert r.mae == pytest.approx(float(np.mean(np.abs(e))), rel=1e-6)
    # total_raw_km: label75 on the 80 mph counter and km
    beta = fit(train, ["meters_over80", "km"], train.meters_over75.to_numpy())
    e = test.meters_over75.to_numpy() - pred(test, ["meters_over80", "km"], beta)
    assert got[("meters", "total_raw_km")].rmse == pytest.approx(float(np.sqrt(np.mean(e * e))), rel=1e-6)


def test_stored_production_models_match_the_single_target_fits(spark, small_dir):
    table = {(r.target, r.segment): r for r in training.train_imputation_models(spark, small_dir).collect()}
    single = _as_dict(training.train_brake_ge361(spark, small_dir), ["segment", "term"], "estimate")
    for seg in ("small", "large"):
        r = table[("brake_ge361", seg)]
        assert r.intercept == pytest.approx(single[(seg, "intercept")], rel=1e-9)
        assert r.coefficients == pytest.approx([single[(seg, "hi")], single[(seg, "lo")]], rel=1e-9)
    assert len(table) == 10


def test_schema_validation_flags_only_the_extras(spark, small_dir):
    from ladderfill.plans.audits import archive_schema_validation

    rows = archive_schema_validation(spark, small_dir).collect()
    bad = sorted((r.archive, r.column_name, r.status) for r in rows if r.status != "ok")
    assert bad == [("autumn", "source_system", "extra"), ("spring", "device_fw", "extra"),
                   ("spring", "extract_batch", "extra")]
    assert sum(1 for r in rows if r.status == "ok") == 2 * 183


def test_thin_segment_falls_back_to_the_pooled_fit(spark, small_dir, tmp_path):
    import numpy as np

    path = str(tmp_path / "models")
    table = {(r.target, r.segment): r for r in
             training.train_imputation_models(spark, small_dir, path=path, fallback="pooled").collect()}
    report = {(r.target, r.segment): r.status for r in spark.read.parquet(path + "_fit_report").collect()}
    rows = training.threshold_fit_rows(cleaned_fleet(spark, small_dir), training._targets(None)).collect()
    for (target, seg), status in report.items():
        r = table[(target, seg)]
        if status == "pooled":
            sub = [x for x in rows if x.target == target]
            X = np.column_stack([np.ones(len(sub)), [x.hi for x in sub], [x.lo for x in sub]])
            beta, *_ = np.linalg.lstsq(X, np.array([x.label for x in sub]), rcond=None)
            assert [r.intercept, *r.coefficients] == pytest.approx(list(beta), rel=1e-8, abs=1e-10)
        elif status == "fitted":
            assert r.intercept is not None
    assert "pooled" in report.values()


def test_saved_pipelines_score_the_same(spark, small_dir, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    fleet = cleaned_fleet(spark, small_dir)
    t = specs.THRESHOLD_BY_NAME["acc_ge361"]
    stages = [ThresholdImputer("brake_ge361"), PiecewiseRegression([t.hi, t.lo], t.label, t.hi, [42.3], target="rate")]
    model = Pipeline(stages=stages).fit(fleet)
    model.save(str(tmp_path / "pipeline"))
    reloaded = PipelineModel.load(str(tmp_path / "pipeline"))
    columns = ["vehicle_id", "fleet_month", "brake_ge361_estimate", "segment", "prediction"]
    before, after = (sorted(map(tuple, m.transform(fleet).select(*columns).collect()), key=str) for m in (model, reloaded))
    assert before == after and any(r[-1] is not None for r in before)
    assert reloaded.stages[1].terms(spark).collect() == model.stages[1].terms(spark).collect()
