"""Least squares from grouped moments against NumPy and MLlib."""

import numpy as np
import pytest

from ladderfill.operators.least_squares import fit_groups, student_t_two_sided


def _data(seed=3, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for g, (b0, b1, b2) in (("a", (1.0, 2.0, -0.5)), ("b", (-3.0, 0.3, 1.7))):
        x1 = rng.gamma(2.0, 10.0, n)
        x2 = x1 * rng.uniform(0.1, 0.6, n) + rng.normal(0, 1, n)
        y = b0 + b1 * x1 + b2 * x2 + rng.normal(0, 2.0, n)
        w = rng.uniform(0.5, 3.0, n)
        rows += [(g, float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, y, w)]
    return rows


def test_matches_numpy_lstsq_and_standard_errors(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double, w double")
    fits = {f.group[0]: f for f in fit_groups(df, ["g"], ["x1", "x2"], "y")}
    for g in ("a", "b"):
        sub = np.array([r[1:] for r in rows if r[0] == g])
        X = np.column_stack([np.ones(len(sub)), sub[:, 0], sub[:, 1]])
        beta, rss, *_ = np.linalg.lstsq(X, sub[:, 2], rcond=None)
        f = fits[g]
        assert f.n == len(sub)
        assert [f.intercept, *f.coefficients] == pytest.approx(list(beta), rel=1e-8, abs=1e-8)
        assert f.rss == pytest.approx(float(rss[0]), rel=1e-6)
        s2 = float(rss[0]) / (len(sub) - 3)
        se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
        assert list(f.std_errors) == pytest.approx(list(se), rel=1e-6)


def test_weighted_matches_numpy(spark):
    rows = _data(seed=9)
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double, w double")
    fits = {f.group[0]: f for f in fit_groups(df, ["g"], ["x1", "x2"], "y", weight="w")}
    sub = np.array([r[1:] for r in rows if r[0] == "a"])
    sw = np.sqrt(sub[:, 3])
    X = np.column_stack([np.ones(len(sub)), sub[:, 0], sub[:, 1]]) * sw[:, None]
    beta, *_ = np.linalg.lstsq(X, sub[:, 2] * sw, rcond=None)
    assert [fits["a"].intercept, *fits["a"].coefficients] == pytest.approx(list(beta), rel=1e-7, abs=1e-7)


def test_p_values_match_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = [r for r in _data(seed=11, n=60) if r[0] == "a"]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double, w double")
    fit = fit_groups(df, ["g"], ["x1", "x2"], "y")[0]
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)
    model = LinearRegression(solver="normal", labelCol="y").fit(vec)
    # MLlib lists the intercept last.
    ml_p = [model.summary.pValues[-1], *model.summary.pValues[:-1]]
    ml_t = [model.summary.tValues[-1], *model.summary.tValues[:-1]]
    assert list(fit.t_values) == pytest.approx(ml_t, rel=1e-6)
    assert list(fit.p_values) == pytest.approx(ml_p, rel=1e-5, abs=1e-12)


def test_student_t_tail_known_values():
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert student_t_two_sided(2.570581835636314, 5) == pytest.approx(0.05, rel=1e-9)
    assert student_t_two_sided(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-5)


def test_thin_and_singular_groups_get_no_estimates(spark):
    rows = [("few", 1.0, 2.0, 3.0), ("few", 2.0, 1.0, 4.0),
            ("flat", 1.0, 0.0, 1.0), ("flat", 2.0, 0.0, 2.0), ("flat", 3.0, 0.0, 3.5), ("flat", 4.0, 0.0, 4.0),
            ("dup", 1.0, 2.0, 1.0), ("dup", 2.0, 4.0, 2.0), ("dup", 3.0, 6.0, 3.5), ("dup", 4.0, 8.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    fits = {f.group[0]: f for f in fit_groups(df, ["g"], ["x1", "x2"], "y")}
    assert not fits["few"].ok and fits["few"].reason == "too_few_rows"
    assert not fits["flat"].ok and fits["flat"].reason == "singular"
    assert not fits["dup"].ok and fits["dup"].reason == "singular"


def test_rows_with_missing_values_are_left_out(spark):
    rows = [("a", float(i), float(i % 3), 2.0 * i + 1.0) for i in range(10)] + [("a", None, 1.0, 5.0),
                                                                             ("a", 1.0, float("nan"), 5.0)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    f = fit_groups(df, ["g"], ["x1", "x2"], "y")[0]
    assert f.n == 10 and f.coefficients[0] == pytest.approx(2.0) and f.intercept == pytest.approx(1.0)


def test_weighted_fit_keeps_its_digits_far_from_zero(spark):
    rng = np.random.default_rng(4)
    x, w = rng.normal(size=(500, 2)), rng.uniform(0.1, 5, 500)
    y = 1.5 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=500) * 0.1
    root = np.sqrt(w)
    expected = np.linalg.lstsq(np.c_[np.ones(500), x] * root[:, None], y * root, rcond=None)[0]
    rows = [("g", *map(float, r)) for r in np.c_[x + 1e8, y + 1e8, w]]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double, w double")
    fit = fit_groups(df, ["g"], ["x1", "x2"], "y", weight="w")[0]
    assert np.allclose(fit.coefficients, expected[1:], rtol=1e-6)
