"""Cut search against brute force; approximate quantiles and distinct counts within their bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderfill.operators.profile import cumulative_counts
from ladderfill.plans import audits, evaluation, training
from ladderfill.plans.fleet import cleaned_fleet


def _brute_sse(x, X, y, cut):
    masks = (x <= cut, x > cut)
    ns = [int(m.sum()) for m in masks]
    total = 0.0
    for mask, n in zip(masks, ns):
        if n < 3:
            return None, ns
        A = np.column_stack([np.ones(n), X[mask]])
        if np.linalg.matrix_rank(A) < 3:
            return None, ns
        beta, *_ = np.linalg.lstsq(A, y[mask], rcond=None)
        total += float(((y[mask] - A @ beta) ** 2).sum())
    return total, ns


def test_cut_search_matches_brute_force(spark, small_dir):
    got = {(r.target, r.cut): r for r in training.cut_search(spark, small_dir).collect()}
    rows = training.threshold_fit_rows(cleaned_fleet(spark, small_dir), training._targets(None)).collect()
    for t in training._targets(None):
        sub = [r for r in rows if r.target == t.name]
        x = np.array([r[t.split] for r in sub])
        X = np.array([[r.hi, r.lo] for r in sub])
        y = np.array([r.label for r in sub])
        xs = np.sort(x)
        cands = sorted({float(xs[math.ceil(k * len(xs) / 20) - 1]) for k in range(1, 20)})
        mine = sorted(c for (tt, c) in got if tt == t.name)
        assert mine == pytest.approx(cands)
        best = None
        for c in cands:
            sse, ns = _brute_sse(x, X, y, c)
            r = got[(t.name, c)]
            assert [r.n_small, r.n_large] == ns
            if sse is None:
                assert r.sse is None
            else:
                assert r.sse == pytest.approx(sse, rel=1e-6)
                best = c if best is None or sse < _brute_sse(x, X, y, best)[0] else best
        assert [c for (tt, c), r in got.items() if tt == t.name and r.best] == [best]


def test_cumulative_counts_are_exact(spark):
    rng = np.random.default_rng(5)
    vals = [float(v) for v in rng.integers(0, 50, 3000)] + [7.0] * 2000
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = {r.v: (r.n, r.cum, r.total) for r in cumulative_counts(df, "g", "v", parts=8).collect()}
    arr = np.array(vals)
    for v, (n, cum, total) in got.items():
        assert n == int((arr == v).sum()) and cum == int((arr <= v).sum()) and total == len(vals)


def test_approximate_quantiles_rank_within_one_percent(spark, small_dir):
    df = cleaned_fleet(spark, small_dir)
    got = evaluation.approx_rate_quantiles(spark, small_dir).collect()
    for r in got:
        values = np.array([x[0] for x in df.select(r.series).collect() if x[0] is not None])
        rank = (values <= r.value).sum()
        lower = (values < r.value).sum()
        n = len(values)
        assert lower - 0.01 * n <= r.q * n <= rank + 0.01 * n


def test_approximate_distinct_vins_within_five_percent(spark, small_dir):
    got = {r.scope: r for r in audits.approx_distinct_vins(spark, small_dir).collect()}
    from ladderfill.plans.archives import load_archives
    keys = load_archives(spark, small_dir).select("archive", audits.vin_key(F.col("vin")).alias("k"))
    exact = {r.archive: r.n for r in keys.groupBy("archive").agg(F.countDistinct("k").alias("n")).collect()}
    exact["both"] = keys.select("k").distinct().count()
    for scope, n in exact.items():
        assert abs(got[scope].approx_vins - n) <= 0.05 * n


def test_speeding_cut_search_flags_one_best_cut_per_family(spark, small_dir):
    rows = training.speeding_cut_search(spark, small_dir).collect()
    for fam in ("seconds", "meters"):
        mine = [r for r in rows if r.target == fam]
        assert mine and sum(r.best for r in mine) == 1
        best = [r for r in mine if r.best][0]
        assert best.sse == min(r.sse for r in mine if r.sse is not None)
        assert all(r.n_small + r.n_large == mine[0].n_small + mine[0].n_large for r in mine)
