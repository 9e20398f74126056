"""Ordinary and weighted least squares for many groups from one aggregation.

Spark computes, per group, the row count, the means and the centred cross-products of the
features and the label (``avg``, ``covar_pop`` and ``var_pop``, which merge partial results
stably).  From those few numbers a k×k system (k ≤ 4) is solved: on the driver for groups that the
job itself names, such as targets and segments (``fit_groups``), or on the executors for groups that
come from the data, such as one fit per vehicle (``fit_table``).  One pass over the data fits every
group at once, and partial aggregation keeps the shuffle to a handful of rows per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Fit:
    """One fitted group.  ``coefficients`` follow ``terms``; estimates are None when unfittable."""

    group: tuple
    terms: tuple[str, ...]
    n: int
    intercept: float | None = None
    coefficients: tuple[float | None, ...] = ()
    rss: float | None = None
    std_errors: tuple[float | None, ...] = ()  # intercept first, then terms
    t_values: tuple[float | None, ...] = ()
    p_values: tuple[float | None, ...] = ()
    reason: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return self.intercept is not None

    def estimates(self) -> dict[str, float | None]:
        out = {"intercept": self.intercept}
        for t, c in zip(self.terms, self.coefficients or [None] * len(self.terms)):
            out[t] = c
        return out


def _valid(cols: Sequence[str], label: str, weight: str | None) -> Column:
    cond = F.col(label).isNotNull() & ~F.isnan(F.col(label))
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    if weight:
        cond = cond & F.col(weight).isNotNull() & (F.col(weight) > 0)
    return cond


def group_moments(df: DataFrame, group_cols: Sequence[str], terms: Sequence[str], label: str,
                  weight: str | None = None, terms_by_group: Mapping[tuple, Sequence[str]] | None = None,
                  rollup: bool = False) -> DataFrame:
    """One row per group with the sums or moments a fit needs; see :func:`fit_groups` for the arguments."""
    terms = list(terms)
    if terms_by_group:
        valid = None
        for key, own in terms_by_group.items():
            match = None
            for g, v in zip(group_cols, key):
                m = F.col(g) == F.lit(v)
                match = m if match is None else match & m
            branch = match & _valid(own, label, weight)
            valid = branch if valid is None else valid | branch
    else:
        valid = _valid(terms, label, weight)
    data = df.filter(valid)
    aggs = [F.count(F.lit(1)).alias("n")]
    k = len(terms)
    if weight is None:
        aggs += [F.avg(t).alias(f"m_{i}") for i, t in enumerate(terms)]
        aggs += [F.avg(label).alias("m_y"), F.var_pop(label).alias("c_y_y")]
        for i in range(k):
            aggs.append(F.covar_pop(terms[i], label).alias(f"c_{i}_y"))
            for j in range(i, k):
                aggs.append(F.covar_pop(terms[i], terms[j]).alias(f"c_{i}_{j}"))
    else:
        return _weighted_moments(data, group_cols, terms, label, weight, rollup)
    grouped = data.rollup(*group_cols) if rollup else data.groupBy(*group_cols)
    return grouped.agg(*aggs)


def _weighted_moments(data: DataFrame, group_cols: Sequence[str], terms: list[str], label: str, weight: str,
                      rollup: bool) -> DataFrame:
    """Weighted means and centred products.  A first pass finds the overall means; sums of what differs from
    them keep their digits however far the values lie from 0."""
    names = {str(i): t for i, t in enumerate(terms)} | {"y": label}
    centre = data.agg(*[F.avg(c).alias(f"m_{i}") for i, c in names.items()]).first()
    shift = {i: F.lit(centre[f"m_{i}"] or 0.0) for i in names}
    w, apart = F.col(weight).cast("double"), {i: F.col(c) - shift[i] for i, c in names.items()}
    pairs = [(i, j) for k, i in enumerate(names) for j in list(names)[k:]]
    grouped = data.rollup(*group_cols) if rollup else data.groupBy(*group_cols)
    sums = grouped.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), *[F.sum(w * apart[i]).alias(f"s_{i}") for i in names],
                       *[F.sum(w * apart[i] * apart[j]).alias(f"s_{i}_{j}") for i, j in pairs])
    mean = {i: F.col(f"s_{i}") / F.col("sw") for i in names}
    return sums.select(*group_cols, "n", "sw", *[(mean[i] + shift[i]).alias(f"m_{i}") for i in names],
                       *[(F.col(f"s_{i}_{j}") / F.col("sw") - mean[i] * mean[j]).alias(f"c_{i}_{j}") for i, j in pairs])


def fit_groups(df: DataFrame, group_cols: Sequence[str], terms: Sequence[str], label: str,
               weight: str | None = None,
               terms_by_group: Mapping[tuple, Sequence[str]] | None = None,
               rollup: bool = False) -> list[Fit]:
    """Fit ``label ~ intercept + terms`` separately in every group of ``group_cols``.

    Rows with a null or NaN label or term are left out (per group, only the group's own terms
    count when ``terms_by_group`` gives each group its own list).  With ``weight``, minimises the
    weighted squared error.  A group with fewer than k + 1 rows or a singular design gets no
    estimates.  With ``rollup``, the same aggregation also fits every prefix of the grouping (the
    dropped columns are None in ``Fit.group``), for example a pooled fit per target beside its
    segment fits.  For groups that the data bring, use :func:`fit_table`.
    """
    terms = list(terms)
    fits = []
    for r in group_moments(df, group_cols, terms, label, weight, terms_by_group, rollup).collect():
        key = tuple(r[g] for g in group_cols)
        own = list(terms_by_group[key]) if terms_by_group and key in terms_by_group else terms
        idx = [terms.index(t) for t in own]
        fits.append(solve(key, own, idx, r.asDict(), weight is not None))
    return fits


def fit_table(df: DataFrame, group_cols: Sequence[str], terms: Sequence[str], label: str,
              weight: str | None = None) -> DataFrame:
    """The fits of :func:`fit_groups` for any number of groups, solved where the moments are.

    Columns: the groups, n, intercept, coefficients (in the order of ``terms``), rss, and the reason why a
    group has no estimates.
    """
    terms, groups = list(terms), list(group_cols)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [solve((), terms, list(range(len(terms))), s, weight is not None) for s in batch.to_dict("records")]
            out = batch[groups].copy()
            out["n"] = [f.n for f in fits]
            out["intercept"] = [f.intercept for f in fits]
            out["coefficients"] = [list(f.coefficients) if f.ok else None for f in fits]
            out["rss"] = [f.rss for f in fits]
            out["reason"] = [f.reason for f in fits]
            yield out

    schema = T.StructType([df.schema[g] for g in groups] + [
        T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("rss", T.DoubleType()),
        T.StructField("reason", T.StringType())])
    return group_moments(df, groups, terms, label, weight).mapInPandas(solved, schema)


def merge_moments(a: dict, b: dict) -> dict:
    """Moments of two disjoint sets of rows together, as :func:`group_moments` gives them without weights."""
    share = b["n"] / (a["n"] + b["n"])
    out = {"n": a["n"] + b["n"]}
    for name in a:
        kind, *of = name.split("_")
        if kind in ("m", "c"):
            out[name] = (1 - share) * a[name] + share * b[name]
        if kind == "c":
            apart = [b[f"m_{i}"] - a[f"m_{i}"] for i in of]
            out[name] += share * (1 - share) * apart[0] * apart[1]
    return out


def solve(key: tuple, own: list[str], idx: list[int], s: dict, weighted: bool = False) -> Fit:
    """The fit of one group from its moments ``s``; ``idx`` gives the places of its ``own`` terms in them."""
    n = int(s["n"])
    k = len(own)
    fit = Fit(group=key, terms=tuple(own), n=n)
    if n < k + 1 or n == 0:
        fit.reason = "too_few_rows"
        return fit
    scale = float(s["sw"] if weighted else n)
    if not scale > 0:
        fit.reason = "no_weight"
        return fit
    mean = np.array([s[f"m_{i}"] for i in idx], dtype=float)
    my = float(s["m_y"])
    cov = np.array([[s[f"c_{min(i, j)}_{max(i, j)}"] for j in idx] for i in idx], dtype=float).reshape(k, k)
    cxy = np.array([s[f"c_{i}_y"] for i in idx], dtype=float)
    vy = float(s["c_y_y"])
    diag = np.diag(cov)
    if k and (not np.all(np.isfinite(cov)) or np.any(diag <= 0)):
        fit.reason = "singular"
        return fit
    if k:
        d = np.sqrt(diag)
        corr = cov / np.outer(d, d)
        if np.linalg.cond(corr) > 1e12:
            fit.reason = "singular"
            return fit
        beta = np.linalg.solve(cov, cxy)
    else:
        beta = np.zeros(0)
    b0 = my - float(beta @ mean)
    rss = max(scale * (vy - float(beta @ cxy)), 0.0)
    fit.intercept = float(b0)
    fit.coefficients = tuple(float(b) for b in beta)
    fit.rss = rss
    dof = n - k - 1
    if dof > 0 and k:
        s2 = rss / dof
        inv = np.linalg.inv(cov * scale)
        var_b = s2 * np.diag(inv)
        var_b0 = s2 * (1.0 / scale + float(mean @ inv @ mean))
        ses = [math.sqrt(var_b0)] + [math.sqrt(max(v, 0.0)) for v in var_b]
        ests = [fit.intercept] + list(fit.coefficients)
        ts = [e / se if se > 0 else None for e, se in zip(ests, ses)]
        ps = [student_t_two_sided(t, dof) if t is not None else None for t in ts]
        fit.std_errors, fit.t_values, fit.p_values = tuple(ses), tuple(ts), tuple(ps)
    return fit


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    x = dof / (dof + t * t)
    return regularized_incomplete_beta(dof / 2.0, 0.5, x)
