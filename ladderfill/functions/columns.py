"""Column builders: every per-row rule of the imputation, as native Spark expressions.

All of these stay inside whole-stage code generation; none calls Python per row.  Divisions use
``try_divide`` so a zero or null divisor gives null rather than an error under ANSI mode, and
counters are cast to double before scaling so ``seconds * 1000`` cannot overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO, MATCH, MODEL, INVALID = "zero", "match", "model", "invalid"
REGIMES = (ZERO, MATCH, MODEL, INVALID)
SMALL, MEDIUM, LARGE = "small", "medium", "large"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_km(meters: Column | str) -> Column:
    """Meters to kilometres."""
    return col(meters).cast("double") / F.lit(1000.0)


def per_distance(counter: Column | str, km: Column | str, per: float = 1000.0) -> Column:
    """``counter * per / km``: per 1,000 km for the rung counters, per km (``per=1``) for speeding.

    Null when km is null or 0.  The order of arithmetic is fixed: scale first, then divide.
    """
    scaled = col(counter).cast("double") * F.lit(float(per)) if per != 1 else col(counter).cast("double")
    return F.try_divide(scaled, col(km))


def per_trip(meters: Column | str, trips: Column | str) -> Column:
    """Meters per trip; null when there are no trips."""
    return F.try_divide(col(meters).cast("double"), col(trips).cast("double"))


def to_total(rate: Column | str, km: Column | str, per: float = 1000.0) -> Column:
    """Undo :func:`per_distance`: ``rate * km / per``."""
    total = col(rate) * col(km)
    return total / F.lit(float(per)) if per != 1 else total


def within(c: Column | str, low: float, high: float) -> Column:
    """``low < c < high`` with both ends excluded; null fails."""
    return (col(c) > F.lit(low)) & (col(c) < F.lit(high))


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def regime(hi: Column | str, lo: Column | str) -> Column:
    """How a row gets its estimate; the first matching rule wins.

    ``zero`` when hi is 0 (whatever lo is); ``invalid`` when hi is missing or negative or lo is
    missing; ``match`` when hi equals lo; otherwise ``model``.  NaN counts as missing.
    """
    hi, lo = col(hi), col(lo)
    return (F.when(hi == 0, F.lit(ZERO))
            .when(_missing(hi) | (hi < 0) | _missing(lo), F.lit(INVALID))
            .when(hi == lo, F.lit(MATCH))
            .otherwise(F.lit(MODEL)))


def segment(x: Column | str, cuts: Sequence[float]) -> Column:
    """``small`` if x <= c1; with two cuts ``medium`` if c1 < x <= c2; ``large`` above the last cut."""
    x = col(x)
    if len(cuts) == 1:
        return F.when(x <= F.lit(cuts[0]), F.lit(SMALL)).when(x > F.lit(cuts[0]), F.lit(LARGE))
    if len(cuts) == 2:
        return (F.when(x <= F.lit(cuts[0]), F.lit(SMALL))
                .when(x <= F.lit(cuts[1]), F.lit(MEDIUM))
                .when(x > F.lit(cuts[1]), F.lit(LARGE)))
    raise ValueError("one or two cuts")


def linear(intercept: float | None, coefficients: Sequence[float | None], features: Sequence[Column | str]) -> Column:
    """``intercept + c1*x1 + c2*x2 + ...``, evaluated left to right; null for an unfitted model."""
    if intercept is None or any(c is None for c in coefficients):
        return F.lit(None).cast("double")
    out = F.lit(float(intercept))
    for c, x in zip(coefficients, features):
        out = out + F.lit(float(c)) * col(x)
    return out


def clamp(p: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Force a prediction into [lo, hi]; the lo test wins, and both read the original prediction."""
    p, lo, hi = col(p), col(lo), col(hi)
    return F.when(p < lo, lo).when(p > hi, hi).otherwise(p)


def estimate(reg: Column | str, hi: Column | str, lo: Column | str, p: Column | str) -> Column:
    """Rule rows from the rules, model rows from the clamped prediction, invalid rows null."""
    reg = col(reg)
    return (F.when(reg == ZERO, F.lit(0.0))
            .when(reg == MATCH, col(hi))
            .when(reg == MODEL, clamp(p, lo, hi)))


def residual(label: Column | str, pred: Column | str) -> Column:
    return col(label) - col(pred)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when the divisor is 0 or a side is null."""
    return F.try_divide(col(num), col(den))


def key_bucket(key: Column | str, seed: int, modulus: int) -> Column:
    """Stable bucket of a key: md5 of ``"<seed>:<key>"``, first 8 hex digits as an integer, mod ``modulus``.

    It depends only on the key, never on row order or partitioning, so every engine draws the same rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def split_of(key: Column | str, seed: int = 100, modulus: int = 100, train_below: int = 70) -> Column:
    """``train`` or ``test`` by :func:`key_bucket`."""
    return F.when(key_bucket(key, seed, modulus) < F.lit(train_below), F.lit("train")).otherwise(F.lit("test"))


def row_digest(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of a row as a struct of two longs; nulls count, and equal rows have equal ones."""
    cells = [F.col(f"`{c}`") for c in columns]
    cells += [c.isNull() for c in cells]  # the hash itself passes over nulls
    return F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b"))


def rows_of(structs: Sequence[Column]) -> Column:
    """Turn one wide row into several long rows (one per struct) without a shuffle: ``inline(array(...))``."""
    return F.inline(F.array(*structs))
