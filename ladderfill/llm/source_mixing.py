"""Mixing of sources to target weights, by iterative proportional fitting.

Token counts are summed once per cell of source, language and topic.  The cells' weights are then raked:
scaled in turn to the target share of every source, language and topic until all three hold.  A
document's expected number of copies is its cell's weight over the cell's tokens, and a hash of its id
decides the fraction, so the sample is stable and needs no shuffle of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderfill.sources.storage import materialize


def tempered_targets(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """(dim, target): every value's share of the tokens to ``power``, scaled to sum to 1.

    Powers under 1 lift small values; 1 keeps the observed shares.
    """
    shares = cells.groupBy(dim).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return shares.crossJoin(shares.agg(F.sum("share").alias("all"))).select(dim, (F.col("share") / F.col("all")).alias("target"))


def rake(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 10) -> DataFrame:
    """``cells`` (dimensions, tokens) with ``weight``: token shares that fit the targets of every dimension.

    ``targets`` maps a dimension to (dimension, target).  A value without a target gets weight 0, and the
    last dimension fits exactly.  Where the targets contradict each other on the cells that exist, the
    weights are those after ``rounds`` rounds.
    """
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for dim, target in targets.items():
        raked = raked.join(target.select(dim, F.col("target").alias(f"target_{dim}")), dim, "left")
    for k in range(rounds):
        for dim in targets:
            share = F.try_divide(f"target_{dim}", F.sum("weight").over(Window.partitionBy(dim)))
            raked = raked.withColumn("weight", F.coalesce(F.col("weight") * share, F.lit(0.0)))
        if k % 3 == 2 or k == rounds - 1:
            raked = materialize(spark, raked, "raked-cells")
    return raked.select(*cells.columns, "weight")


def mix_sources(spark: SparkSession, docs: DataFrame, dims: dict[str, Column], powers: dict[str, float],
                tokens: Column, id_col: str = "doc_id", share: float = 0.5, rounds: int = 10, seed: int = 7) -> DataFrame:
    """Sampled rows of ``docs`` with ``copies``, so that tokens follow the targets of every dimension.

    ``dims`` names the dimensions (source, language, topic) and says how to read them from a row,
    ``powers`` tempers the observed shares into targets (see ``tempered_targets``), ``tokens`` counts a
    row's tokens.  ``share`` is the sample's expected part of all tokens.  A row appears once with the
    number of times to use it; rows drawn 0 times are left out.  A null dimension is a value of its own.
    Rows without tokens carry no weight and are left out.  Repeated rows are drawn together, as their id
    decides; a null id counts as one id.  A column named ``copies`` is replaced, all others pass through.
    """
    names = list(dims)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copies"]).alias("doc"),
                        *[F.coalesce(c.cast("string"), F.lit("\u0000null")).alias(n) for n, c in dims.items()],
                        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    cells = materialize(spark, keyed.where("tokens > 0").groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake(spark, cells, {n: tempered_targets(cells, n, powers[n]) for n in names}, rounds)
    total = raked.agg((F.sum("tokens") * share / F.sum("weight")).alias("budget"))
    rates = raked.crossJoin(total).select(*names, (F.col("weight") * F.col("budget") / F.col("tokens")).alias("rate"))
    same = reduce(lambda a, b: a & b, [keyed[n] == rates[n] for n in names])
    draw = F.pmod(F.xxhash64(F.col("doc").getField(id_col), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (keyed.where("tokens > 0").join(rates, same)
            .select("doc", F.floor(F.col("rate") + draw).cast("int").alias("copies")).where("copies > 0")
            .select("doc.*", "copies"))
