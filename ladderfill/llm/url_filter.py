"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (action, host and path) of the standing rules.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host(url: str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    raw = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host_col: str, path_col: str, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """(rule, action) of the longest rule whose host is the url's or a parent of it and whose path starts the url's."""
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return (((F.col(host_col) == name) | F.endswith(F.col(host_col), F.lit(f".{name}")))
                & F.startswith(F.col(path_col), F.lit(f"/{rest}")))

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    pick = lambda k: reduce(lambda rest, r: F.when(fits(r[1]), F.lit(r[k])).otherwise(rest), reversed(ordered), F.lit(None).cast("string"))
    return pick(1), pick(0)


def ngrams(text: Column, size: int) -> Column:
    """All character n-grams of a text, none if it is shorter."""
    last = F.length(text) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda k: F.substr(text, k, F.lit(size)))
                  ).otherwise(F.array().cast("array<string>"))


def features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path`` and ``grams``: 3- to 5-grams of the host and 3-grams of the path, told apart.

    An n-gram that a url repeats is listed each time; the model counts it once."""
    named = urls.withColumn("host", host(url_col)).withColumn("path", path(url_col))
    edged = F.concat(F.lit("^"), F.replace(F.col("host"), F.lit("."), F.lit("$^")), F.lit("$"))
    marked = F.transform(ngrams(F.col("path"), 3), lambda g: F.concat(F.lit("/"), g))
    return named.withColumn("edged", edged).withColumn(
        "grams", F.concat(*[ngrams(F.col("edged"), n) for n in (3, 4, 5)], marked)).drop("edged")


def train_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", size: int = 1 << 15) -> PipelineModel | None:
    """Logistic regression from a small table of urls labelled 1 (block) or 0 (allow); unlabelled rows are left out.

    The table is computed once and kept while the model learns.  None if nothing is labelled."""
    known = (labelled.where(F.col(label_col).isNotNull())
             .select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).persist())
    try:
        if known.isEmpty():
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="counts", numFeatures=size, binary=True),
            LogisticRegression(featuresCol="counts", regParam=0.003, maxIter=40, standardization=False)
        ]).fit(features(known).select("grams", "label"))
    finally:
        known.unpersist()


def judge_urls(urls: DataFrame, model: PipelineModel | None, url_col: str = "url",
               rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` (probability to block).

    The longest fitting rule decides; without one the model does.  Without a model, urls that no rule blocks are
    allowed, and have no score.  A url that is null or has no ``://``
    has an empty host and path, fits no rule and is judged like any other.  Columns of ``urls`` named
    like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "score")
    packed = urls.select(F.col(url_col).alias("url"), F.struct(*[F.col(f"`{c}`") for c in urls.columns if c not in new]).alias("row"))
    named = features(packed, "url")
    scored = model.transform(named) if model else named
    rule, action = matching_rule("host", "path", rules)
    score = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    return scored.select("row.*", "host", "path", rule.alias("rule"),
                         F.coalesce(action, F.when(score >= threshold, "block").otherwise("allow")).alias("verdict"),
                         score.alias("score"))
