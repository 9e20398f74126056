"""Whether estimating a counter from its neighbours works on the archives, tested on counters they do have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.least_squares import fit_groups
from ladderfill.operators.profile import regression_metrics
from ladderfill.plans.archives import KM, feature_columns, load_archives, with_rates
from ladderfill.plans.fleet import RATE_COLUMNS, cleaned_fleet
from ladderfill.sources.readers import ARCHIVE_NAMES

#: The hidden rung and the rungs recorded around it, lower threshold (higher rate) first.
HIDDEN_LEVELS = {"40": ("35", "45"), "45": ("40", "50")}
COHORTS = ("holdout", *ARCHIVE_NAMES)


def hidden_threshold_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the 4.0 and 4.5 m/s² rates estimated from their neighbours, per target and cohort.

    Archives lack the counters that the production models estimate, so nobody can compare those.  They do have
    these: one line per target is fitted on the fleet's training vehicles and tried on its test vehicles
    (``holdout``) and on each archive.  If the archives' errors are like the holdout's, the method carries over.
    """
    def long(rows: DataFrame, rates: dict, *keep: str) -> DataFrame:
        structs = [F.struct(F.lit(f"{kind}_ge{level}").alias("target"), *[
                       rates[specs.rate_name(kind, lv)].alias(name) for name, lv in (("hi", hi), ("lo", lo), ("label", level))])
                   for kind in specs.KINDS for level, (hi, lo) in HIDDEN_LEVELS.items()]
        return rows.select(*keep, C.rows_of(structs)).filter("hi > 0 and hi <> lo and label is not null")

    fleet = long(cleaned_fleet(spark, base_dir), {c: F.col(c) for c in RATE_COLUMNS}, "split")
    lines = {f.group[0]: C.linear(f.intercept, f.coefficients, ["hi", "lo"])
             for f in fit_groups(fleet.filter("split = 'train'"), ["target"], ["hi", "lo"], "label") if f.ok}
    archives = with_rates(load_archives(spark, base_dir)).filter(C.within(KM, specs.KM_LOW, specs.KM_HIGH))
    tried = fleet.filter("split = 'test'").drop("split").withColumn("cohort", F.lit("holdout")).unionByName(
        long(archives, feature_columns(), "archive").withColumnRenamed("archive", "cohort"))
    p = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("target") == t, line) for t, line in lines.items()])
    grid = spark.createDataFrame([(f"{kind}_ge{level}", c) for kind in specs.KINDS for level in HIDDEN_LEVELS for c in COHORTS],
                                 "target string, cohort string")
    found = regression_metrics(tried.withColumn("p", p), grid.columns, "label", "p")
    return grid.join(F.broadcast(found), grid.columns, "left").fillna(0, "n")
