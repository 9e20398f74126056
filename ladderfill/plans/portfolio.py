"""Reports on the enriched archives: claims and driving, change between archives, input drift, corrected exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.poisson import fit_poisson
from ladderfill.operators.profile import largest_gap, running_sums
from ladderfill.plans.archives import (ESTIMATE_COLUMNS, KM, SPEED75_COLUMNS, TOTAL_COLUMNS, deployed_models,
                                       enriched_archives, feature_columns, load_archives, with_rates)
from ladderfill.plans.audits import vin_key
from ladderfill.plans.fleet import cleaned_fleet, speeding_fleet
from ladderfill.sources.readers import ARCHIVE_NAMES
from ladderfill.sources.schemas import ARCHIVE_COLUMNS
from ladderfill.sources.storage import materialize, new_run_dir


def distinct_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated rates and claims of the archives' rows; those of one archive that agree in every column count once."""
    values = [*ESTIMATE_COLUMNS.values(), *SPEED75_COLUMNS.values(), "exposure", "train_flag", "claims", "claim_cost"]
    enriched = enriched_archives(spark, base_dir).withColumns(
        {"digest": C.row_digest(ARCHIVE_COLUMNS), "claims": F.col("at_fault_bipd_all_cnt"), "claim_cost": F.col("at_fault_bipd_all_amt")})
    return enriched.select("archive", "digest", *values).groupBy("archive", "digest").agg(*[F.any_value(c).alias(c) for c in values])


def claims_by_driving_band(spark: SparkSession, base_dir: str, bands: int = 10) -> DataFrame:
    """At-fault claim frequency and cost of the archives' rows in ``bands`` ranges of each estimated rate.

    Rows of an archive that repeat in every column count once.  A row's band follows from its exact rank
    among all rows with a rate; equal rates share a band, so some bands may be absent, and rows without a
    rate form band 0.  Ranks come from running counts over distinct rates: no task sorts a whole target.
    """
    rates = ESTIMATE_COLUMNS | SPEED75_COLUMNS
    measures = ["exposure", "claims", "claim_cost"]
    distinct = materialize(spark, distinct_claims(spark, base_dir).select(*rates.values(), *measures), "claims")
    long = distinct.select(C.rows_of([F.struct(F.lit(name).alias("target"), F.nanvl(F.col(rate), F.lit(None)).alias("rate"), *measures)
                                      for name, rate in rates.items()]))
    sums = {"n": F.count(F.lit(1))} | {m: F.sum(F.coalesce(m, F.lit(0))) for m in measures}
    ranked = running_sums(long, "target", "rate", sums)
    band = F.expr(f"1 + {bands} * (n_cum - n) div n_total").cast("int")
    unrated = long.filter("rate is null").groupBy("target").agg(*[c.alias(m) for m, c in sums.items()])
    both = ranked.select("target", band.alias("band"), *sums).unionByName(unrated.withColumn("band", F.lit(0)))
    return (both.groupBy("target", "band").agg(*[F.sum(m).alias(m) for m in sums])
            .withColumn("frequency", C.ratio("claims", "exposure")).withColumn("severity", C.ratio("claim_cost", "claims")))


LADDER_INPUTS = [specs.rate_name(k, lv) for k in specs.KINDS for lv in specs.ARCHIVE_LEVELS]
SPEEDING_INPUTS = ["seconds_over80_per_km", "meters_over80_per_km", "distance_per_trip", "mean_speed"]


def scoring_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model input's distribution in each archive against the fleet that its model was fitted on.

    ``shift`` is the largest distance between the two distributions: 0 if they are equal, 1 if they do not
    overlap.  Archives count as delivered, repeats and all distances included.
    """
    def long(rows: DataFrame, values: dict, *keep: str) -> DataFrame:
        return rows.select(*keep, C.rows_of([F.struct(F.lit(n).alias("input"), F.nanvl(v.cast("double"), F.lit(None)).alias("value"))
                                             for n, v in values.items()]))

    fitted = long(cleaned_fleet(spark, base_dir), {n: F.col(n) for n in LADDER_INPUTS}).unionByName(
        long(speeding_fleet(spark, base_dir), {n: F.col(n) for n in SPEEDING_INPUTS}))
    scored = long(with_rates(load_archives(spark, base_dir)), {n: feature_columns()[n] for n in LADDER_INPUTS + SPEEDING_INPUTS}, "archive")
    fitted = fitted.withColumn("archive", F.explode(F.array(*map(F.lit, ARCHIVE_NAMES)))).withColumn("fitted", F.lit(True))
    rows = fitted.unionByName(scored.withColumn("fitted", F.lit(False))).withColumn("pair", F.concat_ws("/", "archive", "input"))
    is_fitted = F.col("fitted")
    value = F.col("value")
    counts = rows.groupBy("pair").agg(
        F.count(F.when(is_fitted, value)).alias("n_fitted"), F.count(F.when(~is_fitted, value)).alias("n_scored"),
        F.count_if(~is_fitted & value.isNull()).alias("n_missing"),
        F.avg(F.when(is_fitted, value)).alias("mean_fitted"), F.avg(F.when(~is_fitted, value)).alias("mean_scored"))
    grid = spark.createDataFrame([(a, n, f"{a}/{n}") for a in ARCHIVE_NAMES for n in LADDER_INPUTS + SPEEDING_INPUTS],
                                 "archive string, input string, pair string")
    return (grid.join(counts, "pair", "left").join(largest_gap(rows, "pair", "value", is_fitted), "pair", "left")
            .fillna(0, ["n_fitted", "n_scored", "n_missing"])
            .select("archive", "input", "n_fitted", "n_scored", "n_missing", "mean_fitted", "mean_scored", F.col("gap").alias("shift")))


def brake_export_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive rows whose braking 4.72 seconds earlier exports took from the wrong segment's model.

    Those exports chose the segment by the 5.0 rate (``lo``), though the models were fitted on segments of the
    4.5 rate (``hi``).  Lists every model row for which the two choices differ, with both estimates.
    """
    t = specs.THRESHOLD_BY_NAME["brake_ge472"]
    model = deployed_models(spark, base_dir)[t.name]
    cols = feature_columns()
    hi, lo = cols[t.hi], cols[t.lo]
    found = []
    for name, m in (("exported", model.with_split_feature(t.lo)), ("corrected", model)):
        found += [m.segment_col(cols).alias(f"{name}_segment"), m.predict_col(cols).alias(f"{name}_p")]
    rows = (with_rates(load_archives(spark, base_dir)).filter(C.regime(hi, lo) == C.MODEL)
            .select("archive", "vin", "score_dt", KM, hi.alias("hi"), lo.alias("lo"), *found)
            .filter("exported_segment <> corrected_segment"))
    return rows.select("archive", "vin", "score_dt", "hi", "lo", "exported_segment", "corrected_segment",
                       *[C.to_total(C.clamp(f"{name}_p", "lo", "hi"), KM, 1000).alias(f"{name}_seconds") for name in ("exported", "corrected")])


# The meters over 75 mph nearly repeat the seconds and would leave both coefficients undetermined.
CLAIM_FEATURES = ESTIMATE_COLUMNS | {"seconds_over75": SPEED75_COLUMNS["seconds_over75"]}


def claim_frequency_model(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """How much each estimated driving rate adds to the at-fault claim frequency.

    A Poisson model of the claims with the exposure as offset, fitted on the rows with ``train_flag`` 1.  Its
    terms are stored at ``path`` with their ``position``, the order of the features.  ``<path>_check`` holds the
    modelled and recorded claims of the rows with ``train_flag`` 0.  Returns the stored terms.
    """
    path = path or f"{new_run_dir(spark, 'claim-frequency')}/model"
    known = [F.nanvl(F.col(c), F.lit(None)).alias(name) for name, c in CLAIM_FEATURES.items()]
    rows = (distinct_claims(spark, base_dir).select("train_flag", "claims", F.nanvl("exposure", F.lit(None)).alias("exposure"), *known)
            .filter("exposure > 0 and claims >= 0").dropna(subset=list(CLAIM_FEATURES)))
    rows = materialize(spark, rows, "claim-rows")
    fit = fit_poisson(rows.filter("train_flag = 1"), list(CLAIM_FEATURES), "claims", "exposure")
    terms = [(i, name, estimate, error, fit.n, fit.events)
             for i, (name, estimate, error) in enumerate(zip(["intercept", *CLAIM_FEATURES], fit.estimates, fit.std_errors))]
    spark.createDataFrame(terms, "position int, term string, estimate double, std_error double, n_rows long, claims long").write.parquet(path)
    modelled = F.col("exposure") * F.exp(C.linear(fit.estimates[0], fit.estimates[1:], list(CLAIM_FEATURES)))
    (rows.filter("train_flag = 0").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(modelled).alias("modelled_claims"), F.sum("claims").alias("claims"))
     .write.parquet(f"{path}_check"))
    return spark.read.parquet(path).select("term", "estimate", "std_error", "n_rows", "claims")


def driving_change_by_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the estimated driving rates of every vehicle in both archives changed from spring to autumn.

    A rate is the vehicle's estimated total over its distance, from its rows with both.  Case and padding of a
    vin do not matter; rows of one archive that are equal but for those count once.  Unpaired devices are left out.
    """
    columns = ["vin_key", *[c for c in ARCHIVE_COLUMNS if c != "vin"]]
    rows = enriched_archives(spark, base_dir).withColumn("vin_key", vin_key(F.col("vin"))).filter(F.col("vin_key") != specs.PLACEHOLDER_VIN)
    once = rows.select("archive", "vin_key", C.row_digest(columns).alias("digest"), KM, *TOTAL_COLUMNS.values()).groupBy(
        "archive", "vin_key", "digest").agg(*[F.any_value(c).alias(c) for c in (KM, *TOTAL_COLUMNS.values())])
    sums = []
    for target, total in TOTAL_COLUMNS.items():
        for archive in ARCHIVE_NAMES:
            counted = (F.col("archive") == archive) & (F.col(KM) > 0) & F.col(total).isNotNull()
            sums += [F.sum(F.when(counted, F.col(c))).alias(f"{archive}_{kind}_{target}") for kind, c in (("km", KM), ("total", total))]
    both = once.groupBy("vin_key").agg(F.count_distinct("archive").alias("archives"), *sums).filter(F.col("archives") == len(ARCHIVE_NAMES))
    structs = []
    for target in TOTAL_COLUMNS:
        per = 1000.0 if target in ESTIMATE_COLUMNS else 1.0
        km = {a: F.col(f"{a}_km_{target}") for a in ARCHIVE_NAMES}
        structs.append(F.struct(F.lit(target).alias("target"), *[F.coalesce(km[a], F.lit(0.0)).alias(f"{a}_km") for a in ARCHIVE_NAMES],
                                *[C.per_distance(f"{a}_total_{target}", km[a], per).alias(f"{a}_rate") for a in ARCHIVE_NAMES]))
    return both.select("vin_key", C.rows_of(structs)).withColumn("change", F.col("autumn_rate") - F.col("spring_rate"))
