"""Archive enrichment: back-fill the six missing counters of wide insurance archives.

Archives carry 183 shared columns, of which only 13 feed the computation; the rest pass through
untouched.  Enrichment is a pure projection (rates, rules, segment models, clamping, totals) with
no shuffle, so it streams, resumes from a checkpoint and scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.models import TargetModel, compile_models
from ladderfill.plans.fleet import route, threshold_struct
from ladderfill.plans.training import train_imputation_models
from ladderfill.sources.readers import (WHOLE_BYTES, archive_paths, read_archive, read_archives,
                                        read_imputation_models)
from ladderfill.sources.schemas import ARCHIVE_COLUMNS, ARCHIVE_FIELDS
from ladderfill.sources.sinks import read_back_delimited, write_delimited
from ladderfill.sources.storage import exists, new_run_dir, write_whole

KM = "KMDistanceTraveled"
RATE_APPENDED = [specs.archive_rate_name(k, lv) for k in specs.KINDS for lv in specs.ARCHIVE_LEVELS]
SPEED80_APPENDED = ["PerKMSecondsOverMph80", "PerKMMetersOverMph80"]
# Threshold estimates in export order: acceleration 3.61 and 4.72, then braking 3.61 and 4.72.
THRESHOLD_ORDER = ["acc_ge361", "acc_ge472", "brake_ge361", "brake_ge472"]
ESTIMATE_COLUMNS = {t: specs.archive_rate_name(specs.THRESHOLD_BY_NAME[t].kind, specs.THRESHOLD_BY_NAME[t].level)
                    for t in THRESHOLD_ORDER}
SPEED75_COLUMNS = {"seconds_over75": "PerKMSecondsOverMph75", "meters_over75": "PerKMMetersOverMph75"}
# Restored totals in export order: 3.61 acceleration and braking, then 4.72, then the 75 mph pair.
TOTAL_COLUMNS = {"acc_ge361": "secondsaccmeterpersecsquaredge361", "brake_ge361": "secondsbrakemeterpersecsquaredge361",
                 "acc_ge472": "secondsaccmeterpersecsquaredge472", "brake_ge472": "secondsbrakemeterpersecsquaredge472",
                 "seconds_over75": "secondsovermph75", "meters_over75": "metersovermph75"}
APPENDED = ([KM] + RATE_APPENDED + SPEED80_APPENDED + list(ESTIMATE_COLUMNS.values())
            + list(SPEED75_COLUMNS.values()) + list(TOTAL_COLUMNS.values()))
ENRICHED_COLUMNS = ARCHIVE_COLUMNS + APPENDED
assert len(ENRICHED_COLUMNS) == 206
ENRICHED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ARCHIVE_FIELDS]
                               + [T.StructField(n, T.DoubleType(), True) for n in APPENDED])
RETURNED_COLUMNS = ["vin", "score_dt", "idl", "garage_zip"] + APPENDED


def load_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both archives, tagged ``spring`` / ``autumn``, on the 183 shared columns, repeats kept."""
    return read_archives(spark, archive_paths(base_dir))


def deployed_models(spark: SparkSession, base_dir: str) -> dict[str, TargetModel]:
    return compile_models(read_imputation_models(spark, base_dir))


def with_rates(df: DataFrame) -> DataFrame:
    """Append km, the eight rung rates per 1,000 km and the two 80 mph rates per km."""
    km = C.to_km("meterstotaldistance")
    rates = [C.per_distance(specs.archive_counter(k, lv), F.col(KM), 1000).alias(specs.archive_rate_name(k, lv))
             for k in specs.KINDS for lv in specs.ARCHIVE_LEVELS]
    return df.withColumn(KM, km).select(
        "*", *rates,
        C.per_distance("secondsovermph80", F.col(KM), 1).alias("PerKMSecondsOverMph80"),
        C.per_distance("metersovermph80", F.col(KM), 1).alias("PerKMMetersOverMph80"))


def feature_columns() -> Mapping[str, Column]:
    """Model feature names resolved against an archive that has :func:`with_rates` applied."""
    cols = {specs.rate_name(k, lv): F.col(specs.archive_rate_name(k, lv))
            for k in specs.KINDS for lv in specs.ARCHIVE_LEVELS}
    cols.update({"seconds_over80_per_km": F.col("PerKMSecondsOverMph80"),
                 "meters_over80_per_km": F.col("PerKMMetersOverMph80"),
                 "distance_per_trip": F.col("DistancePerTrip").cast("double"),
                 "mean_speed": F.col("meanavespeed").cast("double")})
    return cols


def speeding_estimate(name: str, models: Mapping[str, TargetModel]) -> Column:
    """Unclamped rate of a 75 mph counter; null when any feature is null."""
    return models[name].predict_col(feature_columns())


def speeding_floor_col(name: str, p: Column, floor: str | None) -> Column:
    """Optionally keep a 75 mph estimate from falling below 0 or below the recorded 80 mph rate.

    The 75 mph counter can never be smaller than the 80 mph one, nor negative; by default the
    linear estimate is left as it is.
    """
    if floor is None:
        return p
    if floor == "zero":
        bound = F.lit(0.0)
    elif floor == "counter80":
        bound = feature_columns()[specs.SPEEDING_BY_NAME[name].rate80]
    else:
        raise ValueError("speeding floor is None, 'zero' or 'counter80'")
    return F.when(p < bound, bound).otherwise(p)


def add_estimates(rated: DataFrame, models: Mapping[str, TargetModel], targets=None,
                  on_invalid: str = "keep", speeding_floor: str | None = None) -> DataFrame:
    """Append the per-km estimate columns of the named targets (all six by default), in order.

    Regime, segment and each segment's line are computed once per target in one projection and
    referred to by name in the next, so no rule is repeated inside another.
    """
    targets = targets or THRESHOLD_ORDER + list(SPEED75_COLUMNS)
    cols = feature_columns()
    first, second, final, scratch = [], [], [], []
    for name in targets:
        if name not in ESTIMATE_COLUMNS:
            final.append(speeding_floor_col(name, speeding_estimate(name, models), speeding_floor)
                         .alias(SPEED75_COLUMNS[name]))
            continue
        t, m = specs.THRESHOLD_BY_NAME[name], models[name]
        reg, seg, p = f"_reg_{name}", f"_seg_{name}", f"_p_{name}"
        first += [C.regime(cols[t.hi], cols[t.lo]).alias(reg), m.segment_col(cols).alias(seg)]
        choice = None
        for s_name, line in m.segment_lines(cols).items():
            lin = f"_lin_{name}_{s_name}"
            first.append(line.alias(lin))
            scratch.append(lin)
            hit = F.col(seg) == F.lit(s_name)
            choice = F.when(hit, F.col(lin)) if choice is None else choice.when(hit, F.col(lin))
        second.append(choice.alias(p))
        scratch += [reg, seg, p]
        final.append(C.estimate(reg, cols[t.hi], cols[t.lo], p).alias(ESTIMATE_COLUMNS[name]))
    staged = rated.select("*", *first) if first else rated
    if on_invalid == "drop":
        for name in targets:
            if name in ESTIMATE_COLUMNS:
                staged = staged.filter(F.col(f"_reg_{name}") != F.lit(C.INVALID))
    elif on_invalid != "keep":
        raise ValueError("on_invalid is 'keep' or 'drop'")
    staged = staged.select("*", *second) if second else staged
    return staged.select("*", *final).drop(*scratch)


def add_totals(df: DataFrame) -> DataFrame:
    out = []
    for name, total in TOTAL_COLUMNS.items():
        if name in ESTIMATE_COLUMNS:
            out.append(C.to_total(ESTIMATE_COLUMNS[name], KM, 1000).alias(total))
        else:
            out.append(C.to_total(SPEED75_COLUMNS[name], KM, 1).alias(total))
    return df.select("*", *out)


def enrich(archives: DataFrame, models: Mapping[str, TargetModel], on_invalid: str = "keep",
           speeding_floor: str | None = None) -> DataFrame:
    """The 206 enriched columns: the 183 archive columns unchanged, then the 23 appended doubles.

    Columns the input carries besides the 183 (such as an archive tag) stay between the two.
    A narrow projection: no row is dropped (invalid rows get null estimates) and nothing shuffles.
    Works on a streaming DataFrame as well.  ``on_invalid="drop"`` instead removes rows that some
    threshold target cannot score, as a filter-and-union workflow loses them.  ``speeding_floor``
    ("zero" or "counter80") bounds the 75 mph estimates from below.
    """
    return add_totals(add_estimates(with_rates(archives), models, on_invalid=on_invalid,
                                    speeding_floor=speeding_floor))


def enriched_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(load_archives(spark, base_dir), deployed_models(spark, base_dir))


def enrich_archives(spark: SparkSession, base_dir: str, output: str | None = None, mode: str = "errorifexists",
                    archives: Mapping[str, str] | None = None, fmt: str = "parquet", sep: str = "|") -> DataFrame:
    """Enrich archives and export the 206 columns pipe-delimited with a header.

    ``archives`` names any number of archives and their paths, Parquet or (``fmt="delimited"``) text with
    a header; by default the two archives of ``base_dir``, which also holds the models.
    Returns vin, score_dt, idl, garage_zip and the 23 appended columns for every archive row.
    """
    source = read_archives(spark, archives or archive_paths(base_dir), fmt=fmt, sep=sep)
    enriched = enrich(source, deployed_models(spark, base_dir))
    write_delimited(enriched.drop("archive"), output or f"{new_run_dir(spark, 'enrich')}/export",
                    sep="|", header=True, mode=mode)
    return enriched.select(*RETURNED_COLUMNS)


def export_and_read_back(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Write the 206 columns as delimited text and return vin, score_dt, idl, garage_zip and the appended ones from it.

    The input is read and enriched once.  Part files stay small enough to be read back in one pass.
    """
    write_delimited(enriched, path, sep="|", header=True, file_bytes=WHOLE_BYTES)
    return read_back_delimited(spark, path, ENRICHED_SCHEMA, sep="|").select(*RETURNED_COLUMNS)


def enrich_delimited_archives(spark: SparkSession, files: Sequence[str], models: Mapping[str, TargetModel],
                              output: str | None = None) -> DataFrame:
    """Enrich pipe-delimited archive files, any number of them, and export the 206 columns as one table.

    Each file has a header and its own column order.  One that lacks a required column stops the job before
    anything is written.  Text keeps every character, line breaks and quotes included.  Returns vin,
    score_dt, idl, garage_zip and the 23 appended columns for every row of every file, read from the export.
    """
    enriched = enrich(read_archive(spark, files, fmt="delimited"), models)
    return export_and_read_back(spark, enriched, output or f"{new_run_dir(spark, 'enrich')}/export")


def export_enriched_delimited(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the enriched export and read it back with its schema: the round trip must be exact."""
    return export_and_read_back(spark, enriched_archives(spark, base_dir).drop("archive"),
                                output or f"{new_run_dir(spark, 'export')}/export")


def union_archives(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Union both archives on the 183 shared columns, write it, and return a projection of it."""
    union = load_archives(spark, base_dir).drop("archive")
    path = output or f"{new_run_dir(spark, 'union')}/union"
    union.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        "vin", "counttotaltrips", "score_dt", "idl", "train_flag", "exposure", "first_claim_date",
        "garage_zip", "pd_cnt", "meterstotaldistance", "DistancePerTrip", "daysbtwfirstandlasttripinclusive")


# ---------------------------------------------------------------- long scoring tables

def threshold_scores(archives: DataFrame, models: Mapping[str, TargetModel]) -> DataFrame:
    """One row per archive row and threshold target: hi, lo, regime, segment and the clamped estimate."""
    rated = with_rates(archives)
    cols = feature_columns()
    structs = []
    for n in THRESHOLD_ORDER:
        t = specs.THRESHOLD_BY_NAME[n]
        structs.append(threshold_struct(t, cols[t.hi], cols[t.lo], None, models[n], dict(cols)))
    long = route(rated.select("archive", "vin", "score_dt", KM, C.rows_of(structs)))
    return long.select("archive", "vin", "score_dt", "target", "hi", "lo", "regime", "segment", "p",
                       "estimate_rate", C.to_total("estimate_rate", KM, 1000).alias("estimate_seconds"))


def speeding_scores(archives: DataFrame, models: Mapping[str, TargetModel]) -> DataFrame:
    """One row per archive row and 75 mph target: the unclamped rate and restored total."""
    rated = with_rates(archives)
    structs = [F.struct(F.lit(n).alias("target"), speeding_estimate(n, models).alias("estimate_rate"),
                        F.col(specs.SPEEDING_BY_NAME[n].archive_counter80).cast("double").alias("recorded80"))
               for n in SPEED75_COLUMNS]
    long = rated.select("archive", "vin", "score_dt", KM, C.rows_of(structs))
    return long.select("archive", "vin", "score_dt", "target", "estimate_rate",
                       C.to_total("estimate_rate", KM, 1).alias("estimate_total"), "recorded80")


def score_threshold_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive row times the four threshold targets: bounds, regime, segment, clamped rate and seconds."""
    s = threshold_scores(load_archives(spark, base_dir), deployed_models(spark, base_dir))
    return s.select("archive", "vin", "score_dt", "target", "hi", "lo", "regime", "segment",
                    "estimate_rate", "estimate_seconds")


def score_speeding_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive row times the two 75 mph targets: unclamped rate per km and restored total."""
    s = speeding_scores(load_archives(spark, base_dir), deployed_models(spark, base_dir))
    return s.select("archive", "vin", "score_dt", "target", "estimate_rate", "estimate_total")


def archive_regime_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero, match and invalid shares over all rows; segment and out-of-range shares over model rows."""
    s = threshold_scores(load_archives(spark, base_dir), deployed_models(spark, base_dir))
    reg, model = F.col("regime"), F.col("regime") == C.MODEL
    agg = s.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(reg == C.ZERO).alias("_z"),
        F.count_if(reg == C.MATCH).alias("_m"), F.count_if(reg == C.INVALID).alias("_i"),
        F.count_if(model).alias("_n"), F.count_if(model & (F.col("segment") == C.SMALL)).alias("_s"),
        F.count_if(model & (F.col("segment") == C.LARGE)).alias("_l"),
        F.count_if(model & ((F.col("p") > F.col("hi")) | (F.col("p") < F.col("lo")))).alias("_o"))

    def share(num: str, den: str) -> Column:
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return agg.select("target", "n_rows", share("_z", "n_rows").alias("zero_share"),
                      share("_m", "n_rows").alias("match_share"), share("_i", "n_rows").alias("invalid_share"),
                      share("_s", "_n").alias("small_share"), share("_l", "_n").alias("large_share"),
                      share("_o", "_n").alias("out_of_range_share"))


def speeding_consistency_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 75 mph target: estimates that are negative or below the recorded 80 mph counter."""
    s = speeding_scores(load_archives(spark, base_dir), deployed_models(spark, base_dir))
    below = F.col("recorded80").isNotNull() & (F.col("estimate_total") < F.col("recorded80"))
    agg = s.groupBy("target").agg(F.count("estimate_total").alias("n"),
                                  F.count_if(F.col("estimate_total") < 0).alias("negative"),
                                  F.count_if(below).alias("below_80"))
    return agg.select("target", "n", "negative", "below_80",
                      F.try_divide(F.col("below_80").cast("double"), F.col("n").cast("double")).alias("share_below_80"))


def imputed_totals_by_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive and target: rows, scored rows, the restored total and rows per regime."""
    archives = load_archives(spark, base_dir)
    models = deployed_models(spark, base_dir)
    th = threshold_scores(archives, models).select("archive", "target", "regime",
                                                   F.col("estimate_seconds").alias("total"))
    sp = speeding_scores(archives, models).select("archive", "target", F.lit(None).cast("string").alias("regime"),
                                                  F.col("estimate_total").alias("total"))
    both = th.unionByName(sp)
    reg = F.col("regime")
    agg = both.groupBy("archive", "target").agg(
        F.count(F.lit(1)).alias("rows"), F.count("total").alias("scored"), F.sum("total").alias("total"),
        *[F.count_if(reg == r).alias(f"n_{r}") for r in C.REGIMES])
    is_speed = F.col("target").isin(*SPEED75_COLUMNS)
    return agg.select("archive", "target", "rows", "scored", "total",
                      *[F.when(~is_speed, F.col(f"n_{r}")).alias(f"n_{r}") for r in C.REGIMES])


QUARANTINE_COLUMNS = ["archive", "vin", "score_dt", "target", "reason"]


def quarantine_reasons(archives: DataFrame) -> DataFrame:
    """One row per archive row and threshold target that no rule or model can score, with the reason."""
    rated = with_rates(archives)
    cols = feature_columns()
    structs = []
    for n in THRESHOLD_ORDER:
        t = specs.THRESHOLD_BY_NAME[n]
        hi, lo = cols[t.hi], cols[t.lo]
        reason = (F.when(hi.isNull() | F.isnan(hi), F.lit("hi_missing"))
                  .when(hi < 0, F.lit("hi_negative"))
                  .when((hi > 0) & (lo.isNull() | F.isnan(lo)), F.lit("lo_missing")))
        structs.append(F.struct(F.lit(n).alias("target"), reason.alias("reason")))
    long = rated.select("archive", "vin", "score_dt", C.rows_of(structs))
    return long.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine_invalid_archive_rows(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the unscorable (row, target) pairs to their own table and return it.

    The enriched export keeps these rows with null estimates; this table says why.
    """
    path = output or f"{new_run_dir(spark, 'quarantine')}/quarantine"
    quarantine_reasons(load_archives(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- two-stage run with a checkpoint

STAGE_ONE_TARGETS = ["acc_ge361", "brake_ge361", "acc_ge472"]
STAGE_TWO_TARGETS = ["brake_ge472", "seconds_over75", "meters_over75"]


def enrich_in_stages(spark: SparkSession, archives: DataFrame, models: Mapping[str, TargetModel],
                     work_dir: str) -> str:
    """Enrich in two stages through a stored table; a rerun resumes after the last complete stage.

    Stage one stores the union with its rates and the three 3.61 and acceleration 4.72 estimates;
    stage two reads that table back and adds the rest.  Each stage's table appears in one step once
    it is complete, so a run stopped inside a stage redoes just that stage and nobody reads half a
    table.  Returns the path of the final 206-column table.
    """
    stage1, final = f"{work_dir}/stage1", f"{work_dir}/enriched"
    if not exists(spark, stage1):
        write_whole(spark, add_estimates(with_rates(archives), models, STAGE_ONE_TARGETS), stage1)
    if not exists(spark, final):
        staged = spark.read.parquet(stage1)
        done = add_totals(add_estimates(staged, models, STAGE_TWO_TARGETS))
        write_whole(spark, done.select(*ENRICHED_COLUMNS), final)
    return final


def checkpoint_restart_enrichment(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Enrich both archives in two stages through a stored table, resuming a stopped run."""
    final = enrich_in_stages(spark, load_archives(spark, base_dir).drop("archive"),
                             deployed_models(spark, base_dir), work_dir or new_run_dir(spark, "staged_enrich"))
    return spark.read.parquet(final).select(*RETURNED_COLUMNS)


def enrich_with_trained_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the six models on the fleets, store them, and enrich both archives with the stored models.

    The whole lifecycle in one job: the scoring step reads the model table back from storage, as a
    separate scoring job would.  A segment too thin to fit takes its target's fit over both segments.
    """
    models = compile_models(train_imputation_models(spark, base_dir, fallback="pooled"))
    return enrich(load_archives(spark, base_dir), models).select(*RETURNED_COLUMNS)
