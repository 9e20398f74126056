"""Data audits run before modelling or enrichment: completeness, ladders, repeats, identifiers, lateness.

Each audit is one or two partial aggregations over the whole table and returns a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.plans.fleet import FLEET_KEYS, fleet_versions
from ladderfill.sources.readers import (
    archive_paths,
    file_problems,
    read_archives,
    read_fleet_months,
    read_target_fleet,
    schema_problems,
)
from ladderfill.sources.schemas import ARCHIVE_SCHEMA, FLEET_MEASURES


def _present(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _all_present(df: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _present(F.col(c), df.schema[c].dataType)
    return cond


def fleet_row_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered, current, complete and inside the distance filter, from one keyed aggregation."""
    kv = fleet_versions(read_fleet_months(spark, base_dir))
    km = C.to_km("MetersDistanceTraveled")
    valid = F.col("valid")
    agg = kv.agg(
        F.sum("delivered").alias("loaded"),
        F.count_if(valid).alias("current"),
        F.count_if(valid & _all_present(kv, FLEET_MEASURES)).alias("complete"),
        F.count_if(valid & C.within(km, specs.KM_LOW, specs.KM_HIGH)).alias("distance"))
    checks = ["loaded", "current", "complete", "distance"]
    long = agg.select(F.col("loaded").alias("_loaded"), C.rows_of(
        [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n")) for c in checks]))
    return long.select("check", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                       F.try_divide(F.col("n").cast("double"), F.col("_loaded").cast("double")).alias("share"))


def complete_case_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows as delivered and rows without any missing value, per fleet table."""
    parts = []
    for name, df in (("fleet_months", read_fleet_months(spark, base_dir)),
                     ("target_fleet", read_target_fleet(spark, base_dir))):
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(_all_present(df, df.columns)).alias("complete"))
                     .select(F.lit(name).alias("table_name"), "rows", "complete"))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "rows", "complete",
                      F.try_divide(F.col("complete").cast("double"), F.col("rows").cast("double")).alias("share"))


def _violates(counters: list[str]) -> Column:
    """True when some adjacent pair of rungs, both present, has more seconds at the higher threshold."""
    out = F.lit(False)
    for lower, upper in zip(counters, counters[1:]):
        lo_c, up_c = F.col(lower), F.col(upper)
        out = out | F.coalesce(lo_c.isNotNull() & up_c.isNotNull() & (up_c > lo_c), F.lit(False))
    return out


def ladder_monotonicity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and family: delivered rows and rows whose ladder increases somewhere.

    A row violates when an adjacent pair of rungs, both present, has more seconds at the higher
    threshold; missing counters are skipped.
    """
    sources = [
        ("fleet_months", read_fleet_months(spark, base_dir), specs.LEVELS, specs.fleet_counter),
        ("target_fleet", read_target_fleet(spark, base_dir), specs.TARGET_FLEET_LEVELS, specs.fleet_counter),
    ]
    for name in ("spring", "autumn"):
        sources.append((f"archive_{name}", _raw_archive(spark, base_dir, name), specs.ARCHIVE_LEVELS,
                        specs.archive_counter))
    outs = []
    for table, df, levels, counter in sources:
        structs = [F.struct(F.lit(k).alias("family"), _violates([counter(k, lv) for lv in levels]).alias("bad"))
                   for k in specs.KINDS]
        outs.append(df.select(F.lit(table).alias("table_name"), C.rows_of(structs)))
    long = outs[0]
    for o in outs[1:]:
        long = long.unionByName(o)
    agg = long.groupBy("table_name", "family").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.count_if("bad").alias("violating"))
    return agg.select("table_name", "family", "rows", "violating",
                      F.try_divide(F.col("violating").cast("double"), F.col("rows").cast("double")).alias("share"))


def late_fleet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract month: distinct rows, rows arriving 7 and 30 days late, restated vehicles, worst delay.

    Times are absolute (UTC); the month closes at 00:00 on the first day of the next month.
    """
    distinct = read_fleet_months(spark, base_dir).dropDuplicates()
    month_end = F.unix_date(F.add_months(F.col("fleet_month"), 1)).cast("double") * F.lit(86400.0)
    delay_days = (F.unix_micros("received_at").cast("double") / F.lit(1e6) - month_end) / F.lit(86400.0)
    per_key = distinct.groupBy(*FLEET_KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(delay_days >= 7).alias("late_7d"), F.count_if(delay_days >= 30).alias("late_30d"),
        F.max(delay_days).alias("max_delay"))
    return per_key.groupBy("fleet_month").agg(
        F.sum("versions").alias("rows"), F.sum("late_7d").alias("late_7d"), F.sum("late_30d").alias("late_30d"),
        F.count_if(F.col("versions") > 1).alias("restated_keys"), F.max("max_delay").alias("max_delay_days"))


def keyed_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct vehicle of both fleets with its stable hash bucket and split."""
    parts = []
    for name, df in (("fleet_months", read_fleet_months(spark, base_dir)),
                     ("target_fleet", read_target_fleet(spark, base_dir))):
        parts.append(df.select(F.lit(name).alias("fleet"), "vehicle_id").distinct())
    ids = parts[0].unionByName(parts[1])
    bucket = C.key_bucket("vehicle_id", specs.SPLIT_SEED, specs.SPLIT_MODULUS)
    return ids.select("fleet", "vehicle_id", bucket.alias("bucket"),
                      F.when(bucket < specs.SPLIT_TRAIN_BELOW, F.lit("train")).otherwise(F.lit("test")).alias("split"))


# ---------------------------------------------------------------- archives

_WS_EDGES = r"^\s+|\s+$"


def vin_key(vin: Column) -> Column:
    """Vehicle key: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(vin, _WS_EDGES, ""))


def _raw_archive(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = archive_paths(base_dir)[name]
    df = spark.read.parquet(path)
    problems = schema_problems(df.schema, ARCHIVE_SCHEMA)
    if problems:
        raise ValueError(f"{path}: required columns fail: {problems[:10]}")
    return df


def archive_repeat_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive: rows, distinct rows over every delivered column, repeats, distinct (vin, score_dt) keys
    and placeholder rows."""
    outs = []
    for name in ("spring", "autumn"):
        df = _raw_archive(spark, base_dir, name)
        # Rows meet by the digest of all their columns, so only the digest is shuffled.
        whole_row = F.md5(F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}))
        placeholder = F.regexp_replace(F.col("vin"), _WS_EDGES, "") == F.lit(specs.PLACEHOLDER_VIN)
        rows = (df.groupBy(whole_row.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"),
                                              F.max(placeholder.cast("int")).alias("_ph"))
                .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                     F.sum(F.col("_copies") * F.col("_ph")).alias("placeholder_rows"))
                .select(F.lit(name).alias("archive"), "*"))
        keys = (df.select("vin", "score_dt").distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
                .select(F.lit(name).alias("archive"), "distinct_keys"))
        outs.append(rows.join(keys, "archive"))
    out = outs[0].unionByName(outs[1])
    return out.select("archive", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                      F.col("distinct_keys").cast("bigint"),
                      F.coalesce(F.col("placeholder_rows"), F.lit(0)).cast("bigint").alias("placeholder_rows"))


def vin_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive: placeholder, padded, lower-case and wrong-length vehicle identifiers."""
    df = read_archives(spark, archive_paths(base_dir)).select("archive", "vin")
    trimmed = F.regexp_replace(F.col("vin"), _WS_EDGES, "")
    return df.groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(trimmed == F.lit(specs.PLACEHOLDER_VIN)).alias("placeholder"),
        F.count_if(F.col("vin") != trimmed).alias("padded"),
        F.count_if(F.col("vin").rlike("[a-z]")).alias("lower"),
        F.count_if(F.char_length(trimmed) != 17).alias("bad_length"))


def approx_distinct_vins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct vehicle keys per archive and for both together (HyperLogLog++ sketches)."""
    df = read_archives(spark, archive_paths(base_dir)).select("archive", vin_key(F.col("vin")).alias("k"))
    agg = df.rollup("archive").agg(F.approx_count_distinct("k", 0.01).alias("approx_vins"),
                                   F.count(F.lit(1)).alias("exact_rows"))
    return agg.select(F.coalesce(F.col("archive"), F.lit("both")).alias("scope"),
                      F.col("approx_vins").cast("bigint"), "exact_rows")


VALIDATION_SCHEMA = T.StructType([T.StructField("archive", T.StringType()),
                                  T.StructField("column_name", T.StringType()),
                                  T.StructField("status", T.StringType())])


def archive_schema_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archive's columns against the 183 required ones: ok, type_mismatch, missing or extra.

    A required column is ok when every file of the archive has it with its type.
    """
    rows = []
    for name, path in archive_paths(base_dir).items():
        found = spark.read.parquet(path)
        failed = {column: problem for _, column, problem in file_problems(spark, found.inputFiles(), ARCHIVE_SCHEMA)}
        rows += [(name, c, failed.get(c, "ok")) for c in ARCHIVE_SCHEMA.names]
        rows += [(name, c, "extra") for c in found.columns if c not in ARCHIVE_SCHEMA.names]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)
