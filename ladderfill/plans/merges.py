"""Keyed tables maintained by upserts: the current training fleet and the enriched archive.

Both are partitioned by month and replace only the partitions a batch touches.  Both are idempotent:
replaying a batch, or rerunning with the same input, leaves the table as it was, and a job stopped
mid-way is redone from what it already stored.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions.columns import row_digest
from ladderfill.operators.current import keyed_versions
from ladderfill.plans.archives import APPENDED, ENRICHED_COLUMNS, deployed_models, enrich, load_archives
from ladderfill.plans.audits import vin_key
from ladderfill.plans.fleet import FLEET_KEYS
from ladderfill.sources.readers import read_fleet_months
from ladderfill.sources.schemas import FLEET_MEASURES, FLEET_MONTHS_SCHEMA
from ladderfill.sources.storage import exists, is_complete, new_run_dir, read_text, write_text

FLEET_COLUMNS = [f.name for f in FLEET_MONTHS_SCHEMA.fields]
PARTITIONS = ["fleet_month", "bucket"]
BUCKET = T.StructField("bucket", T.IntegerType())
HISTORY_SCHEMA = T.StructType(FLEET_MONTHS_SCHEMA.fields + [BUCKET, T.StructField("batch", T.StringType())])
CURRENT_FLEET_COLUMNS = [*FLEET_KEYS, "received_at", "versions", *FLEET_MEASURES]
CURRENT_FLEET_SCHEMA = T.StructType(
    [f for f in FLEET_MONTHS_SCHEMA.fields if f.name in FLEET_KEYS + ["received_at"]]
    + [T.StructField("versions", T.LongType())]
    + [f for f in FLEET_MONTHS_SCHEMA.fields if f.name in FLEET_MEASURES])


class FleetStore:
    """The current training fleet, one row per vehicle and month, kept from delivered batches.

    ``history`` holds every distinct delivered row once, append-only, in one folder per batch.  Both it and
    ``current`` are partitioned by extract month and a ``bucket`` of the vehicle's hash.  ``current`` is
    always derived from history: a batch recomputes only the buckets it touches and replaces only those
    partitions (dynamic partition overwrite), so one late row rewrites one bucket of its month.  A store
    keeps the number of ``buckets`` it was made with.  Keys without a valid current row stay in the
    table, marked as such, so a touched partition is never empty.  The current row of a key depends only
    on the set of rows delivered for it, so batches may come in any order; a replayed batch adds
    nothing, and a batch stopped at any point is redone without what it had written itself.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.spark, self.path = spark, path.rstrip("/")
        self.buckets = int(read_text(spark, f"{self.path}/buckets") or buckets)

    @property
    def history_path(self) -> str:
        return f"{self.path}/history"

    @property
    def current_path(self) -> str:
        return f"{self.path}/current"

    def _history(self, touched: DataFrame, without: str | None = None) -> DataFrame | None:
        """Delivered rows of the partitions in ``touched``, leaving out the batch ``without``."""
        if not exists(self.spark, self.history_path):
            return None
        df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        if without is not None:
            df = df.filter(F.col("batch") != without)
        return df.select(*FLEET_COLUMNS, "bucket").join(touched.select(*PARTITIONS).distinct(), PARTITIONS, "left_semi")

    def apply(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Upsert one delivered batch; a batch id already applied is skipped, no id means a new batch."""
        batch_id = str(batch_id) if batch_id is not None else uuid.uuid4().hex
        marker = f"{self.path}/applied/{batch_id}"
        if exists(self.spark, marker):
            return
        part = f"{self.history_path}/batch={batch_id}"
        if not is_complete(self.spark, part):
            if not exists(self.spark, f"{self.path}/buckets"):
                write_text(self.spark, f"{self.path}/buckets", str(self.buckets))
            bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(self.buckets)).cast("int")
            rows = batch.select(*FLEET_COLUMNS, bucket.alias("bucket")).dropDuplicates()
            seen = self._history(rows, without=batch_id)
            if seen is not None:
                rows = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in FLEET_COLUMNS], "left_anti")
            rows.repartition(*PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(part)
        fresh = self.spark.read.schema(T.StructType(FLEET_MONTHS_SCHEMA.fields + [BUCKET])).parquet(part)
        (self._derived(self._history(fresh)).repartition(*PARTITIONS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(self.current_path))
        write_text(self.spark, marker, "applied")

    def _derived(self, delivered: DataFrame) -> DataFrame:
        """What the store keeps of all rows delivered for some partitions; at least one row for each of them."""
        versions = keyed_versions(delivered, [*FLEET_KEYS, "bucket"], "received_at", FLEET_MEASURES)
        return versions.select(*CURRENT_FLEET_COLUMNS, "valid", "bucket")

    def read(self) -> DataFrame:
        if not exists(self.spark, self.current_path):
            return self.spark.createDataFrame([], CURRENT_FLEET_SCHEMA)
        stored = T.StructType(CURRENT_FLEET_SCHEMA.fields + [T.StructField("valid", T.BooleanType())])
        return self.spark.read.schema(stored).parquet(self.current_path).filter("valid").select(*CURRENT_FLEET_COLUMNS)


def merge_fleet_extracts(spark: SparkSession, base_dir: str, store_path: str | None = None,
                         batch_id: str | None = None) -> DataFrame:
    """Upsert the delivered fleet table into the current table kept at ``store_path``.

    Applying further deliveries to the same store, in any order, gives the current table of
    everything delivered; applying one again changes nothing.
    """
    store = FleetStore(spark, store_path or new_run_dir(spark, "fleet_current"))
    store.apply(read_fleet_months(spark, base_dir), batch_id)
    return store.read()


VERSION_COLUMNS = [*FLEET_KEYS, "valid_from", "valid_to", *FLEET_MEASURES]
VERSION_SCHEMA = T.StructType(
    [f for f in FLEET_MONTHS_SCHEMA.fields if f.name in FLEET_KEYS]
    + [T.StructField(n, T.TimestampType()) for n in ("valid_from", "valid_to")]
    + [f for f in FLEET_MONTHS_SCHEMA.fields if f.name in FLEET_MEASURES])


class FleetHistory(FleetStore):
    """Every version of each vehicle-month with its period of validity, kept from delivered batches.

    Works like the current table: batches may come in any order, and one late row rewrites one bucket.  A
    version holds from its delivery until the vehicle-month's next one.  A delivery whose rows disagree
    is no version, but ends the one before it.
    """

    def _derived(self, delivered: DataFrame) -> DataFrame:
        group = [*FLEET_KEYS, "bucket", "received_at"]
        times = delivered.dropDuplicates().groupBy(*group).agg(
            (F.count(F.lit(1)) == 1).alias("valid"), *[F.first(c).alias(c) for c in FLEET_MEASURES])
        following = F.lead("received_at").over(Window.partitionBy(*FLEET_KEYS, "bucket").orderBy("received_at"))
        return times.withColumn("valid_to", following).withColumnRenamed("received_at", "valid_from").select(
            *VERSION_COLUMNS, "valid", "bucket")

    def read(self) -> DataFrame:
        if not exists(self.spark, self.current_path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        stored = T.StructType(VERSION_SCHEMA.fields + [T.StructField("valid", T.BooleanType())])
        return self.spark.read.schema(stored).parquet(self.current_path).filter("valid").select(*VERSION_COLUMNS)

    def as_of(self, time: datetime) -> DataFrame:
        """The vehicle-months and measures that were current at ``time``, as a training run saw them then."""
        at = F.lit(time)
        held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.read().filter(held).select(*FLEET_KEYS, *FLEET_MEASURES)


def fleet_version_history(spark: SparkSession, base_dir: str, store_path: str | None = None,
                          batch_id: str | None = None) -> DataFrame:
    """Add the delivered fleet table to the version history kept at ``store_path`` and return all versions.

    :meth:`FleetHistory.as_of` reads the fleet as it was at a given time from the same store.
    """
    store = FleetHistory(spark, store_path or new_run_dir(spark, "fleet_versions"))
    store.apply(read_fleet_months(spark, base_dir), batch_id)
    return store.read()


# ---------------------------------------------------------------- the enriched archive keyed by vehicle and date

MERGED_COLUMNS = ["vin_key", "score_dt", "source", *APPENDED]
KEY = ["vin_key", "score_dt"]


# Archives from the earliest to the latest; the latest one's row is kept.
SOURCES = ("spring", "autumn")
FILES_PER_MONTH = 16
#: Rows that one task merges, about, and ten such tasks fill one file; larger tables have more tasks and files.
ROWS_PER_TASK = 100_000


class EnrichedStore:
    """The enriched archive keyed by (vin key, scoring date), partitioned by scoring month.

    ``rows`` holds every distinct delivered row of a key and archive once, by a digest of its values, in one
    folder per batch that only this batch writes.  ``table`` is always derived from it: a batch recomputes
    the months it touches from all batches.  So batches stopped and redone in any order give one table,
    and rows delivered again change nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def table_path(self) -> str:
        return f"{self.path}/table"

    def read(self) -> DataFrame:
        """The merged rows: per key the one of the later archive whose rows agree, if any."""
        return self.spark.read.parquet(self.table_path).filter("held").select(*MERGED_COLUMNS)

    def conflicts(self) -> DataFrame:
        """Keys and archives whose rows disagree, with the number of distinct rows; none of them is merged."""
        return self.spark.read.parquet(self.table_path).filter("n_rows > 1").select(*KEY, "source", "n_rows")

    def apply(self, enriched: DataFrame, batch_id: str | None = None) -> None:
        """Upsert one batch of enriched rows (with their ``archive`` tag); no id means a new batch."""
        batch_id = str(batch_id) if batch_id is not None else uuid.uuid4().hex
        marker = f"{self.path}/applied/{batch_id}"
        if exists(self.spark, marker):
            return
        part = f"{self.rows_path}/batch={batch_id}"
        if not is_complete(self.spark, part):
            fresh = keyed_rows(enriched)
            if exists(self.spark, self.rows_path):
                seen = self.spark.read.schema(fresh.schema.add("batch", "string")).parquet(self.rows_path)
                seen = seen.filter(F.col("batch") != batch_id)
                fresh = fresh.join(seen, [*KEY, "score_month", "source", "digest"], "left_anti")
            fresh.repartition("score_month", F.pmod(F.xxhash64("vin_key"), F.lit(FILES_PER_MONTH))).write.mode(
                "overwrite").partitionBy("score_month").parquet(part)
        stored = self.spark.read.parquet(self.rows_path)
        months = stored.filter(F.col("batch") == batch_id).select("score_month").distinct()
        touched = stored.join(F.broadcast(months), "score_month", "left_semi")
        tasks = -(-touched.count() // ROWS_PER_TASK)
        # Dealt by key first: what a task has to hold for its keys then stays the same as the table grows.
        current = merged_rows(touched.repartition(max(tasks, FILES_PER_MONTH), *KEY))
        (current.repartition("score_month", F.pmod(F.xxhash64("vin_key"), F.lit(max(tasks // 10, FILES_PER_MONTH)))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("score_month").parquet(self.table_path))
        write_text(self.spark, marker, "applied")


def keyed_rows(enriched: DataFrame) -> DataFrame:
    """The distinct rows of each key and archive with a digest of every enriched column, the vehicle as its key.
    Placeholder keys are left out."""
    keyed = enriched.withColumns({"vin_key": vin_key(F.col("vin")), "score_month": F.trunc("score_dt", "month")})
    digest = row_digest([c for c in ENRICHED_COLUMNS if c != "vin"])
    return (keyed.filter(F.col("vin_key") != F.lit(specs.PLACEHOLDER_VIN))
            .select(*KEY, "score_month", F.col("archive").alias("source"), digest.alias("digest"), *APPENDED)
            .dropDuplicates([*KEY, "source", "digest"]))


def merged_rows(rows: DataFrame) -> DataFrame:
    """One row per key and archive with its number of distinct rows, and which archive's row the key ``held``."""
    group = [*KEY, "score_month", "source"]
    counted = rows.groupBy(*group).agg(F.count_distinct("digest").alias("n_rows"), *[F.any_value(c).alias(c) for c in APPENDED])
    # A key has one row for each archive here, so no window is large.
    best = F.max(F.when(F.col("n_rows") == 1, F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))))
    return (counted.withColumn("best", best.over(Window.partitionBy(*KEY)))
            .withColumn("held", F.coalesce((F.col("n_rows") == 1) & (F.col("source") == F.element_at(
                F.array(*map(F.lit, SOURCES)), F.col("best").cast("int"))), F.lit(False))).drop("best"))


def merge_enriched_archive(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Enrich both archives and upsert them into the table keyed by vehicle and scoring date.

    An archive whose rows for a key disagree has no row merged; the store's ``conflicts`` lists them.
    """
    store = EnrichedStore(spark, table_path or new_run_dir(spark, "enriched_keyed"))
    store.apply(enrich(load_archives(spark, base_dir), deployed_models(spark, base_dir)))
    return store.read()
