"""Structured Streaming jobs: enrich archive files as they arrive, and keep the current fleet table.

Both stream the names of Parquet files from a folder new files land in (or one named file).  Each
micro-batch first checks the columns of all its files, then reads them as an ordinary table: a file that
lacks or mistypes a column stops the stream before any row of its batch is written.  Enrichment writes one
folder per micro-batch and the fleet merge upserts into the keyed fleet store; both replace what a stopped
micro-batch had written, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ladderfill.operators.models import TargetModel
from ladderfill.plans.archives import ENRICHED_SCHEMA, RETURNED_COLUMNS, deployed_models, enrich
from ladderfill.plans.merges import FleetStore
from ladderfill.sources.readers import archive_paths, check_files, table_path
from ladderfill.sources.storage import is_directory, new_run_dir, read_text
from ladderfill.sources.schemas import ARCHIVE_SCHEMA, FLEET_MONTHS_SCHEMA

# The columns Spark gives for whole files.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Names of the Parquet files arriving at ``path`` (a folder), or of the one file it names, as a stream.

    Only the names are read here; ``max_files_per_trigger`` sets the pace and bounds a micro-batch.
    """
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path).select("path")
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(parent).select("path")


def start_file_job(spark: SparkSession, sources: Sequence[str], schema: T.StructType,
                   job: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``job`` with the rows of each micro-batch of files and an id that a replay repeats."""
    def run(names: DataFrame, batch_id: int) -> None:
        files = [r.path for r in names.collect()]
        if files:
            rows = spark.read.schema(schema).parquet(*files)
            check_files(spark, rows.inputFiles(), schema)
            # A new checkpoint counts from 0 again; its own id keeps its batches apart from earlier ones.
            query = json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
            job(rows, f"stream-{query}-{batch_id}")

    names = reduce(DataFrame.union, [arriving_files(spark, s) for s in sources])
    writer = names.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_enrichment_stream(spark: SparkSession, sources: Sequence[str], models: Mapping[str, TargetModel],
                            output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the 206-column enrichment of every archive file arriving at ``sources`` to ``output``.

    ``output`` has one folder per micro-batch (``batch=<id>``).
    """
    def write(archives: DataFrame, batch_id: str) -> None:
        enrich(archives, models).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return start_file_job(spark, sources, ARCHIVE_SCHEMA, write, checkpoint, available_now)


def start_fleet_merge_stream(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of delivered fleet rows into the current fleet table.

    Late rows are never discarded: there is no watermark, because the store keeps every distinct
    delivered row and recomputes only the months a batch touches.
    """
    store = FleetStore(spark, store_path)
    return start_file_job(spark, [source], FLEET_MONTHS_SCHEMA, store.apply, checkpoint, available_now)


def enrich_archive_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the enrichment stream over the archive files of ``base_dir`` until it is caught up.

    Returns the output table projected to vin, score_dt, idl, garage_zip and the 23 appended columns.
    """
    work = work_dir or new_run_dir(spark, "enrich_stream")
    q = start_enrichment_stream(spark, list(archive_paths(base_dir).values()), deployed_models(spark, base_dir),
                                f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{work}/out").select(*RETURNED_COLUMNS)


def fleet_extract_stream_merge(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the fleet merge stream over the fleet files of ``base_dir`` until it is caught up."""
    work = work_dir or new_run_dir(spark, "fleet_stream")
    q = start_fleet_merge_stream(spark, table_path(base_dir, "fleet_months"), f"{work}/store", f"{work}/checkpoint")
    q.awaitTermination()
    return FleetStore(spark, f"{work}/store").read()
