"""Shared storage: the folder jobs write to, existence checks, markers and materialized tables.

Jobs that write intermediate or keyed tables put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) so that they survive the loss of any executor.  File-system
calls go through Hadoop's FileSystem API, so any store Spark can write to works.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically: write a sibling, then rename over the target."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    try:
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def first_lines(spark: SparkSession, files: Sequence[str], at_once: int = 32) -> list[tuple[str, str | None, str, int]]:
    """(path, first line, what ends it, bytes) of every file that Spark lists as an input; an empty one has None as its line."""
    jvm = spark.sparkContext._jvm

    def first(path: str) -> tuple[str, str | None, str, int]:
        fs, p = _fs(spark, path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            reader.mark(1 << 24)
            line = reader.readLine()
            if line is None:
                return path, None, "\n", 0
            reader.reset()
            reader.skip(len(line.encode("utf-16-le", "surrogatepass")) // 2)
            end = "".join(chr(c) for c in (reader.read(), reader.read()) if c >= 0)
            return path, line, end if end == "\r\n" else end[:1] or "\n", fs.getFileStatus(p).getLen()
        finally:
            reader.close()

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(first, map(unquote, files)))


def parquet_footers(spark: SparkSession, files: Sequence[str], at_once: int = 1000) -> Iterator[tuple[str, str]]:
    """(path, columns and types as text) of every Parquet file that Spark lists as an input.

    The footers are read ``at_once`` through Hadoop's file systems, in parallel and without row groups.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    wanted = {unquote(f).rpartition("/")[::2] for f in files}
    found = jvm.java.util.ArrayList()
    for folder in sorted({folder for folder, _ in wanted}):
        fs, p = _fs(spark, folder)
        for status in fs.listStatus(p):
            if (folder, status.getPath().getName()) in wanted:
                found.add(status)
    for start in range(0, found.size(), at_once):
        some = found.subList(start, min(start + at_once, found.size()))
        for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, some, True):
            yield footer.getFile().toString(), footer.getParquetMetadata().getFileMetaData().getSchema().toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_whole(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write Parquet so that ``path`` is either absent or complete: write a sibling, then rename it."""
    fs, target = _fs(spark, path)
    sibling = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.tmp-{uuid.uuid4().hex}")
    df.write.parquet(sibling.toString())
    if fs.exists(target) or not fs.rename(sibling, target):
        raise FileExistsError(f"{path} cannot take the finished table {sibling.toString()}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint directory.  Only a local-mode
    session without either gets a fresh folder of its own; a cluster must name one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    path = tempfile.mkdtemp(prefix="ladderfill-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/ladderfill/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str, rows_per_group: int | None = None) -> DataFrame:
    """Write an intermediate table under the shared folder and read it back.

    For jobs that pass over the same expensive rows several times: the rows are computed once, the
    lineage is cut, and a lost executor costs a re-read rather than a recomputation.
    Tables with very large rows name the ``rows_per_group``: a task holds one row group in memory.
    """
    path = new_run_dir(spark, job)
    options = {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
