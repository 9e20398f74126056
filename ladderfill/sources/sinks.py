"""Writers for intermediate tables and the delimited export.

Writes fail when the target exists unless a mode says otherwise.  The delimited export keeps
text byte for byte (no trimming), quotes fields holding the separator, writes null as an empty
unquoted field and an empty string as ``""``, so reading it back restores every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ladderfill.sources.readers import read_delimited

DELIMITED_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


#: Characters counted for a field and its separator when files are kept below a size; few numbers have more.
FIELD_CHARS = 20


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True, single_file: bool = False,
                    mode: str = "errorifexists", file_bytes: int | None = None) -> None:
    """Write delimited text; ``single_file`` gathers the rows into one part file.

    The default writes one part file per task, which keeps the write parallel.  A single file
    is only for small hand-offs: it funnels every row through one task.  With ``file_bytes`` a task
    starts another part file before one grows beyond that size, counting ``FIELD_CHARS`` for a field.
    """
    out = df.repartition(1) if single_file else df
    limit = {}
    if file_bytes and not single_file:
        limit["maxRecordsPerFile"] = max(1, file_bytes // (FIELD_CHARS * len(df.columns)))
    (out.write.mode(mode).options(**DELIMITED_OPTIONS, **limit).option("sep", sep)
     .option("header", str(header).lower()).csv(path))


def read_back_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read an export written by :func:`write_delimited` with the columns and types of ``schema``."""
    return read_delimited(spark, path, schema=schema, sep=sep, header=True, multiline=True)
