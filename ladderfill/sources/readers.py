"""Readers that hold every input to an explicit schema.

Parquet and delimited text are both read by column name.  A required column that is missing, or
present with another type, in any file of an input raises :class:`SchemaMismatch` before any data is
scanned.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill.sources.records import delimited_records
from ladderfill.sources.schemas import (
    ARCHIVE_SCHEMA,
    FLEET_MONTHS_SCHEMA,
    IMPUTATION_MODELS_SCHEMA,
    TARGET_FLEET_SCHEMA,
)
from ladderfill.sources.storage import exists, first_lines, parquet_footers


class SchemaMismatch(ValueError):
    """An input lacks a required column or carries it with another type."""


def schema_problems(actual: T.StructType, required: T.StructType) -> list[tuple[str, str]]:
    """(column, 'missing' | 'type_mismatch') for every required column the actual schema fails."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in required.fields:
        if f.name not in have:
            problems.append((f.name, "missing"))
        elif have[f.name] != f.dataType:
            problems.append((f.name, "type_mismatch"))
    return problems


def file_problems(spark: SparkSession, files: Sequence[str], required: T.StructType) -> list[tuple[str, str, str]]:
    """(file, column, 'missing' | 'type_mismatch') for every required column that a Parquet file fails.

    Spark takes a folder's schema from one of its files and fills in nulls for the others, so every footer
    is read.  Files whose footers agree share one schema, which Spark reads from one of them.
    """
    by_footer: dict[str, list[str]] = {}
    for file, footer in parquet_footers(spark, files):
        by_footer.setdefault(footer, []).append(file)
    problems = []
    for alike in by_footer.values():
        found = schema_problems(spark.read.parquet(alike[0]).schema, required)
        problems += [(file, *problem) for file in alike for problem in found]
    return problems


def check_files(spark: SparkSession, files: Sequence[str], required: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` when any of the Parquet files fails the required columns."""
    problems = file_problems(spark, files, required)
    if problems:
        raise SchemaMismatch("; ".join(f"{file}: {column} ({problem})" for file, column, problem in problems[:20]))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet; with a schema, validate the columns of every file and read only those columns."""
    if schema is None:
        return spark.read.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    check_files(spark, found.inputFiles(), schema)
    return found


#: Size up to which one task reads a delimited file whole, in one pass, although its text may hold line breaks.
WHOLE_BYTES = 128 << 20
_EMPTY_MARK = "\u0000"
_FRONT = "\u0000front"


def _common_type(types: set[T.DataType]) -> T.DataType:
    """The narrowest type that holds the values of all the inferred ones."""
    numbers = [T.IntegerType(), T.LongType(), T.DoubleType()]
    if len(types) == 1:
        return next(iter(types))
    return max(types, key=numbers.index) if types <= set(numbers) else T.StringType()


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, sep: str = ",",
                   header: bool = True, multiline: bool = False, infer_types: bool = False,
                   whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Read delimited text with a header from any number of files, each by its own header.

    Files may have their columns in different orders.  Without a schema every column is read as text, or
    with ``infer_types`` as the narrowest type that fits all its values (one more pass), and all files must
    have the first one's columns.  With a schema, every header must contain every schema column; other
    columns are dropped.  A file that lacks a column raises :class:`SchemaMismatch` before any data is read.
    Empty unquoted fields are null and quoted ones empty text.  A large file is read by many tasks.
    ``multiline`` allows line breaks inside quoted fields; one task then reads a file of up to ``whole_bytes``,
    and larger ones with a header are cut between records.
    """
    opts = {"header": str(header).lower(), "sep": sep, "quote": '"', "escape": '"',
            "multiLine": str(multiline).lower(), "enforceSchema": "false",
            "nullValue": "", "emptyValue": _EMPTY_MARK}
    paths = [path] if isinstance(path, str) else list(path)
    # Files by their columns and, if they are to be cut between records, by what ends their lines.
    orders: dict[tuple[tuple[str, ...], str | None], list[str]] = {}
    if header:
        for file, line, end, size in first_lines(spark, spark.read.text(paths).inputFiles()):
            if line is not None:  # a file without any line has no rows
                names = next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep))
                orders.setdefault((tuple(names), end if multiline and size > whole_bytes else None), []).append(file)
    orders = orders or {(tuple(spark.read.options(**opts).csv(paths).columns), None): paths}
    keep = [f.name for f in schema.fields] if schema else list(next(iter(orders))[0])
    for (names, _), files in orders.items():
        missing = [c for c in keep if c not in names]
        if missing:
            raise SchemaMismatch(f"{files[0]}: header lacks {len(missing)} required column(s): {missing[:20]}")
    sources = []
    for (names, end), files in orders.items():
        if end is None:
            sources.append((names, spark.read.options(**opts), files))
        else:  # one more field in front, since Spark drops records of nothing but white space
            records = delimited_records(spark, files, sep, end).map(lambda record: f"0{sep}{record}")
            sources.append(((_FRONT, *names), spark.read.options(**opts | {"header": "false"}), records))
    types = {f.name: f.dataType for f in schema.fields} if schema else {}
    if schema is None and infer_types:
        inferred = [dict(zip(names, (f.dataType for f in reader.option("inferSchema", "true").csv(source).schema)))
                    for names, reader, source in sources]
        types = {c: _common_type({found[c] for found in inferred}) for c in keep}
    parts = []
    for names, reader, source in sources:
        file_schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names])
        df = reader.schema(file_schema).csv(source)
        parts.append(df.select(*[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
                                 if isinstance(file_schema[c].dataType, T.StringType) else F.col(f"`{c}`") for c in keep]))
    return reduce(DataFrame.unionByName, parts)


def union_aligned(dfs: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """N-way union that keeps duplicates and aligns every input by name.

    ``columns`` defaults to the first input's columns.  Extra columns of any input are dropped; a
    listed column missing from an input raises :class:`SchemaMismatch`.
    """
    if not dfs:
        raise ValueError("union_aligned needs at least one input")
    cols = list(columns) if columns is not None else list(dfs[0].columns)
    out = None
    for i, df in enumerate(dfs):
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise SchemaMismatch(f"union input {i} lacks {missing[:20]}")
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of a folder: ``name.parquet`` or, where that is absent, ``name.csv`` with a header."""
    text = f"{base_dir.rstrip('/')}/{name}.csv"
    if not exists(spark, table_path(base_dir, name)) and exists(spark, text):
        return read_delimited(spark, text, schema)
    return read_parquet(spark, table_path(base_dir, name), schema)


def read_fleet_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fleet_months", FLEET_MONTHS_SCHEMA)


def read_target_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "target_fleet", TARGET_FLEET_SCHEMA)


def read_imputation_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(base_dir, "imputation_models"), IMPUTATION_MODELS_SCHEMA)


ARCHIVE_NAMES = ("spring", "autumn")


def read_archive(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet", sep: str = "|") -> DataFrame:
    """One archive narrowed to the 183 shared columns, in the shared order.

    ``fmt="delimited"`` reads delimited text files with headers (pipe-separated by default), mapping columns
    by header name and typing them by the shared schema.  Quoted text may hold line breaks.
    """
    if fmt == "delimited":
        return read_delimited(spark, path, schema=ARCHIVE_SCHEMA, sep=sep, multiline=True)
    return read_parquet(spark, path, ARCHIVE_SCHEMA)


def archive_paths(base_dir: str) -> dict[str, str]:
    return {name: table_path(base_dir, f"archive_{name}") for name in ARCHIVE_NAMES}


def read_archives(spark: SparkSession, paths: Mapping[str, str | Sequence[str]], tag: str | None = "archive",
                  fmt: str = "parquet", sep: str = "|") -> DataFrame:
    """Union of several archives on the 183 shared columns, repeats kept.

    Every archive is read against the shared schema, so the union aligns by name.  With ``tag``,
    a last column names the archive each row came from.
    """
    out = None
    for name, path in paths.items():
        df = read_archive(spark, path, fmt, sep)
        if tag:
            df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out
