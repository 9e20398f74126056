"""Every file of an input is held to its schema; archives and fleets may also come as delimited text."""

from urllib.parse import quote

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill.plans import archives
from ladderfill.sources.readers import (SchemaMismatch, archive_paths, read_archive, read_delimited, read_fleet_months,
                                        table_path)
from ladderfill.sources.sinks import write_delimited
from ladderfill.streaming import jobs

LACKING = "secondsaccmeterpersecsquaredge35"


@pytest.fixture(params=["missing", "mistyped"])
def mixed_folder(request, spark, small_dir, tmp_path):
    """A folder of archive files, one of which lacks or mistypes a column."""
    good = spark.read.parquet(archive_paths(small_dir)["spring"]).repartition(3)
    column = next(c for c in good.columns if c.lower() == LACKING)
    bad = good.drop(column) if request.param == "missing" else good.withColumn(column, F.col(column).cast("string"))
    path = str(tmp_path / "with space")
    good.write.parquet(path)
    bad.coalesce(1).write.mode("append").parquet(path)
    return path


def test_one_bad_file_in_a_folder_is_rejected(spark, mixed_folder):
    with pytest.raises(SchemaMismatch, match="(?i)" + LACKING):
        read_archive(spark, mixed_folder)


def test_one_bad_file_stops_a_stream_before_anything_is_written(spark, small_dir, mixed_folder, tmp_path):
    out = tmp_path / "out"
    query = jobs.start_enrichment_stream(spark, [mixed_folder], archives.deployed_models(spark, small_dir), str(out),
                                         str(tmp_path / "checkpoint"))
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert not out.exists()


def test_delimited_archives_are_enriched_like_parquet(spark, small_dir, tmp_path):
    named = {}
    for name, path in archive_paths(small_dir).items():
        named[name] = str(tmp_path / name)
        write_delimited(spark.read.parquet(path), named[name])
    got = archives.enrich_archives(spark, small_dir, str(tmp_path / "a"), archives=named, fmt="delimited")
    expected = archives.enrich_archives(spark, small_dir, str(tmp_path / "b"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_delimited_archives_are_read_once_and_keep_odd_text(spark, small_dir, tmp_path):
    # Made-up references and codes for the test: padding, separators, quotes, line breaks, empty and missing text.
    odd = ["a|b", 'say "hi"', "two\nlines", "a\r\nb", " 0501 ", "", None, "\\", "NaN"]
    pick = F.element_at(F.array(*map(F.lit, odd)), (F.monotonically_increasing_id() % len(odd) + 1).cast("int"))
    named = {}
    for name, path in archive_paths(small_dir).items():
        named[name] = str(tmp_path / name)
        rows = spark.read.parquet(path).withColumn("idl", pick).withColumn("garage_zip", pick)
        write_delimited(rows.unionAll(rows.limit(5)), named[name])
    empty = str(tmp_path / "empty")
    write_delimited(spark.read.parquet(archive_paths(small_dir)["spring"]).limit(0), empty)
    models = archives.deployed_models(spark, small_dir)
    for k, files in enumerate(([*named.values(), empty], [empty])):
        out = tmp_path / f"export{k}"
        got = archives.enrich_delimited_archives(spark, files, models, str(out))
        assert got.inputFiles() and all(f"/{out.name}/" in f for f in got.inputFiles())
        expected = archives.enrich(read_archive(spark, files, fmt="delimited"), models).select(*got.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_fleet_reads_from_csv(spark, small_dir, tmp_path):
    fleet = spark.read.parquet(table_path(small_dir, "fleet_months"))
    write_delimited(fleet, str(tmp_path / "fleet_months.csv"), sep=",")
    expected = read_fleet_months(spark, small_dir)
    assert sorted(map(tuple, read_fleet_months(spark, str(tmp_path)).collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_delimited_text_is_split_and_its_types_inferred(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_delimited(spark.range(50_000).select("id", (F.col("id") / 2).alias("half"), F.lit("x").alias("t")), path,
                    sep=",", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        df = read_delimited(spark, path, infer_types=True)
        assert df.rdd.getNumPartitions() > 1
        assert [t for _, t in df.dtypes] == ["int", "double", "string"]
        assert df.agg(F.sum("id")).first()[0] == sum(range(50_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tables_on_a_store_that_only_spark_opens(spark, small_dir, mixed_folder, tmp_path):
    """``viewfs`` paths exist only in Hadoop's configuration, like those of cloud stores."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.viewfs.mounttable.default.link./mixed", f"file://{quote(mixed_folder)}")
    hadoop.set("fs.viewfs.mounttable.default.link./good", f"file://{tmp_path}/good")
    good = spark.read.parquet(archive_paths(small_dir)["autumn"])
    good.repartition(3).write.parquet(str(tmp_path / "good"))
    with pytest.raises(SchemaMismatch, match="(?i)" + LACKING):
        read_archive(spark, "viewfs:///mixed")
    assert read_archive(spark, "viewfs:///good").count() == good.count()
    query = jobs.start_enrichment_stream(spark, ["viewfs:///good"], archives.deployed_models(spark, small_dir),
                                         str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == good.count()


def test_delimited_files_with_their_own_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id|text|n\n1|"line\nbreak | ""quoted"""|5\n2|""|\n', newline="")
    (tmp_path / "b.csv").write_text('n|extra|id|text\n7|x|3| padded \n', newline="")
    (tmp_path / "empty.csv").write_text("")
    schema = "id long, text string, n int"
    typed = read_delimited(spark, str(tmp_path), T._parse_datatype_string(schema), sep="|", multiline=True)
    rows = [(1, 'line\nbreak | "quoted"', 5), (2, "", None), (3, " padded ", 7)]
    assert sorted(map(tuple, typed.collect())) == rows
    inferred = read_delimited(spark, [str(tmp_path / "a.csv"), str(tmp_path / "empty.csv")], sep="|", multiline=True, infer_types=True)
    assert sorted(map(tuple, inferred.collect())) == rows[:2]
    with pytest.raises(SchemaMismatch, match="extra"):
        read_delimited(spark, [str(tmp_path / "b.csv"), str(tmp_path / "a.csv")], sep="|")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_with_line_breaks_in_its_text_is_read_by_many_tasks(spark, tmp_path, end):
    texts = ["plain", f"two{end}lines", '"quoted"', f'{end}|"{end}"|{end}', "", None, "x" * 700 + end + "y" * 700, 'inch" mark', " ", '5"']
    rows = [(i, texts[i * 7 % 10 if i % 20 else 6], i / 2 if i % 3 else None) for i in range(300)]
    field = lambda v: "" if v is None else v if v in ('inch" mark', "plain") else '"' + v.replace('"', '""') + '"'
    lines = [f"{i}|{field(t)}|{'' if h is None else h}" for i, t, h in rows]
    path = tmp_path / "large.csv"
    path.write_text(end.join(["id|text|half", *lines, "||", "", ""]), newline="")
    expected = [(i, t and t.replace(end, "\n"), h) for i, t, h in rows] + [(None, None, None)]
    schema = T._parse_datatype_string("id int, text string, half double")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # shorter than some records
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        whole = read_delimited(spark, str(path), schema, sep="|", multiline=True)
        for how in ({"schema": schema}, {"infer_types": True}):
            df = read_delimited(spark, str(path), sep="|", multiline=True, whole_bytes=10_000, **how)
            assert df.rdd.getNumPartitions() > 20 and df.schema == schema
            got = sorted(map(tuple, df.collect()), key=str)
            assert got == sorted(expected, key=str) == sorted(map(tuple, whole.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
