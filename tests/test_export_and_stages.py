"""The delimited export round trip and the two-stage enrichment with its checkpoint."""

import os

from pyspark.sql import types as T

from ladderfill.plans import archives
from ladderfill.sources.sinks import read_back_delimited, write_delimited


def test_delimited_round_trip_keeps_text_and_nulls(spark, tmp_path):
    schema = T.StructType([T.StructField("vin", T.StringType()), T.StructField("zip", T.StringType()),
                           T.StructField("idl", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("d", T.DateType())])
    # Made-up identifiers and references for the test: padding, separators, quotes and empty text.
    rows = [("abc12345678901234 ", "01234", "ref|with|pipes", 1.0000000000000002, None),
            (" QQ", "  0501", 'say "hi"', None, None),
            ("X", None, "", -0.0, None),
            ("Y", "", "line\nbreak", 1e-300, None)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "export")
    write_delimited(df, out, sep="|", header=True)
    back = read_back_delimited(spark, out, schema, sep="|")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_export_is_read_back_whole_file_by_file(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "WHOLE_BYTES", 100_000)
    out = tmp_path / "export"
    back = archives.export_enriched_delimited(spark, small_dir, str(out))
    sizes = [f.stat().st_size for f in out.glob("part-*")]
    assert sum(sizes) > 100_000 >= max(sizes)
    expected = archives.enriched_archives(spark, small_dir).select(*archives.RETURNED_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    write_delimited(back, str(tmp_path / "single"), single_file=True, file_bytes=1000)
    assert len(list((tmp_path / "single").glob("part-*"))) == 1


def test_staged_enrichment_resumes_from_the_checkpoint(spark, small_dir, tmp_path):
    work = str(tmp_path / "stages")
    models = archives.deployed_models(spark, small_dir)
    source = archives.load_archives(spark, small_dir).drop("archive")
    final = archives.enrich_in_stages(spark, source, models, work)
    marker = os.path.join(work, "stage1", "_SUCCESS")
    first_stage_time = os.path.getmtime(marker)
    expected = sorted(map(tuple, archives.enrich(source, models).collect()), key=str)
    assert sorted(map(tuple, spark.read.parquet(final).collect()), key=str) == expected
    # A run stopped while it wrote the final table: only an unfinished sibling is there.
    os.rename(final, f"{final}.tmp-stopped")
    os.remove(os.path.join(f"{final}.tmp-stopped", "_SUCCESS"))
    again = archives.enrich_in_stages(spark, source, models, work)
    assert os.path.getmtime(marker) == first_stage_time
    assert sorted(map(tuple, spark.read.parquet(again).collect()), key=str) == expected
    assert spark.read.parquet(again).columns == archives.ENRICHED_COLUMNS


def test_enrichment_keeps_every_row_and_column(spark, small_dir):
    enriched = archives.enriched_archives(spark, small_dir).drop("archive")
    assert enriched.columns == archives.ENRICHED_COLUMNS
    assert enriched.count() == archives.load_archives(spark, small_dir).count()


def test_delimited_archive_reads_like_parquet(spark, small_dir, tmp_path):
    from ladderfill.sources.readers import archive_paths, read_archive

    parquet = read_archive(spark, archive_paths(small_dir)["autumn"])
    out = str(tmp_path / "autumn_pipe")
    raw = spark.read.parquet(archive_paths(small_dir)["autumn"])
    write_delimited(raw, out, sep="|", header=True)
    text = read_archive(spark, out, fmt="delimited", sep="|")
    assert text.columns == parquet.columns
    assert sorted(map(tuple, text.collect()), key=str) == sorted(map(tuple, parquet.collect()), key=str)


def test_inputs_missing_or_mistyping_a_column_are_rejected(spark, small_dir, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from ladderfill.sources.readers import SchemaMismatch, archive_paths, read_archive, read_fleet_months

    base = tmp_path / "tables"
    spark.read.parquet(f"{small_dir}/fleet_months.parquet").drop("SecondsAccMeterPerSecSquaredGe361") \
        .write.parquet(str(base / "fleet_months.parquet"))
    with pytest.raises(SchemaMismatch):
        read_fleet_months(spark, str(base))
    bad = str(tmp_path / "archive_bad.parquet")
    spark.read.parquet(archive_paths(small_dir)["spring"]).withColumn("counttotaltrips", F.col("counttotaltrips").cast("int")) \
        .write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_archive(spark, bad)
