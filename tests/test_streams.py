"""Streams resume from their checkpoints without losing or doubling rows."""

from ladderfill.plans import archives
from ladderfill.plans.fleet import current_fleet
from ladderfill.plans.merges import CURRENT_FLEET_COLUMNS
from ladderfill.sources.readers import archive_paths, read_fleet_months, table_path
from ladderfill.streaming import jobs


def test_enrichment_stream_restart_adds_nothing(spark, small_dir, tmp_path):
    models = archives.deployed_models(spark, small_dir)
    sources = list(archive_paths(small_dir).values())
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.start_enrichment_stream(spark, sources, models, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    jobs.start_enrichment_stream(spark, sources, models, out, ckpt).awaitTermination()
    batch = archives.enrich(archives.load_archives(spark, small_dir), models).drop("archive")
    streamed = spark.read.parquet(out).drop("batch")
    assert first == streamed.count() == batch.count()
    assert streamed.columns == archives.ENRICHED_COLUMNS
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_fleet_stream_restart_keeps_the_current_table(spark, small_dir, tmp_path):
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    source = table_path(small_dir, "fleet_months")
    jobs.start_fleet_merge_stream(spark, source, store, ckpt).awaitTermination()
    jobs.start_fleet_merge_stream(spark, source, store, ckpt).awaitTermination()
    got = sorted(map(tuple, jobs.FleetStore(spark, store).read().collect()))
    expected = sorted(map(tuple, current_fleet(read_fleet_months(spark, small_dir)).select(*CURRENT_FLEET_COLUMNS).collect()))
    assert got == expected
