"""Current-row selection and the keyed fleet store on hand-made deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from ladderfill.operators.current import current_rows
from ladderfill.plans.fleet import current_fleet
from ladderfill.plans.merges import CURRENT_FLEET_COLUMNS, FleetStore
from ladderfill.sources.readers import read_fleet_months

T0 = dt.datetime(2026, 6, 3, 10, 0, 0)
T1 = dt.datetime(2026, 7, 20, 8, 0, 0)


def test_latest_wins_repeats_once_ties_dropped(spark):
    rows = [
        (1, "m", T0, 10, None), (1, "m", T1, 12, 3),            # restated: later wins
        (2, "m", T0, 5, 1), (2, "m", T0, 5, 1),                  # exact repeat counts once
        (3, "m", T1, 7, 1), (3, "m", T1, 8, 1), (3, "m", T0, 1, 1),  # latest time disagrees: dropped
        (4, "m", T0, None, None), (4, "m", T0, None, None),      # nulls compare equal
    ]
    df = spark.createDataFrame(rows, "k long, month string, t timestamp, a long, b long")
    got = {r.k: r for r in current_rows(df, ["k", "month"], "t", ["a", "b"]).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].a, got[1].b, got[1].versions, got[1].t) == (12, 3, 2, T1)
    assert (got[2].a, got[2].versions) == (5, 1)
    assert (got[4].a, got[4].b, got[4].versions) == (None, None, 1)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_FLEET_COLUMNS).collect())


def test_store_is_order_independent_and_replays_are_no_ops(spark, small_dir, tmp_path):
    raw = read_fleet_months(spark, small_dir)
    expected = _sorted(current_fleet(raw))
    early = raw.filter(F.col("received_at") < F.lit("2026-07-01").cast("timestamp"))
    late = raw.filter(F.col("received_at") >= F.lit("2026-07-01").cast("timestamp"))
    forward = FleetStore(spark, str(tmp_path / "forward"))
    forward.apply(early, "early")
    forward.apply(late, "late")
    forward.apply(late, "late")          # same id again: skipped
    forward.apply(early, "early-again")  # same rows under a new id: adds nothing
    backward = FleetStore(spark, str(tmp_path / "backward"))
    backward.apply(late, "late")
    backward.apply(early, "early")
    assert _sorted(forward.read()) == expected
    assert _sorted(backward.read()) == expected


def test_enriched_merge_keeps_autumn_over_later_spring(spark, small_dir, tmp_path):
    from ladderfill.plans import archives
    from ladderfill.plans.merges import EnrichedStore

    enriched = archives.enrich(archives.load_archives(spark, small_dir), archives.deployed_models(spark, small_dir))
    together = EnrichedStore(spark, str(tmp_path / "together"))
    together.apply(enriched, "both")
    apart = EnrichedStore(spark, str(tmp_path / "apart"))
    apart.apply(enriched.filter(F.col("archive") == "autumn"), "autumn")
    apart.apply(enriched.filter(F.col("archive") == "spring"), "spring")
    apart.apply(enriched.filter(F.col("archive") == "spring"), "spring")
    apart.apply(enriched.filter(F.col("archive") == "spring"), "spring-again")
    a = sorted(map(tuple, together.read().collect()), key=str)
    b = sorted(map(tuple, apart.read().collect()), key=str)
    assert a == b


def test_later_deliveries_and_stopped_batches_are_merged(spark, small_dir, tmp_path):
    raw = read_fleet_months(spark, small_dir)
    early, late = raw.filter("vehicle_id % 2 = 0"), raw.filter("vehicle_id % 2 = 1")
    store = FleetStore(spark, str(tmp_path / "store"))
    store.apply(early)  # without ids, each delivery is a new batch
    store.apply(late, "late")
    expected = _sorted(current_fleet(raw))
    assert _sorted(store.read()) == expected
    # A stop after the history files, before the commit marker: the batch must not take its own rows for old ones.
    (tmp_path / "store/history/batch=late/_SUCCESS").unlink()
    (tmp_path / "store/applied/late").unlink()
    store.apply(late, "late")
    assert _sorted(store.read()) == expected


def test_conflicts_are_found_across_batches(spark, small_dir, tmp_path):
    from ladderfill.plans import archives
    from ladderfill.plans.merges import EnrichedStore

    enriched = archives.enrich(archives.load_archives(spark, small_dir), archives.deployed_models(spark, small_dir))
    changed = enriched.withColumn("exposure", F.coalesce("exposure", F.lit(0.0)) + 1)
    apart, together = EnrichedStore(spark, str(tmp_path / "apart")), EnrichedStore(spark, str(tmp_path / "together"))
    apart.apply(enriched)
    merged = apart.read().count()
    apart.apply(changed)
    together.apply(enriched.unionByName(changed))
    assert merged > 0 and apart.read().count() == together.read().count() == 0
    assert apart.conflicts().count() == together.conflicts().count() >= merged


def test_stopped_enriched_batches_redone_after_others_lose_nothing(spark, small_dir, tmp_path):
    import shutil

    from ladderfill.plans import archives
    from ladderfill.plans.merges import EnrichedStore

    enriched = archives.enrich(archives.load_archives(spark, small_dir), archives.deployed_models(spark, small_dir))
    a, b = enriched.filter("crc32(vin) % 2 = 0"), enriched.filter("crc32(vin) % 2 = 1")
    whole = EnrichedStore(spark, str(tmp_path / "whole"))
    whole.apply(enriched)
    expected, disputed = (sorted(map(tuple, t.collect()), key=str) for t in (whole.read(), whole.conflicts()))
    store = EnrichedStore(spark, str(tmp_path / "store"))
    store.apply(a, "a")
    (tmp_path / "store/applied/a").unlink()  # stopped before its marker
    store.apply(b, "b")
    store.apply(a, "a")
    assert sorted(map(tuple, store.read().collect()), key=str) == expected
    (tmp_path / "store/applied/a").unlink()
    (tmp_path / "store/rows/batch=a/_SUCCESS").unlink()  # stopped while it wrote its rows
    shutil.rmtree(next((tmp_path / "store/rows/batch=a").glob("score_month=*")))
    store.apply(a, "a")
    store.apply(enriched)  # delivered again as a new batch
    assert sorted(map(tuple, store.read().collect()), key=str) == expected
    assert sorted(map(tuple, store.conflicts().collect()), key=str) == disputed


def test_one_late_row_rewrites_one_bucket(spark, small_dir, tmp_path):
    raw = read_fleet_months(spark, small_dir)
    store = FleetStore(spark, str(tmp_path / "store"), buckets=4)
    store.apply(raw)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "store/current").rglob("*.parquet")}
    late = raw.limit(1).withColumn("received_at", F.lit("2027-01-01").cast("timestamp"))
    FleetStore(spark, str(tmp_path / "store")).apply(late)
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "store/current").rglob("*.parquet")}
    assert len({p.parent for p in before.keys() ^ after.keys()}) == 1
    assert len({p.parent for p in before}) == 8
    assert _sorted(store.read()) == _sorted(current_fleet(raw.unionByName(late)))
