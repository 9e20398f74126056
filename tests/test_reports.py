"""Reports on hand-made rows."""

from pyspark.sql import functions as F

from ladderfill.plans import evaluation
from ladderfill.plans.evaluation import _bounds_report


def test_a_target_without_counted_rows_is_reported(spark):
    rows = spark.createDataFrame([("a", "model", 5.0, 4.0, 2.0), ("a", "model", 3.0, 4.0, 2.0), ("b", "zero", None, 0.0, 0.0)],
                                 "target string, regime string, p double, hi double, lo double")
    got = {r.target: tuple(r)[1:] for r in _bounds_report(rows, F.col("regime") == "model").collect()}
    assert got == {"a": (2, 1, 0, 0.5), "b": (0, 0, 0, None)}


def test_an_empty_fleet_still_has_every_target(spark, small_dir, tmp_path):
    for name in ("fleet_months", "target_fleet", "imputation_models"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows if name == "imputation_models" else rows.limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for report in (evaluation.out_of_range_share, evaluation.cross_fleet_out_of_range_share, evaluation.row_reconciliation):
        rows = report(spark, str(tmp_path)).collect()
        assert len(rows) == 4 and all(not v for r in rows for v in r[1:])
