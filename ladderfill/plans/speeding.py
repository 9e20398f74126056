"""Speeding profiles on the second fleet: tails beyond the cut points, segment sizes and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.profile import histogram
from ladderfill.plans.fleet import speeding_fleet

SECONDS_CUT = specs.SPEEDING_CUTS["seconds"]["seg2"][0]
RATE_CUT = specs.SPEEDING_CUTS["seconds"]["rate"][0]
METERS_CUT = specs.SPEEDING_CUTS["meters"]["seg2"][0]


def speeding_tail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles beyond any speeding cut point, with the names of the cuts they pass."""
    df = speeding_fleet(spark, base_dir)
    secs = F.col("seconds_over80") > F.lit(SECONDS_CUT)
    rate = F.col("seconds_over80_per_km") > F.lit(RATE_CUT)
    meters = F.col("meters_over80") > F.lit(METERS_CUT)
    tail = F.concat_ws(",", F.when(secs, F.lit("seconds")), F.when(rate, F.lit("rate")),
                       F.when(meters, F.lit("meters")))
    return df.filter(secs | rate | meters).select(
        "vehicle_id", "km", F.col("seconds_over80").cast("bigint").alias("seconds_over80"),
        "seconds_over80_per_km", F.col("meters_over80").alias("meters_over80"), tail.alias("tail"))


def three_way_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per segment of each segmented speeding design; a missing value counts as ``none``."""
    df = speeding_fleet(spark, base_dir)
    designs = [("seconds", "seconds_over80", specs.SPEEDING_CUTS["seconds"]["seg3"]),
               ("meters", "meters_over80", specs.SPEEDING_CUTS["meters"]["seg3"]),
               ("rate", "seconds_over80_per_km", specs.SPEEDING_CUTS["seconds"]["rate"])]
    structs = [F.struct(F.lit(name).alias("design"),
                        F.coalesce(C.segment(F.col(x), cuts), F.lit("none")).alias("segment"))
               for name, x, cuts in designs]
    long = df.select(C.rows_of(structs))
    counts = long.groupBy("design", "segment").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("design").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(F.broadcast(totals), "design").select(
        "design", "segment", "n", F.try_divide(F.col("n").cast("double"), F.col("_rows").cast("double")).alias("share"))


def speeding_histogram_overlay(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    """Histograms of the 75 and 80 mph seconds and meters, each series with its own edges."""
    df = speeding_fleet(spark, base_dir)
    series = [("SecondsOverMph75", "seconds_over75"), ("SecondsOverMph80", "seconds_over80"),
              ("MetersOverMph75", "meters_over75"), ("MetersOverMph80", "meters_over80")]
    long = df.select(C.rows_of([F.struct(F.lit(name).alias("series"), F.col(c).alias("v")) for name, c in series]))
    return histogram(long, "series", "v", bins)
