"""Fleet preparation: current rows, rates per distance, the cleaned fleets and per-target rows.

The training fleet arrives as monthly extracts with repeats, restatements and late rows; the
current table keeps one row per vehicle and month.  Rates use neutral names such as
``acc_ge35_per_1000km`` whatever a source calls its counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.current import current_rows, keyed_versions
from ladderfill.operators.models import TargetModel
from ladderfill.sources.readers import read_fleet_months, read_target_fleet
from ladderfill.sources.schemas import FLEET_MEASURES, TARGET_FLEET_SCHEMA

FLEET_KEYS = ["vehicle_id", "fleet_month"]
RATE_COLUMNS = [specs.rate_name(k, lv) for k in specs.KINDS for lv in specs.LEVELS]


def fleet_versions(raw: DataFrame) -> DataFrame:
    """Per vehicle-month: latest row, whether it is unambiguous, versions and delivered rows."""
    return keyed_versions(raw, FLEET_KEYS, "received_at", FLEET_MEASURES)


def current_fleet(raw: DataFrame) -> DataFrame:
    """One current row per vehicle-month with ``versions``; ambiguous vehicle-months dropped."""
    return current_rows(raw, FLEET_KEYS, "received_at", FLEET_MEASURES)


def with_fleet_rates(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``km`` and every rung's rate per 1,000 km (null when km is null or 0)."""
    km = C.to_km("MetersDistanceTraveled")
    rates = [C.per_distance(specs.fleet_counter(k, lv), km, 1000).alias(specs.rate_name(k, lv))
             for k in specs.KINDS for lv in specs.LEVELS]
    return df.select("vehicle_id", "fleet_month", "received_at", km.alias("km"), *rates, *keep)


def load_training_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current training-fleet rows as rates per 1,000 km; no distance filter, no null filling."""
    return with_fleet_rates(current_fleet(read_fleet_months(spark, base_dir)))


def cleaned_fleet(spark: SparkSession, base_dir: str, keep_counters: bool = False) -> DataFrame:
    """Current rows with 100 < km < 10000, plus the keyed ``split`` (train or test)."""
    counters = [t.fleet_counter for t in specs.THRESHOLD_TARGETS] if keep_counters else []
    df = with_fleet_rates(current_fleet(read_fleet_months(spark, base_dir)), keep=counters)
    return (df.filter(C.within("km", specs.KM_LOW, specs.KM_HIGH))
            .withColumn("split", C.split_of("vehicle_id", specs.SPLIT_SEED, specs.SPLIT_MODULUS,
                                            specs.SPLIT_TRAIN_BELOW)))


def target_fleet_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second fleet with every missing numeric value read as 0."""
    return zero_filled(read_target_fleet(spark, base_dir))


def zero_filled(raw: DataFrame) -> DataFrame:
    return raw.fillna(0, subset=[f.name for f in TARGET_FLEET_SCHEMA.fields if f.name != "vehicle_id"])


def with_target_fleet_rates(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Harmonised second-fleet columns: km, trips, distance per trip, mean speed and every rate; then ``keep``."""
    km = C.to_km("MetersDistanceTraveled")
    rates = [C.per_distance(specs.fleet_counter(k, src), km, 1000).alias(specs.rate_name(k, lv))
             for k in specs.KINDS for src, lv in zip(specs.TARGET_FLEET_LEVELS, specs.LEVELS)]
    speeding = [
        C.per_distance("SecondsOverMph75", km, 1).alias("seconds_over75_per_km"),
        C.per_distance("SecondsOverMph80", km, 1).alias("seconds_over80_per_km"),
        C.per_distance("MetersOverMph75", km, 1).alias("meters_over75_per_km"),
        C.per_distance("MetersOverMph80", km, 1).alias("meters_over80_per_km"),
    ]
    return df.select(
        "vehicle_id", km.alias("km"), F.col("tripcount").alias("trips"),
        C.per_trip("MetersDistanceTraveled", "tripcount").alias("distance_per_trip"),
        F.col("meanavespeed").cast("double").alias("mean_speed"),
        *rates, *speeding, *keep)


def load_target_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second fleet, zero-filled, with harmonised names, rates, distance per trip and mean speed."""
    return with_target_fleet_rates(target_fleet_filled(spark, base_dir))


SEGMENTS = (C.SMALL, C.MEDIUM, C.LARGE)


def threshold_struct(t: specs.ThresholdTarget, hi: Column, lo: Column, label: Column | None,
                     model: TargetModel | None = None, cols: dict | None = None,
                     extra: dict | None = None) -> Column:
    """The inputs of one row and one threshold target, as a struct for :func:`route`.

    Fields: target, hi, lo, label, the segment the row would fall in (``seg_any``) and each
    segment model's linear prediction (``lin_small`` and so on).  With a model the segment
    follows the model's own split feature and cut; without one, the target's split bound and cut
    (and no predictions).
    """
    none = F.lit(None).cast("double")
    if model is not None:
        seg = model.segment_col(cols)
        lines = model.segment_lines(cols)
    else:
        seg = C.segment(hi if t.split == "hi" else lo, [t.cut])
        lines = {}
    fields = [F.lit(t.name).alias("target"), hi.alias("hi"), lo.alias("lo"),
              (label if label is not None else none).alias("label"),
              seg.alias("seg_any"), *[lines.get(s, none).alias(f"lin_{s}") for s in SEGMENTS]]
    for name, c in (extra or {}).items():
        fields.append(c.alias(name))
    return F.struct(*fields)


def route(rows: DataFrame) -> DataFrame:
    """Add regime, segment, the unclamped prediction ``p`` and the estimate to rows from
    :func:`threshold_struct`.

    Three small projections instead of one: each rule is computed once and referred to by name,
    which keeps the generated code small however many targets share the plan.
    """
    reg = rows.select("*", C.regime("hi", "lo").alias("regime"))
    model = F.col("regime") == C.MODEL
    p = F.coalesce(*[F.when(F.col("seg_any") == s, F.col(f"lin_{s}")) for s in SEGMENTS])
    seg = reg.select("*", F.when(model, F.col("seg_any")).alias("segment"), F.when(model, p).alias("p"))
    est = seg.select("*", C.estimate("regime", "hi", "lo", "p").alias("estimate_rate"))
    return est.drop("seg_any", *[f"lin_{s}" for s in SEGMENTS])


def fleet_threshold_rows(df: DataFrame, models: dict[str, TargetModel] | None = None,
                         keep: Sequence[str] = ("vehicle_id", "fleet_month", "km", "split"),
                         targets: Sequence[specs.ThresholdTarget] = specs.THRESHOLD_TARGETS,
                         with_recorded: bool = False) -> DataFrame:
    """One row per fleet row and threshold target (a generator, no shuffle), routed.

    Columns: ``keep``, target, hi, lo, label, regime, segment (null unless a model row), p (the
    unclamped prediction of the row's segment model, when models are given) and estimate_rate
    (rules, then the clamped model; null when invalid).  ``models`` supplies the deployed segment
    models with their own split features and cuts.
    """
    cols = {c: F.col(c) for c in RATE_COLUMNS if c in df.columns}
    structs = []
    for t in targets:
        extra = {"recorded_seconds": F.col(t.fleet_counter)} if with_recorded else None
        structs.append(threshold_struct(t, cols[t.hi], cols[t.lo], cols[t.label],
                                        None if models is None else models[t.name], cols, extra))
    return route(df.select(*keep, C.rows_of(structs)))


def speeding_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned second fleet for speeding: 100 < km < 10000, features, raw counters and split."""
    filled = target_fleet_filled(spark, base_dir)
    km = C.to_km("MetersDistanceTraveled")
    return (filled.select(
        "vehicle_id", km.alias("km"),
        F.col("MetersDistanceTraveled").cast("double").alias("meters"),
        F.col("tripcount"),
        C.per_trip("MetersDistanceTraveled", "tripcount").alias("distance_per_trip"),
        F.col("meanavespeed").cast("double").alias("mean_speed"),
        F.col("SecondsOverMph75").cast("double").alias("seconds_over75"),
        F.col("SecondsOverMph80").cast("double").alias("seconds_over80"),
        F.col("MetersOverMph75").cast("double").alias("meters_over75"),
        F.col("MetersOverMph80").cast("double").alias("meters_over80"),
        C.per_distance("SecondsOverMph75", km, 1).alias("seconds_over75_per_km"),
        C.per_distance("SecondsOverMph80", km, 1).alias("seconds_over80_per_km"),
        C.per_distance("MetersOverMph75", km, 1).alias("meters_over75_per_km"),
        C.per_distance("MetersOverMph80", km, 1).alias("meters_over80_per_km"))
        .filter(C.within("km", specs.KM_LOW, specs.KM_HIGH))
        .withColumn("split", C.split_of("vehicle_id", specs.SPLIT_SEED, specs.SPLIT_MODULUS,
                                        specs.SPLIT_TRAIN_BELOW)))


def cleaned_target_threshold_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zero-filled second fleet with 100 < km < 10000 and its rates, for cross-fleet checks."""
    return (load_target_fleet(spark, base_dir)
            .filter(C.within("km", specs.KM_LOW, specs.KM_HIGH)))
