"""Explicit schemas of every input table.

Inputs are read against these schemas instead of inferred types, so that a postal code such as
``01234`` keeps its leading zero and a missing column fails before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ladderfill.specs import KINDS, LEVELS, TARGET_FLEET_LEVELS, ARCHIVE_LEVELS, fleet_counter, archive_counter

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLEET_MEASURES = ["MetersDistanceTraveled"] + [fleet_counter(k, lv) for k in KINDS for lv in LEVELS]

FLEET_MONTHS_SCHEMA = _struct(
    [("vehicle_id", L), ("fleet_month", T.DateType()), ("received_at", T.TimestampType()),
     ("MetersDistanceTraveled", D)]
    + [(fleet_counter(k, lv), L) for k in KINDS for lv in LEVELS]
)

TARGET_FLEET_SCHEMA = _struct(
    [("vehicle_id", L), ("MetersDistanceTraveled", D)]
    + [(fleet_counter(k, lv), L) for k in KINDS for lv in TARGET_FLEET_LEVELS]
    + [("tripcount", L), ("meanavespeed", D), ("SecondsOverMph75", L), ("SecondsOverMph80", L),
       ("MetersOverMph75", D), ("MetersOverMph80", D)]
)

IMPUTATION_MODELS_SCHEMA = _struct(
    [("model_key", S), ("target", S), ("segment", S), ("split_feature", S), ("cut", D), ("intercept", D),
     ("features", T.ArrayType(S, True)), ("coefficients", T.ArrayType(D, True))]
)


def day_hour_slots() -> list[tuple[int, int]]:
    """The 72 weekday-hour slots the archives carry, as (day, starting hour)."""
    hours = {
        1: list(range(0, 4)) + list(range(18, 24)),
        2: list(range(0, 4)) + list(range(18, 24)),
        3: list(range(0, 4)) + list(range(18, 24)),
        4: list(range(0, 4)) + list(range(18, 24)),
        5: list(range(0, 4)) + list(range(19, 24)),
        6: list(range(0, 6)) + list(range(19, 24)),
        7: list(range(0, 6)) + list(range(18, 24)),
    }
    return [(d, h) for d in range(1, 8) for h in hours[d]]


def _slot(prefix: str, day: int, hour: int) -> str:
    return f"{prefix}days{day}time{hour:02d}00to{hour + 1:02d}00"


# The 183 archive columns shared by every archive, in the order the enriched export keeps.
ARCHIVE_FIELDS: list[tuple[str, T.DataType]] = (
    [("vin", S), ("counttotaltrips", L), ("score_dt", T.DateType()), ("idl", S), ("train_flag", T.IntegerType()),
     ("at_fault_bipd_all_cnt", L), ("exposure", D), ("at_fault_bipd_all_amt", D), ("bi_all_amt", D),
     ("bi_all_cnt", L), ("co_amt", D), ("co_cnt", L), ("first_claim_date", T.DateType()), ("garage_zip", S),
     ("pd_all_amt", D), ("pd_all_cnt", L), ("pd_amt", D), ("pd_cnt", L), ("meanavespeed", D),
     ("distanceperday", D), ("permetercountaccmeterpersecsquaredge40", D),
     ("permetercountbrakemeterpersecsquaredge40", D), ("pctsecondsovermph80", D), ("aveovermph80speed", D)]
    + [(_slot("pctsecondsduration", d, h), D) for d, h in day_hour_slots()]
    + [(archive_counter(k, lv), L) for k in KINDS for lv in ARCHIVE_LEVELS]
    + [("meterstotaldistance", D), ("secondsovermph80", L), ("metersovermph80", D),
       ("secondsdurationtotaltime", L), ("DistancePerTrip", D)]
    + [(_slot("secondsduration", d, h), L) for d, h in day_hour_slots()]
    + [("metersbtwfirstandlasttrip", D), ("daysbtwfirstandlasttripinclusive", L)]
)
ARCHIVE_SCHEMA = _struct(ARCHIVE_FIELDS)
ARCHIVE_COLUMNS = [n for n, _ in ARCHIVE_FIELDS]
assert len(ARCHIVE_COLUMNS) == 183
