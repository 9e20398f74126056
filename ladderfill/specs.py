"""Target specifications: which rungs bound each missing threshold and how it is segmented.

The six production targets and the speeding candidate designs are data, not code paths.
Every plan reads its names, cuts and feature lists from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ladder rungs in m/s² as spelled in the training fleet and in neutral rate names (Ge30 = 3.0, Ge361 = 3.61).
LEVELS = ("30", "35", "361", "40", "45", "472", "50")
# The same rungs as the second fleet spells them (Ge3, Ge4 and Ge5 for 3.0, 4.0 and 5.0).
TARGET_FLEET_LEVELS = ("3", "35", "361", "4", "45", "472", "5")
# Rungs the archives record.
ARCHIVE_LEVELS = ("35", "40", "45", "50")
KINDS = ("acc", "brake")

# Distance filter in km, both ends excluded.
KM_LOW = 100.0
KM_HIGH = 10000.0

# Keyed train/test split: md5 of "<seed>:<vehicle_id>", first 8 hex digits mod 100, below 70 trains.
SPLIT_SEED = 100
SPLIT_MODULUS = 100
SPLIT_TRAIN_BELOW = 70

# Keyed plotting sample: md5 of "3:<vehicle_id>", first 8 hex digits mod 10000, below 500 (5%).
SAMPLE_SEED = 3
SAMPLE_MODULUS = 10000
SAMPLE_BELOW = 500

# Placeholder vin of unpaired devices.
PLACEHOLDER_VIN = "0" * 17


def rate_name(kind: str, level: str) -> str:
    """Neutral name of a rate per 1,000 km, for example ``acc_ge35_per_1000km``."""
    return f"{kind}_ge{level}_per_1000km"


def fleet_counter(kind: str, level: str) -> str:
    """Training-fleet counter column, for example ``SecondsAccMeterPerSecSquaredGe35``."""
    return f"Seconds{kind.capitalize()}MeterPerSecSquaredGe{level}"


def archive_counter(kind: str, level: str) -> str:
    """Archive counter column, for example ``secondsaccmeterpersecsquaredge35``."""
    return f"seconds{kind}meterpersecsquaredge{level}"


def archive_rate_name(kind: str, level: str) -> str:
    """Appended archive rate column, for example ``PerKMSecondsAccMeterPerSecSquaredGe35``."""
    return f"PerKMSeconds{kind.capitalize()}MeterPerSecSquaredGe{level}"


@dataclass(frozen=True)
class ThresholdTarget:
    """A missing rung estimated from the rung above it (``hi``) and below it (``lo``).

    The lower threshold has the higher rate: for 3.61, ``hi`` is the 3.5 rate and ``lo`` the 4.0 rate.
    ``split`` names which bound picks the segment model and ``cut`` where small ends.
    """

    name: str
    kind: str
    level: str
    hi_level: str
    lo_level: str
    split: str
    cut: float

    @property
    def hi(self) -> str:
        return rate_name(self.kind, self.hi_level)

    @property
    def lo(self) -> str:
        return rate_name(self.kind, self.lo_level)

    @property
    def label(self) -> str:
        return rate_name(self.kind, self.level)

    @property
    def split_feature(self) -> str:
        return self.hi if self.split == "hi" else self.lo

    @property
    def fleet_counter(self) -> str:
        return fleet_counter(self.kind, self.level)


# The four threshold targets with the split bound and cut of each deployed two-segment model.
THRESHOLD_TARGETS = (
    ThresholdTarget("acc_ge361", "acc", "361", "35", "40", "hi", 42.3),
    ThresholdTarget("acc_ge472", "acc", "472", "45", "50", "lo", 11.05),
    ThresholdTarget("brake_ge361", "brake", "361", "35", "40", "hi", 60.18),
    ThresholdTarget("brake_ge472", "brake", "472", "45", "50", "hi", 10.69),
)
THRESHOLD_BY_NAME = {t.name: t for t in THRESHOLD_TARGETS}
THRESHOLD_TERMS = ("intercept", "hi", "lo")


@dataclass(frozen=True)
class SpeedingTarget:
    """A 75 mph counter estimated per km from the 80 mph rate, distance per trip and mean speed."""

    name: str
    counter75: str
    counter80: str
    rate80: str
    label: str
    archive_counter80: str

    @property
    def features(self) -> tuple[str, ...]:
        return (self.rate80, "distance_per_trip", "mean_speed")


SPEEDING_TARGETS = (
    SpeedingTarget("seconds_over75", "SecondsOverMph75", "SecondsOverMph80",
                   "seconds_over80_per_km", "seconds_over75_per_km", "secondsovermph80"),
    SpeedingTarget("meters_over75", "MetersOverMph75", "MetersOverMph80",
                   "meters_over80_per_km", "meters_over75_per_km", "metersovermph80"),
)
SPEEDING_BY_NAME = {t.name: t for t in SPEEDING_TARGETS}

# Cuts of the three-segment braking 3.61 design, on the 3.5 rate.
BRAKE_361_CUTS = (18.31, 60.18)

# Cuts of the segmented speeding designs, per counter family.
SPEEDING_CUTS = {
    "seconds": {"seg2": (2845.0,), "seg3": (681.0, 2845.0), "rate": (1.0830397184898577,)},
    "meters": {"seg2": (105482.82115,), "seg3": (25393.476565, 105482.82115)},
}
