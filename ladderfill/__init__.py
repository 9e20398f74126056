"""ladderfill: estimate driving-behaviour counters at thresholds a source never recorded.

Fleet tables record seconds spent accelerating or braking at or above a ladder of
thresholds (3.0 to 5.0 m/s²) and seconds and meters above 80 mph.  Archives that
lack the 3.61 and 4.72 m/s² rungs and the 75 mph counters are back-filled from the
neighbouring rungs with two exact rules and piecewise linear models fitted on fleets
that record every rung.  Everything runs as Spark DataFrame jobs; only coefficients,
cut points and bin edges ever reach the driver.
"""

__all__ = ["specs"]
