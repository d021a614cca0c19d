"""Delay labels, delay propagation along a run, and rule-based delay risk.

The state is stored in integer tenths and the risk in integer hundredths, so sums and threshold
comparisons are free of floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.functions.clock import is_rush_hour
from punctual.functions.numbers import to_indicator
from punctual.functions.weather import is_wet, is_windy

ON_TIME_MINUTES = 5

# Delay state of a run, in tenths: the maximum, the increment after a delay and the decrement otherwise.
MAX_STATE = 10
STATE_INCREMENT = 3
STATE_DECREMENT = 1

# Components of the rule-based risk, in percentage points.
BASE_RISK = 10
RUSH_HOUR_RISK = 10
WET_RISK = 10
WIND_RISK = 5
RISK_PER_STATE_TENTH = 3
MAX_RISK = 80


def delayed_label(delay_minutes: Column) -> Column:
    """Return 1 if more than five minutes behind schedule, 0 if not, or null if the delay is unknown."""
    return (delay_minutes > ON_TIME_MINUTES).cast("int")


def state_delta(delayed: Column) -> Column:
    """Return the change in delay state for a visit's label, before clamping."""
    return (
        F.when(delayed == 1, STATE_INCREMENT)
        .when(delayed == 0, -STATE_DECREMENT)
        .otherwise(0)
    )


def next_state(state_tenths: Column, delayed: Column) -> Column:
    """Return the delay state for the next visit, clamped between 0 and ``MAX_STATE``."""
    return F.least(
        F.greatest(state_tenths + state_delta(delayed), F.lit(0)), F.lit(MAX_STATE)
    )


def risk_percent(
    hour: Column, precip: Column, wind_speed: Column, state_tenths: Column
) -> Column:
    """Compute the rule-based delay probability as a percentage. Null weather values contribute 0."""
    risk = (
        BASE_RISK
        + RUSH_HOUR_RISK * to_indicator(is_rush_hour(hour))
        + WET_RISK * to_indicator(is_wet(precip))
        + WIND_RISK * to_indicator(is_windy(wind_speed))
        + RISK_PER_STATE_TENTH * state_tenths
    )
    return F.least(risk, F.lit(MAX_RISK))


def risk_band(probability: Column) -> Column:
    """Bucket a probability into ``Low``, ``Medium`` (>= 0.2), ``High`` (>= 0.4) or ``Very High`` (>= 0.6)."""
    return (
        F.when(probability >= 0.6, "Very High")
        .when(probability >= 0.4, "High")
        .when(probability >= 0.2, "Medium")
        .when(probability.isNotNull(), "Low")
    )
