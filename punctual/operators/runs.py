"""Window features over a run: one trip on one service date, in stop order.

Regular runs need one shuffle. A run too large for a single task is split into chunks; see ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import (
    HOURS_PER_DAY,
    is_lenient_clock,
    parse_hour_lenient,
    lenient_minute_of_day,
)
from punctual.functions.delay import (
    MAX_STATE,
    STATE_INCREMENT,
    delayed_label,
    next_state,
    state_delta,
)
from punctual.functions.numbers import to_indicator, total
from punctual.operators.geodesic import with_distance_km
from punctual.operators.ordered import (
    SkewAwareGroups,
    WindowAggregate,
    group_max,
    group_min,
    last_before,
    previous_row,
    sum_before,
)

RUN_KEYS = ("trip_id", "service_date")
STOP_ORDER = ("stop_sequence", "visit_id")


def find_runs(visits: DataFrame) -> SkewAwareGroups:
    """Group the visit log into runs. Pass the log before any join: skew detection reads only its keys."""
    return SkewAwareGroups.of(visits, RUN_KEYS)


def with_labels(visits: DataFrame) -> DataFrame:
    """Label every visit and propagate the delay state along its run; no row is dropped.

    Adds ``scheduled_minute``, ``hour``, ``delayed``, ``state_tenths`` and ``upstream_factor``, the last
    two being the state before the visit. A visit whose arrival time fails even lenient parsing gets a
    null label and a ``delay_minutes`` of 0, and leaves the state unchanged.
    """
    arrival = F.col("arrival_time")
    is_parseable = is_lenient_clock(arrival)
    labels = {
        "scheduled_minute": F.when(is_parseable, lenient_minute_of_day(arrival)),
        "hour": F.when(is_parseable, parse_hour_lenient(arrival) % HOURS_PER_DAY),
        "delayed": F.when(is_parseable, delayed_label(F.col("delay_minutes"))),
        "delay_minutes": F.when(is_parseable, F.col("delay_minutes")).otherwise(0),
    }
    with_state = _with_delay_state(visits.withColumns(labels), find_runs(visits))
    return with_state.withColumn("upstream_factor", F.col("state_tenths") / MAX_STATE)


def _with_delay_state(visits: DataFrame, runs: SkewAwareGroups) -> DataFrame:
    """Add ``state_tenths``, a running sum clamped to ``[0, MAX_STATE]`` at each step, at constant cost per row.

    Let the *level* be the unclamped running sum. The state is at least ``j`` if and only if, scanning the
    run backwards, the level is found ``j`` or more below its current value before it is found more than
    ``MAX_STATE - j`` above it. Ten levels lie between these two bounds.

    A *barrier* is a set of three consecutive residues modulo 13, too wide for any step to skip, and there
    are thirteen of them. Each of the ten barriers that exclude the current level has its nearest levels at
    the bounds of one ``j``. So the state is the number of those barriers last hit below the current level.
    """
    modulus = MAX_STATE + STATE_INCREMENT
    barriers = [
        tuple((start + offset) % modulus for offset in range(STATE_INCREMENT))
        for start in range(modulus)
    ]
    hit_conditions = {
        f"_touched{barrier[0]}": f"pmod(_level, {modulus}) IN {barrier}"
        for barrier in barriers
    }
    level = {"_level": sum_before(state_delta(F.col("delayed")))}
    last_hits = {
        name: last_before(F.expr(f"if({condition}, _level, NULL)"))
        for name, condition in hit_conditions.items()
    }
    state_sql = " + ".join(
        f"if({name} < _level AND NOT {condition}, 1, 0)"
        for name, condition in hit_conditions.items()
    )
    windowed = runs.scan(visits, STOP_ORDER, level, last_hits)
    return windowed.withColumn("state_tenths", F.expr(state_sql)).drop(
        *level, *last_hits
    )


def with_run_position(
    visits: DataFrame, runs: SkewAwareGroups | None = None
) -> DataFrame:
    """Add ``upstream_delay``, ``stop_sequence_norm``, ``is_first_stop`` and ``is_last_stop``.

    ``upstream_delay`` sums the delay minutes of the run's preceding rows. ``stop_sequence_norm`` is in
    ``[0, 1)``. Rows that share the run's first or last sequence number are all flagged.
    """
    return _with_position(
        (runs or find_runs(visits)).scan(visits, STOP_ORDER, _position_aggregates())
    )


def with_run_progress(
    visits: DataFrame, runs: SkewAwareGroups | None = None
) -> DataFrame:
    """Add the ``with_run_position`` columns and ``segment_length``. Requires ``stop_lat`` and ``stop_lon``.

    ``segment_length`` is the distance in kilometres from the previous row's stop; 0 on the first row
    and where either stop has no coordinates.
    """
    aggregates = {
        **_position_aggregates(),
        "_previous": previous_row("stop_lat", "stop_lon"),
    }
    windowed = _with_position(
        (runs or find_runs(visits)).scan(visits, STOP_ORDER, aggregates)
    )
    previous_coords = F.col("_previous.stop_lat"), F.col("_previous.stop_lon")
    with_length = with_distance_km(
        windowed,
        "segment_length",
        previous_coords,
        (F.col("stop_lat"), F.col("stop_lon")),
    )
    return with_length.withColumn(
        "segment_length", F.coalesce("segment_length", F.lit(0.0))
    ).drop("_previous")


def _position_aggregates() -> dict[str, WindowAggregate]:
    sequence = F.col("stop_sequence")
    return {
        "upstream_delay": sum_before(F.col("delay_minutes")),
        "_first": group_min(sequence),
        "_last": group_max(sequence),
    }


def _with_position(windowed: DataFrame) -> DataFrame:
    sequence, first, last = (
        F.col(name).cast("bigint") for name in ("stop_sequence", "_first", "_last")
    )
    position_cols = {
        "stop_sequence_norm": (sequence - first) / (last - first + 1),
        "is_first_stop": to_indicator(sequence == first),
        "is_last_stop": to_indicator(sequence == last),
    }
    return windowed.withColumns(position_cols).drop("_first", "_last")


def summarise_runs(visits: DataFrame, runs: SkewAwareGroups) -> DataFrame:
    """Return one row per run with its distance and delay onset. Requires ``stop_lat`` and ``stop_lon``.

    ``start_delay`` and ``end_delay`` are the mean delays at its first and last sequence number. The *onset* is its
    first delayed visit, and ``onset_km`` the cumulative distance to it. Onset columns are null if no visit is delayed.
    """
    length = F.col("segment_length")
    delay = F.col("delay_minutes")
    sort_key = F.struct(*STOP_ORDER)
    windowed = runs.scan(
        with_run_progress(visits, runs), STOP_ORDER, {"_km_before": sum_before(length)}
    )

    def value_at_onset(value: Column | str) -> Column:
        return F.min_by(value, F.when(delayed_label(delay) == 1, sort_key))

    return windowed.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("visits"),
        F.min_by("stop_id", sort_key).alias("first_stop_id"),
        F.max_by("stop_id", sort_key).alias("last_stop_id"),
        F.sum(length).alias("run_km"),
        F.max("upstream_delay").alias("peak_upstream_delay"),
        F.avg(F.when(F.col("is_first_stop") == 1, delay)).alias("start_delay"),
        F.avg(F.when(F.col("is_last_stop") == 1, delay)).alias("end_delay"),
        value_at_onset("stop_id").alias("onset_stop_id"),
        value_at_onset("stop_sequence_norm").alias("onset_position"),
        value_at_onset(F.col("_km_before") + length).alias("onset_km"),
    )


def traversals(visits: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive visits in a run with different stops and non-null delays.

    Columns: ``from_stop_id``, ``to_stop_id``, ``from_delay`` and ``to_delay``.
    """
    with_previous = find_runs(visits).scan(
        visits, STOP_ORDER, {"_previous": previous_row("stop_id", "delay_minutes")}
    )
    stop_pairs = with_previous.select(
        F.col("_previous.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        F.col("_previous.delay_minutes").alias("from_delay"),
        F.col("delay_minutes").alias("to_delay"),
    )
    return stop_pairs.filter(F.col("from_stop_id") != F.col("to_stop_id")).dropna(
        subset=["from_delay", "to_delay"]
    )


def run_states(visits: DataFrame) -> DataFrame:
    """Return one row per run with its visit counts, total delay, last stop and delay state after that stop."""
    state = next_state(F.col("state_tenths"), F.col("delayed")).alias("state")
    last_visit = F.max_by(
        F.struct("stop_sequence", "stop_id", state), F.struct(*STOP_ORDER)
    )
    return (
        with_labels(visits)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("delayed") == 1).alias("delayed_visits"),
            total("delay_minutes").alias("total_delay"),
            last_visit["stop_sequence"].alias("last_stop_sequence"),
            last_visit["stop_id"].alias("last_stop_id"),
            (last_visit["state"] / MAX_STATE).alias("upstream_factor"),
        )
    )
