"""Historical delay rate features by stop and hour, and by route.

A window partitioned by route or stop would be skewed, as a route or the central terminal can hold a large share
of the visits. Rates are therefore aggregated first, mostly map-side, and then joined back.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.operators.joins import broadcast_if_small
from punctual.operators.visits import delay_rate
from punctual.sources.files import materialize

_STOP_HOUR_KEYS = ["stop_id", "hour"]

# Grouping keys for each rate column.
RATE_KEYS = {"stop_hour_avg_delay": _STOP_HOUR_KEYS, "route_avg_delay": ["route_id"]}


def _aggregate_delay_counts(
    history: DataFrame,
    trips: DataFrame,
    stop_attributes: DataFrame | None,
    *extra_keys: str,
) -> list[tuple[str, list[str], DataFrame]]:
    """Return the column prefix, keys and delay counts for both groupings, in one pass over ``history``.

    Route counts are rolled up from trip totals. The stop-hour counts include ``stop_attributes`` and are
    returned last, which keeps long string columns out of any shuffle of the visits.
    """
    grouping_sets = [[*_STOP_HOUR_KEYS, *extra_keys], ["trip_id", *extra_keys]]
    counts = materialize(
        history.groupingSets(
            grouping_sets, *_STOP_HOUR_KEYS, "trip_id", *extra_keys
        ).agg(
            F.count("delayed").alias("visits"),
            F.count_if(F.col("delayed") == 1).alias("delayed_visits"),
            (F.grouping("trip_id") == 0).alias("of_trip"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("visits", "delayed_visits")]
    route_counts = (
        counts.filter("of_trip")
        .join(trips, "trip_id")
        .groupBy("route_id", *extra_keys)
        .agg(*sums)
    )
    stop_hour_counts = counts.filter("NOT of_trip").drop("trip_id", "of_trip")
    if stop_attributes is not None:
        stop_hour_counts = stop_hour_counts.join(stop_attributes, "stop_id", "left")
    return [
        ("route", ["route_id"], route_counts),
        ("stop_hour", _STOP_HOUR_KEYS, stop_hour_counts),
    ]


def _with_rates(visits: DataFrame, rates: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join rates to visits. There are few routes, so route rates are computed first and broadcast if they fit."""
    rates = rates.drop("visits", "delayed_visits")
    if "route_id" in join_keys:
        rates = broadcast_if_small(
            materialize(rates)
            if "service_date" in join_keys
            else rates.hint("rebalance")
        )
    return visits.join(rates, join_keys, "left")


def with_delay_history(
    visits: DataFrame,
    history: DataFrame,
    trips: DataFrame,
    stop_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``stop_hour_avg_delay`` and ``route_avg_delay``. ``visits`` must have a ``route_id`` column.

    Each rate is the mean label of the matching visits in ``history``, or null if there are none. If
    ``history`` includes ``visits``, each label leaks into its own features. Use ``FittedRates`` or
    ``with_prior_delay_history`` to avoid target leakage.

    If ``stop_attributes`` (keyed by ``stop_id``) is given, its columns are added too, and ``history`` must
    include ``visits``.
    """
    for prefix, keys, counts in _aggregate_delay_counts(
        history, trips, stop_attributes
    ):
        visits = _with_rates(
            visits, counts.withColumn(f"{prefix}_avg_delay", delay_rate()), keys
        )
    return visits


def with_prior_delay_history(
    visits: DataFrame,
    history: DataFrame,
    trips: DataFrame,
    stop_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add both delay rates using strictly earlier dates. ``history`` must include ``visits``.

    ``stop_hour_visits`` and ``route_visits`` give each rate's sample size. The cumulative sums run over
    daily counts, so each window has at most one row per date.
    """
    for prefix, keys, counts in _aggregate_delay_counts(
        history, trips, stop_attributes, "service_date"
    ):
        prior_days_window = (
            Window.partitionBy(*keys)
            .orderBy("service_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_visit_count = F.sum("visits").over(prior_days_window)
        rate = F.try_divide(
            F.sum("delayed_visits").over(prior_days_window), prior_visit_count
        )
        rates = counts.withColumns(
            {f"{prefix}_visits": prior_visit_count, f"{prefix}_avg_delay": rate}
        )
        visits = _with_rates(visits, rates, [*keys, "service_date"]).fillna(
            {f"{prefix}_visits": 0}
        )
    return visits


@dataclass(frozen=True)
class FittedRates:
    """Target-encoded delay rates fitted on training data, with one table per entry in ``RATE_KEYS``.

    Each table has its key columns, the overall ``rate`` and ``without_fold``, the out-of-fold rate for each fold.
    """

    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, num_folds: int) -> FittedRates:
        """Fit rates on labelled rows in one pass. Out-of-fold counts are the totals minus each ``fold``'s counts."""
        fold_conditions = [F.col("fold") == fold for fold in range(num_folds)]
        visit_counts = [F.count_if(in_fold) for in_fold in fold_conditions]
        delayed_counts = [
            F.count_if(in_fold & (F.col("delayed") == 1)) for in_fold in fold_conditions
        ]
        out_of_fold_rates = [
            F.try_divide(
                sum(delayed_counts) - fold_delayed, sum(visit_counts) - fold_visits
            )
            for fold_delayed, fold_visits in zip(delayed_counts, visit_counts)
        ]
        key_cols = [key for keys in RATE_KEYS.values() for key in keys]
        rates = materialize(
            train_df.groupingSets(list(RATE_KEYS.values()), *key_cols).agg(
                F.try_divide(sum(delayed_counts), sum(visit_counts)).alias("rate"),
                F.array(*out_of_fold_rates).alias("without_fold"),
            )
        )
        # Dropping nulls removes both the other grouping set's rows and unknown routes.
        return cls(
            {
                name: rates.select(*keys, "rate", "without_fold").dropna()
                for name, keys in RATE_KEYS.items()
            }
        )

    def attach(self, visits: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add or replace both rate columns. Rates are null for keys not seen in training.

        Set ``out_of_fold`` for training rows so that a fold's labels do not leak into its own features.
        Rows with a null ``fold`` still get the overall rates.
        """
        rate = F.col("_rates.rate")
        if out_of_fold:
            rate = F.when(F.isnull("fold"), rate).otherwise(
                F.get("_rates.without_fold", "fold")
            )
        for name, keys in RATE_KEYS.items():
            rates = self.tables[name].select(
                *keys, F.struct("rate", "without_fold").alias("_rates")
            )
            visits = (
                visits.drop(name)
                .join(rates, keys, "left")
                .withColumn(name, rate)
                .drop("_rates")
            )
        return visits
