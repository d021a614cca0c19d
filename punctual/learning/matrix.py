"""Feature definitions and labelled training data for the model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

KEY_COLUMN = "visit_id"
LABEL_COLUMN = "delayed"

SCHEDULE_WEATHER_FEATURES = ("stop_sequence", "hour", "temp", "precip", "wind_speed")
SPATIAL_FEATURES = (
    "distance_from_loop",
    "is_transfer_hub",
    "upstream_delay",
    "segment_length",
)
BASIC_FEATURES = (*SCHEDULE_WEATHER_FEATURES, *SPATIAL_FEATURES)
FULL_FEATURES = (
    *SCHEDULE_WEATHER_FEATURES,
    "day_of_week",
    "month",
    "is_weekend",
    *SPATIAL_FEATURES,
    "rush_hour",
    "late_night",
    "weekend_evening",
    "cold_rush_hour",
    "rain_rush_hour",
    "extreme_weather",
    "stop_sequence_norm",
    "is_first_stop",
    "is_last_stop",
    "stop_hour_avg_delay",
    "route_avg_delay",
)

# Features available a day ahead, and those available from a schedule feed without any visit history.
FORECAST_FEATURES = tuple(name for name in FULL_FEATURES if name != "upstream_delay")
FEED_FEATURES = tuple(
    name for name in FORECAST_FEATURES if not name.endswith("_avg_delay")
)

# Numeric columns that must not be model inputs: IDs and codes, the label and its source, raw positions.
NON_FEATURE_COLUMNS = frozenset(
    {
        "visit_id",
        "trip_id",
        "stop_id",
        "route_id",
        "direction",
        "direction_id",
        "route_type",
        "pickup_type",
        "delayed",
        "delay_minutes",
        "stop_lat",
        "stop_lon",
        "shape_dist_traveled",
        "temp_c",
    }
)

# A feature belongs to every family with a keyword that is a substring of its name.
FEATURE_FAMILIES = {
    "spatial": ("distance", "segment", "transfer", "upstream"),
    "temporal": ("hour", "day", "week", "month", "rush", "night"),
    "weather": ("temp", "precip", "wind", "weather", "rain", "cold"),
    "route": ("route", "direction"),
    "interaction": ("cold_rush", "rain_rush", "weekend_evening", "extreme"),
}


def feature_columns(df: DataFrame) -> list[str]:
    """Return the columns of a feature table that are valid model inputs, in schema order."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in NON_FEATURE_COLUMNS]


def get_feature_families(feature: str) -> list[str]:
    """Return the ``FEATURE_FAMILIES`` that a feature belongs to."""
    return [
        family
        for family, keywords in FEATURE_FAMILIES.items()
        if any(kw in feature.lower() for kw in keywords)
    ]


def to_matrix(
    df: DataFrame,
    features: Sequence[str] | None = None,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Select labelled rows with ``visit_id``, ``delayed``, the features as nullable doubles, and ``passthrough``."""
    feature_exprs = [
        F.col(name).cast("double") for name in features or feature_columns(df)
    ]
    return df.filter(F.col(LABEL_COLUMN).isin(0, 1)).select(
        KEY_COLUMN, LABEL_COLUMN, *feature_exprs, *passthrough
    )


def profile_features(matrix_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its families, null count and summary statistics, computed in one pass."""

    def build_profile(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(get_feature_families(name)).cast("array<string>").alias("tags"),
            F.count(name).alias("filled_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            F.min(name).alias("min_value"),
            F.try_divide(F.sum(name), F.count(name)).alias("mean_value"),
            F.max(name).alias("max_value"),
        )

    return matrix_df.agg(
        F.array(*map(build_profile, features)).alias("profiles")
    ).select(F.inline("profiles"))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with the summary statistics needed for training and class balancing.

    ``means`` are used to impute null features for methods that cannot handle nulls. The rows are read several
    times, so they should be materialized.
    """

    rows: DataFrame
    features: Sequence[str]
    class_sizes: Mapping[int, int]
    means: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Compute class counts and feature means in one pass. An all-null feature gets a mean of 0."""
        count_exprs = [f"count_if({LABEL_COLUMN} = {label})" for label in (0, 1)]
        n_on_time, n_delayed, *raw_means = df.selectExpr(
            *count_exprs, *[f"avg(`{name}`)" for name in features]
        ).first()
        # The last digits of a floating-point sum depend on row order; round them off to make reruns reproducible.
        means = {
            name: float(f"{mean or 0:.12g}") for name, mean in zip(features, raw_means)
        }
        return cls(df, features, {0: n_on_time, 1: n_delayed}, means)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    @property
    def has_both_classes(self) -> bool:
        """Whether both delayed and on-time rows are present."""
        return all(self.class_sizes.values())

    @property
    def minority(self) -> int:
        """The minority class label, or the delayed label on a tie."""
        return int(self.class_sizes[1] <= self.class_sizes[0])

    @property
    def feature_means(self) -> dict[str, float]:
        """The means restricted to ``features``, in feature order."""
        return {name: self.means[name] for name in self.features}

    def filled(self, name: str) -> str:
        """Return a SQL expression that casts a feature to double and imputes nulls with its mean."""
        return f"coalesce(double(`{name}`), {self.means[name]!r}D)"

    def balanced_weight(self) -> Column:
        """Return a sample weight that balances the classes: total rows / (2 * rows in the sample's class)."""
        class_size = F.when(F.col(LABEL_COLUMN) == 1, self.class_sizes[1]).otherwise(
            self.class_sizes[0]
        )
        return self.size / (2.0 * class_size)
