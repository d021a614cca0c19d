"""Jobs that predict delay probabilities for scheduled stop times in the next day's timetable and in raw feeds."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.display import fill_unknown
from punctual.learning.boosting import QUICK_BOOSTING, BoostingParams
from punctual.learning.matrix import (
    FEED_FEATURES,
    FORECAST_FEATURES,
    TrainingSet,
    to_matrix,
)
from punctual.learning.models import PROBABILITY_COLUMN, DelayModel
from punctual.operators import maps
from punctual.operators.features import CONDITION_FLAGS, with_condition_flags
from punctual.operators.history import with_delay_history
from punctual.operators.joins import first_per_key
from punctual.operators.network import with_route, with_stop_attributes, with_trip
from punctual.operators.ordered import SkewAwareGroups, with_row_index
from punctual.operators.runs import with_run_progress
from punctual.operators.schedule import (
    EVERY_TWELFTH_DAY,
    SCHEDULE_ORDER,
    assign_dates_by_row,
)
from punctual.operators.visits import filter_labelled_visits, with_hour
from punctual.operators.weather import with_city_weather
from punctual.plans.features import build_full_features
from punctual.plans.feeds import (
    FEED,
    FEED_FILES,
    read_feed,
    store_feed,
    store_layouts,
    stored_table,
)
from punctual.plans.models import PUBLISHED, fit_and_save
from punctual.plans.stages import Flow, Stage
from punctual.sources import feed, files
from punctual.sources.geojson import write_collections
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace

log = logging.getLogger(__name__)

FORECAST = "forecast"
FORECAST_MODEL = "forecast_model"
FEED_MODEL = "feed_model"
FEED_CALLS = "feed_features"
FEED_POINTS = "feed_points"
FEED_MAPS = "feeds"
REPEATED_IDS = "repeated_ids"

_ID_COLUMNS = {"stops": "stop_id", "routes": "route_id", "trips": "trip_id"}
_FEED_TABLE = (
    "feed_id",
    "row_pos",
    "line_no",
    "trip_id",
    "stop_id",
    "stop_sequence",
    "hour",
    "date",
    "temp",
    "precip",
    "wind_speed",
    "conditions",
    "day_of_week",
    "month",
    "is_weekend",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "route_id",
    "route_name",
    "route_type",
    "direction",
    "distance_from_loop",
    "is_transfer_hub",
    "segment_length",
    *CONDITION_FLAGS,
    "stop_sequence_norm",
    "is_first_stop",
    "is_last_stop",
)


def _with_trip_features(
    stop_times: DataFrame, stops: DataFrame, transfers: DataFrame, trips: DataFrame
) -> DataFrame:
    """Add stop, trip and progress features, treating each trip as one run with ``visit_id`` as the tiebreaker."""
    enriched_stop_times = with_stop_attributes(
        stop_times.withColumn("delay_minutes", F.lit(0)), stops, transfers
    )
    return with_trip(
        with_run_progress(
            enriched_stop_times, SkewAwareGroups.of(stop_times, ["trip_id"])
        ),
        trips,
    )


def _train_on_visits(
    data: InputTables,
    features: tuple[str, ...],
    boosting: BoostingParams,
    model_dir: str,
    prior: bool,
) -> bool:
    """Train a model on the visit log, save it, and return whether the training set contained both classes."""
    training_set = TrainingSet.of(
        files.materialize(to_matrix(build_full_features(data, prior), features)),
        features,
    )
    fit_and_save(training_set, boosting, model_dir)
    return training_set.has_both_classes


def forecast_next_day_delays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Score every stop time for the day after the visit log ends, and overwrite only that date's partition.

    If ``model_dir`` is omitted, first train a model using only data available the day before each visit. In
    that case, the forecast is empty unless the log contains both delayed and on-time visits.
    """
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    model_path = model_dir or workspace.path(FORECAST_MODEL)
    has_usable_model = bool(model_dir) or _train_on_visits(
        data, FORECAST_FEATURES, boosting, model_path, prior=True
    )

    forecast_date = data.visits.agg(F.date_add(F.max("service_date"), 1)).first()[0]
    stop_times = with_hour(data.stop_times.select(*SCHEDULE_ORDER).distinct())
    stop_times = stop_times.withColumns(
        {
            "service_date": F.lit(forecast_date).cast("date"),
            "visit_id": F.struct(*SCHEDULE_ORDER[2:]),
        }
    )
    features = _with_trip_features(
        files.materialize(stop_times),
        data.stops.drop("stop_name"),
        data.transfers,
        data.trips,
    )
    features = with_delay_history(
        features, filter_labelled_visits(data.visits), data.trips
    )
    predictions = DelayModel.load(spark, model_path).score(
        with_condition_flags(with_city_weather(features, data.weather))
    )
    forecast = predictions.filter(
        F.lit(has_usable_model and forecast_date is not None)
    ).select(
        *SCHEDULE_ORDER,
        "service_date",
        "route_id",
        "hour",
        "temp",
        "precip",
        "wind_speed",
        "distance_from_loop",
        "is_transfer_hub",
        "segment_length",
        "stop_sequence_norm",
        "stop_hour_avg_delay",
        "route_avg_delay",
        PROBABILITY_COLUMN,
    )
    return (
        workspace.replace(
            files.join_path(FORECAST, f"service_date={forecast_date}"), forecast
        )
        if forecast_date
        else forecast
    )


def _namespace_ids_by_feed(rows: DataFrame) -> DataFrame:
    """Convert each ID to a composite key with ``feed_id``, so single-network operators can process all feeds at once."""
    id_columns = [
        name
        for name in rows.columns
        if name.endswith(("stop_id", "trip_id", "route_id"))
    ]
    return rows.withColumns(
        {name: F.struct("feed_id", F.col(name).alias("id")) for name in id_columns}
    )


def _load_feeds(data: InputTables, workspace: Workspace) -> None:
    """Store all five tables of every feed, along with a report of duplicate IDs."""
    lines = feed.read_lines(data.spark, data.folder)
    layouts = store_layouts(workspace, lines, feed.FEED_TABLES)
    stored_feed = store_feed(
        workspace, feed.parse_lines(lines, layouts, feed.FEED_TABLES), feed.FEED_TABLES
    )
    id_dfs = [
        stored_table(stored_feed, table).select(
            "feed_id", F.lit(table).alias("table"), F.col(id_column).alias("id")
        )
        for table, id_column in _ID_COLUMNS.items()
    ]
    id_counts = (
        reduce(DataFrame.unionByName, id_dfs)
        .groupBy("feed_id", "table", "id")
        .agg(F.count("*").alias("lines"))
    )
    workspace.replace(REPEATED_IDS, id_counts.filter(F.col("lines") > 1))
    if duplicate_count := workspace.read_report(REPEATED_IDS)["rows"]:
        log.warning(
            "%d ids are repeated and only their first line counts: %s",
            duplicate_count,
            workspace.path(REPEATED_IDS),
        )


def _store_feed_features(data: InputTables, workspace: Workspace) -> None:
    stored_feed = read_feed(workspace)
    stops, routes, trips = (
        _namespace_ids_by_feed(
            files.materialize(
                first_per_key(
                    stored_table(stored_feed, table),
                    ["feed_id", id_column],
                    ["line_no"],
                )
            )
        )
        for table, id_column in _ID_COLUMNS.items()
    )
    sort_columns = ["trip_id", "stop_sequence", "line_no"]
    schedule = stored_table(stored_feed, "stop_times").select(
        "feed_id", *sort_columns, "stop_id", "arrival_time"
    )
    stop_times = assign_dates_by_row(
        with_hour(
            with_row_index(schedule, sort_columns, "row_pos", within=["feed_id"])
        ),
        EVERY_TWELFTH_DAY,
    )
    stop_times = _namespace_ids_by_feed(stop_times).withColumn(
        "visit_id", F.col("row_pos")
    )

    features = with_route(
        _with_trip_features(
            stop_times,
            stops,
            _namespace_ids_by_feed(stored_table(stored_feed, "transfers")),
            trips,
        ),
        routes,
    )
    features = with_condition_flags(
        with_city_weather(features, data.weather, first_day_fallback=False)
    )
    output_columns = {name: F.col(name)["id"] for name in _ID_COLUMNS.values()} | {
        "date": F.col("service_date")
    }
    workspace.replace(
        FEED_CALLS, features.withColumns(output_columns).select(*_FEED_TABLE)
    )


def _build_feed_points(workspace: Workspace, model_dir: str) -> DataFrame:
    """Score the stored feed features and average the scores and weather by feed, mappable stop and hour."""
    features = workspace.read(FEED_CALLS).dropna(subset=["stop_lon", "stop_lat"])
    return (
        DelayModel.load(workspace.spark, model_dir)
        .score(features)
        .groupBy("feed_id", "stop_id", "hour")
        .agg(
            fill_unknown(F.first("stop_name")).alias("stop_name"),
            *[F.first(name).alias(name) for name in ("stop_lon", "stop_lat")],
            F.count("*").alias("calls"),
            *[
                F.avg(name).alias(name)
                for name in (PROBABILITY_COLUMN, "temp", "precip", "wind_speed")
            ],
            F.first("distance_from_loop").alias("distance_from_loop"),
            (F.first("is_transfer_hub") == 1).alias("is_transfer_hub"),
        )
    )


def _publish_feeds(workspace: Workspace, model_dir: str) -> None:
    points = workspace.replace(FEED_POINTS, _build_feed_points(workspace, model_dir))
    geojson_feature = maps.map_feature(
        points, maps.STOP_HOUR_DECIMALS, omit=("feed_id",)
    )
    feed_ids = (
        row.feed_id
        for row in workspace.read(FEED_FILES)
        .select("feed_id")
        .distinct()
        .toLocalIterator()
    )
    write_collections(
        points,
        geojson_feature,
        ["stop_id", "hour"],
        workspace.path(PUBLISHED, FEED_MAPS),
        "feed_id",
        feed_ids,
    )


def build_feed_flow(
    data: InputTables, workspace: Workspace, model_dir: str | None = None
) -> Flow:
    """Build a flow that loads raw feeds, computes stop time features and publishes one map per feed.

    Scoring uses a saved model. IDs remain strings.
    """
    model_path = model_dir or workspace.path(FEED_MODEL)
    stages = [
        Stage(
            "load",
            lambda: _load_feeds(data, workspace),
            [FEED_FILES, FEED, REPEATED_IDS],
        ),
        Stage("features", lambda: _store_feed_features(data, workspace), [FEED_CALLS]),
        Stage(
            "publish",
            lambda: _publish_feeds(workspace, model_path),
            [files.join_path(PUBLISHED, FEED_MAPS)],
        ),
    ]
    return Flow("feeds", workspace, stages)


def build_feed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw feeds and store features for each stop time, assigning rows round-robin to 30 dates across a year.

    IDs are matched as exact strings within each feed. Duplicate IDs are resolved by keeping the first line.
    """
    workspace = Workspace(spark, out_dir)
    build_feed_flow(InputTables(spark, data_dir), workspace).run(last="features")
    return workspace.read(FEED_CALLS)


def run_feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Process raw feeds, publish one map per feed, and return the map points.

    If ``model_dir`` is omitted, first train a model on the visit log using the features available in feeds. In
    that case, the result is empty and no map is published unless the log contains both delayed and on-time visits.
    """
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    has_usable_model = bool(model_dir) or _train_on_visits(
        data, FEED_FEATURES, boosting, workspace.path(FEED_MODEL), prior=False
    )
    build_feed_flow(data, workspace, model_dir).run(
        last="publish" if has_usable_model else "features"
    )
    return (
        workspace.read(FEED_POINTS)
        if has_usable_model
        else _build_feed_points(workspace, workspace.path(FEED_MODEL)).limit(0)
    )
