"""Streaming jobs that build the live tables by replaying the stored visit log.

Rerunning a job with the same ``out_dir`` resumes where it stopped and processes only new log records. To
continuously ingest log files from a landing directory, start the same tables on ``read_visit_stream`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.learning.boosting import QUICK_BOOSTING, BoostingParams
from punctual.learning.matrix import BASIC_FEATURES, TrainingSet, to_matrix
from punctual.learning.models import DelayModel
from punctual.plans.features import build_basic_features
from punctual.plans.models import resolve_model_dir, fit_and_save
from punctual.sources.files import materialize
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from punctual.streaming.deliveries import replay
from punctual.streaming.live_tables import (
    EnrichedVisits,
    LatestVisits,
    LiveTable,
    RouteHourDelays,
    RunStates,
    VisitScores,
)

STREAM_MODEL = "visit_scores_model"


def _replay_into(table: LiveTable) -> DataFrame:
    return table.catch_up(replay(table.data, table.workspace))


def stream_enrich_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming visits with a delay label, weather, route and hub flag, and append each exactly once."""
    return _replay_into(
        EnrichedVisits(InputTables(spark, data_dir), Workspace(spark, out_dir))
    )


def stream_route_hour_delays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly delay counts per route, updating past hours with late-arriving data."""
    return _replay_into(
        RouteHourDelays(InputTables(spark, data_dir), Workspace(spark, out_dir))
    )


def stream_run_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each run's position, total delay and delay state, handling out-of-order visits."""
    return _replay_into(
        RunStates(InputTables(spark, data_dir), Workspace(spark, out_dir))
    )


def stream_upsert_latest_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and upsert visit log records, keeping the latest version of each stop visit."""
    return _replay_into(
        LatestVisits(InputTables(spark, data_dir), Workspace(spark, out_dir))
    )


def stream_score_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    boosting: BoostingParams = QUICK_BOOSTING,
) -> DataFrame:
    """Score incoming visits with a saved basic model. If none exists, train one and save it for reuse."""
    data = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    model_path = resolve_model_dir(workspace, model_dir, BASIC_FEATURES)
    if not model_path and not workspace.is_finished(STREAM_MODEL):
        matrix = materialize(to_matrix(build_basic_features(data), BASIC_FEATURES))
        fit_and_save(
            TrainingSet.of(matrix, BASIC_FEATURES),
            boosting,
            workspace.path(STREAM_MODEL),
        )
    return _replay_into(
        VisitScores(
            data,
            workspace,
            DelayModel.load(spark, model_path or workspace.path(STREAM_MODEL)),
        )
    )
