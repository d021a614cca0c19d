"""Test end-to-end flows, restarts and the CLI."""

import json

import pytest

from punctual.cli import main
from punctual.plans import features, reports_sql
from punctual.plans.catalog import JOBS
from punctual.sources.files import MissingInputError
from punctual.sources.workspace import Workspace
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, settings, run_duckdb_query


def test_spatial_features_handle_missing_routes_and_transfers(spark, tmp_path, caplog):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name not in ("routes", "transfers")
    }
    features_df = features.build_spatial_features(
        spark, write_tables(tmp_path, **tables)
    )
    assert features_df.select("route_type", "is_transfer_hub").distinct().collect() == [
        (None, 0)
    ]
    assert (
        "'routes' is missing" in caplog.text and "'transfers' is missing" in caplog.text
    )


def test_cli_subcommands(spark, odd_dir, tmp_path, capsys):
    path_args = ["--data", odd_dir, "--out", str(tmp_path / "out")]
    landing_dir = write_tables(
        tmp_path / "landing", stop_visits=generate_edge_case_tables()["stop_visits"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert main(["list"]) == 0
        assert len(capsys.readouterr().out.splitlines()) == len(JOBS)

        assert main(["run", "delay_rate_by_hour", *path_args]) == 0
        output_df = Workspace(spark, tmp_path / "out").read("delay_rate_by_hour")
        assert_same_rows(
            output_df, run_duckdb_query(reports_sql.DELAY_RATE_BY_HOUR, odd_dir)
        )

        assert main(["flow", "features", "--from", "weather", *path_args]) == 1
        assert "labeled_stop_times" in capsys.readouterr().err
        assert main(["flow", "features", "--to", "label", *path_args]) == 0
        assert "Built stages: label" in capsys.readouterr().out

        assert (
            main(["follow", "latest_visits", "--landing", landing_dir, *path_args]) == 0
        )
        assert (
            tmp_path / "out" / "latest_visits" / "batch-00000000" / "_SUCCESS"
        ).exists()
