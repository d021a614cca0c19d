"""Command-line interface to run jobs and pipelines, stream visit logs, and deploy maps and models."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from punctual.learning.models import DelayModel
from punctual.learning.tuning import FULL_GRID, SHORT_GRID
from punctual.plans.catalog import JOBS
from punctual.plans.flows import basic_flow, feature_flow, rail_flow
from punctual.plans.forecasts import build_feed_flow
from punctual.plans.models import MODEL
from punctual.plans.promotions import deploy_model, promote_model
from punctual.plans.sites import VISIT_PROPERTIES, import_collection, release_map
from punctual.session import build_session
from punctual.sources.files import MissingInputError
from punctual.sources.json_documents import MalformedDocumentError
from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from punctual.streaming.deliveries import read_visit_stream
from punctual.streaming.live_tables import (
    EnrichedVisits,
    LatestVisits,
    RouteHourDelays,
    RunStates,
    VisitScores,
)

_TRAINING_PIPELINES = {"basic": basic_flow, "rail": rail_flow}
_GRIDS = {"short": SHORT_GRID, "full": FULL_GRID}
_STREAMING_TABLES = {
    table.name: table
    for table in (EnrichedVisits, RouteHourDelays, LatestVisits, RunStates, VisitScores)
}


def _parse_key_value(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in (("model_dir", args.model), ("grid", _GRIDS.get(args.tune)))
        if value
    }
    options.update(args.set)
    if unknown := options.keys() - parameters.keys():
        raise SystemExit(f"error: {args.job} takes no {' or '.join(sorted(unknown))}")
    writes_output = "out_dir" in parameters
    result = job(
        spark, args.data, **options, **({"out_dir": args.out} if writes_output else {})
    )
    if args.out and not writes_output:
        result = Workspace(spark, args.out).replace(args.job, result)
    result.show(args.rows)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = InputTables(spark, args.data)
    workspace = Workspace(spark, args.out)
    if args.flow in _TRAINING_PIPELINES:
        pipeline = _TRAINING_PIPELINES[args.flow](
            inputs, workspace, _GRIDS.get(args.tune)
        )
    elif args.flow == "feeds":
        pipeline = build_feed_flow(inputs, workspace, args.model)
    else:
        pipeline = feature_flow(inputs, workspace)
    built_stages = pipeline.run(args.first, args.last, args.resume)
    print(f"Built stages: {', '.join(built_stages) or 'none'}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = InputTables(spark, args.data)
    workspace = Workspace(spark, args.out)
    model_args = (
        [DelayModel.load(spark, args.model or workspace.path(MODEL))]
        if args.table == VisitScores.name
        else []
    )
    table = _STREAMING_TABLES[args.table](inputs, workspace, *model_args)
    table.start(read_visit_stream(spark, args.landing), args.every).awaitTermination()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"Released {release_map(spark, args.collection, args.site)}")


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.features:
        print(
            promote_model(spark.read.parquet(args.features), args.candidate, args.live)
        )
    else:
        deploy_model(spark, args.candidate, args.live)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_collection(
        spark, args.file, args.out, dict(args.property or VISIT_PROPERTIES)
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="punctual", description="Transit punctuality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_spark_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        return subparser

    def add_data_command(
        name: str, summary: str, out_required: bool
    ) -> argparse.ArgumentParser:
        subparser = add_spark_command(name, summary)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--out", required=out_required, help="folder for everything that is stored"
        )
        subparser.add_argument(
            "--model", help="folder of a model trained earlier, to score with"
        )
        return subparser

    run_parser = add_data_command(
        "run", "run one job and show its first rows", out_required=False
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB", help="see 'list'")
    run_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    run_parser.add_argument(
        "--tune", choices=_GRIDS, help="the grid of settings to search"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a further argument, as NAME=VALUE",
    )
    run_parser.set_defaults(action=_run_job)

    flow_parser = add_data_command(
        "flow", "run the stages of a flow", out_required=True
    )
    flow_parser.add_argument(
        "flow", choices=[*_TRAINING_PIPELINES, "feeds", "features"]
    )
    flow_parser.add_argument(
        "--from", dest="first", metavar="STAGE", help="first stage to build"
    )
    flow_parser.add_argument(
        "--to", dest="last", metavar="STAGE", help="last stage to build"
    )
    flow_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are up to date"
    )
    flow_parser.add_argument(
        "--tune",
        choices=_GRIDS,
        help="balance the classes and search this grid of settings",
    )
    flow_parser.set_defaults(action=_run_pipeline)

    follow_parser = add_data_command(
        "follow", "keep a live table current", out_required=True
    )
    follow_parser.add_argument("table", choices=_STREAMING_TABLES)
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files of visits arrive",
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    follow_parser.set_defaults(action=_run_stream)

    release_parser = add_spark_command(
        "release", "put a published map on a site as one ordinary file"
    )
    release_parser.add_argument(
        "collection",
        help="a published map, such as OUT/predictions/predictions_multidate.geojson",
    )
    release_parser.add_argument(
        "site", help="folder that is served; the map goes into its folder predictions"
    )
    release_parser.set_defaults(action=_release)

    promote_parser = add_spark_command(
        "promote", "replace the live model with a better one"
    )
    promote_parser.add_argument(
        "candidate", help="folder of a saved model, or of one of its versions"
    )
    promote_parser.add_argument("live", help="folder of the model in service")
    validation_group = promote_parser.add_mutually_exclusive_group(required=True)
    validation_group.add_argument(
        "--features",
        help="feature table that neither model was trained on, to compare them on",
    )
    validation_group.add_argument(
        "--force",
        action="store_true",
        help="replace it without comparing, as for going back",
    )
    promote_parser.set_defaults(action=_promote)

    import_parser = add_spark_command(
        "import", "load a GeoJSON file of any size into a table"
    )
    import_parser.add_argument("file", help="a FeatureCollection of Points")
    import_parser.add_argument("--out", required=True, help="folder for the table")
    import_parser.add_argument(
        "--property",
        nargs=2,
        action="append",
        metavar=("NAME", "TYPE"),
        help="a property to load",
    )
    import_parser.set_defaults(action=_import)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("punctual").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (MissingInputError, MalformedDocumentError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
