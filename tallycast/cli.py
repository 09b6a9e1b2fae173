"""Run a job from a folder of input tables into an output folder."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Callable, Sequence

from tallycast.forecasting.backtest import aggregate_fold_errors, explode_holdout
from tallycast.forecasting.chain import STEPS
from tallycast.operators.panel import FILL_STRATEGIES, panel_from_reports
from tallycast.operators.scaling import SCALERS
from tallycast.plans import loading, maintenance
from tallycast.plans.backtest import (
    ResumableBacktestRun,
    run_backtest,
    write_error_report,
)
from tallycast.plans.daily import update_history, with_stored_history
from tallycast.plans.drawable import publish_maps
from tallycast.plans.features import (
    build_features,
    load_level_reports,
    write_dimension,
    write_features,
)
from tallycast.plans.forecast import Settings, run_forecast
from tallycast.plans.reports import publish_reports
from tallycast.plans.requests import run_requests
from tallycast.plans.saved_runs import restore_run, save_run
from tallycast.queries.catalog import all_queries, describe_queries
from tallycast.schema import LEVELS, SCHEMAS, TARGETS
from tallycast.session import get_session
from tallycast.sources.boundaries import read_geojson
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import read_answer_files
from tallycast.sources.reports import read_report_files
from tallycast.storage.table import Table, write_table
from tallycast.streaming import county
from tallycast.streaming.feed import (
    feed_reports,
    ingest_landing_folder,
    read_landing_stream,
)
from tallycast.streaming.runner import read_parquet_stream

Options = argparse.Namespace
Job = Callable[[Inputs, Options], Sequence[Table]]

STREAMING_REPORTS = {
    "daily-increments": county.daily_increments,
    "weekly-growth": county.weekly_growth,
    "state-totals": county.state_totals,
    "running-forecast": county.naive_forecast,
}
_READERS_BY_KIND = {
    "reports": read_report_files,
    "shapes": read_geojson,
    "census": read_answer_files,
}
FILE_READERS = {
    f"{level}_{kind}": reader
    for level in LEVELS
    for kind, reader in _READERS_BY_KIND.items()
}
_FILE_OPTIONS_HELP = "read a level's reports from CSV, its shapes from GeoJSON or its census from JSON files; may be repeated"


def load(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Clean one level's reports, populations and shapes, and store its panel."""
    level, output = options.level, options.output
    reports = load_level_reports(inputs, level)
    history = loading.write_reports(reports, output)
    return [
        history,
        maintenance.write_panel(
            panel_from_reports(history.read()),
            reports.calendar,
            f"{output}/{level}_panel",
        ),
        loading.write_population(inputs[f"{level}_census"], level, output),
        loading.write_shapes(inputs[f"{level}_shapes"], level, output),
    ]


def ingest(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Validate the daily feed, and keep its valid and its rejected lines."""
    if options.landing:
        return [ingest_landing_folder(inputs.spark, options.landing, options.output)]
    return loading.ingest_feed(inputs["feed_lines"], options.output)


def update(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Merge the daily feed into the stored county history, for the jobs that are run with --current."""
    return [
        update_history(inputs, options.output, options.landing).stored("county_reports")
    ]


def features(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Write one level's dimension and feature panel."""
    built = build_features(inputs, options.level, fill=options.fill)
    return [
        *write_dimension(built, options.output),
        write_features(built, options.output),
    ]


def forecast(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Forecast every region."""
    return [run_forecast(inputs, _build_settings(options), options.output).table]


def requests(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Run the table of forecast requests."""
    return [run_requests(inputs, options.output)]


def save(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Fit a run and save it under an id."""
    return [save_run(inputs, _build_settings(options), options.output, options.run_id)]


def restore(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Forecast from a saved run, without reading the inputs."""
    rows = restore_run(inputs.spark, options.output, options.run_id).forecast(
        options.horizon
    )
    path = f"{options.output}/restored_forecasts/{options.run_id}"
    return [
        write_table(
            rows.select("target", "geoid", "origin", "step", "date", "yhat"), path
        )
    ]


def backtest(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Backtest over expanding folds, and report on the errors."""
    settings = _build_settings(options)
    if options.resume:
        table = ResumableBacktestRun(
            settings.features(inputs), settings, options.folds, options.output
        ).run()
    else:
        table = run_backtest(inputs, settings, options.folds, options.output)
    errors = write_table(
        aggregate_fold_errors(explode_holdout(table.read())), f"{table.path}_errors"
    )
    return [table, errors, write_error_report(table, selected=options.region)]


def publish(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Publish the 18 report data sets."""
    return [publish_reports(inputs, options.output)]


def maps(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Publish the twelve maps with their geometry."""
    return publish_maps(inputs, options.output)


def stream(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Keep a table current from a landing folder: CSV files for 'feed', else county reports in Parquet."""
    spark = inputs.spark
    ignored = inputs["ignored_territories"]
    output = options.output
    if options.table == "feed":
        job = feed_reports(
            read_landing_stream(spark, options.landing, options.files_per_batch),
            ignored,
            output,
        )
    else:
        reports = read_parquet_stream(
            spark, options.landing, SCHEMAS["county_reports"], options.files_per_batch
        )
        if options.table == "latest-totals":
            job = county.latest_totals(
                reports,
                ignored,
                Table(spark, f"{output}/county_dimension").read(),
                output,
            )
        else:
            job = STREAMING_REPORTS[options.table](reports, ignored, output)
    job.start(options.interval).awaitTermination()
    return [Table(spark, job.path)]


def query(inputs: Inputs, options: Options) -> Sequence[Table]:
    """Write the result of a ready-made query."""
    return [
        write_table(
            all_queries()[options.name](inputs.spark, inputs.folder),
            f"{options.output}/{options.name}",
        )
    ]


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described by its function."""
    defaults = Settings()
    level, fill, model, run_id = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    level.add_argument("--level", choices=LEVELS, default=defaults.level)
    fill.add_argument(
        "--fill",
        choices=FILL_STRATEGIES,
        default=defaults.fill,
        help="how to fill days without a report",
    )
    model.add_argument(
        "--targets", nargs="+", choices=TARGETS, default=defaults.targets
    )
    model.add_argument(
        "--horizon", type=int, default=defaults.horizon, help="days ahead"
    )
    model.add_argument(
        "--steps",
        nargs="+",
        choices=STEPS,
        default=defaults.steps,
        help="transforms, then a model",
    )
    model.add_argument(
        "--cumulative",
        dest="get_diff",
        action="store_false",
        help="model totals, not daily counts",
    )
    model.add_argument(
        "--unscaled",
        dest="scale_data",
        action="store_false",
        help="model counts, not rates",
    )
    model.add_argument(
        "--scalers",
        nargs="+",
        choices=SCALERS,
        default=defaults.scalers,
        help="what rates refer to",
    )
    run_id.add_argument("run_id")

    parser = argparse.ArgumentParser(prog="tallycast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__,
            parents=list(parents),
            help=job.__doc__,
            description=job.__doc__,
        )
        command.add_argument(
            "--inputs", required=job is not restore, help="folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="folder for the tables that the job writes"
        )
        if job not in (ingest, restore, stream, query):
            command.add_argument(
                "--current",
                action="store_true",
                help="use the county history stored in the output",
            )
            command.add_argument(
                "--files",
                nargs=2,
                action="append",
                metavar=("TABLE", "PATH"),
                help=_FILE_OPTIONS_HELP,
            )
        command.set_defaults(job=job, current=False, files=[])
        return command

    add(load, level)
    add(ingest).add_argument(
        "--landing",
        help="read CSV files from this folder instead of the table feed_lines",
    )
    add(update).add_argument(
        "--landing",
        help="read CSV files from this folder instead of the table feed_lines",
    )
    add(features, level, fill)
    add(forecast, level, fill, model)
    add(requests)
    add(save, run_id, level, fill, model)
    add(restore, run_id).add_argument(
        "--horizon", type=int, help="days ahead; by default as saved"
    )
    testing = add(backtest, level, fill, model)
    testing.add_argument("--folds", type=int, default=5)
    testing.add_argument(
        "--resume",
        action="store_true",
        help="commit fold by fold and skip finished folds",
    )
    testing.add_argument(
        "--region",
        help="the geoid to show beside the mean; by default the most populous",
    )
    add(publish)
    add(maps)
    streaming = add(stream)
    streaming.add_argument(
        "table", choices=["feed", "latest-totals", *STREAMING_REPORTS]
    )
    streaming.add_argument("--landing", required=True, help="the folder to watch")
    streaming.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    querying = add(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    querying.epilog, querying.formatter_class = (
        describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, and print the tables that it wrote."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    for table in options.job(_build_inputs(options), options):
        print(f"{table.path} (version {table.version})")


def _build_inputs(options: Options) -> Inputs:
    if unknown := dict(options.files).keys() - FILE_READERS.keys():
        raise SystemExit(
            f"--files takes one of {list(FILE_READERS)}, not {sorted(unknown)}"
        )
    spark = get_session()
    inputs = Inputs(
        spark,
        options.inputs,
        **{name: FILE_READERS[name](spark, path) for name, path in options.files},
    )
    return with_stored_history(inputs, options.output) if options.current else inputs


def _build_settings(options: Options) -> Settings:
    return Settings.from_dict(
        {
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(Settings)
        }
    )
