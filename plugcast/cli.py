"""Command-line interface for the batch jobs. Run with ``python -m plugcast <job> ...`` or spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import new_scratch_path
from plugcast.model.spec import GROWTH_TYPES, ModelSpec, Settings
from plugcast.model.tuning import DEFAULT_TRIALS
from plugcast.operators.requests import run_date
from plugcast.operators.usage import dated
from plugcast.plans.forecast import SEARCHES, ForecastJob, Run, RunOptions, monthly_run
from plugcast.plans.inventory import refresh_inventory
from plugcast.plans.requests import RequestQueue
from plugcast.schemas import DEFAULT_SCHEMA
from plugcast.sources.calendar import load_public_holidays
from plugcast.sources.database import Database
from plugcast.sources.dataset import Dataset
from plugcast.sources.inventory_json import InventoryStore, read_inventory_array
from plugcast.sources.results import ResultSink, ResultTables

log = logging.getLogger(__name__)


class _Inputs:
    """Lazily loads the tables specified by the command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.database = args.database and Database.from_settings_file(
            spark, args.database
        )

    @cached_property
    def dataset(self) -> Dataset:
        if not self.args.data:
            raise SystemExit("this job needs a table that only --data can supply")
        return Dataset(self.spark, self.args.data)

    def chargers(self) -> DataFrame:
        if self.database:
            return self.database.read_chargers(
                self.args.source_schema, self.args.charger_table
            )
        return self.dataset.chargers

    def usage(
        self, cutoff: date | None = None, station: Sequence[str] = ()
    ) -> DataFrame:
        if self.database:
            return self.database.read_usage(
                self.args.source_schema, self.args.usage_table, cutoff, station
            )
        return self.dataset.usage

    def calendar(self, usage_df: DataFrame, last_run_date: date | None) -> DataFrame:
        """Return the calendar table, or ``--country`` holidays for the years spanning the usage and runs."""
        if not self.args.country:
            return self.dataset.calendar
        date_bounds = dated(usage_df).agg(F.min("std_date"), F.max("std_date")).first()
        years = [day.year for day in (*date_bounds, last_run_date) if day]
        year_range = range(min(years), max(years) + 1) if years else []
        return load_public_holidays(self.spark, self.args.country, year_range)

    def inventory(self) -> DataFrame:
        if not self.args.inventory:
            return self.dataset.inventory
        store = InventoryStore(self.spark, self.args.inventory)
        if not store.loads():
            raise SystemExit(
                f"there is no inventory in {self.args.inventory}; run refresh-inventory first"
            )
        return store.snapshot()

    def sink(self) -> ResultSink:
        if not (self.args.results or self.database):
            raise SystemExit("name --results or --database to publish to")
        return (
            ResultTables(self.spark, self.args.results)
            if self.args.results
            else self.database
        )

    def run(self, series: Sequence[str] | None = None) -> Run:
        args = self.args
        options = RunOptions(
            run_date=args.run_date,
            month=args.month,
            n_trials=args.n_trials,
            series=series and tuple(series),
            search=args.search,
            seed=args.seed,
            spec=ModelSpec(growth=args.growth),
            settings=Settings(
                *(getattr(args, setting.name) for setting in fields(Settings))
            ),
            start=args.start,
            fill=args.fill,
            step_hours=args.step_hours,
            guarded=args.guarded,
        )
        run_dir = args.run_dir or new_scratch_path(self.spark, "run")
        log.info(
            "to resume after a stop, add --run-dir %s --run-date %s",
            run_dir,
            args.run_date,
        )
        return Run(self.spark, run_dir, options)


def _run_inventory_refresh(inputs: _Inputs, args: argparse.Namespace) -> None:
    chargers_df = inputs.chargers()
    if args.start_from:
        imported_df = read_inventory_array(inputs.spark, args.start_from)
        InventoryStore(inputs.spark, args.inventory).append(imported_df, "imported")
    refresh_inventory(chargers_df, args.inventory)


def _run_forecast(inputs: _Inputs, args: argparse.Namespace) -> None:
    sink, run = inputs.sink(), inputs.run(args.series)
    usage_df = inputs.usage(run.options.cutoff, station=(args.series or ())[:2])
    calendar_df = inputs.calendar(usage_df, args.run_date)
    ForecastJob(inputs.inventory(), usage_df, calendar_df, run).publish(
        sink, args.table, args.schema
    )


def _run_monthly(inputs: _Inputs, args: argparse.Namespace) -> None:
    sink, run = inputs.sink(), inputs.run()
    usage_df = inputs.usage(run.options.cutoff)
    calendar_df = inputs.calendar(usage_df, args.run_date)
    monthly_run(
        inputs.chargers(),
        usage_df,
        calendar_df,
        run,
        args.inventory,
        sink,
        args.table,
        args.schema,
    )


def _run_requests(inputs: _Inputs, args: argparse.Namespace) -> None:
    queue = RequestQueue(
        inputs.spark, args.queue_dir, ResultTables(inputs.spark, args.results)
    )
    requests_df = inputs.dataset.requests
    usage_df = inputs.usage()
    last_run_date = requests_df.agg(F.max(run_date())).first()[0]
    queue.run(
        requests_df,
        inputs.inventory(),
        usage_df,
        inputs.calendar(usage_df, last_run_date),
    )


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument("--data", help="folder of Parquet input tables")
    source_parser.add_argument(
        "--database", help="JSON connection settings; chargers and usage are read there"
    )
    source_parser.add_argument("--source-schema", default=DEFAULT_SCHEMA)
    source_parser.add_argument("--charger-table", default="chargers")
    source_parser.add_argument("--usage-table", default="charger_usage")
    source_parser.add_argument(
        "--country", help="take this country's holidays instead of the calendar table"
    )

    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--month", type=int, choices=range(1, 13), help="history ends before this month"
    )
    run_parser.add_argument("--table", required=True, help="result table to append to")
    run_parser.add_argument("--schema", default=DEFAULT_SCHEMA)
    run_parser.add_argument(
        "--results", help="folder of Parquet result tables (default: the database)"
    )
    run_parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run_parser.add_argument(
        "--run-dir", help="folder for the run's stages; name an old one to resume it"
    )
    run_parser.add_argument("--n-trials", type=int, default=DEFAULT_TRIALS)
    run_parser.add_argument("--search", choices=SEARCHES, default="random")
    run_parser.add_argument("--growth", choices=GROWTH_TYPES, default="linear")
    run_parser.add_argument("--seed", type=int, default=0)
    run_parser.add_argument(
        "--start", type=date.fromisoformat, help="learn from this day on"
    )
    run_parser.add_argument(
        "--no-fill",
        dest="fill",
        action="store_false",
        help="learn from reported days only",
    )
    run_parser.add_argument(
        "--step-hours", type=int, default=1, help="hours between forecast rows"
    )
    run_parser.add_argument(
        "--guarded",
        action="store_true",
        help="stay within capacity and temper young models",
    )
    settings_group = run_parser.add_argument_group("model settings, for --search none")
    for setting in fields(Settings):
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if setting.type is bool
            else {"type": setting.type}
        )
        settings_group.add_argument(
            f"--{setting.name.replace('_', '-')}", default=setting.default, **kwargs
        )

    parser = argparse.ArgumentParser(
        prog="plugcast", description="Forecast hourly charging demand."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, summary: str, *parents, writes_inventory: bool = False
    ):
        job_parser = subparsers.add_parser(
            name, parents=[source_parser, *parents], help=summary, description=summary
        )
        job_parser.add_argument(
            "--inventory",
            required=writes_inventory,
            help="folder of the JSON inventory",
        )
        job_parser.set_defaults(job=handler)
        return job_parser

    refresh_parser = add_job(
        "refresh-inventory",
        _run_inventory_refresh,
        "update the inventory",
        writes_inventory=True,
    )
    refresh_parser.add_argument(
        "--start-from", metavar="FILE", help="first import a file holding a JSON array"
    )
    forecast_parser = add_job(
        "forecast", _run_forecast, "tune, forecast and publish", run_parser
    )
    forecast_parser.add_argument(
        "--series",
        nargs=3,
        metavar=("OPERATOR", "STATION", "TYPE"),
        help="default: all",
    )
    add_job(
        "monthly",
        _run_monthly,
        "refresh the inventory, then forecast",
        run_parser,
        writes_inventory=True,
    )
    requests_parser = add_job(
        "requests", _run_requests, "answer the queue of forecast requests"
    )
    requests_parser.add_argument(
        "--queue-dir", required=True, help="folder that remembers finished requests"
    )
    requests_parser.add_argument(
        "--results", required=True, help="folder of Parquet result tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Any failure exits the process with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plugcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("plugcast").getOrCreate()
    args.job(_Inputs(spark, args), args)
