"""The command line. The exit status is 0 on success, 1 if the job fails and 2 for bad usage."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from faretally.jobs import conversions, draws, landing, trips, validation
from faretally.models.fares import impute_earnings
from faretally.models.forecast import forecast_earnings
from faretally.models.solvers import ConvergenceError
from faretally.plans import merges
from faretally.plans.catalog import get_named_queries
from faretally.session import build_session
from faretally.sources.delimited import Field, Layout
from faretally.sources.lines import stream_lines
from faretally.sources.scratch import cleanup_scratch
from faretally.sources.sinks import write_table
from faretally.sources.tables import SCHEMAS, read_table, read_tables
from faretally.streaming.draws import WeeklyTopStream
from faretally.streaming.lines import DailyNetStream, DailyTotalStream, TokenCountStream
from faretally.streaming.prices import LatestPriceStream
from faretally.streaming.replay import stream_table
from faretally.streaming.trips import SlidingTotalStream, TripIngestionStream

MERGES = {
    "token-counts": merges.merge_token_counts,
    "daily-totals": merges.merge_daily_totals,
    "trip-corrections": merges.trip_corrections_upsert,
    "cab-day-totals": merges.cab_day_totals_refresh,
    "ledger": merges.monthly_ledger_close,
    "price-history": merges.fuel_price_history,
}

# Maps each streaming job name to its class and input table types.
STREAMS = {
    "draw-frequencies": (TokenCountStream, ["draw_lines"]),
    "daily-totals": (DailyTotalStream, ["trip_lines"]),
    "daily-net": (DailyNetStream, ["trip_lines", "fuel_lines"]),
    "weekly-top": (WeeklyTopStream, ["draws"]),
    "trip-landing": (TripIngestionStream, ["trips"]),
    "sliding-totals": (SlidingTotalStream, ["trips", "cabs"]),
    "latest-prices": (LatestPriceStream, ["fuel_quotes"]),
}


def import_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    fields: list[Field],
    separator: str = ",",
    strict: bool = False,
) -> None:
    """Turn delimited lines into a typed table."""
    conversions.run_typed_import(
        spark, lines, output, Layout(fields, separator), strict
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on the standard tables; show its first rows or write it as a table."""
    result_df = get_named_queries()[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(truncate=60)


def run_forecast(
    spark: SparkSession, data_dir: str, output: str, start: date, days: int = 28
) -> None:
    """Forecast each fleet's daily earnings from a date on, and write them as a table."""
    write_table(
        forecast_earnings(read_table(spark, data_dir, "trip_lines"), start, days),
        output,
    )


def run_imputation(
    spark: SparkSession, data_dir: str, output: str, train_before: date
) -> None:
    """Predict missing earnings from the trips before a date, and write them as a table."""
    trips_and_cabs = read_tables(spark, data_dir, "trips", "cabs")
    write_table(impute_earnings(*trips_and_cabs, train_before), output)


def run_merge(spark: SparkSession, name: str, data_dir: str, table: str) -> None:
    """Create a stored table from the standard tables, or bring it up to date with them."""
    MERGES[name](spark, data_dir, table)


def run_stream(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    output: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> None:
    """Run a streaming job on the files that are new in its input folders."""
    job_cls, tables = STREAMS[name]
    if len(inputs) != len(tables):
        raise ValueError(f"{name} takes one input for each of: {', '.join(tables)}")
    input_dfs = []
    for table, path in zip(tables, inputs):
        if table == "cabs":
            input_dfs.append(spark.read.schema(SCHEMAS[table]).parquet(path))
        elif table.endswith("_lines"):
            input_dfs.append(stream_lines(spark, path, files_per_batch))
        else:
            input_dfs.append(stream_table(spark, path, table, files_per_batch))
    job_cls(spark, output).run(*input_dfs, interval=interval)


def field(text: str) -> Field:
    """Parse a ``Field`` from ``name:position`` or ``name:position:type``."""
    name, position, *data_type = text.split(":")
    return Field(name, int(position), *data_type)


_OPTIONS = {
    "--strict": {"action": "store_true", "help": "fail on any malformed line"},
    "--resume": {"action": "store_true", "help": "go on from the last complete folder"},
    "--k": {"type": int, "help": "how many numbers to keep (5)"},
    "--distance-per-unit": {
        "type": float,
        "help": "distance driven per unit of fuel (21.3)",
    },
    "--separator": {"help": "what separates fields (a comma)"},
    "--position": {"type": int, "help": "the field to sort by, counted from 0 (1)"},
    "--folder": {"help": "the subfolder to write (trips)"},
    "--fleet-id": {"type": int, "help": "the fleet that sent the files"},
    "--fields": {
        "type": field,
        "nargs": "+",
        "required": True,
        "metavar": "NAME:POSITION[:TYPE]",
    },
    "--start": {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"},
    "--train-before": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--days": {"type": int, "help": "how many days to forecast (28)"},
    "--output": {"help": "write the result to this Parquet table"},
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one batch takes (1000)",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Argument names match the parameters of each subcommand's handler."""
    parser = argparse.ArgumentParser(prog="faretally", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, arg_names: str, choices: Sequence[str] = ()
    ) -> None:
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for arg_name in arg_names.split():
            kwargs = (
                {"nargs": "+"} if arg_name == "inputs" else _OPTIONS.get(arg_name, {})
            )
            subparser.add_argument(arg_name, **kwargs)

    pricing_args = "fuel output --distance-per-unit --strict"
    add_command(
        "draw-frequencies", draws.run_draw_frequencies, "draws output --strict --resume"
    )
    add_command(
        "top-numbers", draws.run_top_numbers, "draws output --k --strict --resume"
    )
    add_command(
        "daily-totals", trips.run_daily_totals, "trips output --strict --resume"
    )
    add_command("daily-net", trips.run_daily_net, f"trips {pricing_args} --resume")
    add_command(
        "top-from-counts",
        draws.run_top_numbers_from_counts,
        "counts output --k --strict",
    )
    add_command(
        "net-from-totals", trips.run_daily_net_from_totals, f"totals {pricing_args}"
    )
    add_command("whole-file-totals", trips.run_whole_file_totals, "trips output")
    add_command("validate", validation.run_validation, "trips fuel draws output")
    add_command("land", landing.run_landing, "text table --fleet-id")
    add_command("import", import_lines, "lines output --fields --separator --strict")
    add_command(
        "export", conversions.run_trip_export, "trips output --folder --separator"
    )
    add_command(
        "sort", conversions.run_line_sort, "lines output --position --separator"
    )
    add_command("query", run_query, "data_dir --output", sorted(get_named_queries()))
    add_command("forecast", run_forecast, "data_dir output --start --days")
    add_command("impute", run_imputation, "data_dir output --train-before")
    add_command("merge", run_merge, "data_dir table", list(MERGES))
    add_command(
        "stream",
        run_stream,
        "inputs output --files-per-batch --interval",
        list(STREAMS),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("function")
    spark = build_session()
    try:
        handler(spark, **args)
    except (
        OSError,
        ValueError,
        ConvergenceError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"faretally: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_scratch(spark)
    return 0


def run() -> None:
    """Run the command in ``sys.argv``, logging progress to stderr, and exit with its status."""
    logging.basicConfig(format="faretally: %(message)s")
    logging.getLogger("faretally").setLevel(logging.INFO)
    sys.exit(main())
