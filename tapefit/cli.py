"""Command-line interface: `python -m tapefit <job> --data FOLDER --out FOLDER [options]`."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tapefit.jobs import JOBS
from tapefit.plans.file_exchange import import_ticker_folders
from tapefit.session import create_session, tune_shuffle_partitions
from tapefit.sources.filesystem import SharedPath
from tapefit.sources.inputs import Inputs
from tapefit.sources.outputs import OutputFolder, read_output
from tapefit.sources.stored_table import StoredTable
from tapefit.streaming.runner import MAX_FILES_PER_BATCH, LandingZone


def month(text: str) -> str:
    """Validate a yyyyMM argument."""
    if f"{datetime.datetime.strptime(text, '%Y%m'):%Y%m}" != text:
        raise ValueError(text)
    return text


# CSV files that can override the manually maintained tables.
CSV_OPTIONS = {
    "watchlist": "tickers to work on",
    "alerts": "alerts to collect",
    "catalog": "targets and their inputs",
    "roles": "fields and their roles",
}
# Keyword-only job parameters. Each job exposes those in its signature, with its own defaults.
JOB_OPTIONS = {
    "month": {"type": month, "help": "the month to work on, as yyyyMM"},
    "threshold": {
        "type": float,
        "help": "the share of days on which a kept column is filled",
    },
    "export_csv": {"action": "store_true", "help": "also write CSV files by ticker"},
    "run_day": {
        "type": datetime.date.fromisoformat,
        "help": "the last day (default: today)",
    },
    "url_format": {
        "help": "the page address, with %%s for the ticker and %%d for the time"
    },
    "since": {
        "type": datetime.date.fromisoformat,
        "help": "the first new day (default: today)",
    },
    "batches": {"type": int, "help": "the number of updates in which rows are applied"},
    "months_per_step": {"type": int, "help": "how many months are finished at a time"},
    "generations": {"type": int, "help": "for how many generations recipes evolve"},
    "limit": {"type": int, "help": "the number of leading rows per group"},
    "recall": {"type": float, "help": "the share of true peers to find"},
    "matrices": {
        "help": "the ticker folders with matrix files (default: those in --out)"
    },
    "clusters": {"type": int, "help": "the number of clusters"},
    "landing": {
        "help": "the folder in which files arrive; without it the table is replayed"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and status 2 on missing inputs or invalid settings."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapefit").setLevel(logging.INFO)
    try:
        arguments.run(create_session(), arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"tapefit: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, plus `import`, `show` and `folders`."""
    parser = argparse.ArgumentParser(
        "tapefit", description="Stock-scanner analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_job_options(command, job)

    command = subparsers.add_parser(
        "import", help="Turn per-ticker CSV files into a data folder."
    )
    command.add_argument("folder", help="the folder that holds one folder per ticker")
    command.add_argument("--data", required=True, help="the data folder to create")
    command.set_defaults(
        run=lambda spark, args: import_ticker_folders(spark, args.folder, args.data)
    )

    command = subparsers.add_parser(
        "show", help="Print the first rows of an output table."
    )
    command.add_argument("table", help="the table's folder")
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")
    command.set_defaults(
        run=lambda spark, args: read_output(spark, args.table).show(args.rows)
    )

    command = subparsers.add_parser(
        "folders", help="List the Parquet folders of a merged table."
    )
    command.add_argument("table", help="the table's folder")
    command.add_argument(
        "--unused", action="store_true", help="list those no longer in force"
    )
    command.set_defaults(run=_list_folders)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument("--data", required=True, help="the folder of input tables")
    command.add_argument("--out", required=True, help="the folder to write into")
    command.add_argument(
        "--rows", type=int, default=0, help="print this many rows of the result"
    )
    for name, description in CSV_OPTIONS.items():
        command.add_argument(
            f"--{name}", metavar="CSV", help=f"a file of {description}"
        )
    command.add_argument("--list", metavar="NAME", help="the one watchlist to work on")
    command.add_argument(
        "--typed", metavar="TABLE", help="loaded observations to work on"
    )
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            option = command.add_argument(
                flag, default=parameter.default, **JOB_OPTIONS[name]
            )
            if parameter.default:
                option.help += " (default: %(default)s)"
    if "landing" in parameters:
        command.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
        command.add_argument(
            "--interval", help='keep watching the landing folder, e.g. "1 minute"'
        )
    command.set_defaults(run=_run_job)


def _list_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = StoredTable(spark, arguments.table)
    for folder in table.unused_folders() if arguments.unused else table.folders():
        print(folder)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, args = JOBS[arguments.command], vars(arguments)
    csv_paths = {f"{name}_csv": args[name] for name in CSV_OPTIONS}
    inputs = Inputs(
        spark,
        arguments.data,
        typed_table=arguments.typed,
        list_name=arguments.list,
        **csv_paths,
    )
    folders = filter(None, [arguments.data, arguments.typed])
    tune_shuffle_partitions(
        spark, sum(SharedPath(spark, folder).size() for folder in folders)
    )
    options = {name: value for name, value in args.items() if name in JOB_OPTIONS}
    if options.get("landing"):
        options["landing"] = LandingZone(
            args["landing"], args["files_per_batch"], args["interval"]
        )
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, inputs, arguments.out, **options)
    else:
        report = job(spark, inputs, **options)
        result = OutputFolder(spark, arguments.out).publish(arguments.command, report)
    if arguments.rows:
        result.show(arguments.rows)
