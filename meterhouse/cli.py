"""Command-line interface for running jobs, rebuilding layers and maintaining stored tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from meterhouse.errors import WarehouseError
from meterhouse.functions.dates import DateFormat
from meterhouse.jobs import discover_jobs, get_job_summary
from meterhouse.plans.layers.erasure import FOLDERS_TO_PURGE, erase_customers
from meterhouse.plans.layers.refresh import LAYERS, run_layers
from meterhouse.session import open_session
from meterhouse.sources.warehouse import Warehouse

_JOB_OPTIONS = ("warehouse", "strict", "cutoff", "spellings")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except WarehouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "source", help="a warehouse, or a folder of input tables or delivered files"
    )
    run.add_argument("--warehouse", help="where a job that stores tables keeps them")
    run.add_argument(
        "--strict",
        action="store_true",
        help="stop a load on unreadable files or blocking values",
    )
    run.add_argument("--cutoff", help="the ISO day from which a model predicts")
    run.add_argument("--output", help="a new folder for the whole result as Parquet")
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    refresh = add_command("refresh", _refresh_warehouse)
    refresh.add_argument("warehouse")
    refresh.add_argument(
        "--source", help="the delivered files, which only the staging layer needs"
    )
    refresh.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    refresh.add_argument(
        "--run-id", help="repeat it after a stop to skip the layers that were finished"
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="stop on unreadable files or blocking values",
    )
    refresh.add_argument(
        "--extra-columns",
        action="store_true",
        help="keep the columns that files have gained",
    )
    for load_parser in (run, refresh):
        load_parser.add_argument(
            "--spellings",
            nargs="+",
            default=(),
            type=lambda layout: DateFormat(layout, layout),
            help="further layouts of dates, such as 'd MMM yyyy'",
        )

    catalog = add_command("catalog", _register_tables)
    catalog.add_argument("warehouse")
    catalog.add_argument(
        "--prefix", default="", help="what the names of the three databases start with"
    )

    show = add_command("show", _show_tables)
    show.add_argument("warehouse")
    show.add_argument("tables", nargs="*", metavar="layer.table")
    show.add_argument("--rows", type=int, default=20)

    compact = add_command("compact", _compact)
    compact.add_argument("warehouse")
    compact.add_argument("tables", nargs="+", metavar="layer.table")

    erase = add_command("erase", _erase_customers)
    erase.add_argument("warehouse")
    erase.add_argument("customers", help="a Parquet table with the column customer_id")

    add_command("superseded", _list_superseded).add_argument("warehouse")
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job, and print or save its result."""
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: getattr(options, name) for name in _JOB_OPTIONS if getattr(options, name)
    }
    unsupported = sorted(job_kwargs.keys() - inspect.signature(job).parameters.keys())
    if unsupported:
        raise WarehouseError(
            f"{options.job} takes no --{unsupported[0].replace('_', '-')}"
        )
    result = job(open_session(), options.source, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _refresh_warehouse(options: argparse.Namespace) -> None:
    """Rebuild some or all layers of a warehouse."""
    refresh_kwargs = {
        name: getattr(options, name)
        for name in ("run_id", "strict", "extra_columns", "spellings")
    }
    run_layers(
        _open_warehouse(options), options.source, options.layers, **refresh_kwargs
    )


def _register_tables(options: argparse.Namespace) -> None:
    """Register the main layers' tables in the Spark catalog; subsequent jobs keep the entries up to date."""
    print("\n".join(_open_warehouse(options).register_in_catalog(options.prefix)))


def _show_tables(options: argparse.Namespace) -> None:
    """Print the first rows of the given tables, or list all table names if none are given."""
    warehouse = _open_warehouse(options)
    for name in options.tables or warehouse.table_names():
        print(name)
        if options.tables:
            warehouse.read(name).show(options.rows, truncate=False)


def _compact(options: argparse.Namespace) -> None:
    """Compact the appends and upserts of the given tables. Do not run while a job is writing to them."""
    for name in options.tables:
        _open_warehouse(options).open(name).compact()


def _erase_customers(options: argparse.Namespace) -> None:
    """Erase customers and all their data from a warehouse. Do not run while a job is writing to it."""
    warehouse = _open_warehouse(options)
    counts = erase_customers(warehouse, warehouse.spark.read.parquet(options.customers))
    counts.orderBy("layer", "table_name").show(counts.count(), truncate=False)
    print(
        f"Older versions hold the rows until the folders in {FOLDERS_TO_PURGE} are removed."
    )


def _list_superseded(options: argparse.Namespace) -> None:
    """List superseded folders that readers no longer need, for a retention job to remove."""
    warehouse = _open_warehouse(options)
    for name in warehouse.table_names():
        for folder in warehouse.open(name).superseded_folders():
            print(folder)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(open_session(), options.warehouse)
