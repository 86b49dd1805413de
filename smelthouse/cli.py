"""Load, merge, stream and analyze a layered sales warehouse."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from smelthouse.catalogue import Job, all_jobs
from smelthouse.merges.feeds import MergedTables
from smelthouse.plans.bronze import file_warnings
from smelthouse.plans.erasure import erase_customers, find_inactive_customers
from smelthouse.plans.model import StoredModel
from smelthouse.plans.refresh import (
    LAYERS,
    load_bronze,
    load_gold,
    load_silver,
    refresh,
)
from smelthouse.plans.releases import (
    MAX_FAILURE_RATE_INCREASE,
    release_gold,
    restore_release,
)
from smelthouse.plans.runs import live_tables, report_table
from smelthouse.plans.silver import Rules
from smelthouse.plans.stored_rules import rules_for_loading
from smelthouse.plans.views import define_star_views
from smelthouse.session import build_session
from smelthouse.sources.delimited import STANDARD, VERBATIM, Dialect
from smelthouse.sources.extracts import read_extract
from smelthouse.sources.schemas import SOURCES
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.live import STREAM_NAMES, start_stream

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smelthouse").setLevel(logging.INFO)
    options.command(options)


def _refresh(options: Options) -> None:
    """Load bronze, silver and gold from the source files."""
    warehouse = _warehouse(options)
    load_kwargs = {
        "run_id": options.run_id,
        "dialect": _build_dialect(options),
        "rules": _rules(warehouse, options),
    }
    _show_report(
        refresh(
            warehouse,
            _files(options),
            options.run_time,
            silver_at_once=options.at_once,
            **load_kwargs,
        )
    )


def _bronze(options: Options) -> None:
    """Load bronze from the source files."""
    _show_report(
        load_bronze(
            _warehouse(options),
            _files(options),
            run_id=options.run_id,
            dialect=_build_dialect(options),
        )
    )


def _silver(options: Options) -> None:
    """Load silver from bronze."""
    warehouse = _warehouse(options)
    load_kwargs = {
        "run_id": options.run_id,
        "rules": _rules(warehouse, options),
        "at_once": options.at_once,
    }
    _show_report(load_silver(warehouse, options.run_time, **load_kwargs))


def _gold(options: Options) -> None:
    """Load gold from silver."""
    warehouse = _warehouse(options)
    _show_report(
        load_gold(warehouse, run_id=options.run_id, rules=_rules(warehouse, options))
    )


def _release(options: Options) -> None:
    """Load gold from silver and publish it unless a quality check regresses beyond tolerance from the live release."""
    decision = release_gold(
        _warehouse(options), options.run_id, tolerated_rise=options.tolerated_rise
    )
    if decision.worse_checks:
        raise SystemExit(
            f"release {options.run_id} is rejected by {', '.join(decision.worse_checks)}"
        )


def _restore(options: Options) -> None:
    """Roll back the live star schema to an earlier run."""
    restore_release(_warehouse(options), options.run_id)


def _erase(options: Options) -> None:
    """Erase inactive customers' personal data and list the directories from earlier writes that still contain it."""
    warehouse = _warehouse(options)
    for directory in erase_customers(
        warehouse, find_inactive_customers(warehouse, options.inactive_before)
    ):
        print(directory)


def _damaged(options: Options) -> None:
    """List malformed source file lines that cannot be loaded as is."""
    _write_or_show(
        file_warnings(build_session(), _files(options), _build_dialect(options)),
        options.output,
    )


def _views(options: Options) -> None:
    """Define the star schema as SQL views over silver. Requires a catalog prefix."""
    define_star_views(_warehouse(options))


def _merge(options: Options) -> None:
    """Merge a batch from the three feeds. The first merge after a refresh starts from the refreshed tables."""
    warehouse = _warehouse(options)
    tables = MergedTables(warehouse)
    if not tables.is_current:
        tables.load(StoredModel(warehouse))
    tables.merge(partial(read_extract, warehouse.spark, options.feeds), options.batch)


def _stream(options: Options) -> None:
    """Start or resume a stream."""
    start_stream(
        options.name, _warehouse(options), options.inbox, options.every
    ).awaitTermination()


def _status(options: Options) -> None:
    """Show each live table's row count and the run that wrote it."""
    _show(live_tables(_warehouse(options), LAYERS))


def _report(options: Options) -> None:
    """Show the steps of a run, with the error if it failed."""
    report = (
        report_table(_warehouse(options)).read().where(col("run_id") == options.run_id)
    )
    if options.output:
        report.write.parquet(options.output)
    else:
        _show_report(report)


def _unused(options: Options) -> None:
    """List directories from superseded or failed writes, which are safe to delete once no reader or writer is active."""
    for table in _warehouse(options).tables():
        for directory in table.unused_folders():
            print(directory)


def _jobs(options: Options) -> None:
    """List the built-in jobs and their parameters."""
    for name, job in all_jobs().items():
        defaults = (
            f"{parameter.name}={parameter.default}"
            for parameter in _get_job_parameters(job).values()
        )
        print(name, *defaults)
        print(f"    {job.__doc__}")


def _run(options: Options) -> None:
    """Run a built-in job."""
    job = all_jobs()[options.job]
    job_kwargs = _parse_job_arguments(job, options.settings)
    _write_or_show(job(build_session(), options.folder, **job_kwargs), options.output)


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_args,
        source_args,
        run_args,
        case_args,
        uniqueness_args,
        silver_args,
        output_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    warehouse_args.add_argument("warehouse", help="the folder that holds the layers")
    warehouse_args.add_argument(
        "--catalog-prefix",
        help="also name each table in Spark's catalog, as PREFIXlayer.table",
    )
    source_args.add_argument(
        "sources", help="a folder with one subfolder of delimited files per source"
    )
    source_args.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read a source from this file, pattern or folder instead; a relative one lies in the sources folder",
    )
    source_args.add_argument(
        "--separator", default=STANDARD.separator, help="what separates fields"
    )
    source_args.add_argument(
        "--verbatim",
        action="store_true",
        help="keep carriage returns, empty text and blank lines",
    )
    run_args.add_argument(
        "--run-id", help="a name for the run; give that of a failed run to resume it"
    )
    toggle_action = argparse.BooleanOptionalAction
    case_args.add_argument(
        "--ignore-case",
        action=toggle_action,
        help="from now on, match keys and country codes in any case",
    )
    uniqueness_args.add_argument(
        "--unique-products",
        action=toggle_action,
        help="from now on, fail if a product multiplies lines",
    )
    silver_args.add_argument(
        "--run-time",
        type=_instant,
        help="an ISO time, in UTC if it has no zone; now by default",
    )
    silver_args.add_argument(
        "--at-once",
        action="store_true",
        help="load the silver tables side by side, not in order",
    )
    output_args.add_argument(
        "--output", help="a new folder for the whole result, instead of showing it"
    )

    parser = argparse.ArgumentParser(prog="smelthouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "refresh",
        _refresh,
        warehouse_args,
        source_args,
        run_args,
        case_args,
        uniqueness_args,
        silver_args,
    )
    add_command("bronze", _bronze, warehouse_args, source_args, run_args)
    add_command(
        "silver", _silver, warehouse_args, run_args, case_args, silver_args
    ).set_defaults(unique_products=None)
    add_command("gold", _gold, warehouse_args, run_args, case_args, uniqueness_args)
    release_parser = add_command("release", _release, warehouse_args)
    release_parser.add_argument("run_id", help="a name for the release")
    release_parser.add_argument(
        "--tolerated-rise",
        type=Decimal,
        default=MAX_FAILURE_RATE_INCREASE,
        help="in a check's failed share",
    )
    add_command("restore", _restore, warehouse_args).add_argument("run_id")
    add_command("erase", _erase, warehouse_args).add_argument(
        "inactive_before", type=date.fromisoformat, help="an ISO date"
    )
    add_command("damaged", _damaged, source_args, output_args)
    add_command("views", _views, warehouse_args)
    merge_parser = add_command("merge", _merge, warehouse_args)
    merge_parser.add_argument(
        "feeds", help="a folder with <feed>.parquet for each of the three feeds"
    )
    merge_parser.add_argument(
        "batch", help="a name for the batch; give the same one when you apply it again"
    )
    stream_parser = add_command("stream", _stream, warehouse_args)
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "inbox",
        help="a folder with one subfolder per source or feed, in which files land",
    )
    stream_parser.add_argument(
        "--every", help="an interval such as '1 minute'; without it, catch up and stop"
    )
    add_command("status", _status, warehouse_args)
    add_command("report", _report, warehouse_args, output_args).add_argument("run_id")
    add_command("unused", _unused, warehouse_args)
    add_command("jobs", _jobs)
    job_parser = add_command("run", _run, output_args)
    job_parser.add_argument("job", choices=all_jobs(), metavar="job")
    job_parser.add_argument(
        "folder",
        help="a folder of Parquet extracts or, for the analyses, a refreshed warehouse",
    )
    job_parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="parameters of the job, as `jobs` lists them",
    )
    return parser


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.catalog_prefix)


def _build_dialect(options: Options) -> Dialect:
    return replace(
        VERBATIM if options.verbatim else STANDARD, separator=options.separator
    )


def _files(options: Options) -> dict[str, str]:
    paths = {name: name for name in SOURCES} | dict(
        source.partition("=")[::2] for source in options.source
    )
    if unknown_sources := paths.keys() - SOURCES.keys():
        raise SystemExit(
            f"no source is called {min(unknown_sources)!r}; there are {', '.join(SOURCES)}"
        )
    return {
        name: path if ":/" in path else posixpath.join(options.sources, path)
        for name, path in paths.items()
    }


def _rules(warehouse: Warehouse, options: Options) -> Rules | None:
    """Return the warehouse's rules with CLI overrides applied, or None if there are no overrides."""
    rule_options = {
        name: getattr(options, name) for name in ("ignore_case", "unique_products")
    }
    overrides = {
        name: value for name, value in rule_options.items() if value is not None
    }
    return replace(rules_for_loading(warehouse), **overrides) if overrides else None


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, object]:
    parameters = _get_job_parameters(job)
    job_kwargs = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {', '.join(parameters) or 'none'}"
            )
        param_type = parameters[name].annotation
        try:
            job_kwargs[name] = (
                date.fromisoformat(text) if param_type is date else param_type(text)
            )
        except (ValueError, ArithmeticError):
            raise SystemExit(
                f"{name} takes a value like {parameters[name].default}, not {text!r}"
            ) from None
    return job_kwargs


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _show_report(report: DataFrame) -> None:
    """Show the full report without truncating errors, since it has only a few rows per attempt."""
    sorted_report = report.orderBy(
        "attempt", array_position(lit(list(LAYERS)), col("layer")), "step_no"
    )
    sorted_report.show(report.count(), truncate=False)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=200)
