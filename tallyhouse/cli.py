"""Load retail order feeds into a warehouse, inspect its tables, and roll them back."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from tallyhouse.catalog import discover_jobs
from tallyhouse.errors import TallyhouseError
from tallyhouse.plans.access import register_audiences
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.maintenance import compact
from tallyhouse.plans.medallion import STAGE_NAMES, run_medallion, build_feed_streams
from tallyhouse.plans.rollback import audit_silver, roll_back
from tallyhouse.plans.runner import RetryPolicy, get_last_run
from tallyhouse.plans.update import update_medallion
from tallyhouse.session import get_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import drain, run_streams


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.command(args)
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Run bronze, silver and gold from a directory of CSV files, or resume an incomplete run."""
    warehouse = run_medallion(
        get_session(),
        args.raw,
        args.warehouse,
        RetryPolicy(args.retries, args.wait, args.time_limit),
        only=args.only,
        resume=not args.fresh,
        strict=args.strict,
    )
    for outcome in get_last_run(warehouse).outcomes:
        print(f"{outcome.stage}\t{outcome.status}\t{outcome.attempts} attempt(s)")


def _update(args: argparse.Namespace) -> None:
    """Incrementally load new CSV files through bronze and silver into both marts."""
    print(f"{update_medallion(_open_warehouse(args), args.raw)} new file(s)")


def _ingest(args: argparse.Namespace) -> None:
    """Append CSV files that landed since the last run to bronze, each exactly once."""
    warehouse = _open_warehouse(args)
    writers = build_feed_streams(warehouse, args.raw)
    if args.every is None:
        drain(*writers)
    else:
        run_streams(warehouse.spark, writers, args.every)


def _history(args: argparse.Namespace) -> None:
    """List a table's versions, newest first."""
    warehouse = _open_warehouse(args)
    current_version = warehouse.version(args.table)
    for version in warehouse.history(args.table):
        restore_suffix = (
            "" if version.restored_from is None else f" of {version.restored_from}"
        )
        current_suffix = "\tcurrent" if version == current_version else ""
        print(
            f"{version.number}\t{version.committed_at}\t{version.operation}{restore_suffix}{current_suffix}"
        )


def _show(args: argparse.Namespace) -> None:
    """Preview rows from the current or an earlier version of a table."""
    _open_warehouse(args).read(args.table, args.version, args.as_of).show(args.rows)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the current tables."""
    warehouse = _open_warehouse(args)
    warehouse.create_views()
    warehouse.spark.sql(args.query).show(args.rows)


def _restore(args: argparse.Namespace) -> None:
    """Restore a table to an earlier version."""
    warehouse = _open_warehouse(args)
    target_version = warehouse.version(args.table, args.version, args.as_of).number
    restored = roll_back(warehouse, args.table, target_version)
    print(
        f"version {target_version} is current again as version {restored.version}: {restored.n_rows} rows"
    )


def _register(args: argparse.Namespace) -> None:
    """Register a database per audience, with views that reflect every publish and restore."""
    for view in register_audiences(_open_warehouse(args)):
        print(view)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files created by appends to a table."""
    with _open_warehouse(args).publishing() as draft:
        partitions = compact(draft, args.table)
    print(f"{len(partitions)} partition(s) rewritten")


def _audit(args: argparse.Namespace) -> None:
    """Show each silver version's metrics and what restoring it would change."""
    audit = audit_silver(_open_warehouse(args))
    audit.show(audit.count())


def _erase(args: argparse.Namespace) -> None:
    """Erase inactive customers' PII from all versions and list the directories left to delete."""
    for path in erase_inactive_customers(_open_warehouse(args), args.inactive_since):
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on a directory of source tables."""
    job = discover_jobs()[args.name]
    options = {"warehouse_dir": args.warehouse} if args.warehouse else {}
    if options.keys() - inspect.signature(job).parameters.keys():
        raise TallyhouseError(
            f"job {args.name} takes no warehouse; use --output for its result"
        )
    result = job(get_session(), args.source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="also log previews and histories"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    default_policy = RetryPolicy()
    run = add_command("run", _run, "raw", "warehouse")
    run.add_argument("--only", nargs="+", choices=STAGE_NAMES, default=STAGE_NAMES)
    run.add_argument(
        "--fresh", action="store_true", help="redo the stages of a stopped run too"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on doubtful values or managers"
    )
    run.add_argument("--retries", type=int, default=default_policy.retries)
    run.add_argument(
        "--wait", type=_parse_seconds, default=default_policy.wait, metavar="SECONDS"
    )
    run.add_argument(
        "--time-limit",
        type=_parse_seconds,
        default=default_policy.time_limit,
        metavar="SECONDS",
    )
    add_command("update", _update, "raw", "warehouse")
    ingest = add_command("ingest", _ingest, "raw", "warehouse")
    ingest.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep watching for files",
    )

    add_command("history", _history, "warehouse", "table")
    show = add_command("show", _show, "warehouse", "table")
    sql = add_command("sql", _sql, "warehouse", "query")
    restore = add_command("restore", _restore, "warehouse", "table")
    for command_parser in (show, restore):
        version_group = command_parser.add_mutually_exclusive_group(
            required=command_parser is restore
        )
        version_group.add_argument("--version", type=int)
        version_group.add_argument(
            "--as-of",
            type=_parse_utc_time,
            metavar="TIME",
            help="ISO 8601; default UTC",
        )

    add_command("register", _register, "warehouse")
    add_command("compact", _compact, "warehouse", "table")
    add_command("audit", _audit, "warehouse")
    erase = add_command("erase", _erase, "warehouse")
    erase.add_argument(
        "--inactive-since", type=_parse_utc_time, required=True, metavar="TIME"
    )

    add_command("jobs", _list_jobs)
    job = add_command("job", _run_job)
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument("source")
    job.add_argument("--warehouse", help="where to publish the job's tables")
    job.add_argument("--output", help="a new folder to write the result to, as Parquet")
    for preview_parser in (show, sql, job):
        preview_parser.add_argument("--rows", type=int, default=20)
    return parser
