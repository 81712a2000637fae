"""Load, publish, preview and analyse insurance claims."""

from __future__ import annotations

import argparse
import json
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimstrata.jobs.gold import list_replaced_publications
from claimstrata.jobs.migration import import_table
from claimstrata.jobs.run import FILES_TO_GOLD_JOBS, JOBS, run_jobs
from claimstrata.operators.merge import MergeOnReadTable
from claimstrata.operators.preview import PREVIEW_ROWS, preview
from claimstrata.plans.transactions.previews import preview_table
from claimstrata.reports import REPORTS
from claimstrata.session import build_session
from claimstrata.settings import Settings
from claimstrata.sources.declarations import DIGEST, SILVER
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path, scratch_scope
from claimstrata.sources.stored import StoredTable
from claimstrata.streaming.run import STREAMS, Stream

log = logging.getLogger(__name__)

_IMPORTABLE = {"digests": DIGEST, "silver": SILVER}


def _run_batch_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run batch jobs in order and print their metrics."""
    settings = Settings.from_file(options.settings)
    run_time = options.run_time or datetime.now(UTC)
    log.info("to resume this run, pass --run-time %s", run_time.isoformat())
    print(
        json.dumps(
            run_jobs(
                spark,
                settings,
                options.jobs or FILES_TO_GOLD_JOBS,
                run_time,
                options.since,
            )
        )
    )


def _stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream from its checkpoint."""
    stream = Stream(
        spark, Settings.from_file(options.settings), options.name, options.every
    )
    stream.start().awaitTermination()
    if options.finish:
        print(json.dumps({"released_rows": stream.finish()}))


def _show_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview a stored table or a Parquet directory."""
    _print_preview(
        preview_table(spark, options.path, options.rows, options.order_by), options.rows
    )


def _report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report on a data directory and preview the result."""
    with scratch_scope():
        report_df = REPORTS[options.name](
            spark, options.data_dir, **dict(options.parameters)
        )
        saved_df = write_table(
            report_df, options.save or new_scratch_path(spark, "report")
        )
        _print_preview(preview(saved_df), PREVIEW_ROWS)


def _import_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a digest or silver table from any format the Spark session can read."""
    target = StoredTable(
        spark, Settings.from_file(options.settings).path(options.table)
    )
    source_df = spark.read.format(options.format).load(options.source)
    print(
        json.dumps(
            {
                "imported_rows": import_table(
                    source_df, _IMPORTABLE[options.table], target
                )
            }
        )
    )


def _list_unused_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the replaced or uncommitted paths of a stored table or gold directory without deleting them."""
    for path in (
        *MergeOnReadTable(spark, options.path).unused_files(),
        *list_replaced_publications(spark, options.path),
    ):
        print(path)


def _print_preview(preview_df: DataFrame, num_rows: int) -> None:
    preview_df.drop("total_rows").show(num_rows, truncate=False)
    first_row = preview_df.first()
    print(f"{first_row.total_rows if first_row else 0} rows in all")


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse `name=value`, reading the value as TOML (e.g. a number, date or list) and falling back to a string."""
    name, value = assignment.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, registry: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"{key}\n    {entry.__doc__.splitlines()[0]}"
            for key, entry in (registry or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_batch_command, JOBS)
    run_parser.add_argument(
        "jobs",
        nargs="*",
        metavar="JOB",
        help=f"default: {' '.join(FILES_TO_GOLD_JOBS)}",
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless it has a zone; default: now",
    )
    run_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="for gold_by_month: rows loaded from then on are new",
    )

    stream_parser = add_command("stream", _stream_command, STREAMS)
    stream_parser.add_argument("name", choices=STREAMS, metavar="STREAM")
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: end when done",
    )
    stream_parser.add_argument(
        "--finish",
        action="store_true",
        help="no more input will come: give up the claims that wait",
    )

    show_parser = add_command("show", _show_command)
    show_parser.add_argument("path")
    show_parser.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    show_parser.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")

    report_parser = add_command("report", _report_command, REPORTS)
    report_parser.add_argument("name", choices=REPORTS, metavar="REPORT")
    report_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    report_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="the report's parameters",
    )
    report_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )

    import_parser = add_command("import", _import_command)
    import_parser.add_argument("table", choices=_IMPORTABLE)
    import_parser.add_argument("source")
    import_parser.add_argument(
        "--format", default="parquet", help="such as parquet, orc or delta"
    )

    add_command("unused", _list_unused_command).add_argument("path")
    for subparser in (run_parser, stream_parser, import_parser):
        subparser.add_argument(
            "--settings", required=True, help="a TOML file with the paths"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, or 1 after logging the exception."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0
