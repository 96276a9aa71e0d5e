"""Command-line interface. Each subcommand forwards its options to one library function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from repocensus.jobs import line_tables, listing_reports, log_loads, migration
from repocensus.plans.catalog import discover_queries
from repocensus.session import build_session
from repocensus.sinks.warehouse import DEFAULT_FORMAT
from repocensus.sources.files import scan_files
from repocensus.sources.tables import read_table, stream_table
from repocensus.streaming import levels, listings, runs, stalls

# Maps each stream name to its start function and source table.
STREAMS = {
    "formats": (listings.start_format_counts, "listing_lines"),
    "build-tools": (listings.start_build_tool_queues, "listing_lines"),
    "language-counts": (listings.start_language_counts, "listing_files"),
    "rule-runs": (runs.start_run_table, "log_lines"),
    "log-levels": (levels.start_hourly_levels, "log_lines"),
    "stalls": (stalls.start_stall_watch, "log_lines"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    job = options.pop("job")
    job(spark or build_session("repocensus"), **options)


def index_all(spark: SparkSession, glob: str, output: str) -> None:
    """Write all listing reports from a single scan of the files."""
    listing_reports.write_all_reports(scan_files(spark, glob, salvage=False), output)


def load_logs(
    spark: SparkSession,
    glob: str,
    table: str,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
    unreadable: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Append the rule runs in log files to a table."""
    table_options = {"location": location, "table_format": table_format}
    if quarantine:
        scanned = scan_files(spark, glob, salvage=False)
        log_loads.load_with_quarantine(scanned, table, quarantine, **table_options)
    else:
        log_loads.load_logs(spark, glob, table, unreadable=unreadable, **table_options)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    save: str | None = None,
    **options: str,
) -> None:
    """Run a named query over a folder of tables."""
    query = discover_queries()[name]
    _validate_options(options, query, name)
    result_df = query(spark, data_dir, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=80)


def run_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    output: str,
    data_dir: str | None = None,
    files_per_batch: int | None = None,
    **options: str | int,
) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    start_stream, table = STREAMS[name]
    _validate_options(options, start_stream, name)
    inputs = [stream_table(spark, folder, table, files_per_batch=files_per_batch)]
    if name == "build-tools":
        if not data_dir:
            raise SystemExit("build-tools needs --data-dir for its table of markers")
        inputs.append(read_table(spark, data_dir, "build_markers"))
    start_stream(*inputs, output, **options).awaitTermination()


def _validate_options(options: dict, job: Callable, name: str) -> None:
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{name} takes no --{unknown.pop().replace('_', '-')}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="repocensus")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, **kwargs) -> argparse.ArgumentParser:
        # Suppress omitted options so the job function's own defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=_get_job_summary(job),
            description=_get_job_summary(job),
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            **kwargs,
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_report_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument(
            "--input", dest="glob", required=True, help="glob of listing files"
        )
        subparser.add_argument(
            "--output", required=True, help="path of the report; must be new"
        )
        return subparser

    formats = add_report_command("formats", listing_reports.report_formats)
    formats.add_argument("--min-count", type=int, help="default: 1000")
    add_report_command("build-tools", listing_reports.report_build_tools)
    find = add_report_command("find-marker", listing_reports.report_marked_repos)
    find.add_argument("--marker", help="default: composer.json")
    find.add_argument("--tag", help="default: composer")
    index = add_report_command("marker-index", listing_reports.report_marker_index)
    index.add_argument("--marker", help="default: pom.xml")
    index.add_argument(
        "--page-size", type=int, help="repositories per line; default: all"
    )
    counts = add_report_command(
        "language-counts", listing_reports.report_language_counts
    )
    counts.add_argument("--suffix", help="default: .cs")
    add_report_command("index-all", index_all)

    load = add_command("load-logs", load_logs)
    load.add_argument("--input", dest="glob", required=True, help="glob of log files")
    load.add_argument("--table", required=True, help="catalog table; created if absent")
    load.add_argument(
        "--location", help="where the table's files lie if the catalog lacks it"
    )
    load.add_argument("--table-format", help="format of a new table; default: parquet")
    bad_file_group = load.add_mutually_exclusive_group()
    bad_file_group.add_argument(
        "--unreadable", help="list damaged files here, not in <table>_unreadable"
    )
    bad_file_group.add_argument(
        "--quarantine", help="skip bad files whole and list them at this path"
    )

    migrate = add_command("migrate-table", migration.migrate_table)
    migrate.add_argument("--table", required=True, help="catalog table to copy")
    migrate.add_argument("--new-table", required=True, help="catalog table to create")
    migrate.add_argument("--table-format", required=True, help="such as orc")
    migrate.add_argument("--location", help="where the new table's files go")

    for name, job in [
        ("listings", line_tables.ingest_listings),
        ("logs", line_tables.ingest_logs),
    ]:
        ingest = add_command(f"ingest-{name}", job)
        ingest.add_argument("--input", dest="glob", required=True, help="glob of files")
        ingest.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )

    query_help = "\n".join(
        f"  {name:29}{_get_job_summary(job)}"
        for name, job in discover_queries().items()
    )
    query = add_command("query", run_query, epilog=f"queries:\n{query_help}")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    query.add_argument("--output", help="where a query that writes something keeps it")
    query.add_argument("--glob", help="the pattern for scan_glob")
    query.add_argument(
        "--batches", type=int, help="the number of workers for analysis_batch_plan"
    )
    query.add_argument("--table-format", help="the new format for warehouse_migration")
    query.add_argument(
        "--save", help="write the rows to this Parquet path instead of showing some"
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--input", dest="folder", required=True, help="folder to watch")
    stream.add_argument(
        "--output", required=True, help="folder of results and checkpoint"
    )
    stream.add_argument("--data-dir", help="folder of the settings tables")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--buckets", type=int, help="for rule-runs and stalls; fixed for life"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
