"""The command line: validate sources, refresh views, show dashboards and run archive jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logfold.dashboards.catalog import query_dashboard
from logfold.functions.times import as_utc, time_ago
from logfold.jobs.catalog import JOBS, get_job_description
from logfold.maintenance import (
    LogSource,
    checkpoint_folder,
    resolve_file_limit,
    prepare_refreshes,
    run_concurrently,
    get_stored_view,
    summarize_views,
)
from logfold.operators.dedupe import dedupe_event_files, dedupe_event_stream
from logfold.operators.filters import NO_FILTERS, Filters
from logfold.operators.histograms import AUTO, resolve_interval_from_filters
from logfold.plans.families import FAMILIES, Family
from logfold.plans.views import RollupView
from logfold.quality.intake import DEFAULT_MAX_LOSS_RATIO, Intake
from logfold.quality.profiles import require_time_field, summarize_source_health
from logfold.quality.reconcile import reconcile_view, summarize_by_status
from logfold.sinks.printing import print_table
from logfold.sinks.views import DEFAULT_FILE_BYTES, WRITE_MODES
from logfold.sources.archive import COUNTRIES, LOG_EXPORTS
from logfold.sources.catalog import declare_log_table
from logfold.sources.files import read_logs, read_parquet, read_text, read_vpc_parquet
from logfold.sources.formats import EXPORT_DOCUMENTS, JsonLines, LogFormat
from logfold.sources.log_groups import ParseFn, parse_log_group_records, messages
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import truncate_lineage
from logfold.streaming.refresh import DEFAULT_INTERVAL, ONCE, await_all, start_refresh


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logfold").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or _create_spark_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"logfold: {error}", file=sys.stderr)
        return 1
    return 0


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare a table over a folder of raw logs, preview it, and count what cannot be used."""
    family = _resolve_file_family(args.family, args)
    name = args.table or f"{family.name}_logs"
    table = declare_log_table(spark, name, family.log_format, args.source)
    print_table(name, table.preview())
    print_table(
        "health",
        summarize_source_health(table.text(), family.log_format, family.view().time),
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare and check the raw tables of one or more log families, and refresh their views."""
    folders = dict(args.source)
    chosen = dict.fromkeys(args.families or folders)
    if lacking := [
        name for name in chosen if name not in folders or name not in FAMILIES
    ]:
        raise ValueError(f"{lacking[0]} is not a log family with a --source")
    sources = [
        LogSource(_resolve_file_family(name, args), folders[name]) for name in chosen
    ]
    view_name, declared = args.view, None
    if args.declaration:
        view_name = args.declaration.stem
        declared = RollupView.declared(json.loads(args.declaration.read_text()))
    refreshes = prepare_refreshes(
        spark, sources, args.output, view_name, declared, args.max_lost
    )

    if args.mode == "automatic":
        await_all(*(each.start(args.every, args.max_files) for each in refreshes))
    else:
        run_concurrently(
            spark, lambda each: each.run(args.write_mode, args.compact), refreshes
        )
    if rollups := [each for each in refreshes if each.counts_events]:
        _output_result(
            "stored_views",
            summarize_views(rollups).orderBy("family", "event_date"),
            args,
        )


def refresh_log_group(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a view straight from the exported messages of a log group, with no table declared."""
    family = FAMILIES[args.family]
    view = FAMILIES[args.family].view(args.view)

    def read(parse: ParseFn, *stream: Any) -> tuple[DataFrame, DataFrame]:
        """The export's raw text and its records."""
        if args.json or args.json_lines:
            envelopes = (
                EXPORT_DOCUMENTS if args.json else JsonLines(EXPORT_DOCUMENTS.schema)
            )
            text = read_text(spark, envelopes, args.source, *stream)
            group = None
            exports = parse(envelopes, text, ())
        else:
            exports = read_parquet(spark, LOG_EXPORTS.schema, args.source, *stream)
            group = args.group or family.name
            text = messages(exports, group)
        return text, parse_log_group_records(
            exports, family.log_format, view.source_paths, group, parse
        )

    require_time_field(*read(LogFormat.parse), view.time, args.source)
    intake = Intake(args.source, args.max_lost)
    _, records = read(intake.parse, *_get_stream_options(args))
    _refresh_view(records, intake, args)


def refresh_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a view from typed records in Parquet files, nested or flat."""
    if args.extended_flows:
        records = read_vpc_parquet(spark, args.source, *_get_stream_options(args))
    else:
        schema = (
            spark.read.option("recursiveFileLookup", True).parquet(args.source).schema
        )
        records = read_parquet(spark, schema, args.source, *_get_stream_options(args))
    if args.unique and records.isStreaming:
        records = dedupe_event_stream(
            records, args.unique, DELIVERED_AT, args.unique_within
        )
    elif args.unique:
        records = dedupe_event_files(records, args.unique, prefer=[DELIVERED_AT])
    _refresh_view(records, Intake(args.source, args.max_lost), args)


def upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a stored view's old dates, merge its small files, and list the folders that can go."""
    stored = get_stored_view(spark, args.views, FAMILIES[args.family], args.view)
    stored.upkeep(args.keep_from, args.file_bytes)
    for folder in stored.superseded():
        print(folder)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a family's dashboard from its stored five-minute view."""
    family = FAMILIES[args.family]
    filters = _build_filters(args)
    view_name = args.view or family.main_view
    view = get_stored_view(spark, args.views, family, view_name).read(filters)
    options = {
        "interval": resolve_interval_from_filters(filters, args.interval),
        "countries": args.countries
        and read_parquet(spark, COUNTRIES.schema, args.countries),
    }
    answers = query_dashboard(family.name, view_name, view, args.panel, **options)
    for name, answer in answers.items():
        _output_result(name, answer.orderBy(*answer.columns), args)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the windows in which a stored rollup disagrees with its raw logs, and their totals."""
    family = _resolve_file_family(args.family, args)
    view = family.view(args.view)
    if not isinstance(view, RollupView):
        raise ValueError(f"{args.view} is not a rollup")
    records = read_logs(spark, family.log_format.only(view.time.paths), args.source)
    stored = get_stored_view(spark, args.views, family, args.view)
    windows = truncate_lineage(reconcile_view(records, stored.read(), view))
    _output_result(
        "differing_windows",
        windows.where("status != 'ok'").orderBy(view.time_column),
        args,
    )
    print_table("totals", summarize_by_status(windows).orderBy("status"))


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a log archive."""
    given = {name: _parse_json_or_text(value) for name, value in args.set}
    if args.work_dir:
        given["work_dir"] = args.work_dir
    if (filters := _build_filters(args)) != NO_FILTERS:
        given["filters"] = filters
    _, _, *taken = inspect.signature(JOBS[args.name]).parameters
    if unknown := [name for name in given if name not in taken]:
        raise ValueError(
            f"{args.name} takes no {unknown[0]}; its parameters are {taken}"
        )
    result = JOBS[args.name](spark, args.archive, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        print_table(args.name, result)


def _resolve_file_family(name: str, args: argparse.Namespace) -> Family:
    return FAMILIES[name].line_by_line() if args.json_lines else FAMILIES[name]


def _get_stream_options(args: argparse.Namespace) -> tuple[bool, int | None]:
    """Whether to read a stream, and how many files per batch."""
    view = FAMILIES[args.family].view(args.view)
    return args.mode == "automatic", resolve_file_limit(view, args.max_files)


def _refresh_view(records: DataFrame, intake: Intake, args: argparse.Namespace) -> None:
    stored = get_stored_view(
        records.sparkSession, args.output, FAMILIES[args.family], args.view
    )
    records = intake.timed(records, stored.view.time)
    if records.isStreaming:
        await_all(start_refresh(stored, records, checkpoint_folder(stored), args.every))
    else:
        stored.refresh(records, args.write_mode, args.compact, intake.check)


def _build_filters(args: argparse.Namespace) -> Filters:
    end = as_utc(args.end) if args.last else args.end
    start = time_ago(args.last, end) if args.last else args.start
    return Filters(
        start,
        end,
        _group_values_by_column(args.select),
        _group_values_by_column(args.exclude),
    )


def _output_result(name: str, rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(f"{args.save}/{name}")
    else:
        print_table(name, rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logfold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, takes_family: bool = True) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        if takes_family:
            sub.add_argument("family", choices=FAMILIES)
        return sub

    sub = add(validate)
    sub.add_argument("source", help="folder of raw log files")
    sub.add_argument("--table", help="name of the table (default: FAMILY_logs)")
    _add_json_lines_option(sub)

    sub = add(refresh, takes_family=False)
    sub.add_argument(
        "--source", type=_pair, action="append", required=True, metavar="FAMILY=FOLDER"
    )
    sub.add_argument(
        "--families", nargs="+", choices=FAMILIES, help="default: all with a source"
    )
    sub.add_argument(
        "--declaration", type=Path, help="JSON file that declares a rollup to keep"
    )
    _add_json_lines_option(sub)
    _add_refresh_options(sub)
    _add_save_option(sub)

    sub = add(refresh_log_group)
    sub.add_argument(
        "source", help="folder of exported messages, by default in Parquet"
    )
    form = sub.add_mutually_exclusive_group()
    form.add_argument(
        "--group", help="the log group to take from Parquet (default: FAMILY)"
    )
    form.add_argument(
        "--json", action="store_true", help="one log group's envelopes in JSON files"
    )
    form.add_argument(
        "--json-lines", action="store_true", help="the same, one envelope per line"
    )
    _add_refresh_options(sub)

    sub = add(refresh_parquet)
    sub.add_argument("source", help="folder of Parquet files that share one schema")
    sub.add_argument(
        "--extended-flows",
        action="store_true",
        help="flow files with any of the extended fields",
    )
    sub.add_argument(
        "--unique",
        nargs="+",
        metavar="COLUMN",
        help=f"keep each id's first {DELIVERED_AT}",
    )
    sub.add_argument(
        "--unique-within",
        default="2 days",
        metavar="DURATION",
        help="automatic: how long an id is remembered (default: %(default)s)",
    )
    _add_refresh_options(sub)

    sub = add(upkeep)
    sub.add_argument("views", help="the output folder of a refresh")
    _add_view_option(sub)
    sub.add_argument(
        "--keep-from", type=date.fromisoformat, default=date.min, metavar="DATE"
    )
    sub.add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="target file size"
    )

    sub = add(dashboard)
    sub.add_argument("views", help="the output folder of a refresh")
    _add_view_option(sub)
    sub.add_argument("--panel", action="append", default=[], help="default: all")
    sub.add_argument(
        "--interval", default=AUTO, help="of time buckets (default: by the range)"
    )
    sub.add_argument(
        "--countries", help="Parquet table of the map's iso2, iso3 and name"
    )
    _add_filter_options(sub)
    _add_save_option(sub)

    sub = add(reconcile)
    sub.add_argument("source", help="folder of raw log files")
    sub.add_argument("views", help="the output folder of a refresh")
    _add_json_lines_option(sub)
    _add_view_option(sub)
    _add_save_option(sub)

    sub = add(job, takes_family=False)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {get_job_description(name)}" for name in JOBS
    )
    sub.add_argument("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    sub.add_argument("archive", help="folder of the archive's Parquet tables")
    sub.add_argument("--work-dir", help="where the job keeps its views between runs")
    sub.add_argument(
        "--output", help="new folder for the whole result, instead of printing it"
    )
    sub.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    _add_filter_options(sub)
    return parser


def _add_filter_options(parser: argparse.ArgumentParser) -> None:
    since = parser.add_mutually_exclusive_group()
    since.add_argument(
        "--start", help="earliest window, in UTC unless it has an offset"
    )
    since.add_argument(
        "--last", metavar="DURATION", help="such as '24 hours', before --end or now"
    )
    parser.add_argument("--end", help="latest window")
    for option in ("--select", "--exclude"):
        parser.add_argument(
            option, type=_pair, action="append", default=[], metavar="COLUMN=VALUE"
        )


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write results to Parquet, not the screen"
    )


def _add_json_lines_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--json-lines",
        action="store_true",
        help="audit and firewall files have a record per line",
    )


def _add_view_option(parser: argparse.ArgumentParser) -> None:
    views = "; ".join(
        f"{name}: {', '.join(family.views)}" for name, family in FAMILIES.items()
    )
    parser.add_argument("--view", help=f"by default a family's first ({views})")


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the views and checkpoints"
    )
    _add_view_option(parser)
    parser.add_argument("--mode", choices=("manual", "automatic"), default="manual")
    parser.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        help=f"automatic: the interval (default: %(default)s), or '{ONCE}' for the waiting input",
    )
    parser.add_argument(
        "--write-mode",
        choices=WRITE_MODES,
        default="overwrite",
        help="manual: replace or add",
    )
    parser.add_argument(
        "--max-files",
        type=int,
        help="automatic: files per batch of a detail view (default: 10), or 0 for all",
    )
    parser.add_argument(
        "--compact",
        action=argparse.BooleanOptionalAction,
        help="manual: write few files per date (default: for rollups)",
    )
    parser.add_argument(
        "--max-lost",
        type=float,
        default=DEFAULT_MAX_LOSS_RATIO,
        metavar="SHARE",
        help="manual: keep the old view if more of the input is unusable (default: %(default)s)",
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _group_values_by_column(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    values: dict[str, list[str]] = {}
    for name, value in pairs:
        values.setdefault(name, []).append(value)
    return values


def _create_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("logfold")
        # Results do not depend on the zone; this one makes printed times read as UTC.
        .config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )


def _parse_json_or_text(value: str) -> Any:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value
