"""Shared job steps for reading archived sources and refreshing stored views."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from logfold.maintenance import get_stored_view
from logfold.operators.filters import Filters
from logfold.operators.panels import Panel, query_panel, get_panel_fields
from logfold.plans.families import Family
from logfold.plans.views import View
from logfold.sinks.views import StoredView
from logfold.sources import archive
from logfold.sources.files import read_logs
from logfold.sources.log_groups import parse_log_group_records
from logfold.storage import Folder, Workspace
from logfold.streaming.refresh import refresh_now

logger = logging.getLogger(__name__)

# Archive table of raw text for each log family.
RAW_TABLES = {
    "vpc": archive.VPC_LINES,
    "cloudtrail": archive.CLOUDTRAIL_FILES,
    "waf": archive.WAF_LINES,
    "firewall": archive.FIREWALL_FILES,
}

# Archive table of typed records for each log family.
TYPED_TABLES = {
    "vpc": archive.VPC_FLOWS,
    "cloudtrail": archive.CLOUDTRAIL_EVENTS,
    "waf": archive.WAF_REQUESTS,
    "firewall": archive.FIREWALL_EVENTS,
}


def rollup_rows(
    family: Family,
    spark: SparkSession,
    data_dir: str,
    filters: Filters,
    keys: Collection[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the rows of a log family's rollup that match ``filters``.

    If the view is materialized under ``data_dir``, only date partitions in range are read.
    Otherwise it is built from prefiltered archive records. Callers that only sum measures can pass
    the ``keys`` they need, so the other key columns are neither read nor shuffled.
    """
    stored_view = get_stored_view(spark, data_dir, family, name)
    if Folder(spark, stored_view.path).exists():
        return stored_view.read(filters)
    view, filter_columns = stored_view.view, {*filters.selections, *filters.exclusions}
    if keys is not None and filter_columns <= {key.name for key in view.keys}:
        view = view.with_keys(*sorted({*keys, *filter_columns}))
    records = TYPED_TABLES[family.name].read(spark, data_dir)
    return filters.apply(view.build(view.narrow(records, filters)))


def single_panel(
    family: Family, spark: SparkSession, data_dir: str, filters: Filters, panel: Panel
) -> DataFrame:
    """Query a single top-N or total panel from a log family's five-minute view."""
    return query_panel(
        rollup_rows(family, spark, data_dir, filters, get_panel_fields(panel)), panel
    )


def refresh_stored_view(
    workspace: Workspace, view: View, records: DataFrame
) -> StoredView:
    """Refresh and return the workspace's stored view from a batch or streaming DataFrame."""
    stored_view = StoredView(workspace.spark, view, workspace.path("view"))
    refresh_now(stored_view, records, workspace.path("checkpoint"))
    return stored_view


def prepare_log_files(
    workspace: Workspace, data_dir: str, family: Family, restore_dir: str | None = None
) -> str:
    """Return the path of a directory containing all of a log family's raw files.

    If ``<data_dir>/<family>_logs`` exists, it is used without copying. Otherwise the raw text is
    restored from the archive to ``restore_dir``, or to a temporary directory if none is given.
    Later runs in the same workspace add only new data to ``restore_dir``.
    """
    if (
        source_dir := Folder(workspace.spark, f"{data_dir}/{family.name}_logs")
    ).exists():
        return source_dir.path
    checkpoint = (
        f"{restore_dir}_checkpoint" if restore_dir and workspace.resumable else None
    )
    table = RAW_TABLES[family.name]
    path = restore_dir or workspace.temporary(family.name)
    return table.restore(workspace.spark, data_dir, family.log_format, path, checkpoint)


def refresh_view_from_files(
    workspace: Workspace,
    view: View,
    data_dir: str,
    family: Family,
    streaming: bool = True,
    max_files: int | None = None,
) -> StoredView:
    """Refresh a stored view from a log family's raw files, parsing only the fields it needs."""
    with workspace:
        log_dir = prepare_log_files(
            workspace,
            data_dir,
            family,
            workspace.scratch("files") if streaming else None,
        )
        log_format = family.log_format.only(view.source_paths)
        records = read_logs(workspace.spark, log_format, log_dir, streaming, max_files)
        return refresh_stored_view(workspace, view, records)


def refresh_view_from_log_group(
    workspace: Workspace,
    view: View,
    data_dir: str,
    family: Family,
    streaming: bool = True,
) -> StoredView:
    """Refresh a stored view directly from exports of the log group named after ``family``."""
    exports = archive.LOG_EXPORTS.read(workspace.spark, data_dir, streaming)
    records = parse_log_group_records(
        exports, family.log_format, view.source_paths, family.name
    )
    return refresh_stored_view(workspace, view, records)


def log_data_loss(
    dataset: str, lost_count: int, total_count: int, description: str
) -> None:
    """Log how much input was excluded from a result, at WARNING level if any was lost."""
    level = logging.WARNING if lost_count else logging.INFO
    logger.log(level, "%s: %d of %d %s", dataset, lost_count, total_count, description)
