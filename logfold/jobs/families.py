"""Full refresh jobs for all four log families.

The ``refresh`` command does the same for log directories.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.jobs.steps import RAW_TABLES, prepare_log_files
from logfold.maintenance import (
    FamilyRefresh,
    LogSource,
    prepare_refreshes,
    run_concurrently,
    get_stored_view,
    summarize_views,
)
from logfold.plans.families import FAMILIES, Family
from logfold.quality.intake import Intake, UnusableInputError
from logfold.quality.quarantine import quarantine
from logfold.sinks.batches import BatchStore
from logfold.sources.formats import TEXT_COLUMN
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import Workspace

logger = logging.getLogger(__name__)


def refresh_all_families(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Fully refresh the five-minute views of all four log families and summarize their contents.

    The refresh is executed ``runs`` times. Each run overwrites the previous one, so the summary
    does not change.
    """
    with Workspace(spark, "refresh_all_families", work_dir) as workspace:
        sources = run_concurrently(
            spark,
            lambda family: LogSource(
                family, prepare_log_files(workspace, data_dir, family)
            ),
            FAMILIES.values(),
        )
        refreshes = prepare_refreshes(
            spark, sources, workspace.path("views"), max_lost=1
        )
        for _ in range(runs):
            run_concurrently(spark, FamilyRefresh.run, refreshes)
    # The restored files are deleted when the workspace closes, so drop the tables that use them.
    for refresh in refreshes:
        refresh.table.drop()
    return summarize_views(refreshes)


def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fully refresh the four five-minute views, then store and return the quarantined records.

    Every record is either counted in its view or quarantined. If a non-empty source has no record
    with a valid timestamp, its existing view is preserved and an error is logged.
    """
    workspace = Workspace(spark, "refresh_with_quarantine", work_dir)

    def refresh_family(family: Family) -> DataFrame:
        table = RAW_TABLES[family.name]
        view = family.view()
        raw_df = table.read(spark, data_dir).withColumnRenamed(
            table.text_column, TEXT_COLUMN
        )
        monitor = Intake(table.name, max_lost=1)
        records = monitor.parse(family.log_format.only(view.source_paths), raw_df)
        stored_view = get_stored_view(spark, workspace.path("views"), family)
        try:
            stored_view.refresh(monitor.timed(records, view.time), check=monitor.check)
        except UnusableInputError as error:
            logger.error("%s", error)

        if "line_no" not in raw_df.columns:
            raw_df = raw_df.withColumn("line_no", F.lit(0).cast("bigint"))
        location_columns = ("file_path", "line_no")
        return quarantine(
            raw_df, family.log_format, view.time, [*location_columns, DELIVERED_AT]
        ).select(
            F.lit(family.name).alias("family"),
            *(*location_columns, "record_no", "reason", DELIVERED_AT, "raw_text"),
        )

    quarantined_df = reduce(
        DataFrame.union, run_concurrently(spark, refresh_family, FAMILIES.values())
    )
    quarantine_store = BatchStore(spark, workspace.path("quarantine"))
    quarantine_store.commit("full", quarantined_df)
    return spark.read.schema(quarantined_df.schema).parquet(quarantine_store.latest())
