"""Collect metrics on unusable input during a refresh, in the same pass that writes the view."""

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logfold.functions.lists import evaluate_once
from logfold.functions.names import quoted
from logfold.operators.fields import Field
from logfold.sources.formats import TEXT_COLUMN, LogFormat, not_blank_sql

logger = logging.getLogger(__name__)

DEFAULT_MAX_LOSS_RATIO = 0.5


class UnusableInputError(ValueError):
    """Raised when input loss is high enough to suggest the wrong format or log family."""


class Intake:
    """Tracks input loss at each step of a single refresh of one source.

    For batch writes, call ``check`` afterwards to report losses. Streaming queries expose the
    metrics in their progress, and ``streaming.refresh.await_all`` reports them.
    """

    def __init__(self, source: str, max_lost: float = DEFAULT_MAX_LOSS_RATIO):
        self.source, self.max_lost = source, max_lost
        self._watched: list[tuple[str, Observation, DataFrame]] = []

    def parse(
        self,
        log_format: LogFormat,
        raw_df: DataFrame,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Parse like ``log_format.parse``, counting non-blank lines or documents that fail to parse."""
        parsed_df = log_format.decode(raw_df).select(
            *map(quoted, passthrough_cols),
            F.when(F.expr(not_blank_sql()), F.octet_length(TEXT_COLUMN)).alias("_size"),
            evaluate_once(F.expr(log_format.records_sql())).alias("_records"),
        )
        description = f"{log_format.units} are unreadable"
        observed_df = self._watch(
            parsed_df, F.col("_records").isNull(), F.col("_size"), description
        )
        return observed_df.select(*map(quoted, passthrough_cols), F.inline("_records"))

    def timed(self, records: DataFrame, time_field: Field) -> DataFrame:
        """Return ``records`` unchanged, counting those without a valid event time."""
        time_field.require(records.schema)
        is_missing_time = time_field.value(records.schema).isNull()
        return self._watch(
            records, is_missing_time, F.lit(1), "records have no event time"
        )

    def check(self) -> None:
        """Log losses and raise if a step lost all its input or its loss ratio exceeds ``max_lost``."""
        for description, observation, fallback_df in self._watched:
            counts = _get_observed_counts(observation) or fallback_df.first().asDict()
            log_loss(description, counts)
            lost = counts["lost_size"]
            total = counts["total_size"]
            if lost and (lost == total or lost > self.max_lost * total):
                raise UnusableInputError(
                    f"{_format_loss_summary(description, counts)}, {lost / total:.0%} of the input; "
                    "the view is left as it was"
                )

    def _watch(
        self, df: DataFrame, is_lost: Column, size: Column, description: str
    ) -> DataFrame:
        description = f"{description} in {self.source} (step {len(self._watched) + 1})"
        metrics = [
            F.count(F.when(is_lost, size)).alias("lost"),
            F.count(size).alias("total"),
            F.sum(F.when(is_lost, size)).alias("lost_size"),
            F.sum(size).alias("total_size"),
        ]
        observation = Observation()
        self._watched.append((description, observation, df.agg(*metrics)))
        return df.observe(description if df.isStreaming else observation, *metrics)


def log_loss(description: str, counts: Mapping[str, int]) -> None:
    """Log a warning if the step lost any input."""
    if counts.get("lost"):
        logger.warning("%s", _format_loss_summary(description, counts))


def _get_observed_counts(observation: Observation) -> dict[str, int]:
    """Return the observed counts, or an empty dict if Spark pruned them along with an empty subplan."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def _format_loss_summary(description: str, counts: Mapping[str, int]) -> str:
    return f"{counts['lost']} of {counts['total']} {description}"
