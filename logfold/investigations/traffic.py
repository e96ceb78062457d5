"""Traffic anomaly detection: heavy-hitter address pairs and hourly spikes per source.

Volumes span orders of magnitude, so baselines use the natural logarithm of hourly bytes. Baselines
are persisted so that new hours can be scored without retraining.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.times import Instant, as_utc, bucket_start
from logfold.operators.fields import Field, extract_timed_events
from logfold.operators.filters import filter_ingest_range
from logfold.operators.sketches import heavy_hitters
from logfold.plans import vpc
from logfold.sinks.replacing import create_overwrite_writer

HEAVY_HITTER_SHARE = 0.001
MIN_TRAINING_HOURS = 6
SPIKE_Z_SCORE = 3.0

_BASELINE_SCHEMA = (
    "srcaddr string, training_hours bigint, mean_log double, stddev_log double"
)


def find_heavy_hitters(
    flows: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all source-destination pairs that account for at least ``min_share`` of flows.

    Pairs below half that share are never returned. ``total_flows`` is exact, and the error in
    ``estimated_flows`` is less than ``total_flows * min_share / 2``.
    """
    pairs = extract_timed_events(flows, vpc.TIME, [Field("srcaddr"), Field("dstaddr")])
    return heavy_hitters(
        pairs, ["srcaddr", "dstaddr"], min_share, min_share / 2
    ).withColumnsRenamed(
        {"estimated_rows": "estimated_flows", "total_rows": "total_flows"}
    )


def aggregate_hourly_bytes(flows: DataFrame) -> DataFrame:
    """Compute ``total_bytes`` per source and UTC hour, omitting hours with no bytes sent."""
    events = extract_timed_events(
        flows, vpc.TIME, [Field("srcaddr"), Field("bytes", type="bigint")]
    )
    return (
        events.where(F.col("srcaddr").isNotNull() & (F.col("bytes") > 0))
        .groupBy(
            "srcaddr", bucket_start(F.col(vpc.TIME.name), "hour").alias("hour_start")
        )
        .agg(F.sum("bytes").alias("total_bytes"))
    )


def store_baselines(
    flows: DataFrame, cutoff: Instant, path: str, min_hours: int = MIN_TRAINING_HOURS
) -> None:
    """Train per-source baselines on flows before ``cutoff`` and overwrite those at ``path``.

    ``cutoff`` must be on an hour boundary. Sources with fewer than ``min_hours`` active hours or
    with zero variance get no baseline.
    """
    last_second = _require_hour_boundary(cutoff) - timedelta(seconds=1)
    training_df = aggregate_hourly_bytes(
        filter_ingest_range(flows, vpc.TIME, datetime.min, last_second)
    )
    baselines = training_df.groupBy("srcaddr").agg(
        F.count("*").alias("training_hours"),
        F.avg(F.log("total_bytes")).alias("mean_log"),
        F.stddev_samp(F.log("total_bytes")).alias("stddev_log"),
        (F.min("total_bytes") < F.max("total_bytes")).alias("varies"),
    )
    valid_baselines = baselines.where(
        F.col("varies") & (F.col("training_hours") >= min_hours)
    )
    create_overwrite_writer(valid_baselines.drop("varies"), path).parquet(path)


def score_hourly_traffic(
    flows: DataFrame, since: Instant, path: str, spike_threshold: float = SPIKE_Z_SCORE
) -> DataFrame:
    """Score hourly traffic from ``since`` onward for sources with a baseline at ``path``.

    ``since`` must be on an hour boundary. ``score`` is the z-score of the hour's log-transformed
    bytes against the source's baseline, and ``is_spike`` flags scores above ``spike_threshold``.
    """
    baselines = flows.sparkSession.read.schema(_BASELINE_SCHEMA).parquet(path)
    hourly_bytes = aggregate_hourly_bytes(
        filter_ingest_range(
            flows, vpc.TIME, _require_hour_boundary(since), datetime.max
        )
    )
    z_score = F.try_divide(
        F.log("total_bytes") - F.col("mean_log"), F.col("stddev_log")
    )
    return hourly_bytes.join(baselines, "srcaddr").withColumns(
        {"score": z_score, "is_spike": z_score > spike_threshold}
    )


def _require_hour_boundary(instant: Instant) -> datetime:
    """Convert to UTC and require an hour boundary, as a partial hour would look like low traffic."""
    dt = as_utc(instant)
    if dt != dt.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"{instant} is not a full hour in UTC")
    return dt
