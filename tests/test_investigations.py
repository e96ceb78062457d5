"""Tests for correlating IP addresses across logs and scoring traffic against baselines."""

import math
import statistics

import pytest

from logfold.investigations import addresses, traffic
from logfold.sources import archive
from tests.building import (
    DAY,
    at,
    flow,
    flows,
    iso_timestamp,
    make_waf_request,
    make_waf_df,
    table,
)
from tests.comparing import rows

HOUR = 3600


def test_correlation_keeps_only_valid_addresses_in_multiple_log_families(spark):
    activity_df = addresses.correlate_address_activity(
        flows(
            spark,
            flow(310, srcaddr="both", action="REJECT"),
            flow(310, srcaddr="both", action=None),
            *(
                flow(srcaddr=address)
                for address in ("flows only", "flows only", "untimed", "-", None)
            ),
        ),
        table(
            spark,
            archive.CLOUDTRAIL_EVENTS.schema,
            {"sourceipaddress": "untimed", "eventtime": "unknown"},
            {"sourceipaddress": "-", "eventtime": iso_timestamp(0)},
        ),
        make_waf_df(
            spark,
            make_waf_request(999, {"clientip": "both"}, action="BLOCK"),
            make_waf_request(),
        ),
        table(spark, archive.FIREWALL_EVENTS.schema),
    )
    assert rows(activity_df) == [("both", 2, 1, 0, 1, 1, 0, 0, at(300), at(900))]


def test_scores_new_traffic_using_only_stored_baselines(spark, tmp_path):
    baseline_bytes = [900, 1000, 1100, 950, 1050, 1000]
    history_df = flows(
        spark,
        *(
            flow(n * HOUR, srcaddr="varied", bytes=size)
            for n, size in enumerate(baseline_bytes)
        ),
        *(flow(n * HOUR, srcaddr="constant") for n in range(6)),
        *(flow(n * HOUR, srcaddr="new", bytes=n) for n in range(6)),
        flow(DAY, srcaddr="varied", bytes=10**9),
    )
    baseline_dir = str(tmp_path / "baselines")
    traffic.store_baselines(history_df, at(DAY), baseline_dir)

    new_flows_df = flows(
        spark,
        flow(2 * DAY, srcaddr="varied", bytes=1000),
        *(
            flow(2 * DAY + HOUR, srcaddr=address, bytes=5000)
            for address in ("varied", "constant", "new")
        ),
    )
    scored_df = traffic.score_hourly_traffic(new_flows_df, at(DAY), baseline_dir)
    log_bytes = [math.log(size) for size in baseline_bytes]

    def approx_z_score(size):
        return pytest.approx(
            (math.log(size) - statistics.mean(log_bytes)) / statistics.stdev(log_bytes)
        )

    assert rows(
        scored_df.select("srcaddr", "hour_start", "training_hours", "score", "is_spike")
    ) == [
        ("varied", at(2 * DAY), 6, approx_z_score(1000), False),
        ("varied", at(2 * DAY + HOUR), 6, approx_z_score(5000), True),
    ]
