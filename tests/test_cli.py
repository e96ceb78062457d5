"""End-to-end CLI tests, from raw files to materialized views and dashboards."""

import json

import pytest

from logfold.cli import main
from logfold.dashboards.catalog import PANELS
from logfold.plans.families import FAMILIES
from logfold.sources.archive import LOG_EXPORTS
from tests.building import (
    DAY,
    ORIGIN_SECONDS,
    deliver,
    flow_line,
    aware_timestamp,
    iso_timestamp,
    request_line,
    table,
    write_file,
)
from tests.comparing import rows, get_sample_archive_path

AUTOMATIC_ONCE_ARGS = ("--mode", "automatic", "--every", "once")


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.out.replace(" ", "") if status == 0 else captured.err

    return run_command


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    seconds = (10, 20, 400)
    write_file(log_dir / "vpc" / "a.log", *map(flow_line, seconds))
    write_file(log_dir / "waf" / "a.log", *map(request_line, seconds))
    cloudtrail_events = [{"eventTime": iso_timestamp(second)} for second in seconds]
    write_file(
        log_dir / "cloudtrail" / "a.json", json.dumps(cloudtrail_events, indent=1)
    )
    firewall_events = [
        {"event": {"timestamp": iso_timestamp(second)}} for second in seconds
    ]
    write_file(log_dir / "firewall" / "a.json", json.dumps(firewall_events, indent=1))
    return log_dir


def read_stored_rows(spark, view_dir):
    return spark.read.parquet(str(view_dir), recursiveFileLookup=True)


def count_stored_flows(spark, view_dir):
    return rows(
        read_stored_rows(spark, view_dir).selectExpr("sum(`aws.vpc.total_count`)")
    )[0][0]


def test_refresh_covers_all_families_and_is_idempotent(run, logs, tmp_path):
    source_args = [
        arg for name in FAMILIES for arg in ("--source", f"{name}={logs / name}")
    ]
    summary = run("refresh", *source_args, "--output", tmp_path / "views")
    assert run("refresh", *source_args, "--output", tmp_path / "views") == summary
    assert all(f"|{family}|2024-01-01|3|2|" in summary for family in FAMILIES)


@pytest.mark.parametrize(("family", "view"), PANELS)
def test_dashboard_renders_all_panels_from_materialized_view(
    run, logs, tmp_path, family, view
):
    views_dir = tmp_path / "views"
    run(
        "refresh",
        "--source",
        f"{family}={logs / family}",
        "--output",
        views_dir,
        "--view",
        view,
    )
    output = run("dashboard", family, views_dir, "--view", view)
    assert all(panel.__name__ in output for panel in PANELS[family, view])


def test_dashboard_applies_time_range_and_filters(run, logs, tmp_path):
    run("refresh", "--source", f"vpc={logs / 'vpc'}", "--output", tmp_path / "views")
    command = ("dashboard", "vpc", tmp_path / "views", "--panel", "overview")
    filtered_output = run(
        *command, "--end", "2024-01-01T00:04", "--select", "protocol=6"
    )
    assert "|total_flows|1|NULL|2|" in filtered_output
    assert "|total_flows|1|NULL|0|" in run(*command, "--exclude", "action=ACCEPT")
    assert "no panel 'pie'" in run(*command, "--panel", "pie", status=1)


def test_automatic_refresh_defers_latest_window(spark, run, logs, tmp_path):
    views_dir = tmp_path / "views"
    command = (
        "refresh",
        "--source",
        f"vpc={logs / 'vpc'}",
        "--output",
        views_dir,
        *AUTOMATIC_ONCE_ARGS,
    )
    run(*command)
    assert count_stored_flows(spark, views_dir / "vpc" / "rollup_nullable") == 2
    assert "|1|0|-1|missing|" in run("reconcile", "vpc", logs / "vpc", views_dir)
    write_file(logs / "vpc" / "later" / "b.log", flow_line(700))
    run(*command)
    assert count_stored_flows(spark, views_dir / "vpc" / "rollup_nullable") == 3


def test_automatic_refresh_reads_multi_line_documents(run, logs, tmp_path):
    source = f"cloudtrail={logs / 'cloudtrail'}"
    options = ("--output", tmp_path / "views", *AUTOMATIC_ONCE_ARGS)
    assert "|cloudtrail|2024-01-01|2|1|" in run("refresh", "--source", source, *options)


def test_firewall_source_supports_json_lines(run, tmp_path):
    write_file(
        tmp_path / "logs" / "a.log",
        *[json.dumps({"event": {"timestamp": iso_timestamp(0)}})] * 2,
    )
    command = (
        "refresh",
        "--source",
        f"firewall={tmp_path / 'logs'}",
        "--output",
        tmp_path / "out",
    )
    assert "has the time field" in run(*command, status=1)
    assert "|firewall|2024-01-01|2|1|" in run(*command, "--json-lines")


def test_invalid_source_aborts_refresh_before_writing_views(run, logs, tmp_path):
    valid_command = (
        "refresh",
        "--source",
        f"vpc={logs / 'vpc'}",
        "--output",
        tmp_path / "views",
    )
    schema_error = run(
        *valid_command, "--source", f"cloudtrail={logs / 'firewall'}", status=1
    )
    assert "has the time field eventTime" in schema_error
    format_error = run(*valid_command, "--source", f"waf={logs / 'vpc'}", status=1)
    assert "has the time field timestamp" in format_error
    assert "does not exist" in run(
        *valid_command, "--source", f"waf={logs / 'absent'}", status=1
    )
    assert "waf is not" in run(*valid_command, "--families", "vpc", "waf", status=1)
    assert not (tmp_path / "views").exists()


def test_refreshes_view_from_declaration_file(spark, run, logs, tmp_path):
    declaration = {
        "namespace": "aws.vpc",
        "time": {"source": "start", "type": "epoch_seconds"},
        "width": "1 hour",
        "keys": [{"name": "dstport", "type": "int"}],
        "measures": [{"name": "total_bytes", "source": "bytes"}],
    }
    write_file(tmp_path / "ports.json", json.dumps(declaration))
    options = ("--output", tmp_path / "views", "--declaration", tmp_path / "ports.json")
    run("refresh", "--source", f"vpc={logs / 'vpc'}", *options)
    stored_df = read_stored_rows(spark, tmp_path / "views" / "vpc" / "ports")
    assert rows(stored_df.select("`aws.vpc.dstport`", "`aws.vpc.total_bytes`")) == [
        (443, 300)
    ]


@pytest.mark.parametrize(("mode", "flows"), [((), 2), (AUTOMATIC_ONCE_ARGS, 1)])
def test_refreshes_log_group_without_catalog_table(spark, run, tmp_path, mode, flows):
    messages = [
        {"loggroup": "vpc", "message": flow_line(second)} for second in (10, 400)
    ]
    deliver(table(spark, LOG_EXPORTS.schema, *messages), tmp_path / "exports")
    options = ("--output", tmp_path / "views", "--view", "rollup", *mode)
    run("refresh-log-group", "vpc", tmp_path / "exports", *options)
    assert count_stored_flows(spark, tmp_path / "views" / "vpc" / "rollup") == flows


def test_refreshes_log_group_from_json_envelopes(spark, run, tmp_path):
    envelopes = [{"@message": json.loads(request_line())}, {"message": request_line()}]
    write_file(tmp_path / "exports" / "a.json", json.dumps(envelopes, indent=2))
    run(
        "refresh-log-group",
        "waf",
        tmp_path / "exports",
        "--json",
        "--output",
        tmp_path / "views",
    )
    stored_df = read_stored_rows(spark, tmp_path / "views" / "waf" / "rollup_nullable")
    assert rows(stored_df.select("`aws.waf.action`", "`aws.waf.event_count`")) == [
        ("ALLOW", 2)
    ]


@pytest.mark.parametrize(("mode", "flows"), [((), 2), (AUTOMATIC_ONCE_ARGS, 1)])
def test_refreshes_from_parquet_without_catalog_table(
    spark, run, tmp_path, mode, flows
):
    deliver(
        table(spark, "start long", (ORIGIN_SECONDS,), (ORIGIN_SECONDS + 400,)),
        tmp_path / "in",
    )
    run(
        "refresh-parquet", "vpc", tmp_path / "in", "--output", tmp_path / "views", *mode
    )
    assert (
        count_stored_flows(spark, tmp_path / "views" / "vpc" / "rollup_nullable")
        == flows
    )
    wrong_family_command = (
        "refresh-parquet",
        "waf",
        tmp_path / "in",
        "--output",
        tmp_path / "views",
    )
    assert "no field timestamp" in run(*wrong_family_command, status=1)


def test_validate_prints_preview_and_counts(run, logs):
    output = run("validate", "vpc", logs / "vpc", "--table", "validated_flows")
    assert "192.0.2.7" in output
    assert "|3|0|3|0|" in output


def test_job_writes_full_result(spark, run, tmp_path):
    archive_dir = get_sample_archive_path("sf0.001")
    run("job", "waf_country_map", archive_dir, "--output", tmp_path / "map")
    countries_df = spark.read.parquet(f"{archive_dir}/countries.parquet")
    assert spark.read.parquet(str(tmp_path / "map")).count() == countries_df.count()


def test_job_accepts_parameters_and_filters(run):
    archive_dir = get_sample_archive_path("sf0.001")
    search_command = ("job", "vpc_raw_search", archive_dir, "--set", "size=2")
    assert (
        run(*search_command, "--set", 'selections={"dstport":443}').count("|443|") == 2
    )
    assert "|0|" in run("job", "vpc_total_flows", archive_dir, "--start", "2030-01-01")
    assert "takes no colour" in run(*search_command, "--set", "colour=red", status=1)


def test_reconcile_reports_all_windows_of_duplicated_day(spark, run, tmp_path):
    write_file(tmp_path / "logs" / "a.log", *map(flow_line, range(0, DAY, 300)))
    refresh_command = (
        "refresh",
        "--source",
        f"vpc={tmp_path / 'logs'}",
        "--output",
        tmp_path / "views",
    )
    run(*refresh_command)
    run(*refresh_command, "--write-mode", "append")
    reconcile_command = ("reconcile", "vpc", tmp_path / "logs", tmp_path / "views")
    assert run(*reconcile_command).count("|1|2|1|excess|") == 288
    assert "|excess|288|288|576|288|" in run(
        *reconcile_command, "--save", tmp_path / "saved"
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved" / "differing_windows")).count() == 288
    )


def test_dashboard_renders_country_map_and_adapts_buckets_to_time_range(run, tmp_path):
    write_file(
        tmp_path / "logs" / "a.log", request_line(4000, httpRequest={"country": "XA"})
    )
    run(
        "refresh",
        "--source",
        f"waf={tmp_path / 'logs'}",
        "--output",
        tmp_path / "views",
    )
    command = ("dashboard", "waf", tmp_path / "views", "--panel")
    countries_path = f"{get_sample_archive_path('sf0.001')}/countries.parquet"
    map_output = run(*command, "country_map", "--countries", countries_path)
    assert "|XA|" in map_output and "|XB|" in map_output
    assert "02:05:00" in run(*command, "action_series")
    assert "02:00:00" in run(
        *command, "action_series", "--last", "1 day", "--end", "2024-01-02"
    )


def test_malformed_input_is_logged_and_rejected_above_threshold(
    run, logs, tmp_path, caplog
):
    command = ("refresh", "--source", f"cloudtrail={logs / 'cloudtrail'}", "--output")
    run(*command, tmp_path / "views")
    write_file(
        logs / "cloudtrail" / "lines.json",
        *[json.dumps({"eventTime": iso_timestamp(0)})] * 50,
    )
    assert "1 of 2 documents are unreadable" in run(
        *command, tmp_path / "views", status=1
    )
    overview = run("dashboard", "cloudtrail", tmp_path / "views", "--panel", "overview")
    assert "|total_events|1|NULL|3|" in overview

    for options in (
        (tmp_path / "views", "--max-lost", 1),
        (tmp_path / "live", *AUTOMATIC_ONCE_ARGS),
    ):
        caplog.clear()
        run(*command, *options)
        assert "1 of 2 documents are unreadable" in caplog.text


def test_reads_json_lines_envelopes_and_preserves_view_on_format_mismatch(
    run, tmp_path
):
    write_file(
        tmp_path / "exports" / "a.json", *[json.dumps({"message": request_line()})] * 2
    )
    command = (
        "refresh-log-group",
        "waf",
        tmp_path / "exports",
        "--output",
        tmp_path / "views",
    )
    run(*command, "--json-lines")
    assert "has the time field" in run(*command, "--json", status=1)
    assert "|2|2|0|" in run(
        "dashboard", "waf", tmp_path / "views", "--panel", "action_totals"
    )


def test_detail_view_supports_max_files_and_retention(run, tmp_path):
    for day in range(3):
        write_file(tmp_path / "logs" / f"{day}.log", flow_line(day * DAY))
    command = (
        "refresh",
        "--source",
        f"vpc={tmp_path / 'logs'}",
        "--output",
        tmp_path / "views",
    )
    max_files_command = (*command, *AUTOMATIC_ONCE_ARGS, "--max-files", 2)
    assert "takes all waiting files" in run(*max_files_command, status=1)
    run(*max_files_command, "--view", "detail")
    assert len(list((tmp_path / "views" / "vpc" / "detail").iterdir())) == 2
    deleted_paths = run(
        "upkeep",
        "vpc",
        tmp_path / "views",
        "--view",
        "detail",
        "--keep-from",
        "2024-01-02",
    )
    assert [line.split("/")[-1] for line in deleted_paths.split()] == [
        "event_date=2024-01-01"
    ]


@pytest.mark.parametrize("mode", [(), AUTOMATIC_ONCE_ARGS])
def test_unique_option_deduplicates_events(spark, run, tmp_path, mode):
    events = [
        (event_id, iso_timestamp(0), aware_timestamp(0))
        for event_id in ("a", "a", "b", None, None)
    ]
    schema = "eventid string, eventtime string, delivered_at timestamp"
    deliver(table(spark, schema, *events), tmp_path / "in")
    options = (
        "--output",
        tmp_path / "views",
        "--view",
        "detail",
        "--unique",
        "eventid",
        *mode,
    )
    run("refresh-parquet", "cloudtrail", tmp_path / "in", *options)
    assert (
        read_stored_rows(spark, tmp_path / "views" / "cloudtrail" / "detail").count()
        == 4
    )
