"""Tests for stored views, document exports and job workspaces."""

import math
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logfold.operators.filters import Filters
from logfold.plans import vpc, waf
from logfold.sinks import merging
from logfold.sinks.documents import export_documents, read_documents
from logfold.sinks.views import StoredView
from logfold.storage import Folder, Workspace, get_shared_dir
from tests.building import (
    DAY,
    at,
    flow,
    flows,
    make_waf_request,
    make_waf_df,
    write_file,
)
from tests.comparing import rows


@pytest.fixture
def stored(spark, tmp_path):
    return StoredView(spark, vpc.ROLLUP, str(tmp_path / "view"))


def counts(stored, **filters):
    return rows(stored.read(Filters(**filters)).select("start_time", "total_count"))


@pytest.mark.parametrize("compact", [False, True])
def test_refresh_writes_dotted_column_names_and_partitions_by_utc_date(
    spark, stored, compact
):
    stored.refresh(flows(spark, flow(DAY - 1), flow(DAY)), compact=compact)
    written_df = spark.read.parquet(f"{stored.path}/*")
    assert written_df.columns == [*vpc.ROLLUP.stored_names, "event_date"]
    assert rows(written_df.select("event_date")) == [
        (date(2024, 1, 1),),
        (date(2024, 1, 2),),
    ]


def test_refresh_overwrites_by_default_and_supports_append(spark, stored):
    stored.refresh(flows(spark, flow(0), flow(DAY)))
    stored.refresh(flows(spark, flow(0)))
    assert counts(stored) == [(at(0), 1)]
    stored.refresh(flows(spark, flow(0)), mode="append")
    assert counts(stored) == [(at(0), 1), (at(0), 1)]


def test_failed_refresh_is_not_visible_and_preserves_existing_rows(spark, tmp_path):
    stored = StoredView(spark, vpc.DETAIL, str(tmp_path))
    failing_expr = F.when(
        F.col("bytes") == 200, F.raise_error("made to fail")
    ).otherwise(1)
    failing_df = flows(spark, flow(0), flow(DAY, bytes=200)).withColumn(
        "packets", failing_expr
    )

    with pytest.raises(Exception, match="made to fail"):
        stored.refresh(failing_df)
    with pytest.raises(ValueError, match="has not finished"):
        stored.read()
    stored.refresh(flows(spark, flow(5)))
    with pytest.raises(Exception, match="made to fail"):
        stored.refresh(failing_df)
    assert rows(stored.read().select("event_time")) == [(at(5),)]


def test_rollup_writes_one_sorted_file_per_partition_with_timestamp_statistics(
    spark, stored
):
    records = flows(spark, *(flow(300 * window) for window in range(500))).repartition(
        16
    )
    stored.refresh(records)
    assert [len(sizes) for sizes in stored.file_sizes().values()] == [1, 1]
    file = pq.ParquetFile(min(Path(stored.path).rglob("*.parquet")))
    timestamps = file.read()["start_time"].to_pylist()
    assert timestamps == sorted(timestamps)
    assert file.metadata.row_group(0).column(0).statistics.max == timestamps[-1]


def test_upkeep_expires_partitions_compacts_and_deletes_only_own_files(spark, tmp_path):
    StoredView(spark, vpc.DETAIL, str(tmp_path)).refresh(
        flows(spark, flow(0), flow(2 * DAY))
    )
    stored = StoredView(spark, vpc.DETAIL, str(tmp_path))
    for _ in range(3):
        stored.refresh(flows(spark, flow(0), flow(DAY), flow(None)), mode="append")
    expected = rows(
        stored.read().where(
            "event_time IS NULL OR event_time >= '2024-01-02 00:00:00Z'"
        )
    )

    stored.upkeep(date(2024, 1, 2))
    next(tmp_path.glob("*upkeep*/_SUCCESS")).unlink()
    assert stored.read().count() == 11
    for _ in range(2):
        stored.upkeep(date(2024, 1, 2))
        stored.free_superseded()
        assert rows(stored.read()) == expected
        assert [len(sizes) for sizes in stored.file_sizes().values()] == [1, 1, 1]
    assert stored.superseded() == [
        f"{tmp_path}/0000000005_upkeep-from-2024-01-02",
        f"{tmp_path}/0000000001_overwrite/event_date=2024-01-01",
    ]


def test_compaction_splits_partition_by_time_range_to_target_file_size(spark, tmp_path):
    stored = StoredView(spark, vpc.DETAIL, str(tmp_path))
    stored.refresh(
        flows(spark, *(flow(60 * minute) for minute in range(600))).repartition(12)
    )
    expected, [sizes] = rows(stored.read()), stored.file_sizes().values()

    stored.upkeep(file_bytes=math.ceil(sum(sizes) / 6))
    assert rows(stored.read()) == expected
    time_index = vpc.DETAIL.names.index("event_time")
    files = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("*upkeep*/*/*.parquet")
    ]
    assert sorted(
        file[time_index].cast("timestamp[us]").to_pylist() for file in files
    ) == [
        [at(60 * minute) for minute in range(start, start + 100)]
        for start in range(0, 600, 100)
    ]


def test_compaction_sorts_in_bounded_chunks_despite_time_skew(
    spark, tmp_path, monkeypatch
):
    stored = StoredView(spark, vpc.DETAIL, str(tmp_path))
    uniform_flows = [flow(60 * minute) for minute in range(1000)]
    stored.refresh(
        flows(spark, *uniform_flows, *[flow(DAY), flow(None)] * 1000).repartition(3)
    )
    expected = rows(stored.read())
    df_class = type(stored.read())
    sort_inputs = []
    original_sort = df_class.sortWithinPartitions

    def sort_spy(df, *cols):
        sort_inputs.append(df)
        return original_sort(df, *cols)

    monkeypatch.setattr(df_class, "sortWithinPartitions", sort_spy)
    monkeypatch.setattr(merging, "STRETCH_ROWS", 200)
    stored.upkeep()

    assert rows(stored.read()) == expected
    assert [len(sizes) for sizes in stored.file_sizes().values()] == [1, 1, 1]
    [unsorted_df] = sort_inputs
    assert (
        max(n for _, n in rows(unsorted_df.groupBy(F.spark_partition_id()).count()))
        < 260
    )
    [path] = tmp_path.glob("*upkeep*/event_date=2024-01-01/*.parquet")
    timestamps = (
        pq.ParquetFile(path).read()[vpc.DETAIL.names.index("event_time")].to_pylist()
    )
    gap_indices = [
        i for i, (a, b) in enumerate(pairwise(timestamps), 1) if (b - a).seconds != 60
    ]
    assert set(gap_indices) <= {200, 400, 600, 800}


def test_empty_view_and_null_timestamps_round_trip(spark, stored, tmp_path):
    stored.refresh(flows(spark))
    assert counts(stored) == []
    detail_view = StoredView(spark, vpc.DETAIL, str(tmp_path / "detail"))
    detail_view.refresh(flows(spark, flow(None)))
    assert rows(detail_view.read().select("event_time", "bytes")) == [(None, 100)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, stored):
    unrelated_file = Path(stored.path) / "logs" / "a.log"
    write_file(unrelated_file, "keep me")
    with pytest.raises(ValueError, match="logs"):
        stored.refresh(flows(spark, flow(0)))
    with pytest.raises(ValueError, match="logs"):
        export_documents(vpc.ROLLUP.build(flows(spark)), vpc.ROLLUP, stored.path)
    assert unrelated_file.exists()


def test_time_range_filter_prunes_date_partitions(spark, stored):
    stored.refresh(flows(spark, flow(0), flow(DAY), flow(DAY + 300)))
    [file] = Path(stored.path).glob("*/event_date=2024-01-01/*.parquet")
    file.write_text("made unreadable for this test")
    assert counts(stored, start=at(DAY + 1)) == [(at(DAY + 300), 1)]


def test_export_omits_nulls_keeps_empty_arrays_and_overwrites_previous_export(
    spark, tmp_path
):
    view = waf.ROLLUP_NULLABLE
    export_dir = str(tmp_path / "documents")
    view_df = view.build(
        make_waf_df(spark, make_waf_request(301, {"uri": '/é"\n'}, rulegrouplist=[]))
    )
    for _ in range(2):
        export_documents(view_df, view, export_dir)
    expected_json = (
        '{"start_time":"2024-01-01T00:05:00.000000+0000","aws.waf.action":"ALLOW",'
        '"aws.waf.httpRequest.uri":"/é\\"\\n","aws.waf.ruleGroupList.ruleId":[],'
        '"aws.waf.event_count":1}'
    )
    assert rows(read_documents(spark, view, export_dir, ["start_time"])) == [
        (expected_json, at(300))
    ]


def test_folder_listing_excludes_markers_and_hidden_files(spark, tmp_path):
    for name in ("b c/_SUCCESS", "b c/day=1", "a, b/day=2", ".hidden", "_temporary/x"):
        write_file(tmp_path / name)
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == ["a, b", "b c"]
    assert folder.complete_subfolders() == ["b c"]
    assert folder.in_subfolders("day=*") == [("a, b", "day=2"), ("b c", "day=1")]
    assert (
        (folder / "absent").names() == (folder / "absent").complete_subfolders() == []
    )


def test_refresh_does_not_overwrite_file_at_view_path(spark, stored):
    write_file(Path(stored.path), "keep me")
    with pytest.raises(ValueError, match="not earlier output"):
        stored.refresh(flows(spark, flow(0)))


def test_default_workspace_uses_shared_storage_and_deletes_only_scratch_files(spark):
    with Workspace(spark, "job") as workspace:
        write_file(Path(workspace.scratch("staged")), "x")
        write_file(Path(workspace.path("result")), "x")
    assert workspace.root.startswith(get_shared_dir(spark))
    assert workspace.root != Workspace(spark, "job").root
    assert [entry.name for entry in Path(workspace.root).iterdir()] == ["result"]


def test_workspace_with_explicit_root_skips_cleanup(spark, tmp_path):
    with Workspace(spark, "job", str(tmp_path)) as workspace:
        write_file(Path(workspace.scratch("staged")), "x")
    assert Path(workspace.scratch("staged")).exists()
