"""Tests for processing a log file backlog. All files, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from logfold.jobs.upkeep import detail_views_catch_up
from logfold.sources import formats
from logfold.sources.archive import CLOUDTRAIL_FILES
from logfold.sources.files import read_text
from logfold.sources.packs import FILE_COLUMN, with_source_file
from logfold.streaming.replay import FileReplay
from tests.building import DAY, deliver, aware_timestamp, iso_timestamp, table
from tests.comparing import rows


def write_cloudtrail_archive(spark, archive_dir, *files):
    deliver(
        table(spark, CLOUDTRAIL_FILES.schema, *files),
        archive_dir / "cloudtrail_files.parquet",
    )


def test_small_files_are_counted_individually_and_compacted_on_write(spark, tmp_path):
    def run_catch_up(max_files):
        work_dir = str(tmp_path / "work")
        progress_df = detail_views_catch_up(
            spark, str(tmp_path), work_dir, {"cloudtrail": max_files}
        )
        return rows(progress_df.drop("family"))

    event = json.dumps({"eventTime": iso_timestamp(0)}, indent=1)
    contents = [event, f"[{event},{event}]", "[]", "", event[:-1]] * 20
    write_cloudtrail_archive(
        spark,
        tmp_path,
        *((f"{n}", text, aware_timestamp(0)) for n, text in enumerate(contents)),
    )
    first_day = (date(2024, 1, 1), 100, 1, 60, 60)
    assert run_catch_up(None) == [first_day]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(tmp_path.rglob("*.txt"))) <= shuffle_partitions

    write_cloudtrail_archive(
        spark,
        tmp_path,
        *((f"later/{n}", event, aware_timestamp(DAY)) for n in range(3)),
    )
    assert run_catch_up(2) == [first_day, (date(2024, 1, 2), 3, 2, 3, 63)]


@pytest.mark.parametrize("log_format", [formats.VPC_TEXT, formats.CLOUDTRAIL_FULL])
def test_packed_and_individual_files_yield_same_records(spark, tmp_path, log_format):
    def replay_and_group_by_file(packed):
        source_df = CLOUDTRAIL_FILES.read(spark, str(tmp_path), streaming=True)
        replay = FileReplay(
            source_df, "content", log_format, str(tmp_path / f"{packed}"), packed
        )
        assert list(replay) == ["2024-01-01", "2024-01-02"]
        text_df = with_source_file(read_text(spark, log_format, replay.landing.path))
        return rows(
            text_df.groupBy(FILE_COLUMN)
            .agg(F.sort_array(F.collect_list("value")))
            .drop(FILE_COLUMN)
        )

    texts = ["é😀 $0", "", None, "a\nb\r\nc\rd", "e\r", "f\n", "g\x1eh\x1e"]
    files = [(f"{n}", text, aware_timestamp(0)) for n, text in enumerate(texts)]
    write_cloudtrail_archive(
        spark,
        tmp_path,
        *files,
        ("0", "more", aware_timestamp(DAY)),
        (None, "i", aware_timestamp(0)),
    )
    expected = replay_and_group_by_file(False)
    assert len(expected) == 8
    assert replay_and_group_by_file(True) == expected
