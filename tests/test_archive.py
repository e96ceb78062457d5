"""Tests for reading the log archive and restoring its raw text to files."""

import pytest

from logfold.sources import archive, formats
from logfold.sources.files import read_text
from tests.comparing import rows, get_sample_archive_path


@pytest.mark.parametrize(
    ("table", "log_format"),
    [
        (archive.VPC_LINES, formats.VPC_TEXT),
        (archive.CLOUDTRAIL_FILES, formats.CLOUDTRAIL_FULL),
    ],
    ids=["lines", "documents"],
)
def test_restored_files_match_archived_text(spark, tmp_path, table, log_format):
    data_dir = get_sample_archive_path("sf0.01")
    checkpoint_dir = str(tmp_path / "checkpoint")
    for path, checkpoint in (
        ("once", None),
        ("kept", checkpoint_dir),
        ("kept", checkpoint_dir),
    ):
        restored_dir = table.restore(
            spark, data_dir, log_format, str(tmp_path / path), checkpoint
        )
        assert rows(read_text(spark, log_format, restored_dir)) == rows(
            table.text(spark, data_dir)
        )


@pytest.mark.parametrize("size", [10, 30_000])
def test_reads_all_text_without_shuffle_regardless_of_size(spark, tmp_path, size):
    lines_df = spark.range(size, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS line"
    )
    lines_df.write.parquet(str(tmp_path / "vpc_lines.parquet"))
    text_df = archive.VPC_LINES.text(spark, str(tmp_path))
    assert "Exchange" not in text_df._jdf.queryExecution().executedPlan().toString()
    assert rows(text_df) == rows(lines_df)
