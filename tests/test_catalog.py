"""Tests for external catalog tables over raw log directories."""

import json
import uuid

import pytest

from logfold.sources import formats
from logfold.sources.catalog import declare_log_table
from tests.building import flow_line, write_file
from tests.comparing import rows


@pytest.fixture
def name():
    return f"logs_{uuid.uuid4().hex}"


def test_declared_table_is_queryable_with_sql(spark, tmp_path, name):
    write_file(tmp_path / "day" / "a.log", flow_line(size=5), flow_line(size=7))
    declare_log_table(spark, name, formats.VPC_TEXT, str(tmp_path))
    assert rows(spark.sql(f"SELECT sum(bytes) FROM {name}")) == [(12,)]


def test_redeclaring_table_is_idempotent_and_picks_up_new_files(spark, tmp_path, name):
    log_dir = tmp_path / "flow logs"
    write_file(log_dir / "a.log", flow_line())
    assert (
        declare_log_table(spark, name, formats.VPC_TEXT, str(log_dir)).records().count()
        == 1
    )
    write_file(log_dir / "b.log", *[flow_line()] * 20)
    redeclared_table = declare_log_table(spark, name, formats.VPC_TEXT, f"{log_dir}/")
    assert redeclared_table.records().count() == 21
    assert redeclared_table.preview().count() == 10


def test_redeclaring_table_with_different_location_raises(spark, tmp_path, name):
    write_file(tmp_path / "first" / "a.log", flow_line())
    write_file(tmp_path / "second" / "a.log", flow_line())
    declare_log_table(spark, name, formats.VPC_TEXT, str(tmp_path / "first"))
    with pytest.raises(ValueError, match="already declared"):
        declare_log_table(spark, name, formats.VPC_TEXT, str(tmp_path / "second"))


def test_dropping_table_preserves_files(spark, tmp_path, name):
    write_file(tmp_path / "a.log", flow_line())
    declare_log_table(spark, name, formats.VPC_TEXT, str(tmp_path)).drop()
    assert not spark.catalog.tableExists(name)
    assert (tmp_path / "a.log").exists()


def test_flattened_view_is_registered_with_parallel_arrays(spark, tmp_path, name):
    event = {
        "requestParameters": {"Host": "h"},
        "resources": [{"ARN": "a"}, {"type": "t"}],
    }
    write_file(tmp_path / "a.json", json.dumps(event, indent=2))
    log_table = declare_log_table(
        spark, name, formats.CLOUDTRAIL_COMPACT, str(tmp_path)
    )
    assert len(log_table.declare_flat(f"{name}_flat").columns) == 33
    flat_df = spark.table(f"{name}_flat")
    assert rows(
        flat_df.select("requestParameters_Host", "resources_ARN", "resources_type")
    ) == [("h", ("a", None), (None, "t"))]
