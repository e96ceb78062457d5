"""Tests for field resolution, casting, default values and flattening."""

from datetime import datetime

from logfold.functions.paths import prune_schema
from logfold.operators.fields import ISO_TIME, Field, map_fields
from logfold.operators.flatten import flatten_fields, unflatten_arrays
from logfold.sources import schemas
from tests.building import table
from tests.comparing import rows

RESOURCES_SCHEMA = (
    "id int, who struct<name:string>, resources array<struct<ARN:string,type:string>>"
)


def test_resolves_nested_flat_and_mixed_paths_case_insensitively(spark):
    field = Field("name", "user.session.Name")
    for schema, record in [
        ("user struct<session:struct<name:string>>", ((("a",),),)),
        ("`USER.SESSION.NAME` string", ("a",)),
        ("`user.session` struct<name:string>", (("a",),)),
        ("user struct<`session.name`:string>, username string", (("a",), "other")),
    ]:
        assert rows(map_fields(table(spark, schema, record), [field])) == [("a",)]


def test_defaults_replace_only_nulls_after_casting(spark):
    schema = "port string, protocol long, action string"
    records = table(spark, schema, ("x", None, ""), ("7", 6, "-"))
    fields = [
        Field("port", type="int", default=-1),
        Field("protocol", default="Unknown"),
        Field("action", default="Unknown"),
    ]
    assert rows(map_fields(records, fields)) == [(-1, "Unknown", ""), (7, "6", "-")]


def test_missing_field_returns_typed_null_or_default(spark):
    fields = [
        Field("size", type="bigint"),
        Field("syn", "tcp.syn", "boolean", default=False),
        Field("note", default="it's a \\ default"),
    ]
    mapped_df = map_fields(table(spark, "tcp string", ("no struct",)), fields)
    assert mapped_df.dtypes == [
        ("size", "bigint"),
        ("syn", "boolean"),
        ("note", "string"),
    ]
    assert rows(mapped_df) == [(None, False, "it's a \\ default")]


def test_struct_fields_are_matched_by_name(spark):
    records = table(
        spark, "r array<struct<accountId:string,ARN:string>>", ([("1", "a"), None],)
    )
    field = Field("r", type="array<struct<arn:string,accountid:string,type:string>>")
    assert rows(map_fields(records, [field])) == [((("a", "1", None), None),)]


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    records = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-30 02:30:00' AS t")
    fields = [Field("a", "t", ISO_TIME), Field("b", "t", "timestamp")]
    assert rows(map_fields(records, fields)) == [(datetime(2025, 3, 30, 2, 30),) * 2]


def test_prune_schema_keeps_only_requested_paths():
    pruned_schema = prune_schema(
        schemas.WAF, ["httprequest.uri", "ruleGroupList.ruleId", "labels", "action.x"]
    )
    assert pruned_schema.simpleString() == (
        "struct<httpRequest:struct<uri:string>,ruleGroupList:array<struct<ruleId:string>>,"
        "labels:array<struct<name:string>>>"
    )


def test_arrays_flatten_by_position(spark):
    records = table(spark, RESOURCES_SCHEMA, (1, ("n",), [("a", "t")]), (2, None, None))
    flat_df = flatten_fields(records, positions=2)
    assert flat_df.columns[:4] == [
        "id",
        "who.name",
        "resources.0.ARN",
        "resources.0.type",
    ]
    assert rows(flat_df) == [
        (1, "n", "a", "t", None, None),
        (2, None, None, None, None, None),
    ]


def test_arrays_flatten_into_parallel_arrays(spark):
    records = table(
        spark, RESOURCES_SCHEMA, (1, None, [("a", None), ("b", "t")]), (2, None, [])
    )
    flat_df = flatten_fields(records, "_")
    assert flat_df.columns == ["id", "who_name", "resources_ARN", "resources_type"]
    assert rows(flat_df) == [(1, None, ("a", "b"), (None, "t")), (2, None, (), ())]


def test_unflatten_rebuilds_arrays_from_positional_columns(spark):
    records = table(
        spark,
        RESOURCES_SCHEMA,
        (1, None, [("a", "t")]),
        (2, None, [(None, None), ("b", None)]),
        (3, None, None),
    )
    unflattened_df = unflatten_arrays(flatten_fields(records, positions=3))
    assert rows(unflattened_df.select("id", "resources")) == rows(
        records.select("id", "resources")
    )
