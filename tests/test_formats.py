"""Tests for parsing raw text into records. All malformed lines and documents are synthetic."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logfold.sources import formats, schemas
from logfold.sources.files import read_logs, read_vpc_parquet
from logfold.sources.formats import DOCUMENT_SEPARATOR, JsonDocuments, JsonLines
from logfold.sources.schemas import INT, STRING, build_schema
from tests.building import ORIGIN_SECONDS, flow_line, table, text, write_file
from tests.comparing import rows

SCHEMA = build_schema({"id": INT, "tags": [{"name": STRING}], "note": STRING})


def test_parses_all_fourteen_flow_log_fields(spark):
    start = ORIGIN_SECONDS
    assert rows(formats.VPC_TEXT.parse(text(spark, flow_line()))) == [
        (2, "acct-1", "eni-1", "10.0.0.1", "192.0.2.7", 40001, 443, 6, 3, 100)
        + (start, start + 30, "ACCEPT", "OK")
    ]


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("2 a e - - - - - - - 15 90 - NODATA", [(2, "-", None, None, "NODATA")]),
        ("2 a e s d 1 2 6 3 4 15 90 ACCEPT OK surplus fields", [(2, "s", 1, 4, "OK")]),
        (
            "2 a e  d 12x 2 6 3 99999999999999999999 15 90 ACCEPT OK",
            [(2, None, None, None, "OK")],
        ),
        (
            '1.5 a e "s d 2147483648 2 6 3 2147483648',
            [(None, '"s', None, 2147483648, None)],
        ),
        (
            "version account-id interface-id srcaddr",
            [(None, "srcaddr", None, None, None)],
        ),
        ("   ", []),
        ("", []),
    ],
)
def test_malformed_flow_line_keeps_parseable_fields(spark, line, expected):
    parser = formats.VPC_TEXT.only(
        ["version", "srcaddr", "srcport", "bytes", "log_status"]
    )
    assert rows(parser.parse(text(spark, line))) == expected


def test_json_lines_requires_exactly_one_valid_object_per_line(spark):
    invalid_lines = [
        "",
        "null",
        "7",
        '""',
        "delivery paused",
        '{"id": 1',
        '{"id": 1, "tags": [{"name": "a"}',
        '{"id": 1, "tags": [{"name": "a"} oops], "note": "n"}',
        '{"id": 1} trailing',
        '{"id": 1}{"id": 2}',
        '{"id": 1}, {"id": 2}',
        '[{"id": 1}]',
        '{"id": 1}],"x":[1',
        '{"id": 1}],"closed":true}',
        '{"id": 1}],"records":[{"id": 2}',
        "{'id': 1}",
        '{"id": NaN}',
        r'{"note": "bad \q escape"}',
    ]
    parsed_df = JsonLines(SCHEMA).parse(
        text(spark, *invalid_lines, "{}", ' {"id": 1} ')
    )
    assert rows(parsed_df) == [(None, None, None), (1, None, None)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines_df = text(
        spark,
        '{"id": "large", "tags": [], "note": "a"}',
        '{"id": 3000000000, "tags": [{"name": null}, null], "note": "b"}',
        '{"id": 1, "tags": {"name": "x"}, "note": "c", "unknown": [1]}',
        r'{"ID": 2, "tags": [7, {"name": "x"}], "note": "é"}',
        '{"id": 2, "note": {"payload": [1, true]}}',
    )
    assert rows(JsonLines(SCHEMA).parse(lines_df)) == [
        (None, None, "é"),
        (None, (), "a"),
        (None, ((None,), None), "b"),
        (1, None, "c"),
        (2, None, '{"payload":[1,true]}'),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=6), max_size=3),
    st.text(alphabet='{}[]",:\\ a', max_size=12),
)
def test_truncated_json_objects_are_dropped(spark, names, note):
    full_json = json.dumps(
        {"id": 1, "tags": [{"name": name} for name in names], "note": note}
    )
    prefixes = [full_json[:length] for length in range(len(full_json) + 1)]
    expected = [(1, tuple((name,) for name in names), note)]
    assert rows(JsonLines(SCHEMA).parse(text(spark, *prefixes))) == expected


def test_json_document_must_be_object_or_array_of_objects(spark):
    documents_df = text(
        spark,
        '{\n "id": 1\n}\n',
        '\n [\n {"id": 2},\n {"id": "x"},\n {"id": 2}\n]\n',
        "[]",
        '[{"id": 8}, {"id": 9}',
        '[{"id": 8}, 9]',
        '[{"id": 8}, null]',
        '[{"id": 8}] [{"id": 9}]',
        '{"id": 8}\n{"id": 9}',
        '{"id": 8}, {"id": 9}',
    )
    assert rows(JsonDocuments(SCHEMA).only(["id"]).parse(documents_df)) == [
        (None,),
        (1,),
        (2,),
        (2,),
    ]


def test_reads_plain_gzipped_and_multi_document_files(spark, tmp_path):
    write_file(
        tmp_path / "2024" / "01" / "a.json",
        json.dumps([{"id": 1}, {"id": 2}], indent=2),
    )
    write_file(tmp_path / "cut.json", '[{"id": 9},')
    write_file(
        tmp_path / "packed.json",
        *(f'{DOCUMENT_SEPARATOR}{{\n"id": {n}}}' for n in (3, 4)),
    )
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b'{\n"id": 5\n}'))
    records = read_logs(spark, JsonDocuments(SCHEMA), str(tmp_path))
    assert rows(records.select("id")) == [(1,), (2,), (3,), (4,), (5,)]


def test_reads_flow_logs_recursively_with_lf_or_crlf_line_endings(spark, tmp_path):
    write_file(tmp_path / "2024" / "01" / "a.log", flow_line(size=1), "")
    write_file(tmp_path / "region=north" / "b.log", flow_line(size=2) + "\r")
    records = read_logs(spark, formats.VPC_TEXT, str(tmp_path))
    assert rows(records.select("bytes", "log_status")) == [(1, "OK"), (2, "OK")]


def test_vpc_parquet_uses_declared_schema_when_files_lack_columns(spark, tmp_path):
    table(spark, "start long", (1,)).write.parquet(str(tmp_path / "old"))
    table(spark, "start long, vpc_id string", (2, "vpc-1")).write.parquet(
        str(tmp_path / "new")
    )
    records = read_vpc_parquet(spark, str(tmp_path))
    assert records.columns == schemas.VPC_EXTENDED.names
    assert rows(records.select("start", "vpc_id")) == [(1, None), (2, "vpc-1")]
