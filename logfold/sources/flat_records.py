"""JSON messages of unknown shape as flat records, with one dotted field per leaf.

Built-in functions need a schema, or else a pass over the data for each level of nesting. So this is
the one place where log analytics calls Python for each row.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.lists import evaluate_once
from logfold.functions.nesting import format_json_key, unflatten_json
from logfold.sources.formats import TEXT_COLUMN
from logfold.sources.log_groups import GROUP_COLUMN, messages
from logfold.storage import truncate_lineage

SCALAR_TYPES = ("string", "number", "boolean")


def extract_json_leaves(text: Column) -> Column:
    """The ``field``, ``json_type`` and ``json`` of each leaf; null unless ``text`` is one object.

    A leaf is a scalar, a null or an empty container. Numbers keep their digits.
    """

    # Defined here, so that tasks carry it with them and executors need nothing installed.
    def leaves(message: str | None) -> list[tuple[str, str, str]] | None:
        names = {
            str: "string",
            bool: "boolean",
            list: "array",
            dict: "object",
            type(None): "null",
        }

        def walk(container: dict | list, prefix: str) -> Iterator[tuple[str, str, str]]:
            members = (
                container.items()
                if isinstance(container, dict)
                else enumerate(container)
            )
            for key, value in members:
                field = f"{prefix}{key}".encode(errors="replace").decode()
                if isinstance(value, bytes):
                    yield field, "number", value.decode()
                elif value and isinstance(value, dict | list):
                    yield from walk(value, f"{field}.")
                else:
                    yield field, names[type(value)], json.dumps(value)

        try:
            # Numbers arrive as the bytes of their digits; ``int`` refuses NaN and Infinity.
            parsed = json.loads(
                message or "",
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=int,
            )
            return list(walk(parsed, "")) if isinstance(parsed, dict) else None
        except (ValueError, RecursionError):
            return None

    result = "array<struct<field string, json_type string, json string>>"
    return F.udf(leaves, result, useArrow=True)(text)


def build_field_catalog(exports: DataFrame, seen: str = "ingestiontime") -> DataFrame:
    """Every ``field`` and ``json_type`` that each log group's JSON objects hold.

    Also gives the ``message_count``, its ``share`` of the group's objects, and when such a message
    was ``first_seen`` and ``last_seen``. Each object counts once more under a null field, so that
    the totals come out of the same pass and the same aggregation.
    """
    leaves = evaluate_once(extract_json_leaves(F.col(TEXT_COLUMN))).alias("leaves")
    objects = (
        messages(exports).select(GROUP_COLUMN, seen, leaves).where("leaves IS NOT NULL")
    )
    kinds = F.array_distinct(
        F.transform("leaves", lambda leaf: leaf.dropFields("json"))
    )
    counts = (
        objects.select(
            GROUP_COLUMN, seen, F.explode(F.array_append(kinds, None)).alias("kind")
        )
        .groupBy(GROUP_COLUMN, "kind.field", "kind.json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min(seen).alias("first_seen"),
            F.max(seen).alias("last_seen"),
        )
    )
    counts = truncate_lineage(counts)
    totals = (
        counts.where("field IS NULL")
        .select(GROUP_COLUMN, "message_count")
        .toDF("of", "total")
    )
    fields = counts.where("field IS NOT NULL").join(
        totals, F.expr(f"{GROUP_COLUMN} <=> of")
    )
    share = (F.col("message_count") / F.col("total")).alias("share")
    return fields.select(
        GROUP_COLUMN,
        "field",
        "json_type",
        "message_count",
        share,
        "first_seen",
        "last_seen",
    )


def flatten_messages(exports: DataFrame, group: str | None = None) -> DataFrame:
    """The envelopes whose message is a JSON object, with the flat form of it as ``message``.

    As in a log group, nulls and empty containers leave no field.
    """
    leaves = evaluate_once(extract_json_leaves(F.col(TEXT_COLUMN)))
    objects = (
        messages(exports, group)
        .withColumn("_leaves", leaves)
        .where("_leaves IS NOT NULL")
    )
    scalars = F.filter("_leaves", lambda leaf: leaf.json_type.isin(*SCALAR_TYPES))
    members = F.transform(
        scalars, lambda leaf: F.concat(format_json_key(leaf.field), leaf.json)
    )
    flat = F.concat(F.lit("{"), F.concat_ws(",", members), F.lit("}"))
    return objects.withColumn("message", flat).drop(TEXT_COLUMN, "_leaves")


def restore_messages(exports: DataFrame, group: str | None = None) -> DataFrame:
    """The envelopes of flat JSON messages, with the nested ``message`` and its ``field_count``."""
    flat = F.col(TEXT_COLUMN)
    counted = messages(exports, group).withColumn(
        "field_count", F.size(F.json_object_keys(flat))
    )
    nested = F.when(
        F.col("field_count") > 0, F.coalesce(unflatten_json(flat), flat)
    ).otherwise("{}")
    return (
        counted.where("field_count >= 0")
        .withColumn("message", nested)
        .drop(TEXT_COLUMN)
    )
