"""Profile source files against the declared schema, since a mismatch silently produces nulls.

Each check scans the source once and returns all its result rows even if the source is empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from logfold.functions.names import quoted
from logfold.operators.fields import Field, MissingFieldError
from logfold.operators.seeds import with_seed_rows
from logfold.sources import schemas
from logfold.sources.formats import (
    VPC_TEXT,
    FlowLines,
    JsonDocuments,
    JsonLines,
    LogFormat,
    not_blank_sql,
)


def summarize_source_health(
    raw_df: DataFrame, log_format: LogFormat, time_field: Field
) -> DataFrame:
    """Return a one-row summary of how much of a source is unusable by its views.

    ``input_units`` counts non-blank lines or documents, and ``unreadable_units`` counts the
    malformed ones. ``records`` counts parsed records, and ``untimed_records`` counts those without
    a valid event time.
    """
    time_parser = log_format.only(time_field.paths)
    decoded_df = time_parser.decode(raw_df.where(not_blank_sql()))
    records = (
        decoded_df.withColumn("damaged", F.expr(log_format.damaged_sql()))
        .selectExpr(
            "damaged",
            f"posexplode_outer({time_parser.records_sql()}) AS (position, record)",
        )
        .select("damaged", "position", "record.*")
    )
    is_first_in_unit = F.coalesce("position", F.lit(0)) == 0
    is_missing_time = (
        F.col("position").isNotNull() & time_field.value(time_parser.schema).isNull()
    )
    return records.agg(
        F.count_if(is_first_in_unit).alias("input_units"),
        F.count_if(is_first_in_unit & F.col("damaged")).alias("unreadable_units"),
        F.count("position").alias("records"),
        F.count_if(is_missing_time).alias("untimed_records"),
    )


def require_time_field(
    raw_df: DataFrame, records: DataFrame, time_field: Field, source: str
) -> None:
    """Raise ``MissingFieldError`` if a source has non-blank input but no record with ``time_field``.

    This usually indicates the wrong directory or schema. For a valid source, the scan stops at the
    first record.
    """
    time_field.require(records.schema)
    raw_time = Field(time_field.name, time_field.source).value(records.schema)
    if (
        records.where(raw_time.isNotNull()).isEmpty()
        and not raw_df.where(not_blank_sql()).isEmpty()
    ):
        raise MissingFieldError(
            f"no record in {source} has the time field {time_field.paths[0]}"
        )


def profile_source(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count absent, null, unreadable and valid values per view field in typed records."""
    checks_by_field = {}
    for field in fields:
        not_null_checks = [
            F.col(source_field.name).isNotNull()
            for source_field in field.locate(records.schema)
        ]
        is_readable = (
            Field(field.name, field.source, field.type)
            .value(records.schema)
            .isNotNull()
        )
        checks_by_field[field.name] = {
            "absent": F.lit(not not_null_checks),
            "null": ~F.array_contains(F.array(F.lit(False), *not_null_checks), True),
            "unreadable": ~is_readable,
        }
    return _count_rows_by_category(records, checks_by_field).drop("field_no")


def profile_flow_lines(
    raw_df: DataFrame, log_format: FlowLines = VPC_TEXT
) -> DataFrame:
    """Count absent, empty, dash, unreadable and valid values per field in flow log lines."""
    checks_by_field = {}
    for field in log_format.schema:
        token_sql = log_format.piece_sql(field.name)
        checks_by_field[field.name] = {
            "absent": F.expr(f"{token_sql} IS NULL"),
            "empty": F.expr(f"{token_sql} = ''"),
            "dash": F.expr(f"{token_sql} = '-'"),
            "unreadable": F.expr(f"{log_format.value_sql(field)} IS NULL"),
        }
    return _count_rows_by_category(
        log_format.decode(raw_df.where(not_blank_sql())), checks_by_field
    )


def profile_json_lines(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count malformed JSON lines and absent, null, unreadable and valid values per field.

    Each field is identified by its first path, and keys are matched case-sensitively. Any value is
    valid as a string; timestamp, integer and array fields require a value of that type.
    """
    schema_spec: dict = {}
    for field in fields:
        *parents, key = field.paths[0].split(".")
        node = schema_spec
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = VariantType()
    parser = JsonLines(schemas.build_schema(schema_spec))
    parsed_df = parser.decode(raw_df.where(not_blank_sql())).select(
        F.explode_outer(F.expr(parser.records_sql())).alias("record")
    )

    checks_by_field = {}
    for field in fields:
        value = F.col(".".join(map(quoted, ["record", *field.paths[0].split(".")])))
        checks_by_field[field.paths[0]] = {
            "broken": F.col("record").isNull(),
            "absent": value.isNull(),
            "null": F.is_variant_null(value),
            "unreadable": ~_is_castable(value, field),
        }
    return _count_rows_by_category(parsed_df, checks_by_field).drop("field_no")


def compare_schema_keys(raw_df: DataFrame, declared_keys: Sequence[str]) -> DataFrame:
    """Compare the top-level keys of records in JSON documents with ``declared_keys``.

    A declared key is ``matched`` or ``never_seen``. Any other key is ``case_mismatch`` if it differs
    from a declared key only by case (the reader is case-sensitive), and ``undeclared`` otherwise.
    ``present_count`` counts the records with the key and ``null_count`` those where it is null.
    """
    parser = JsonDocuments(MapType(schemas.STRING, schemas.STRING))
    records = parser.decode(raw_df).select(
        F.explode(F.expr(parser.records_sql())).alias("record")
    )
    exploded_df = records.withColumn(
        "field", F.explode(F.array_distinct(F.map_keys("record")))
    )
    observed_keys_df = exploded_df.select(
        "field", F.try_element_at("record", "field").isNull().alias("is_null")
    )

    seed_keys = F.explode(F.lit(list(declared_keys)).cast("array<string>")).alias(
        "field"
    )
    counts_df = (
        with_seed_rows(observed_keys_df, seed_keys)
        .groupBy("field")
        .agg(
            F.count("is_null").alias("present_count"),
            F.count_if("is_null").alias("null_count"),
        )
    )
    status = (
        F.when(F.col("present_count") == 0, "never_seen")
        .when(F.col("field").isin(*declared_keys), "matched")
        .when(F.lower("field").isin(*map(str.lower, declared_keys)), "case_mismatch")
        .otherwise("undeclared")
    )
    return counts_df.select(
        "field", status.alias("status"), "present_count", "null_count"
    )


def _is_castable(value: Column, field: Field) -> Column:
    """Check whether a non-null JSON value can be cast to the field's type."""
    if field.sql_type == "string":
        return F.lit(True)
    if field.sql_type == "timestamp":
        return field.read_time(F.try_variant_get(value, "$", "string")).isNotNull()
    if field.sql_type.startswith("array"):
        return F.try_variant_get(value, "$", "array<variant>").isNotNull()
    is_integer = F.schema_of_variant(value) == "BIGINT"
    return F.when(is_integer, value).try_cast(field.sql_type).isNotNull()


def _count_rows_by_category(
    df: DataFrame, checks_by_field: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count rows per field, categorized by the first matching check, or ``valid`` if none match."""
    categories = [*next(iter(checks_by_field.values())), "valid"]
    category_exprs = []
    for checks in checks_by_field.values():
        category_expr = F.lit(len(checks))
        for index, check in reversed(list(enumerate(checks.values()))):
            category_expr = F.when(check, index).otherwise(category_expr)
        category_exprs.append(category_expr)
    categorized_df = df.select(
        F.posexplode(F.array(*category_exprs)).alias("position", "verdict")
    )
    field_positions = F.explode(F.lit(list(range(len(checks_by_field))))).alias(
        "position"
    )
    count_exprs = [
        F.count_if(F.col("verdict") == index).alias(f"{name}_count")
        for index, name in enumerate(categories)
    ]
    return (
        with_seed_rows(categorized_df, field_positions)
        .groupBy("position")
        .agg(*count_exprs)
        .select(
            F.lit(list(checks_by_field))[F.col("position")].alias("field"),
            (F.col("position") + 1).alias("field_no"),
            *(f"{name}_count" for name in categories),
        )
    )
