"""External tables over raw log directories, for querying the files in place with SQL."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.names import quoted
from logfold.operators.flatten import flat_expressions
from logfold.operators.ranking import preview
from logfold.sources import schemas
from logfold.sources.formats import DECODED_COLUMN, TEXT_COLUMN, LogFormat
from logfold.storage import Folder


@dataclass(frozen=True)
class LogTable:
    """A log table registered in the catalog.

    It has two catalog entries: ``<name>_text``, an external table of raw lines or documents, and
    ``<name>``, a view that parses them. No data is copied.
    """

    spark: SparkSession
    name: str
    log_format: LogFormat

    @property
    def text_name(self) -> str:
        return f"{self.name}_text"

    def text(self, streaming: bool = False, max_files: int | None = None) -> DataFrame:
        """Read the unparsed lines or documents, including those in newly arrived files."""
        if streaming:
            options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
            return self.spark.readStream.options(**options).table(
                _quote_identifier(self.text_name)
            )
        self.spark.catalog.refreshTable(_quote_identifier(self.text_name))
        return self.spark.table(_quote_identifier(self.text_name))

    def records(self) -> DataFrame:
        """Read the typed records, including those in newly arrived files."""
        self.spark.catalog.refreshTable(_quote_identifier(self.text_name))
        return self.spark.table(_quote_identifier(self.name))

    def preview(self, size: int = 10) -> DataFrame:
        """Return a few records as a quick check that the schema matches the files."""
        return preview(self.records(), size)

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {_quote_identifier(self.name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(self.text_name)}")

    def declare_flat(self, name: str, separator: str = "_") -> DataFrame:
        """Register and return a flattened view ``name`` with one column per leaf field."""
        select_list = ", ".join(flat_expressions(self.log_format.schema, separator))
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_identifier(name)} "
            f"AS SELECT {select_list} FROM {_quote_identifier(self.name)}"
        )
        return self.spark.table(_quote_identifier(name))


def declare_log_table(
    spark: SparkSession, name: str, log_format: LogFormat, path: str
) -> LogTable:
    """Register the table ``name`` over the files under ``path``, if it does not already exist.

    Raises if the name is registered with a different location, since continuing would silently
    read the wrong logs.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"the log folder {path} does not exist")
    table = LogTable(spark, name, log_format)
    text_table = _quote_identifier(table.text_name)
    location = folder.uri()
    if not spark.catalog.tableExists(text_table):
        spark.catalog.createTable(
            text_table,
            path=location,
            source="text",
            schema=schemas.build_schema(schemas.string_fields(TEXT_COLUMN)),
            recursiveFileLookup="true",
            **log_format.text_options,
        )
    elif (existing_location := _get_table_location(spark, text_table)) != location:
        raise ValueError(
            f"table {name} is already declared over {existing_location}, not {location}"
        )
    spark.sql(
        f"""CREATE VIEW IF NOT EXISTS {_quote_identifier(name)} AS
        SELECT inline({log_format.records_sql()})
        FROM (SELECT *, {log_format.decode_sql()} AS {DECODED_COLUMN} FROM {text_table})"""
    )
    return table


def derive_table_name(
    spark: SparkSession, prefix: str, log_format: LogFormat, path: str
) -> str:
    """Derive a deterministic table name from the log format type and directory URI."""
    identity = f"{type(log_format).__name__} {Folder(spark, path).uri()}"
    return f"{prefix}_logs_{hashlib.sha256(identity.encode()).hexdigest()[:12]}"


def _quote_identifier(name: str) -> str:
    """Quote a table name, which may be database-qualified, for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def _get_table_location(spark: SparkSession, table: str) -> str:
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return Folder(
        spark, details_df.where(F.col("col_name") == "Location").first().data_type
    ).uri()
