"""Shared column expressions for text and document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use in equality comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def document_key(*extra_cols: str) -> Column:
    """Build a document's join key from its id, its text and any ``extra_cols``.

    The key is never null and distinguishes documents with missing or duplicate ids.
    """
    return F.concat_ws(":", F.hex(F.xxhash64("text", *extra_cols)), "doc_id")


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a join ``key`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        document_key(*extra_cols).alias("key"), F.struct("*").alias("row")
    )
