"""Packs: text files that compact many log files, prefixing each input unit with its source file ID.

Writing, listing and opening a small file costs far more than reading it. A pack incurs that
overhead once, can be split across tasks, and still tracks each unit's source file.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.sources.formats import TEXT_COLUMN, LogFormat

FILE_COLUMN = "file"

# Packs are identified by their partition directory.
_PACK_MARKER = "logfold-pack"
_FILE_ID_LENGTH = 40

# Line breaks that Spark's text reader splits on. A trailing CR belongs to the line terminator.
_LINE_BREAK_PATTERN = r"\r\n|\n|\r(?!\z)"


def file_id(path: Column) -> Column:
    """Return a fixed-length ID, usable as a directory name, for a possibly null file path."""
    return F.coalesce(F.sha1(path), F.lit("0" * _FILE_ID_LENGTH))


def packed(text_df: DataFrame, log_format: LogFormat) -> DataFrame:
    """Prefix each unit with the ``file_id`` in ``file``, for a text write partitioned by that column.

    A unit containing a separator is read back as multiple rows, so each part gets the prefix.
    """
    separator = (
        re.escape(log_format.text_options.get("lineSep", "")) or _LINE_BREAK_PATTERN
    )
    parts = F.regexp_replace(
        TEXT_COLUMN, F.lit(separator), F.concat(F.lit("$0"), FILE_COLUMN)
    )
    return text_df.withColumns(
        {TEXT_COLUMN: F.concat(FILE_COLUMN, parts), FILE_COLUMN: F.lit(_PACK_MARKER)}
    )


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Return the text and source ``file`` of each row read directly from log files or packs."""
    path = F.col("_metadata.file_path")
    raw_text = F.col(TEXT_COLUMN)
    is_packed = path.contains(f"/{FILE_COLUMN}={_PACK_MARKER}/")
    source_file = F.when(
        is_packed, F.substring(raw_text, 1, _FILE_ID_LENGTH)
    ).otherwise(path)
    content = F.when(
        is_packed, F.substr(raw_text, F.lit(_FILE_ID_LENGTH + 1))
    ).otherwise(raw_text)
    return text_df.select(content.alias(TEXT_COLUMN), source_file.alias(FILE_COLUMN))
