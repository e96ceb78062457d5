"""Quoting for column names with dots, dashes or ``@``, as found in stored views and log groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as struct field access."""
    return F.expr(quoted(name))


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
