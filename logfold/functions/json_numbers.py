"""Preserve numeric precision when JSON is round-tripped through Spark's parser.

The parser serializes fractional numbers from doubles, which rounds long values and turns ``1e400``
into infinity. These numbers are therefore encoded as marker-prefixed strings before parsing. The
marker is a Unicode noncharacter, reserved for internal use; input that already contains it is
passed to the parser unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.lists import let
from logfold.functions.names import sql_text

_MARKER = "\ufdd0"
_CONTAINS_MARKER_PATTERN = rf"(?i){_MARKER}|\\ufdd0"

# Matches numbers with an exponent or more than 15 digits, the precision a double guarantees.
_LONG_NUMBER_PATTERN = r"-?(?=[\d.]{16}|[\d.]++[eE])[\d.eE+-]++"
_CONTAINS_LONG_NUMBER_PATTERN = rf"[:,\[]\s*+{_LONG_NUMBER_PATTERN}\s*+[,}}\]]"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# (pattern, replacement) pairs. Quoting skips JSON strings, so their contents are unchanged.
_QUOTE_SUBSTITUTION = (
    rf'\G((?:{_JSON_STRING_PATTERN}|(?!{_LONG_NUMBER_PATTERN})[^"])*+)({_LONG_NUMBER_PATTERN})',
    f'$1"{_MARKER}$2"',
)
_UNQUOTE_SUBSTITUTION = (rf'"?{_MARKER}([^"]++)"?', "$1")


def needs_quoting_sql(json_expr: str) -> str:
    """Build a SQL predicate for marker-free JSON whose numbers may lose precision as doubles."""
    return f"{json_expr} RLIKE {sql_text(_CONTAINS_LONG_NUMBER_PATTERN)} AND {json_expr} NOT RLIKE {sql_text(_CONTAINS_MARKER_PATTERN)}"


def quote_numbers_sql(json_expr: str) -> str:
    """Build SQL that encodes long or exponent-form JSON numbers as marker-prefixed strings."""
    return (
        f"regexp_replace({json_expr}, {', '.join(map(sql_text, _QUOTE_SUBSTITUTION))})"
    )


def unquote_numbers_sql(json_expr: str) -> str:
    """Build SQL that decodes marker-prefixed strings in ``json_expr`` back to numbers."""
    return f"regexp_replace({json_expr}, {', '.join(map(sql_text, _UNQUOTE_SUBSTITUTION))})"


def rewrite_preserving_numbers(
    json_col: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to a JSON string column without losing numeric precision."""
    needs_quoting = json_col.rlike(_CONTAINS_LONG_NUMBER_PATTERN) & ~json_col.rlike(
        _CONTAINS_MARKER_PATTERN
    )
    return let(
        rewrite(
            F.when(
                needs_quoting, F.regexp_replace(json_col, *_QUOTE_SUBSTITUTION)
            ).otherwise(json_col)
        ),
        lambda result: F.when(
            needs_quoting, F.regexp_replace(result, *_UNQUOTE_SUBSTITUTION)
        ).otherwise(result),
    )
