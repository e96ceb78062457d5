"""Convert between nested schemas and flat schemas with one column per leaf field."""

import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from logfold.functions.names import column, quoted

_POSITIONAL_NAME = re.compile(r"(?P<array>.+)\.(?P<position>\d+)\.(?P<member>[^.]+)")


def flatten_fields(
    df: DataFrame, separator: str = ".", positions: int | None = None
) -> DataFrame:
    """Flatten ``df`` to one column per leaf field, named by its path joined with ``separator``.

    If ``positions`` is set, that many elements of each array are expanded into indexed columns,
    such as ``resources.0.ARN``. Otherwise an array of structs becomes one parallel array per field.
    """
    return df.selectExpr(*flat_expressions(df.schema, separator, positions))


def flat_expressions(
    schema: StructType, separator: str = ".", positions: int | None = None
) -> list[str]:
    """Return the SQL select expressions used by ``flatten_fields``."""
    return [
        f"{leaf_expr} AS {quoted(separator.join(path))}"
        for field in schema
        for path, leaf_expr in _leaves(
            (field.name,), quoted(field.name), field.dataType, positions
        )
    ]


def _leaves(
    path: tuple[str, ...], expr: str, data_type: DataType, positions: int | None
) -> Iterator[tuple[tuple[str, ...], str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            field_expr = f"{expr}.{quoted(field.name)}"
            yield from _leaves(
                (*path, field.name), field_expr, field.dataType, positions
            )
    elif isinstance(data_type, ArrayType) and positions is not None:
        for index in range(positions):
            element_expr = f"get({expr}, {index})"
            yield from _leaves(
                (*path, str(index)), element_expr, data_type.elementType, positions
            )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        for field in data_type.elementType:
            field_expr = f"{expr}.{quoted(field.name)}"
            yield from _leaves(
                (*path, field.name), field_expr, ArrayType(field.dataType), positions
            )
    else:
        yield path, expr


def unflatten_arrays(df: DataFrame) -> DataFrame:
    """Add the arrays that flat ``records`` hold by position, as in ``resources.0.ARN``.

    The flat form cannot tell an empty array from a missing one: an array ends at its last element
    that has any value, and is null if none has.
    """
    leaves_by_array: dict[str, dict[tuple[int, str], StructField]] = defaultdict(dict)
    for field in df.schema:
        if match := _POSITIONAL_NAME.fullmatch(field.name):
            leaves_by_array[match["array"]][
                int(match["position"]), match["member"]
            ] = field
    array_cols = {
        name: _build_struct_array(leaves)
        for name, leaves in leaves_by_array.items()
        if name not in df.columns
    }
    return df.withColumns(array_cols) if array_cols else df


def _build_struct_array(leaves: dict[tuple[int, str], StructField]) -> Column:
    field_types = {name: field.dataType for (_, name), field in leaves.items()}
    elements, lengths = [], []
    for length, index in enumerate(sorted({index for index, _ in leaves}), start=1):
        values = {
            name: (
                column(leaves[index, name].name)
                if (index, name) in leaves
                else F.lit(None).cast(data_type)
            )
            for name, data_type in field_types.items()
        }
        elements.append(
            F.struct(*(value.alias(name) for name, value in values.items()))
        )
        lengths += [F.when(value.isNotNull(), length) for value in values.values()]
    return F.slice(F.array(*elements), 1, F.array_max(F.array(*lengths)))
