"""Resolve fields by dotted path in nested, flat or mixed schemas.

The path ``httpRequest.uri`` matches both the ``uri`` field of the ``httpRequest`` struct and a flat
column named ``httpRequest.uri``. Matching is case-insensitive because typed tables use lowercase
names while the logs use camelCase.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from logfold.functions.names import quoted


class ResolvedField(NamedTuple):
    """The quoted column name and data type of a schema field that matches a path."""

    name: str
    data_type: DataType


def locate(schema: StructType, path: str) -> Iterator[ResolvedField]:
    """Yield every field in ``schema`` that matches ``path``.

    A path through an array of structs resolves to an array of the nested field's values.
    """
    for field in schema:
        subpath = _strip_path_prefix(path, field.name)
        if subpath == "":
            yield ResolvedField(quoted(field.name), field.dataType)
        elif subpath and (struct_type := _get_struct_type(field.dataType)):
            for nested_field in locate(struct_type, subpath):
                yield ResolvedField(
                    f"{quoted(field.name)}.{nested_field.name}",
                    _wrap_if_array(field.dataType, nested_field.data_type),
                )


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the fields referenced by ``paths``, so that readers can skip the rest."""
    paths = list(paths)
    selected_fields = []
    for field in schema:
        subpaths = [
            subpath
            for path in paths
            if (subpath := _strip_path_prefix(path, field.name)) is not None
        ]
        if "" in subpaths:
            selected_fields.append(field)
        elif (struct_type := _get_struct_type(field.dataType)) and (
            pruned := prune_schema(struct_type, subpaths)
        ):
            selected_fields.append(
                StructField(field.name, _wrap_if_array(field.dataType, pruned))
            )
    return StructType(selected_fields)


def _strip_path_prefix(path: str, field_name: str) -> str | None:
    """Strip the leading ``field_name`` from ``path``, or return None if it does not match."""
    if f"{path}.".lower().startswith(f"{field_name}.".lower()):
        return path[len(field_name) + 1 :]
    return None


def _get_struct_type(data_type: DataType) -> StructType | None:
    inner_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    return inner_type if isinstance(inner_type, StructType) else None


def _wrap_if_array(outer_type: DataType, inner_type: DataType) -> DataType:
    return ArrayType(inner_type) if isinstance(outer_type, ArrayType) else inner_type
