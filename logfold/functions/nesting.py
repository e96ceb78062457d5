"""Rebuild nested JSON from a flat record with dotted keys, without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.json_numbers import rewrite_preserving_numbers
from logfold.functions.lists import let

# Longer numbers, such as account IDs, are object keys: as indices they would add millions of nulls.
_ARRAY_INDEX_PATTERN = r"^(0|[1-9]\d{0,5})\z"


def unflatten_json(flat_json: Column, prefix: str = "") -> Column:
    """Build a nested JSON string from the keys in ``flat_json`` that start with ``prefix``.

    Dots separate nesting levels. A level whose keys are all indices becomes an array, with missing
    elements set to null. Value types are preserved. Returns null if no key matches the prefix.

    Entries are sorted by path, which is their order in the output. Each entry then closes the
    previous entry's levels that it does not share and opens its own.
    """
    return rewrite_preserving_numbers(
        flat_json, lambda json_col: _build_nested_json(json_col, prefix)
    )


def _build_nested_json(flat_json: Column, prefix: str) -> Column:
    entries = F.map_entries(F.from_json(flat_json, "map<string,variant>"))
    leaves = F.transform(
        F.filter(entries, lambda entry: entry.key.startswith(prefix)),
        lambda entry: F.struct(
            F.split(F.substr(entry.key, F.lit(len(prefix) + 1)), r"\.").alias("names"),
            F.coalesce(F.to_json(entry.value), F.lit("null")).alias("json"),
        ),
    )
    return let(let(leaves, _sort_leaves), _serialize_leaves)


def _sort_leaves(leaves: Column) -> Column:
    """Sort leaves by their path ``steps``, each an array ``position`` or an object ``key``."""

    def get_parent_path(leaf: Column, depth: Column) -> Column:
        return F.concat_ws(".", depth, F.slice(leaf.names, 1, depth))

    def get_object_paths(leaf: Column) -> Column:
        return F.transform(
            leaf.names,
            lambda name, depth: F.when(
                ~name.rlike(_ARRAY_INDEX_PATTERN), get_parent_path(leaf, depth)
            ),
        )

    def sort_by_path(object_paths: Column) -> Column:
        def with_steps(leaf: Column) -> Column:
            def build_step(name: Column, depth: Column) -> Column:
                is_index = name.rlike(_ARRAY_INDEX_PATTERN) & ~F.array_contains(
                    object_paths, get_parent_path(leaf, depth)
                )
                position = F.when(is_index, name.cast("int"))
                return F.struct(position.alias("position"), name.alias("key"))

            return F.struct(
                F.transform(leaf.names, build_step).alias("steps"),
                leaf.json.alias("json"),
            )

        return F.sort_array(F.transform(leaves, with_steps))

    object_paths = F.array_compact(
        F.array_distinct(F.flatten(F.transform(leaves, get_object_paths)))
    )
    return let(object_paths, sort_by_path)


def _serialize_leaves(leaves: Column) -> Column:
    def serialize_leaf(leaf: Column, index: Column) -> Column:
        steps = leaf.steps
        prev_steps = F.coalesce(F.get(leaves, index - 1).steps, F.array())
        min_depth = F.greatest(F.least(F.size(steps), F.size(prev_steps)), F.lit(1))
        mismatches = F.zip_with(
            steps, prev_steps, lambda step, prev_step: ~step.eqNullSafe(prev_step)
        )
        common_depth = (
            F.least(
                F.nullif(F.array_position(mismatches, True), F.lit(0)).cast("int"),
                min_depth,
            )
            - 1
        )

        def serialize_from_depth(depth: Column) -> Column:
            def serialize_step(step: Column, offset: Column) -> Column:
                is_sibling = (index > 0) & (offset == 0)
                next_position = F.when(
                    is_sibling, F.get(prev_steps, depth).position + 1
                ).otherwise(0)
                null_padding = F.repeat(F.lit("null,"), step.position - next_position)
                return F.concat(
                    F.when(is_sibling, ",")
                    .when(step.position.isNull(), "{")
                    .otherwise("["),
                    F.coalesce(null_padding, format_json_key(step.key)),
                )

            opening_tokens = F.transform(
                F.slice(steps, depth + 1, F.size(steps)), serialize_step
            )
            return F.concat_ws(
                "",
                _build_closing_brackets(prev_steps, depth + 1),
                opening_tokens,
                leaf.json,
            )

        return let(common_depth, serialize_from_depth)

    closing_brackets = _build_closing_brackets(
        F.try_element_at(leaves, F.lit(-1)).steps, F.lit(0)
    )
    return F.when(
        F.size(leaves) > 0,
        F.concat_ws("", F.transform(leaves, serialize_leaf), closing_brackets),
    )


def _build_closing_brackets(steps: Column, open_depth: Column) -> Column:
    """Return the brackets that close every level of a path except the first ``open_depth``."""
    brackets = F.transform(
        steps, lambda step: F.when(step.position.isNull(), "}").otherwise("]")
    )
    return F.reverse(F.slice(brackets, open_depth + 1, F.size(steps)))


def format_json_key(key: Column) -> Column:
    """Format ``key`` as a quoted JSON object key followed by a colon."""
    return F.concat(F.btrim(F.to_json(F.array(key)), F.lit("[]")), F.lit(":"))
