"""Deduplicate logged conversations by prefix and render them as training text.

A chat service logs the full history with every request, so a conversation of ten exchanges appears
as ten snapshots, each a prefix of the next. Every prefix gets a rolling hash, and a conversation
whose full hash matches a proper prefix of another is dropped before rendering.

No task holds an entire conversation unless it is small. Turns are range-partitioned into roughly
equal partitions, and running totals are carried across partition boundaries.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. A null role becomes ``unknown``
and a null text becomes empty. Duplicate rows count once. Null turn numbers sort last, and distinct
turns that share a number are all kept, ordered deterministically by content. Rows with a null
``conv_id`` are dropped. Empty input returns an empty result.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.llm.tables import TableStore
from logfold.llm.text import digest, text_or_empty

# The two 64-bit halves of a prefix hash.
_PREFIX_HASH_COLUMNS = ("prefix_high", "prefix_low")

# Per-turn overhead added to the role and text length, so empty turns also count towards part size.
_TURN_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, then ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so they cannot open or close a turn."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


CHAT_ML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, *, part_chars: int = 2**23
) -> DataFrame:
    """Render each maximal conversation as text, splitting long ones across multiple rows.

    Returns ``conv_id``, ``n_copies`` (the number of identical logged conversations), ``n_turns``,
    ``text``, ``loss_spans`` (``start`` and ``end`` code point offsets of each trained role's message,
    including the closing marker) and ``first_turn`` (the conversation's turn count in earlier rows).

    A new row starts after about ``part_chars`` characters. Splits occur only at turn boundaries,
    and concatenating the rows in ``first_turn`` order gives the full transcript.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be at least 1")
    with TableStore(turns.sparkSession, "chat-formatting") as store:
        positioned_turns = _assign_turn_positions(turns, store).withColumn(
            "part", F.expr(f"chars DIV {part_chars:d}")
        )
        part_starts = positioned_turns.groupBy("conv_id", "part").agg(
            F.min("position").alias("first_turn")
        )
        maximal_parts = store.result(
            part_starts.join(_drop_prefix_conversations(positioned_turns), "conv_id")
        )
        overflow_turns = store.result(
            positioned_turns.where("part > 0").select("conv_id", "place", "part")
        )
    parts = (
        _normalise_turns(turns)
        .join(overflow_turns, ["conv_id", "place"], "left")
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(F.collect_set(F.struct("place", "role", "text")).alias("turns"))
        .join(maximal_parts, ["conv_id", "part"])
    )
    return _render_conversations(
        parts.select(*maximal_parts.columns, F.inline("turns")), template
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a proper prefix of another.

    Identical conversations are deduplicated to the smallest id. Only hashes are shuffled, and both
    sides of the anti-join are aggregated first, so a widely shared prefix does not skew the join.
    """
    with TableStore(turns.sparkSession, "chat-formatting") as store:
        return store.result(
            _drop_prefix_conversations(_assign_turn_positions(turns, store))
        )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Handle nulls and add ``place``, a sort key that identifies a turn within its conversation."""
    role = F.coalesce("role", F.lit("unknown"))
    text = text_or_empty()
    content_hash = F.hex(digest(F.concat_ws(":", F.length(role), role, text)))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", content_hash.alias("content")
    )
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )


def _assign_turn_positions(turns: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate turns and add ``stretch`` (partition id), 0-based ``position`` and ``chars`` offset."""
    size = F.length("text").cast("long") + F.length("role") + _TURN_CHARS
    turn_sizes = _normalise_turns(turns).select("conv_id", "place", size.alias("size"))
    sorted_turns = store.step(turn_sizes.distinct()).orderBy("conv_id", "place")
    partitioned_turns = store.step(
        sorted_turns.withColumn("stretch", F.spark_partition_id())
    )
    increments = {"position": F.lit(1), "chars": F.col("size")}
    return store.step(
        _with_preceding_totals(partitioned_turns, increments, F.sum, operator.add).drop(
            "size"
        )
    )


def _drop_prefix_conversations(positioned_turns: DataFrame) -> DataFrame:
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "place.content")
        for name in _PREFIX_HASH_COLUMNS
    }
    conversation_hashes = (
        positioned_turns.groupBy("conv_id")
        .agg(
            *(
                F.bit_xor(turn_hash).alias(name)
                for name, turn_hash in turn_hashes.items()
            )
        )
        .groupBy(*_PREFIX_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    prefixes = _with_preceding_totals(
        positioned_turns, turn_hashes, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    proper_prefixes = (
        prefixes.where("position > 0").select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    return conversation_hashes.join(
        proper_prefixes, list(_PREFIX_HASH_COLUMNS), "left_anti"
    ).drop(*_PREFIX_HASH_COLUMNS)


def _with_preceding_totals(
    turns: DataFrame,
    values: dict[str, Column],
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of each value over the preceding turns of the same conversation.

    Only the first conversation in a partition can have started in an earlier one, so the broadcast
    table has at most one row per partition.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset_window = preceding_rows.partitionBy("conv_id").orderBy("stretch")
    partition_offsets = (
        turns.groupBy("conv_id", "stretch")
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumns({name: agg_func(name).over(offset_window) for name in values})
        .dropna()
    )
    local_window = preceding_rows.partitionBy("conv_id", "stretch").orderBy("place")
    zero = F.lit(0)
    return turns.join(
        F.broadcast(partition_offsets), ["conv_id", "stretch"], "left"
    ).withColumns(
        {
            name: merge_func(
                F.coalesce(name, zero),
                F.coalesce(agg_func(value).over(local_window), zero),
            )
            for name, value in values.items()
        }
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.opening),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    part_window = Window.partitionBy("conv_id", "part").orderBy("place")
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered_turns = (
        turns.withColumn("body", body)
        .withColumn("text", F.concat(header, "body", F.lit(template.separator)))
        .withColumn(
            "end",
            F.sum(F.length("text")).over(cumulative_window) - len(template.separator),
        )
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    is_trained_role = F.col("role").isin(*template.trained_roles)
    ordered_texts = F.sort_array(F.collect_list(F.struct("end", "text")))["text"]
    return (
        rendered_turns.groupBy("conv_id", "part", "n_copies")
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", ordered_texts).alias("text"),
            F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias(
                "loss_spans"
            ),
            F.min("first_turn").alias("first_turn"),
        )
        .drop("part")
    )
