"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. The dot-product
heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one sequence at a
time, always choosing the piece whose demand vector best aligns with the remaining capacity. This
combines examples with long prompts and short answers with those that have the opposite shape.

Each task tokenizes and packs its own partition using a bounded window. This avoids a shuffle at
the cost of one partially filled sequence per task.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logfold.llm.batches import chunk_by_size, split_batches_by_bytes
from logfold.llm.text import text_or_empty
from logfold.llm.tokenizing import ID_TYPE, Encoder, Vocabulary, ids_to_bytes

_INTEGER_COLUMNS = (
    "doc_id",
    "doc_tokens",
    "start",
    "length",
    "loss_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

_TEXT_BYTES_PER_BATCH = 2**23
_WINDOW_TOKENS, _WINDOW_PIECES = 2**22, 2**12
_SEQUENCES_PER_TASK = 2**32


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    *,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and pack every token into a sequence, returning one row per piece.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then the EOS token. All non-prompt tokens contribute to the loss. An example is split only if
    it exceeds a limit on its own.

    Returns ``doc_id``, ``doc_tokens``, ``start`` (within the example), ``length``, ``loss_tokens``
    (counted from the end of the piece), ``sequence_id``, ``offset`` (within the sequence) and
    ``ids`` (little-endian 32-bit integers). Sequence ids are unique but not consecutive. Rows are
    sorted within each partition first, so task retries produce the same sequences.

    A null text or prompt is treated as empty, and the EOS token is still emitted. Rows with null or
    duplicate ids are separate examples. Ties between pieces go to the earlier one. Empty input
    produces an empty result.
    """
    texts_df = examples.select(
        F.col("doc_id").cast("long"),
        (text_or_empty(prompt) if prompt else F.lit("")).cast("binary").alias("prompt"),
        text_or_empty().cast("binary").alias("text"),
    )
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64(*texts_df.columns))
    # Workers reuse broadcast values across tasks, so this dict acts as a per-worker encoder cache.
    encoder_cache = examples.sparkSession.sparkContext.broadcast({})
    pack = functools.partial(
        _pack_partition, vocabulary=vocabulary, limits=limits, kept=encoder_cache
    )
    return sorted_df.mapInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Aggregate the output of ``pack_examples`` into one row per sequence for a data loader.

    Returns ``sequence_id``, ``input_ids`` (padded to ``length`` tokens) and ``segments``. Attention
    and loss masks can be derived from each segment's ``offset``, ``length`` and ``loss_tokens``.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, length * ID_TYPE.itemsize, F.lit(ids_to_bytes([pad_id])))
    return pieces.groupBy("sequence_id").agg(
        padded.alias("input_ids"),
        F.sort_array(F.collect_list(segment)).alias("segments"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Return the row indices of ``demands`` in each bin. Every row must fit in an empty bin."""
    pending = np.ascontiguousarray(demands.T, dtype=np.float64)
    scaled = pending / capacity[:, None] ** 2
    bins, pending_count = [], len(demands)
    while pending_count:
        free_capacity = capacity.astype(np.float64)
        current_bin = []
        while (fits := (pending <= free_capacity[:, None]).all(axis=0)).any():
            best_idx = int(np.argmax((free_capacity @ scaled) * fits))
            current_bin.append(best_idx)
            free_capacity -= pending[:, best_idx]
            pending[:, best_idx] = np.inf
        bins.append(current_bin)
        pending_count -= len(current_bin)
    return bins


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    kept: Broadcast,
) -> Iterator[pa.RecordBatch]:
    encoder = kept.value.setdefault("encoder", Encoder(vocabulary))
    sequence_ids = itertools.count(
        TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    )
    for sequences in _pack_sequences(
        _tokenize_and_split(batches, encoder, limits), limits
    ):
        rows = []
        for pieces, sequence_id in zip(sequences, sequence_ids):
            offsets = itertools.accumulate(
                (piece.length for piece in pieces), initial=0
            )
            rows += [
                piece._asdict() | {"sequence_id": sequence_id, "offset": offset}
                for piece, offset in zip(pieces, offsets)
            ]
        yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, limits: SequenceLimits
) -> Iterator[_Piece]:
    eos_bytes = ids_to_bytes([encoder.vocabulary.end_id])
    bytes_per_id = ID_TYPE.itemsize
    for batch in split_batches_by_bytes(
        batches, _TEXT_BYTES_PER_BATCH, "prompt", "text"
    ):
        prompts = encoder.encode(batch["prompt"])
        texts = encoder.encode(batch["text"])
        for doc_id, prompt, text in zip(batch["doc_id"].to_pylist(), prompts, texts):
            ids = prompt + text + eos_bytes
            start, doc_tokens = 0, len(ids) // bytes_per_id
            while start < doc_tokens:
                loss_start = max(start, len(prompt) // bytes_per_id)
                end = min(
                    start + limits.tokens, loss_start + limits.loss_tokens, doc_tokens
                )
                piece_ids = ids[start * bytes_per_id : end * bytes_per_id]
                yield _Piece(
                    doc_id,
                    doc_tokens,
                    start,
                    end - start,
                    max(0, end - loss_start),
                    piece_ids,
                )
                start = end


def _pack_sequences(
    pieces: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[list[list[_Piece]]]:
    """Yield each window's sequences, carrying the last, possibly partial, one into the next."""
    capacity = np.array(astuple(limits))
    min_piece_size = _WINDOW_TOKENS // _WINDOW_PIECES
    carryover = []
    for chunk in chunk_by_size(
        pieces, _WINDOW_TOKENS, lambda piece: max(piece.length, min_piece_size)
    ):
        window = carryover + chunk
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in window])
        *completed, carryover = (
            [window[i] for i in indices] for indices in pack_bins(demands, capacity)
        )
        yield completed
    if carryover:
        yield [carryover]
