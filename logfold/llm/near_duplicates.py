"""Detect near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes a separate band of minhashes for each hash table. Tensoring uses two small
collections of half-bands, and each pair in their Cartesian product keys one table (Christiani, "Fast
Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019). The number of
minhashes thus grows with the square root of the number of tables: 196 tables with a band size of 8
need 112 minhashes instead of 1,568. Candidates are verified against their full shingle sets.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
shingle size is treated as a single shingle. Null or empty text has no shingles and never matches.
"""

import functools
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import split_batches_by_bytes
from logfold.llm.candidates import find_candidate_groups
from logfold.llm.hashing import odd_multipliers, mix_bits
from logfold.llm.similarity import Jaccard, cluster_similar_texts, with_first_occurrence
from logfold.llm.tables import TableStore
from logfold.llm.text import digest, document_key, with_document_key, text_or_empty

_TEXT_BYTES_PER_BATCH = 2**22
_SHINGLES_PER_BATCH = _SKETCHES_AT_ONCE = 1024


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH with two collections of ``size`` half-bands, each of ``half_band`` minhashes."""

    size: int
    half_band: int = 4

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> Self:
        """Choose the smallest size whose false negative rate at ``threshold`` is within ``miss_rate``."""
        if not 0 < miss_rate < 1:
            raise ValueError("the miss rate lies between 0 and 1")
        # Use shorter half-bands for lower thresholds, so each matches at least 40% of pairs at the threshold.
        half_band = max((n for n in range(1, 5) if threshold**n >= 0.4), default=1)
        mismatch_prob = max(1 - threshold**half_band, miss_rate / 2)
        return cls(math.ceil(math.log(miss_rate / 2, mismatch_prob)), half_band)

    @functools.cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        n_minhashes = 2 * self.size * self.half_band
        return odd_multipliers(n_minhashes, np.uint32), odd_multipliers(
            n_minhashes, np.uint64
        )

    def half_keys(self, shingles: set[bytes]) -> np.ndarray:
        """Return one hash per half-band for a shingle set, ordered by collection."""
        permutations, band_multipliers = self._multipliers
        hashes = mix_bits(
            np.fromiter(map(zlib.crc32, shingles), np.uint32, len(shingles))
        )
        minhashes = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = hashes[start : start + _SHINGLES_PER_BATCH, None] * permutations
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return (minhashes * band_multipliers).reshape(-1, self.half_band).sum(axis=1)

    def table_keys(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of item ids and their bucket keys for all tables, built from ``half_keys``."""
        for batch in batches:
            for start in range(0, batch.num_rows, _SKETCHES_AT_ONCE):
                chunk = batch.slice(start, _SKETCHES_AT_ONCE)
                half_keys = chunk["half_keys"].flatten().to_numpy().view(np.uint64)
                left_keys, right_keys = half_keys.reshape(-1, 2, self.size).swapaxes(
                    0, 1
                )
                bucket_keys = left_keys[:, :, None] + right_keys[:, None, :]
                yield chunk["item"].to_numpy(), bucket_keys.reshape(chunk.num_rows, -1)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-3,
    block_texts: int = Jaccard.block_texts,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of the document similarity graph.

    Returns ``doc_id``, ``key``, ``n_shingles``, ``component_id`` (the component's smallest id) and
    ``kept``, which is true for one document per component. ``miss_rate`` bounds the probability that
    a pair exactly at the threshold is never compared; that probability falls quickly above it.

    Texts are read in full, and the threshold is inclusive. Duplicate rows get identical results.
    Different texts that share an id are separate documents, and null ids sort last. Empty input
    returns an empty result.
    """
    shingle_func = functools.partial(word_shingles, size=shingle_words)
    measure = Jaccard(shingle_func, threshold, block_texts)
    bands = TensoredBands.for_threshold(threshold, miss_rate)
    text = text_or_empty()
    texts = docs.select(
        "doc_id",
        document_key().alias("key"),
        F.xxhash64(text).alias("item"),
        digest(text).alias("digest"),
        text.cast("binary").alias("text"),
    )
    sketch_func = functools.partial(_compute_sketches, bands=bands, measure=measure)
    sketch_schema = (
        f"{texts.drop('text').schema.toDDL()}, n_shingles long, half_keys array<long>"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")

    with TableStore(docs.sparkSession, "near-duplicates") as store:
        sketches, n_docs = store.counted_step(
            texts.mapInArrow(sketch_func, sketch_schema)
        )
        nonempty_sketches = sketches.where("n_shingles > 0").select("item", "half_keys")
        candidates = find_candidate_groups(
            nonempty_sketches, bands.table_keys, n_docs * bands.size**2, store
        )
        clusters = cluster_similar_texts(texts, candidates, measure, store)
        occurrences = sketches.select(
            F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"),
            sort_key.alias("place"),
            "n_shingles",
        )
        return store.result(
            with_first_occurrence(occurrences, clusters, store).select(
                "place.doc_id",
                "place.key",
                "n_shingles",
                F.col("first.doc_id").alias("component_id"),
                (F.col("place") == F.col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all input columns."""
    representative_keys = (
        find_near_duplicates(docs, **options).where("kept").select("key").distinct()
    )
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def word_shingles(text: bytes, size: int) -> set[bytes]:
    """Return the distinct ``size``-word shingles of a UTF-8 text."""
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[start:] for start in range(min(size, len(words))))))
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], bands: TensoredBands, measure: Jaccard
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH, "text"):
        shingle_counts, half_keys = [], []
        for shingles in map(measure.shingles, chunk["text"].to_pylist()):
            shingle_counts.append(len(shingles))
            half_keys.append(bands.half_keys(shingles).view(np.int64))
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(shingle_counts, pa.int64()))
            .append_column("half_keys", pa.array(half_keys, pa.list_(pa.int64())))
        )
