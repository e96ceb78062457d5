"""Remove exact and near-duplicate lines across a corpus.

Lines get MinHash signatures over their character shingles, LSH banding generates candidates, exact
Jaccard similarity verifies them, and union-find groups them into connected components. Only the
first line of each component is kept, ordered by document id and then by position.

Lines are trimmed of surrounding whitespace before comparison. A line shorter than the shingle size
is treated as a single shingle. Blank lines are considered formatting and are always kept.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.lists import let
from logfold.llm.batches import split_batches_by_bytes
from logfold.llm.candidates import find_candidate_groups
from logfold.llm.hashing import odd_multipliers, mix_bits
from logfold.llm.similarity import Jaccard, cluster_similar_texts, with_first_occurrence
from logfold.llm.tables import TableStore
from logfold.llm.text import WHITE_SPACE, WORD, digest, document_key, with_document_key

_EMPTY = np.iinfo(np.uint32).max
_TEXT_BYTES_PER_BATCH = 2**18


@dataclass(frozen=True)
class LineBands:
    """MinHash LSH with ``bands * rows`` minhashes over shingles of ``shingle_chars`` characters.

    With the defaults, two lines become candidates with probability 0.988 at a similarity of 0.8, and
    0.9995 at 0.85. Signatures use one-permutation hashing: each shingle is hashed once into one bin,
    and each empty bin is filled by probing the others in a bin-specific order (Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing", 2017).
    """

    shingle_chars: int = 5
    bands: int = 24
    rows: int = 8

    def band_keys(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of item ids and their LSH bucket keys, one key per band."""
        multipliers = odd_multipliers(self.bands * self.rows, np.uint64)
        for chunk in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH, "text"):
            lines = [
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            ]
            weighted_hashes = (self.signatures(lines) * multipliers).reshape(
                -1, self.rows, self.bands
            )
            yield chunk["item"].to_numpy(), weighted_hashes.sum(axis=1)

    def signatures(self, lines: list[str]) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per line."""
        size = self.shingle_chars
        n_bins = self.bands * self.rows
        padded_lines = [line.ljust(size, "\n") for line in lines]
        lengths = np.fromiter(map(len, padded_lines), np.intp, len(padded_lines))
        code_points = np.frombuffer(
            "".join([*padded_lines, "\n" * size]).encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(len(code_points) - size, np.uint32)
        for offset, multiplier in enumerate(odd_multipliers(size, np.uint32)):
            hashes += code_points[offset : offset - size] * multiplier
        hashes = mix_bits(hashes)
        # Mask each line's trailing windows, which cross into the next line.
        hashes[np.cumsum(lengths)[:, None] - np.arange(1, size)] = _EMPTY

        minhashes = np.full(len(lines) * n_bins, _EMPTY, np.uint32)
        bin_indices = np.repeat(np.arange(0, len(minhashes), n_bins), lengths)
        bin_indices += ((hashes >> 16) * n_bins) >> 16
        np.minimum.at(minhashes, bin_indices, hashes)
        return self._densified(minhashes).reshape(-1, n_bins)

    def _densified(self, minhashes: np.ndarray) -> np.ndarray:
        densified = minhashes.copy()
        empty_indices = np.flatnonzero(minhashes == _EMPTY)
        bin_ids = empty_indices % (self.bands * self.rows)
        for probe_offsets in self._steps_to_lenders:
            if not len(empty_indices):
                break
            densified[empty_indices] = probed_hashes = minhashes[
                empty_indices + probe_offsets[bin_ids]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY)
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return densified

    @functools.cached_property
    def _steps_to_lenders(self) -> np.ndarray:
        """Relative offsets of the bins to probe during densification, indexed by attempt and bin."""
        n_bins = self.bands * self.rows
        random_keys = odd_multipliers(n_bins * n_bins, np.uint64).reshape(
            n_bins, n_bins
        )
        return np.argsort(random_keys, axis=0) - np.arange(n_bins)


HIGH_RECALL = LineBands()


def deduplicate_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    bands: LineBands = HIGH_RECALL,
    **options: int,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and ``removed_lines`` (0-based).

    Lines are compared in full regardless of length, both within and across documents, and the
    threshold is inclusive. Null text stays null, and a text with all lines removed becomes empty.
    Rows with the same id and text count as one document. Different texts that share an id are
    separate documents, and null ids sort last. Empty input returns an empty result.
    """
    deduplicated = _remove_duplicate_lines(docs, threshold, bands, **options)
    return deduplicated.select("row.doc_id", "row.text", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    bands: LineBands = HIGH_RECALL,
    **options: int,
) -> DataFrame:
    """Remove duplicate lines as in ``deduplicate_lines``, preserving all input columns.

    A document is dropped if deduplication removes all its words.
    """
    deduplicated = _remove_duplicate_lines(docs, threshold, bands, **options)
    is_unchanged = F.size("removed_lines") == 0
    return deduplicated.where(is_unchanged | F.col("row.text").rlike(WORD)).select(
        "row.*"
    )


def character_shingles(text: bytes, size: int) -> set[bytes]:
    """Return the distinct ``size``-character shingles of a UTF-8 text, encoded as UTF-32."""
    utf32 = text.decode(errors="replace").encode("utf-32-le")
    if (n_shingles := len(utf32) // 4 - size + 1) < 1:
        return {utf32}
    return set(np.ndarray(n_shingles, f"V{4 * size}", utf32, strides=4).tolist())


def _remove_duplicate_lines(
    docs: DataFrame, threshold: float, bands: LineBands, **options: int
) -> DataFrame:
    shingle_func = functools.partial(character_shingles, size=bands.shingle_chars)
    removals = _find_lines_to_remove(
        docs, Jaccard(shingle_func, threshold, **options), bands
    )
    original_text = F.col("row.text")
    removed_lines = F.col("removed_lines")
    text = F.when(removed_lines.isNull(), original_text).otherwise(
        _remove_lines_at(original_text, removed_lines)
    )
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(removals, "key", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce(removed_lines, F.array()).alias("removed_lines"),
        )
    )


def _find_lines_to_remove(
    docs: DataFrame, measure: Jaccard, bands: LineBands
) -> DataFrame:
    """Return ``key`` and ``removed_lines`` for each document that has lines to remove."""
    lines = (
        docs.select("doc_id", document_key().alias("key"), "text")
        .select(
            "doc_id", "key", F.posexplode(F.split("text", "\n")).alias("number", "text")
        )
        .withColumn("text", _trim_line(F.col("text")))
        .where(F.length("text") > 0)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "number")
    with TableStore(docs.sparkSession, "line-duplicates") as store:
        occurrences, n_lines = store.counted_step(
            lines.select(digest(F.col("text")).alias("digest"), sort_key.alias("place"))
        )
        items = lines.select(F.xxhash64("text").alias("item"), "text")
        candidates = find_candidate_groups(
            items, bands.band_keys, n_lines * bands.bands, store
        )
        clusters = cluster_similar_texts(lines, candidates, measure, store)
        duplicates = with_first_occurrence(occurrences, clusters, store).where(
            F.col("place") != F.col("first")
        )
        line_numbers = F.sort_array(F.collect_set("place.number")).alias(
            "removed_lines"
        )
        return store.result(duplicates.groupBy("place.key").agg(line_numbers))


def _trim_line(line: Column) -> Column:
    """Return the trimmed line as bytes. Trimming scans the whole line, so check the ends first."""
    line_bytes = line.cast("binary")
    may_need_trim = (
        F.least(F.substring(line_bytes, 1, 1), F.substring(line_bytes, -1, 1)) <= b" "
    )
    return F.when(
        may_need_trim, F.btrim(line, F.lit(WHITE_SPACE)).cast("binary")
    ).otherwise(line_bytes)


def _remove_lines_at(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return let(F.split(text, "\n"), join_remaining_lines)
