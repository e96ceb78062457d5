"""Test the built-in jobs on a sample corpus against pure Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from logfold.llm import queries
from logfold.llm.__main__ import main
from tests.comparing import rows, get_sample_archive_path
from tests.llm import test_line_duplicates, test_near_duplicates, test_neighbours
from tests.llm.corpus import words
from tests.llm.test_packing import validate_sequences, encode_text
from tests.llm.test_quality import base_counts
from tests.llm.test_secrets import certain_spans

CORPUS_DIR = get_sample_archive_path("sf0.001")


def column(table_name: str, column_name: str) -> list:
    """Return a column's values sorted by the table's first column, a zero-based document ID."""
    arrow_table = pq.read_table(f"{CORPUS_DIR}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])[column_name].to_pylist()


TEXTS = column("documents", "text")
QUALITY_BY_DOC_ID = dict(zip(column("labels", "doc_id"), column("labels", "quality")))


def test_source_mix(spark):
    mix = queries.source_mix(spark, CORPUS_DIR).orderBy("doc_id").collect()
    sampled_words = Counter()
    assert [row.size for row in mix] == [len(words(text)) for text in TEXTS]
    for row in mix:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_words[row.source] += row.taken
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mix))
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(r.size for r in mix if r.source == source) / 2
        )


def test_chat_transcripts(spark):
    transcripts = dict(
        rows(queries.chat_transcripts(spark, CORPUS_DIR).select("conv_id", "text"))
    )
    turns_df = queries.read_table(spark, CORPUS_DIR, "conversations").select(
        "conv_id", "role", "text"
    )
    for conv_id, role, text in rows(turns_df):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in transcripts[conv_id]


def test_quality_scores(spark):
    corpus_dir = get_sample_archive_path("sf0.01")
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    eval_rows = [row for row in scored_rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in eval_rows]) > 0.97


def test_packed_pieces(spark):
    segments = queries.packed_pieces(spark, CORPUS_DIR).collect()
    token_ids = [np.array([*encode_text(text), 2], "<u4") for text in TEXTS]
    validate_sequences(segments, queries.SEQUENCE_LIMITS)
    assert sum(segment.length for segment in segments) == sum(map(len, token_ids))
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )


def test_embedding_neighbours(spark):
    ground_truth = test_neighbours.brute_force_knn(
        np.array(column("embeddings", "embedding")), 50, 5
    )
    assert (
        test_neighbours.recall(
            rows(queries.embedding_neighbours(spark, CORPUS_DIR)), ground_truth
        )
        >= 0.9
    )


def test_secret_spans(spark):
    expected = []
    for doc_id, spans in enumerate(map(certain_spans, TEXTS)):
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        checksum = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                checksum,
            )
        )
    assert [
        row[:5] for row in rows(queries.secret_spans(spark, CORPUS_DIR))
    ] == expected


def test_near_duplicate_groups(spark):
    expected = test_near_duplicates.brute_force_duplicate_groups(TEXTS, 3, 85)
    assert rows(queries.near_duplicate_groups(spark, CORPUS_DIR)) == expected


def test_shard_manifest(spark):
    manifest = queries.shard_manifest(spark, CORPUS_DIR).orderBy("doc_id").collect()
    assert [row.size for row in manifest] == [len(text.encode()) + 16 for text in TEXTS]
    counts = Counter(row.shard for row in manifest)
    expected_slots = [
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in manifest) == expected_slots


def test_quality_verdicts(spark):
    verdicts = queries.quality_verdicts(spark, CORPUS_DIR).orderBy("doc_id").collect()
    assert [tuple(row[1:6]) for row in verdicts] == list(map(base_counts, TEXTS))
    for doc_id, quality in QUALITY_BY_DOC_ID.items():
        assert verdicts[doc_id].kept == (
            quality == 1 and not verdicts[doc_id].base_failed
        )


def test_deduplicated_lines(spark):
    expected = test_line_duplicates.brute_force_deduplicate_lines(TEXTS)
    actual = rows(queries.deduplicated_lines(spark, CORPUS_DIR))
    assert actual == [
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    ]


def test_cli_writes_full_result(spark, tmp_path):
    main(["quality_verdicts", CORPUS_DIR, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(TEXTS)
