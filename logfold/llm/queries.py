"""Predefined jobs over a corpus directory, each taking ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``conversations`` and
``embeddings``. Each job applies one operator to a full table and returns an easily audited result.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.chat import format_conversations
from logfold.llm.classifier import score_quality
from logfold.llm.line_duplicates import deduplicate_lines
from logfold.llm.mixing import cyclic_weights, plan_mix
from logfold.llm.near_duplicates import find_near_duplicates
from logfold.llm.neighbours import nearest_neighbours
from logfold.llm.packing import SequenceLimits, pack_examples
from logfold.llm.quality_rules import classify_quality
from logfold.llm.secrets import DETECTORS, EXAMPLE, LIVE, scan_secrets
from logfold.llm.sharding import shard_documents
from logfold.llm.tokenizing import Vocabulary

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget": 1.5, "max_repeats": 2}
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary used for training, by default from ``TOKENIZER_DIR``."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.from_file(folder / "word_bpe_49k.json", end_id=2, wordwise=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document word counts for a mix of 150% of the corpus, using each at most twice."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that is a prefix of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    scores_df = score_quality(
        read_table(spark, data_dir, "documents"),
        train_labels_df.select("doc_id", F.col("quality").alias("label")),
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_examples(
        docs, load_word_vocabulary(tokenizer_dir), SEQUENCE_LIMITS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find cosine nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live and example secrets.

    Each source is treated as an owner, and each of its documents as a repository.
    """
    findings = F.col("findings")
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(findings, lambda finding: finding[field].isin(*values))

    def format_spans(findings_col: Column) -> Column:
        spans = F.transform(
            findings_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", spans)

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return scan_secrets(read_table(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in high_confidence_kinds),
        F.sha2(
            format_spans(filter_findings("kind", *high_confidence_kinds)), 256
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, shingle_words=3, threshold=0.85, miss_rate=1e-4
    ).drop("key")


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 40, map_path: str | None = None
) -> DataFrame:
    """Return each document's shard and position within it, with shards balanced by byte size."""
    sharded_df = shard_documents(
        read_table(spark, data_dir, "documents"), shards, map_path=map_path
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its quality filter result."""
    return classify_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated_df = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )
