"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last return documents. ``run`` writes each stage's result to shared storage before the next begins.

Every stage accepts nulls in any column, empty and very long texts, duplicate rows, arbitrary extra
columns and empty input; the underlying operator defines the result. In short: the first stage drops
texts with no words, the second deduplicates rows with the same id and text, null ids sort last,
a null source is treated as a separate source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.line_duplicates import drop_duplicate_lines
from logfold.llm.mixing import cyclic_weights, mix_documents
from logfold.llm.near_duplicates import drop_near_duplicates
from logfold.llm.packing import pack_examples
from logfold.llm.quality_rules import drop_low_quality
from logfold.llm.queries import (
    MIX_OPTIONS,
    SEQUENCE_LIMITS,
    SOURCE_WEIGHTS,
    read_table,
    load_word_vocabulary,
)
from logfold.llm.tables import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unusable or fail the quality heuristics."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents with no lines left."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" in deduped_df.columns:
        return deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return deduped_df


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack the chunks of token ids into sequences."""
    packed_df = pack_examples(docs, load_word_vocabulary(), SEQUENCE_LIMITS)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with TableStore(spark, "corpus-pipeline") as table_store:
        for _, stage in intermediate_stages:
            docs = table_store.step(stage(spark, docs, sf_dir))
        return table_store.result(final_stage(spark, docs, sf_dir))
