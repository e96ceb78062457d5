"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = (
    "ka lo mi ren tas vo qui né sul dor pha wen zig bur öl hy cre jat fo xe".split()
)
_SHORT_WORDS = "the of and a to in is it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size number item digest place first kept copies score votes n_words group shard "
    "content position leaf cell matches removed_lines prompt weight"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", padded_rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, n_words: int, line_words: int = 40) -> str:
    """Generate sentences of random synthetic words."""
    rng, lines = random.Random(seed), []
    for start in range(0, n_words, line_words):
        line = []
        for i in range(start, min(start + line_words, n_words)):
            long_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else long_word
            line.append({0: word.capitalize(), 9: f"{word}."}.get(i % 10, word))
        lines.append(" ".join(line))
    return "\n".join(lines)


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    tokens = words(generate_text(seed, 80 + seed % 90))
    return (
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join(word for word in tokens[:4] for _ in range(30)),
    )[seed % 4]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words, each with a seed-specific token or one shared by all seeds."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = rng.choice(["zzz", f"e{seed}"])
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_jaccard_components(
    sets: Sequence[set], threshold_pct: int
) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard."""

    def is_similar(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    roots = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            low, high = sorted((roots[j], roots[i]))
            if low != high and is_similar(sets[j], sets[i]):
                roots = [low if root == high else root for root in roots]
    return roots


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
