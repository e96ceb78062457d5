"""Document-level text statistics, computed with built-in functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.lists import let
from logfold.llm.text import WORD, text_or_empty, words

_NGRAM_SIZE = 3

# An n-gram's hash and position are packed into the upper and lower halves of a 64-bit integer.
_POSITION_BITS = 32

# Character classes, counted after lowercase letters and whitespace are removed.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
    "n_exclamations": "!",
}

# Word categories. Short lowercase words approximate articles and prepositions, which avoids
# maintaining a stop word list for each language.
_WORD_PATTERNS = {
    "n_sentences": r"[.?!](?!\S)",
    "n_letterless_words": r"\s[^\p{L}\s]++(?!\S)",
    "n_short_words": r"\s\p{Ll}{1,3}+(?!\S)",
}


def text_statistics(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the following counts per document, all 0 for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    - ``n_repeat_words``: words covered by trigrams that occur more than once
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_exclamations``: characters by class
    - ``n_sentences``, ``n_letterless_words``, ``n_short_words``: words by category

    The counts are emitted by a generator so predicate pushdown cannot duplicate their expressions.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        F.struct(*keep_cols).alias("kept"), text_or_empty().alias("text")
    ).select(
        "kept",
        F.concat(F.lit(" "), text).alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
    )
    counts = {
        "n_words": F.size(tokens),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens, F.col("windows")),
        **{
            name: F.regexp_count("marks", F.lit(regex))
            for name, regex in _CHARACTER_PATTERNS.items()
        },
        **{
            name: F.regexp_count(text, F.lit(regex))
            for name, regex in _WORD_PATTERNS.items()
        },
    }
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return (
        tokenized.withColumn("windows", _sorted_ngram_hashes(tokens))
        .select("kept", counts_struct.alias("counts"))
        .select("kept.*", F.inline(F.array("counts")))
    )


def _ngram_at(tokens: Column, start: Column) -> list[Column]:
    return [
        F.get(tokens, start + offset if offset else start)
        for offset in range(_NGRAM_SIZE)
    ]


def _sorted_ngram_hashes(tokens: Column) -> Column:
    """Pack each n-gram's hash and position into an integer, sorted so equal hashes are adjacent."""
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (_NGRAM_SIZE - 1), F.lit(0))
    )

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_ngram_at(tokens, start)), _POSITION_BITS
        ).bitwiseOR(start)

    return F.sort_array(F.transform(start_tokens, pack_ngram))


def _count_repeated_words(tokens: Column, ngram_hashes: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        phrase = F.concat_ws(" ", *_ngram_at(tokens, start))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    candidates = _find_adjacent_duplicates(
        ngram_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = let(
        F.sort_array(F.transform(F.array_distinct(candidates), unpack_ngram)),
        lambda sorted_ngrams: _find_adjacent_duplicates(
            sorted_ngrams, lambda ngram: ngram.phrase
        ),
    )
    spans = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram.start, ngram.start + (_NGRAM_SIZE - 1)),
    )
    return F.size(F.array_distinct(F.flatten(spans)))


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return both elements of every adjacent pair with the same ``key``."""
    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(sorted_array) - 1),
        lambda i: key(sorted_array[i]) == key(sorted_array[i - 1]),
    )
    pairs = F.transform(
        duplicate_indices, lambda i: F.array(sorted_array[i - 1], sorted_array[i])
    )
    return F.when(F.size(sorted_array) > 1, F.flatten(pairs)).otherwise(F.array())
