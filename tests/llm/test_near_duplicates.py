import random
import string

import pytest

from logfold.llm.near_duplicates import (
    TensoredBands,
    drop_near_duplicates,
    find_near_duplicates,
    word_shingles,
)
from logfold.llm.similarity import Jaccard
from logfold.llm.tables import TableStore
from logfold.llm.union_find import find_roots
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    brute_force_jaccard_components,
    generate_text,
    table,
    words,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(
    texts: list[str | None], size: int, threshold_pct: int
) -> list[tuple]:
    """Compute near-duplicate groups by comparing all pairs, using list indices as document IDs."""

    def get_shingles(text: str | None) -> set[tuple]:
        tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        starts = range(max(len(tokens) - size, 0) + 1 if tokens else 0)
        return {tuple(tokens[start : start + size]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    roots = brute_force_jaccard_components(shingle_sets, threshold_pct)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def test_groups_match_brute_force_when_loose_cluster_spans_many_blocks(spark):
    base_text = generate_text(1, 120)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(90)]
    texts += [generate_text(seed, 60) for seed in range(10, 40)] + [
        generate_text(2, 70)
    ] * 25
    chained_text = generate_text(3, 150)
    texts += [
        chained_text := replace_random_words(chained_text, seed, 2)
        for seed in range(20)
    ]
    random.Random(0).shuffle(texts)

    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        shingle_words=3,
        threshold=0.85,
        miss_rate=1e-6,
        block_texts=6,
    )
    expected = brute_force_duplicate_groups(texts, 3, 85)
    assert rows(groups_df.drop("key")) == expected
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < 110


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    long_text = generate_text(4, 30_000)
    numbers = [str(number) for number in range(14)]
    texts = [
        *(None, "", " \n\t", "", "One two", "one\tTWO ", "one two three", "É", "é"),
        *(
            long_text,
            replace_random_words(long_text, 1, 50),
            long_text[: len(long_text) // 2],
        ),
        *(" ".join(numbers), " ".join(numbers[:12]), " ".join(numbers[3:])),
    ]
    actual = rows(find_near_duplicates(documents(spark, enumerate(texts))).drop("key"))
    assert actual == brute_force_duplicate_groups(texts, 5, 80)
    assert [group for _, _, group, _ in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    docs = documents(
        spark,
        [
            (None, a),
            (7, a),
            (7, a),
            (7, b),
            (9, replace_random_words(b, 0, 1)),
            (None, c),
            (3, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(
        documents(spark, [(7, a), (7, b), (None, c), (3, None)])
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_tensoring_reduces_minhash_count_to_about_its_square_root():
    bands = TensoredBands.for_threshold(0.85, 1e-4)
    assert (bands.size**2, 2 * bands.size * bands.half_band) == (196, 112)
    assert TensoredBands.for_threshold(1.0, 1e-3).size == 1


def test_half_band_collision_rate_matches_jaccard_prediction():
    bands = TensoredBands(14)
    observed = 0.0
    expected = 0.0
    for seed in range(300):
        a, b = (
            word_shingles(
                replace_random_words(generate_text(seed, 100), n, 2).encode(), 3
            )
            for n in range(2)
        )
        observed += (bands.half_keys(a) == bands.half_keys(b)).mean()
        expected += (len(a & b) / len(a | b)) ** bands.half_band
    assert observed == pytest.approx(expected, rel=0.05)


def test_similar_texts_produce_spanning_tree_instead_of_all_pairs():
    texts = [
        replace_random_words(generate_text(1, 200), seed, 1).encode()
        for seed in range(50)
    ]
    jaccard = Jaccard(lambda text: word_shingles(text, 3), 0.8)
    assert len(list(jaccard.links(range(50), texts))) == 49


def test_union_find_resolves_long_chain_and_star_graph_across_many_tasks(spark):
    chain_edges = [(node, node + 1) for node in range(-5, 400)]
    star_edges = [(node, 5000) for node in range(1000, 1400)]
    edges_df = table(
        spark,
        "a long, b long",
        [*chain_edges, *star_edges, (9000, 9000), (9002, 9001), (9001, 9002)],
    )
    with TableStore(spark, "test") as table_store:
        roots = rows(find_roots(edges_df, table_store, links_per_task=100))
    assert roots == [
        *((node, -5) for node in range(-5, 401)),
        *((node, 1000) for node in [*range(1000, 1400), 5000]),
        *((9000, 9000), (9001, 9001), (9002, 9001)),
    ]
