import random

import pytest

from logfold.llm.line_duplicates import (
    LineBands,
    character_shingles,
    deduplicate_lines,
    drop_duplicate_lines,
)
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    brute_force_jaccard_components,
    generate_text,
)


def brute_force_deduplicate_lines(texts: list[str | None]) -> list[tuple]:
    """Return (doc_id, deduplicated text, removed line numbers) tuples, using list indices as IDs."""
    doc_lines = [(text or "").split("\n") for text in texts]
    nonblank_lines = [
        (doc_id, line_number, stripped)
        for doc_id, lines in enumerate(doc_lines)
        for line_number, line in enumerate(lines)
        if (stripped := line.strip(" \t\v\f\r"))
    ]
    shingle_sets = [
        {line[i : i + 5] for i in range(max(len(line) - 4, 1))}
        for *_, line in nonblank_lines
    ]
    roots = brute_force_jaccard_components(shingle_sets, 80)
    removed = {nonblank_lines[i][:2] for i, root in enumerate(roots) if root != i}
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for n, line in enumerate(lines) if (doc_id, n) not in removed
            ),
            tuple(n for n in range(len(lines)) if (doc_id, n) in removed),
        )
        for doc_id, (text, lines) in enumerate(zip(texts, doc_lines))
    ]


def test_matches_brute_force_when_near_duplicate_lines_span_many_blocks(spark):
    banner = generate_text(1, 36)
    notice = generate_text(2, 12)
    rng = random.Random(0)
    texts = []
    for seed in range(80):
        lines = [
            generate_text(100 + seed, 25),
            replace_random_words(banner, seed, seed % 7),
            notice,
            generate_text(seed // 2, 9),
        ]
        texts.append("\n".join(rng.sample(lines, len(lines))))

    actual = rows(deduplicate_lines(documents(spark, enumerate(texts)), block_texts=6))
    assert actual == brute_force_deduplicate_lines(texts)
    assert sum(notice in text for _, text, _ in actual) == 1


def test_handles_edge_case_lines_and_similarity_at_threshold(spark):
    long_line = generate_text(3, 20_000, line_words=20_000)
    texts = [
        *(None, "", "\n\n \n", "a\n\na\n\nb", " a\r\nA\nßü😀", "ßü😀"),
        *(long_line, f"new start\n{replace_random_words(long_line, 0, 30)}"),
        *("abcdefghijklmn", "abcdefghijkl", "defghijklmn"),
    ]
    actual = rows(deduplicate_lines(documents(spark, enumerate(texts))))
    assert actual == brute_force_deduplicate_lines(texts)
    assert [text for _, text, _ in actual[:6]] == [
        None,
        "",
        "\n\n \n",
        "a\n\n\nb",
        "A\nßü😀",
        "",
    ]
    assert [text for _, text, _ in actual[7:]] == [
        "new start",
        "abcdefghijklmn",
        "",
        "defghijklmn",
    ]


def test_drops_emptied_documents_and_preserves_columns_with_null_or_duplicate_ids(
    spark,
):
    a, b, c = (generate_text(seed, 20) for seed in range(3))
    docs = documents(
        spark,
        [
            (None, f"{a}\n{c}"),
            (2, a),
            (2, a),
            (2, b),
            (5, f"{b}\n\n{a}"),
            (6, None),
            (7, ""),
        ],
    )
    deduplicated_df = drop_duplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(
        documents(spark, [(None, c), (2, a), (2, b), (6, None), (7, "")])
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_words", [12, 60, 400])
def test_signature_match_rate_approximates_jaccard_similarity(n_words):
    match_rate_sum, jaccard_sum = 0.0, 0.0
    for seed in range(100):
        line = generate_text(seed, n_words, line_words=n_words)
        pair = [line, replace_random_words(line, seed, n_words // 12)]
        signature_a, signature_b = LineBands().signatures(pair)
        a, b = (character_shingles(text.encode(), 5) for text in pair)
        match_rate_sum += (signature_a == signature_b).mean()
        jaccard_sum += len(a & b) / len(a | b)
    assert match_rate_sum == pytest.approx(jaccard_sum, rel=0.02)


def test_signature_is_independent_of_other_lines_in_batch():
    lines = ["x", generate_text(1, 30), "four", "fives", generate_text(2, 5)]
    batch_signatures = LineBands().signatures(lines)
    assert batch_signatures.tolist() == [
        LineBands().signatures([line])[0].tolist() for line in lines
    ]
