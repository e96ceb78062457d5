import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logfold.llm.classifier import Gaussian, score_quality
from logfold.llm.quality_rules import (
    BAD,
    GOOD,
    drop_low_quality,
    fit_label_model,
    classify_quality,
)
from logfold.llm.statistics import text_statistics
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    junk,
    get_executed_plan,
    generate_text,
    table,
    words,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def base_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *(
            None,
            "",
            " \n ",
            "a",
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a b\nc a\tb c\r\na b c",
        ),
        *("x\nx\n\n\n x\nx\r\nx", "😀é a b c\x85 <#>\x0b|\x0c\x1c", "ab c d a bc d"),
        generate_text(1, 40_000) + " " + generate_text(1, 500),
        *map(junk, range(4)),
    ]
    stats_df = text_statistics(documents(spark, enumerate(texts)), "doc_id")
    expected = [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)]
    assert rows(stats_df.select("doc_id", *BASE_COUNT_COLUMNS)) == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(stats_df))


def test_counts_character_and_word_categories(spark):
    docs_df = documents(spark, [(1, "Él vio 42 | GATOS! y uno. Fin de todo")])
    counts = text_statistics(docs_df).first()
    assert (counts.n_capitals, counts.n_non_letters, counts.n_exclamations) == (7, 5, 1)
    assert (counts.n_sentences, counts.n_letterless_words, counts.n_short_words) == (
        2,
        2,
        3,
    )


def test_expectation_maximisation_recovers_rule_accuracies():
    good_accuracies = (0.98, 0.95, 0.7, 0.9, 0.99)
    bad_accuracies = (0.9, 0.5, 0.6, 0.8, 0.3)
    good_prior = 0.7
    pattern_counts = {}
    for votes in itertools.product((GOOD, BAD), repeat=5):
        good_likelihood = math.prod(
            p if vote == GOOD else 1 - p for p, vote in zip(good_accuracies, votes)
        )
        bad_likelihood = math.prod(
            p if vote == BAD else 1 - p for p, vote in zip(bad_accuracies, votes)
        )
        pattern_counts[votes] = round(
            1e6 * (good_prior * good_likelihood + (1 - good_prior) * bad_likelihood)
        )
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(good_prior, abs=0.01)
    assert model.on_good + model.on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.01
    )


@pytest.mark.parametrize("n_junk", [0, 40, 300])
def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark, n_junk):
    texts = [generate_text(seed, 60 + seed) for seed in range(200)]
    texts += [generate_text(0, 300).replace(".", ""), *map(junk, range(n_junk))]
    classified_df = classify_quality(documents(spark, enumerate(texts)))
    results = rows(classified_df.select("doc_id", "kept", "votes"))
    assert [kept for _, kept, _ in results] == [True] * 201 + [False] * n_junk
    assert BAD in results[200][2]


def test_drops_low_quality_rows_and_preserves_columns_with_null_or_duplicate_ids(spark):
    valid_rows = [
        (None, generate_text(1, 50)),
        (2, generate_text(2, 90)),
        (2, generate_text(2, 90)),
        (3, generate_text(3, 20_000)),
    ]
    docs_df = documents(
        spark, [*valid_rows, (2, generate_text(4, 49)), (None, None), (5, "")]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == rows(documents(spark, valid_rows))


def test_empty_input_returns_no_classifications_or_scores(spark):
    assert classify_quality(documents(spark, [])).count() == 0
    labels_df = table(spark, "doc_id long, label int", [(1, 1)])
    assert score_quality(documents(spark, []), labels_df).count() == 0


def test_classifier_predicts_held_out_labels(spark):
    texts = [
        junk(seed // 3) if seed % 3 == 0 else generate_text(seed, 30 + seed)
        for seed in range(450)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (9999, 0)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + edge_case_labels
    docs_df = documents(
        spark, [*enumerate(texts), (500, None), (501, ""), (None, "a"), (None, "a")]
    )
    scores = rows(
        score_quality(docs_df, table(spark, "doc_id long, label int", labels))
    )

    assert len(scores) == 454 and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert [score_by_id[i] > 0.5 for i in range(300, 450)] == [
        i % 3 > 0 for i in range(300, 450)
    ]
    assert score_by_id[500] == score_by_id[501]


def test_single_class_score_equals_smoothed_prior(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    labels_df = table(spark, "doc_id long, label int", [(1, 1), (2, 1)])
    assert rows(score_quality(docs_df, labels_df)) == [(1, 0.75), (2, 0.75), (3, 0.75)]


def test_log_density_from_cached_factor_matches_gaussian_formula(spark):
    covariance = np.array([[2.0, 0.6, 0.1], [0.6, 1.0, -0.3], [0.1, -0.3, 0.5]])
    mean = np.array([1.0, -2.0, 0.5])
    point = np.array([0.2, 0.3, 0.4])
    log_density = Gaussian.of(0.25, mean, covariance).log_density(F.lit(point.tolist()))
    mahalanobis_sq = (point - mean) @ np.linalg.inv(covariance) @ (point - mean)
    expected = (
        math.log(0.25) - (math.log(np.linalg.det(covariance)) + mahalanobis_sq) / 2
    )
    assert spark.range(1).select(log_density).first()[0] == pytest.approx(expected)
