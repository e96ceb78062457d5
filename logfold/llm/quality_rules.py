"""Quality filtering with weak supervision, using heuristic rules as labelling functions.

No labels are needed. Expectation-maximisation over the rules' votes (Dawid and Skene, 1979)
estimates each rule's accuracy on good and bad documents. Documents are classified by their
posterior probability of being good, so failing one unreliable rule is not enough to be dropped.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.statistics import text_statistics
from logfold.llm.tables import TableStore
from logfold.llm.text import document_key, with_document_key

GOOD, ABSTAIN, BAD = 1, 0, -1

# Vote pattern counts are collected to the driver, and there can be up to 3**MAX_RULES patterns.
MAX_RULES = 12

# Priors, weighted as the equivalent of this many documents.
_PRIOR_PSEUDOCOUNT = 10
_BELIEVED_GOOD_SHARE = 0.8
_BELIEVED_ON_GOOD = 0.95
_BELIEVED_ON_BAD = 0.4

# Cap estimates: a rule with accuracy 1 would override all others, and EM would reinforce that.
_MAX_PROBABILITY = 0.995

_MOST_ITERATIONS, _SETTLED = 200, 1e-7


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on ``text_statistics`` columns. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "non_letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations > 0.15 * n_words",
        "n_exclamations < 0.02 * n_words",
    ),
    Rule(
        "letterless",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule("sentences", "n_words > 80 * (n_sentences + 1)", "n_words < 40 * n_sentences"),
    Rule(
        "vocabulary",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
)

# Hard filter for texts too short or too repetitive to train on, regardless of rule votes.
UNUSABLE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weights, clipped so no vote favours the opposite class."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad, strict=True)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule_idx, weights in enumerate(self.evidence()):
            log_odds += F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def classify_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    unusable: str = UNUSABLE_CONDITION,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row of ``docs`` using a label model fitted on the votes for all rows.

    Returns ``doc_id``, ``key``, the ``text_statistics`` columns, ``votes`` (in rule order),
    ``probability``, ``base_failed`` (whether ``unusable`` is true) and ``kept``.

    A null or empty text has no words, so it is unusable. Long texts are not truncated. Rows with
    null or duplicate ids are classified normally, and ``min_probability`` is inclusive. Empty input
    produces an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    with TableStore(docs.sparkSession, "quality-rules") as tables:
        stats_df = tables.result(
            text_statistics(docs, "doc_id", document_key().alias("key"))
        )
    votes_df = stats_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    return votes_df.withColumns(
        {
            "probability": model.probability(F.col("votes")),
            "base_failed": F.expr(unusable),
        }
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, **options
) -> DataFrame:
    """Return the rows that pass ``classify_quality``, preserving the input schema."""
    kept_keys_df = classify_quality(docs, rules, **options).where("kept").select("key")
    return (
        with_document_key(docs).join(kept_keys_df, "key", "left_semi").select("row.*")
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(
        _BELIEVED_GOOD_SHARE,
        (_BELIEVED_ON_GOOD,) * n_rules,
        (_BELIEVED_ON_BAD,) * n_rules,
    )
    for _ in range(_MOST_ITERATIONS):
        previous = model
        model = _run_em_step(model, sorted(pattern_counts.items()))
        if (
            math.dist(previous.on_good + previous.on_bad, model.on_good + model.on_bad)
            < _SETTLED
        ):
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: list[tuple[tuple[int, ...], int]]
) -> LabelModel:
    rule_weights = model.evidence()
    # Expected document counts: overall by true label, and per rule by true label and vote.
    totals = {GOOD: 0.0, BAD: 0.0}
    confusion_matrices = [
        {(label, vote): 0.0 for label in totals for vote in weights}
        for weights in rule_weights
    ]
    for votes, count in pattern_counts:
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        for label, expected_count in (
            (GOOD, expected_good),
            (BAD, count - expected_good),
        ):
            totals[label] += expected_count
            for cm, vote in zip(confusion_matrices, votes):
                cm[label, vote] += expected_count
    return LabelModel(
        _smoothed_probability(totals[GOOD], totals[BAD], _BELIEVED_GOOD_SHARE),
        tuple(
            _smoothed_probability(cm[GOOD, GOOD], cm[GOOD, BAD], _BELIEVED_ON_GOOD)
            for cm in confusion_matrices
        ),
        tuple(
            _smoothed_probability(cm[BAD, BAD], cm[BAD, GOOD], _BELIEVED_ON_BAD)
            for cm in confusion_matrices
        ),
    )


def _smoothed_probability(successes: float, failures: float, prior: float) -> float:
    smoothed = (successes + prior * _PRIOR_PSEUDOCOUNT) / (
        successes + failures + _PRIOR_PSEUDOCOUNT
    )
    return min(smoothed, _MAX_PROBABILITY)
