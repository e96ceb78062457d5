import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logfold.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from logfold.llm.queries import load_word_vocabulary
from logfold.llm.tokenizing import Encoder, Vocabulary, ids_to_bytes
from tests.comparing import rows
from tests.llm.corpus import documents, get_executed_plan, generate_text, table

VOCABULARY = load_word_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY)

_EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "\u2003",
    "\u0301",
    "'s",
    "Σ",
    "İ",
    "<|endoftext|>",
    "12",
]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_sequences(segments: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return list(sequences.values())


def concat_token_ids(segments: list) -> dict[int, bytes]:
    ids_by_doc = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert 4 * segment.start == len(
            ids_by_doc[segment.doc_id]
        ) and 4 * segment.length == len(segment.ids)
        ids_by_doc[segment.doc_id] += segment.ids
    return ids_by_doc


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(_EDGE_CASE_STRINGS) | st.text(max_size=6), max_size=12
    ).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(text):
    texts = pa.array([b"not asked for", text.encode(), b""])[1:]
    assert ENCODER.encode(texts) == [ids_to_bytes(encode_text(text)), b""]


def test_packing_preserves_tokens_with_low_padding_and_no_shuffle(spark):
    texts = [
        None,
        "",
        generate_text(0, 20_000),
        *(generate_text(seed, seed * 7 % 150) for seed in range(400)),
    ]
    limits = SequenceLimits(tokens=512, segments=32, loss_tokens=512)
    packed_df = pack_examples(documents(spark, enumerate(texts)), VOCABULARY, limits)
    segments = packed_df.collect()

    expected = {
        doc_id: ids_to_bytes([*encode_text(text), 2])
        for doc_id, text in enumerate(texts)
    }
    assert concat_token_ids(segments) == expected
    assert all(
        4 * segment.doc_tokens == len(expected[segment.doc_id]) for segment in segments
    )
    assert sum(s.length for s in segments) > 0.98 * 512 * len(
        validate_sequences(segments, limits)
    )
    assert "Exchange" not in get_executed_plan(packed_df)


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # The prompts and answers are synthetic.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    records = [
        (n, generate_text(n, rng.randrange(40)), generate_text(-n, rng.randrange(20)))
        for n in range(99)
    ]
    records += [(100, None, generate_text(1, 200)), (101, generate_text(2, 200), None)]
    vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    examples_df = table(spark, "doc_id long, question string, text string", records)
    segments = pack_examples(
        examples_df, vocabulary, limits, prompt="question"
    ).collect()

    validate_sequences(segments, limits)
    ids_by_doc = concat_token_ids(segments)
    for doc_id, question, answer in records:
        target_ids = [*encode_text(answer, tokenizer), 50256]
        assert ids_by_doc[doc_id] == ids_to_bytes(
            encode_text(question, tokenizer) + target_ids
        )
        assert sum(
            segment.loss_tokens for segment in segments if segment.doc_id == doc_id
        ) == len(target_ids)


def test_bin_packing_pairs_complementary_demands():
    demands = np.array([(50, 1, 45)] * 3 + [(50, 1, 5)] * 3)
    assert pack_bins(demands, np.array([100, 4, 50])) == [[0, 3], [1, 4], [2, 5]]


def test_assembles_duplicate_rows_and_null_ids_into_padded_sequence(spark):
    docs_df = documents(spark, [(None, "a"), (1, "a"), (1, "a")]).coalesce(1)
    [(_, input_ids, segments)] = rows(
        assemble_sequences(
            pack_examples(docs_df, VOCABULARY, SequenceLimits(8, 8, 8)), 8, pad_id=9
        )
    )
    assert input_ids == ids_to_bytes([*encode_text("a"), 2] * 3 + [9, 9])
    assert [segment[:3] for segment in segments] == [(0, 2, 2), (2, 2, 2), (4, 2, 2)]


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_examples(documents(spark, []), VOCABULARY, SequenceLimits()).count() == 0
    )
