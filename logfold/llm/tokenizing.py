"""Encode text as token ids on executors, using a ``tokenizers`` vocabulary file."""

import functools
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are serialized in the binary layout that training code memory-maps.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 500
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-sequence token id.

    Set ``wordwise`` if the tokenizer discards whitespace, so a word's ids do not depend on its
    context. Each word is then encoded once and cached, which is several times faster.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, *, wordwise: bool = False
    ) -> Self:
        """Read the file on the driver; its contents are shipped to executors with their tasks."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, wordwise)


class Encoder:
    """Encodes UTF-8 text, with a bounded word cache held in two compact arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._words = self._word_ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self.vocabulary.wordwise:
            encodings = self._tokenizer.encode_batch_fast(
                _decode_utf8(texts), add_special_tokens=False
            )
            return [ids_to_bytes(encoding.ids) for encoding in encodings]
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _look_up(self, unique_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each word, calling the tokenizer only for cache misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words = self._word_ids = _EMPTY_BINARY_ARRAY
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, batches)])
        self._words, self._word_ids = pa.concat_arrays([self._words, misses]), word_ids
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        encoding = self._tokenizer.encode(
            _decode_utf8(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), ids_to_bytes(encoding.ids))
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _decode_utf8(texts: pa.BinaryArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
