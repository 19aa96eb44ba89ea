"""Encode batches of texts as token ids within a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# The cache plus a batch's new words stays below 2**20, where Arrow's hash table would grow 4x.
WORD_CACHE_SIZE = 850_000

_PROBE_TEXT = "It's  a Test,\n\n\tof 12 345 ( wörter )! \u0301x\x0b\x0c\r end "
_WORD_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Many tokenizers discard whitespace and tokenize each word independently. For these, each
    distinct word is encoded once and cached, which is several times faster. A probe text detects
    this behaviour; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._ids = self._whole([])
        self._divider = self._whole([_WORD_SEPARATOR]).values.to_pylist()
        per_word_ids = self._whole(_PROBE_TEXT.split()).values
        self.by_word = (
            len(self._divider) == 1
            and per_word_ids == self._whole([_PROBE_TEXT]).values
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. Texts must not be null."""
        encoded = (
            self._by_word(texts) if self.by_word else self._whole(texts.to_pylist())
        )
        pa.default_memory_pool().release_unused()
        ids = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        return [ids[start:end] for start, end in pairwise(encoded.offsets.to_numpy())]

    def _whole(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        # Put cached words first so they keep their dictionary indices and new words are appended.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        num_cached = len(self._words)
        words = dict_encoded.dictionary
        uncached_batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(num_cached, len(words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._each, uncached_batches)])
        # Cache the words seen first, as they tend to be the most frequent.
        self._words, self._ids = words[: self._cached_words], ids[: self._cached_words]
        tokens = ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_lists.offsets), tokens.values
        )

    def _each(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, since per-call overhead costs as much as a word."""
        word_list = words.to_pylist()
        ids = self._whole(
            [f" {_WORD_SEPARATOR} ".join(["", *word_list, ""])]
        ).values.to_numpy()
        separator_positions = np.flatnonzero(ids == self._divider[0])
        if len(separator_positions) != len(word_list) + 1:
            return self._whole(word_list)
        offsets = separator_positions - np.arange(len(separator_positions))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))
