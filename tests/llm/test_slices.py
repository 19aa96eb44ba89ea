import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatehouse.llm import slices
from gatehouse.llm.chain import LogisticModel
from gatehouse.llm.language import NUM_FEATURES, LanguageModel
from gatehouse.llm.simhash import _compute_simhash
from gatehouse.llm.toxicity import ToxicityModel
from tests.llm.support import generate_text

# The texts (including invalid UTF-8) and models in this file are synthetic test data.
FRAGMENTS = [
    *map(str.encode, [" ", "  ", "\n", "a", "Rude", "rudeness", "42", "ΟΣ", "…"]),
    b"\xc3",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(b"".join)

CENTROID = (
    np.random.default_rng(0).random((NUM_FEATURES, 1), np.float32) / NUM_FEATURES**0.5
)
LANGUAGES = LanguageModel(np.ones(NUM_FEATURES, np.float32), CENTROID, ["en"], [1.0])
LINK = LogisticModel(-1, np.array([0.1, 0.2, 0.3]), np.empty(0))
TOXICITY = ToxicityModel(("toxic",), {"rude": 0, "ruden-": 1, "ος": 2}, [LINK])

READERS = {
    "word simhash": partial(_compute_simhash, shingle_words=1),
    "shingle simhash": partial(_compute_simhash, shingle_words=4),
    "language": LANGUAGES.nearest,
    "toxicity": lambda text: TOXICITY.probabilities(pa.array([text])).round(12).item(),
}


@given(TEXTS, st.integers(1, 12))
def test_slices_cover_text_without_splitting_words(text, size):
    with patch.object(slices, "SLICE_BYTES", size):
        text_slices = list(slices.iter_text_slices(text))
    assert b"".join(text_slices) == text
    assert [
        word for text_slice in text_slices for word in text_slice.split()
    ] == text.split()


@pytest.mark.parametrize("name", READERS)
@given(text=TEXTS, size=st.integers(1, 12))
def test_result_is_independent_of_slice_size(name, text, size):
    expected = READERS[name](text)
    with patch.object(slices, "SLICE_BYTES", size):
        assert READERS[name](text) == expected


@pytest.mark.parametrize("name", READERS)
def test_peak_memory_is_bounded_for_long_text(name, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 1024)
    text = (generate_text(0, 1000) + " ").encode() * 50
    READERS[name](text[:100])
    tracemalloc.start()
    try:
        READERS[name](text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * len(text)
