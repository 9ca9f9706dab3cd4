"""Test peak task memory on a very long synthetic text, and that block size does not affect results."""

from __future__ import annotations

import tracemalloc
from collections import deque
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from basinrank.llm import (
    arrays,
    decontamination,
    language_id,
    language_model,
    minhash,
    quality,
    substrings,
    toxicity,
)
from basinrank.llm.log_bilinear import Network, TrainingConfig
from basinrank.llm.text import Words
from tests.llm.corpora import LONG_TEXT, generate_text

EMPTY_BLOOM_FILTER = pa.table({"word": [0], "bits": [0]})
LEXICON = language_model.Lexicon(pd.Index([0]), np.ones(1), 0)
UNITS = np.ones(512)
KERNELS = {
    "quality": lambda batches: (
        quality._extract_surface_features(batch["text"].to_pylist())
        for batch in batches
    ),
    "likelihood": partial(
        language_model._score_texts,
        LEXICON,
        UNITS,
        Network.initial(UNITS, TrainingConfig()),
    ),
    "minhash": partial(minhash._compute_sketches, minhash.MinHash()),
    "language": partial(
        language_id._predict_languages, {"xx": ["xx"]}, [], np.empty((0, 2**12))
    ),
    "passages": partial(substrings._emit_minimisers, 50, 12),
    "leaks": partial(
        decontamination._document_windows,
        decontamination.MatchConfig(),
        [8],
        1,
        EMPTY_BLOOM_FILTER,
    ),
    "toxicity": toxicity.NgramFeatures((4, 6, 8), np.arange(9), np.ones(9)).present,
}


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_is_bounded_for_very_long_text(name):
    text = "\n".join([LONG_TEXT] * 14).encode()
    batch = pa.record_batch({"doc_id": [0], "owner": [0], "start": [0], "text": [text]})
    tracemalloc.start()
    try:
        deque(KERNELS[name](iter([batch])), maxlen=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(text) > 16e6 and peak_bytes < 200e6


def test_hashes_are_independent_of_block_size(monkeypatch):
    words = Words.of([generate_text(0, 100).encode(), b"", "é".encode() * 50])
    expected = arrays.rolling_reduce(words.hashes(), 5)
    monkeypatch.setattr("basinrank.llm.text._SPAN_BLOCK", 7)
    monkeypatch.setattr(arrays, "_SLIDE_BLOCK", 8)
    np.testing.assert_array_equal(arrays.rolling_reduce(words.hashes(), 5), expected)
