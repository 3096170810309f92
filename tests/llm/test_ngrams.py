"""N-grams of texts that are longer than one array."""

from collections import Counter

import numpy as np
import pytest

from tablelearn.llm import ngrams


def _counted(text):
    found = Counter()
    for rows, starts, grams in ngrams.hashed_grams([text, "abc", text[:7]], range(1, 5), 20):
        for order, buckets in enumerate(grams):
            for row, part in zip(rows, np.split(buckets, starts[1:])):
                found.update((int(row), order, int(x)) for x in part if x)
    return found


@pytest.mark.parametrize("length", [1, 15, 16, 17, 19, 33, 64, 100])
def test_no_window_is_lost_between_arrays(monkeypatch, length):
    text = "".join(np.random.default_rng(length).choice(list("abcd "), length))
    whole = _counted(text)
    monkeypatch.setattr(ngrams, "CHUNK", 16)
    assert _counted(text) == whole
