"""Tests that the word cache avoids repeated encoding without changing token IDs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import word_cache
from shelfscope.llm.arrays import to_byte_buffers


class CodePointTokenizer(word_cache.CachingEncoder):
    """Test tokenizer that encodes each character as its code point and records cache misses."""

    def __init__(self):
        super().__init__()
        self.asked = []

    def encode(self, text):
        data, offsets = to_byte_buffers(pa.array([text]))
        return self._encode_by_words(data, offsets, data == ord(" "))[0].tolist()

    def _encode_words(self, words):
        self.asked += words.to_pylist()
        return pa.array(
            [word.encode("utf-32-le") for word in words.to_pylist()], pa.binary()
        )


def test_caches_short_words_but_not_long_words():
    encoder = CodePointTokenizer()
    long_word = " " + "x" * 100
    for text in (" one two one" + long_word, "", " two three" + long_word):
        encoder.encode(text)
    assert encoder.asked == [" one", " two", long_word, " three", long_word]


@pytest.mark.parametrize("max_words", [4, 50, 10_000])
@pytest.mark.parametrize("all_collide", [False, True])
def test_full_cache_and_hash_collisions_do_not_affect_token_ids(
    monkeypatch, max_words, all_collide
):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", max_words)
    if all_collide:
        monkeypatch.setattr(
            word_cache, "_hashes_of", lambda words: np.zeros(len(words), np.int64)
        )
    encoder = CodePointTokenizer()
    rng = random.Random(0)
    for _ in range(60):
        fragments = rng.choices(
            ["a", "b", "é", "\0", " ", " ", "x" * 47], k=rng.randrange(200)
        )
        text = "".join(fragments)
        assert encoder.encode(text) == [ord(character) for character in text]
