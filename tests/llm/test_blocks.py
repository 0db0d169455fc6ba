import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.blocks import TextBlock
from tillbook.llm.hashing import hash_runs, hash_spans, hash_windows

texts = st.lists(st.none() | st.text("aB é\n\x00漢", max_size=30), max_size=8)


@given(texts, st.integers(1, 40))
@settings(database=None, deadline=None)
def test_split_preserves_texts_and_order(texts, max_bytes):
    block = TextBlock.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [text for chunk in block.split(max_bytes) for text in chunk.strings()]
    assert actual == [text or "" for text in texts]


@given(texts)
@settings(database=None, deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    block = TextBlock.of(texts)
    hashes, text_indexes = hash_runs(block, block.in_word())
    words_per_text = [re.findall("[^ \n]+", text or "") for text in texts]
    assert text_indexes.tolist() == [
        i for i, text_words in enumerate(words_per_text) for _ in text_words
    ]
    words = sum(words_per_text, [])
    assert len(set(zip(words, hashes))) == len(set(hashes)) == len(set(words))


@given(st.text("ab", max_size=80), st.integers(1, 30))
@settings(database=None, deadline=None)
def test_window_hashes_match_iff_windows_are_equal(text, width):
    hashes = hash_windows(TextBlock.of([text]).data, width)
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(hashes)) == len(set(windows))


def test_hash_spans_avoids_polynomial_hash_collision_on_thue_morse_strings():
    thue_morse = np.array([n.bit_count() % 2 for n in range(8192)], np.uint8)
    first_hash, second_hash = hash_spans(
        thue_morse + 97, np.array([0, 4096]), np.array([4096, 8192])
    )
    assert first_hash != second_hash
