import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.words import Words, hash_spans, iter_text_slices
from tests.llm.support import lowered_words

TEXTS = st.lists(st.none() | st.text(" \t\n\x1caZÉ ") | st.text(), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    decoded = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(texts, pa.string()), lower=True)
    assert to_word_lists(words) == list(map(lowered_words, texts))


def test_normalization_ignores_case_unicode_form_and_punctuation():
    texts = pa.array(["«Straße»—ÉTÉ, ﬁn_2!", None, "?!"])
    assert to_word_lists(Words.folded(texts)) == [
        ["strasse", "été", "fin", "2"],
        [],
        [],
    ]


def test_hash_spans_matches_xxhash_across_span_lengths():
    data = np.random.default_rng(0).bytes(40_100)
    lengths = np.arange(40_000) % 70
    starts = np.arange(len(lengths))
    expected = [
        xxhash.xxh64_intdigest(data[i : i + n], 42) for i, n in zip(starts, lengths)
    ]
    assert hash_spans(data, starts, starts + lengths).tolist() == expected


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None)
def test_slices_cover_every_text_once(texts, max_bytes):
    parts = [
        texts[part]
        for part in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(parts) and sum(parts, []) == texts
