"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.words import iter_text_slices

# Word cache size limit per Python worker; evicted words are re-encoded on demand.
_REMEMBERED_BYTES = 24 * 2**20
_BYTES_PER_CALL = 2**17
_WORD_BYTES_PER_CALL = 2**12

_WHITESPACE_PROBE = " It's  2.5\tkm,\r\n\u0301ΟΔΟΣ\v(naïve)\f- a\n\nb !? "

_PUNCTUATION_MARKS = ".,;:!?"
_PLAIN_WORD = f"^[A-Za-z]+[{_PUNCTUATION_MARKS}]?$"


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, padding or truncation.

    If the tokenizer discards whitespace and never merges across it, words can be encoded
    independently. Each distinct word is then encoded once and cached, which is about ten times
    faster. If the tokenizer also lowercases and splits off punctuation, "Word" and "word," both
    reuse the cache entry for "word".
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._bare_model = Tokenizer(self.tokenizer.model)
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        by_word = [
            piece for word in _WHITESPACE_PROBE.split() for piece in self._pieces(word)
        ]
        self.goes_by_word = self._pieces(_WHITESPACE_PROBE) == by_word and all(
            token.split() == [token] for token in added
        )
        self.folds_plain_words = all(
            self._pieces(ascii_letters + suffix)
            == [ascii_letters.lower(), *self._pieces(suffix)]
            for suffix in ["", *_PUNCTUATION_MARKS]
        ) and all(
            token.isascii() and token.strip(ascii_letters + _PUNCTUATION_MARKS)
            for token in added
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's end offset. Null texts have no tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.goes_by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        ids = self._encode_words(words.values)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self.folds_plain_words:
            return self._look_up(words)
        dict_array = words.dictionary_encode()
        lowered = pc.ascii_lower(dict_array.dictionary)
        letters = pc.ascii_rtrim(lowered, _PUNCTUATION_MARKS)
        punctuation = pc.ascii_ltrim(lowered, ascii_letters)
        normalized = pc.binary_join_element_wise(letters, punctuation, " ")
        is_plain = pc.match_substring_regex(dict_array.dictionary, _PLAIN_WORD)
        pieces = pc.ascii_split_whitespace(
            pc.if_else(is_plain, normalized, dict_array.dictionary)
        )
        ids = self._look_up(pieces.values)
        ids_by_word = pa.ListArray.from_arrays(
            ids.offsets.take(pieces.offsets), ids.values
        )
        return ids_by_word.take(dict_array.indices)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        dict_array = words.dictionary_encode()
        matches = pc.index_in(self._words, value_set=dict_array.dictionary)
        slots = np.full(len(dict_array.dictionary), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        # Skip normalization and pre-tokenization for lowercase words that they would not change.
        is_lower = pc.match_substring_regex(
            dict_array.dictionary.take(misses), "^[a-z]+$"
        )
        is_normalized = np.asarray(is_lower, bool) & self.folds_plain_words
        for tokenizer, indices in (self._bare_model, misses[is_normalized]), (
            self.tokenizer,
            misses[~is_normalized],
        ):
            slots[indices] = len(self._words) + np.arange(len(indices))
            self._learn(tokenizer, dict_array.dictionary.take(indices))
        return self._word_ids.take(slots).take(dict_array.indices)

    def _learn(self, tokenizer: Tokenizer, words: pa.Array) -> None:
        id_chunks = [self._word_ids]
        for batch in (
            words[span].to_pylist()
            for span in iter_text_slices(words, _WORD_BYTES_PER_CALL)
        ):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            ).astype(np.int32)
            id_chunks.append(
                pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))
            )
        self._word_ids = pa.concat_arrays(id_chunks)
        self._words = pa.concat_arrays([self._words, words])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], self._word_ids.type)]
        for row_slice in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([enc.ids for enc in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(id_chunks)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the Python worker's cached encoder, so that its tasks share one word cache."""
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
