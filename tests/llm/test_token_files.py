import io
import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.errors import TargetExistsError
from loadbay.llm import tokenizing
from loadbay.llm.elias_fano import EliasFano
from loadbay.llm.token_files import TokenPart, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 300),
)
@settings(deadline=None)
def test_elias_fano_round_trips_sorted_values(numbers, n_copies):
    values = sorted(numbers * n_copies)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(0, len(values)).tolist() == values
    for i in range(0, len(values), 127):
        assert encoded.select(i).tolist() == [values[i]]


def test_encoded_offsets_are_near_theoretical_minimum_size():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < np.log2(1000) + 2.2


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(Tokenizer.from_file(vocabulary()).to_str())


@given(texts=st.lists(st.text() | st.text(" \t\x1c\x85\xa0'sΣİ1.́"), min_size=1))
@settings(deadline=None)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.goes_by_word
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
        ids, ends = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("name", "end"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_contain_all_documents_sorted_by_id(
    spark, tmp_path, tiny_splits, name, end
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    rows = [*EDGE_CASE_DOCS[:-1], (2**63 - 1, "ab " * 200_000)]
    rows += [
        (doc_id, generate_text(rng, 2)) for doc_id in rng.sample(range(10, 10**6), 1500)
    ]
    documents(spark, rows).write.parquet(
        input_path := str(tmp_path / "docs"), compression="zstd"
    )
    output_dir = tmp_path / "tokens 100%"
    write_token_files(
        spark.read.parquet(input_path), str(output_dir), vocabulary(name), end
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    expected = [[*encoding.ids, end] for encoding in encodings]
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    files = sorted(output_dir.glob("*.ids"))
    all_tokens = np.concatenate(
        [np.fromfile(file, "<u2" if end == 1 else "<u4") for file in files]
    )
    assert len(files) > 1 and all_tokens.tolist() == [
        token for ids in expected for token in ids
    ]
    last_part = TokenPart.open(files[-1].with_suffix("").as_uri())
    assert last_part[len(last_part) - 1].tolist() == expected[-1]


def test_writes_empty_corpus_and_rejects_existing_target(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary(), 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(TargetExistsError):
        write_token_files(documents(spark, []), str(tmp_path), vocabulary(), 1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_case_and_punctuation_encoding_matches_tokenizer(name):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    fragments = [
        "word",
        "Word",
        "WORD",
        "'s",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *".,;:!?",
    ]
    fragments += "   \n\x1c\xa0\u0301éİΣ7"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.folds_plain_words == (name == "word_bpe_49k.json")
    for batch in [""], texts[:1000], texts:
        ids, ends = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected
