"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import create_local_df

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block budget cell digest epoch fingerprint held_out item_id level_0 lines n_tokens payload "
    "rank row row_pos score tie toxic weight _lane _sort_part"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


LONG_TEXT = generate_text(random.Random(0), 250_000)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "ONE two"),
    (6, "ÉTÉ été  x \x00 \U0001f4e6 Straße\n\n<|endoftext|>"),
    (7, "a b c d e f a b c d e.\nsame #line\nsame #line\n \n "),
    (7, "a b c d e f a b c d e.\nsame #line\nsame #line\n \n "),
    (None, "a text without an id"),
    (-(2**63), "x" * 5000),
    (2**63 - 1, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: list, schema="doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding unrelated columns with conflicting names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_local_df(spark, rows, schema).withColumns(extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())
