"""Quality filtering: remove non-prose lines, then apply document-level checks.

Articles surrounded by boilerplate keep their content, while mostly boilerplate pages are rejected.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.tasks import select_texts
from loadbay.llm.words import (
    WORD,
    Words,
    extend_hash,
    concat_ranges,
    run_sums,
    iter_text_slices,
)
from loadbay.tasks import distribute_package

# Phrases that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this on",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Common button and link labels.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]{0,3}(?!\S)|[。！？]|:\s*+$"""
_MARK_RUN = r"[!?#$%&*<>=~^_|]{2,}+"
_MENU_SEPARATOR = r" [|>»›•·](?= )"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    max_menu_separators: int = 1
    max_mark_runs_per_100_chars: float = 4.0
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes.

        ``navigation``: the line is a menu or button label. ``boilerplate``: it is short and
        contains a boilerplate phrase. ``punctuation``: it has no sentence-ending punctuation, or
        too many runs of consecutive symbols.
        """
        is_navigation = (
            _count(line, _MENU_SEPARATOR) > self.max_menu_separators
        ) | line.rlike(rf"^\W*+{_phrases_to_regex(self.navigation_lines)}\W*+$")
        is_boilerplate = (F.length(line) <= self.max_boilerplate_chars) & line.rlike(
            _phrases_to_regex(self.boilerplate_phrases)
        )
        allowed_runs = F.greatest(
            F.length(line) * self.max_mark_runs_per_100_chars / 100, F.lit(1)
        )
        has_bad_punctuation = ~line.rlike(_SENTENCE_END) | (
            _count(line, _MARK_RUN) > allowed_runs
        )
        return (
            F.when(is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(has_bad_punctuation, "punctuation")
        )


def clean_documents(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines and return ``doc_id``, quality metrics, ``kept`` and ``clean_text``.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (duplicates of an earlier line), ``n_repeat_words`` (words in repeated 5-grams) and
    ``base_failed`` (too few words or too much repetition).

    Cleaning metrics: the number of lines removed by each rule, and ``lost_share``, the fraction of
    line characters removed. ``kept`` is true unless ``base_failed`` is true or ``lost_share`` is
    strictly greater than ``max_lost_share``.

    Blank lines are dropped without affecting the metrics. Null text is treated as empty, has a
    ``lost_share`` of 0 and is not kept. Each input row produces one output row, regardless of text
    length, duplicates or null ids. Other columns are not read. Empty input produces empty output.
    """
    distribute_package(docs_df.sparkSession)
    word_stats_udf = F.arrow_udf(
        _compute_word_stats, "n_words long, word_chars long, n_repeat_words long"
    )
    text = F.coalesce("text", F.lit(""))
    split_df = select_texts(docs_df).select(
        "doc_id",
        word_stats_udf("text").alias("words"),
        _count(text, _SYMBOL).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    # Rule results and cleaned lines are reused, so wrap them in a generator to evaluate them once.
    # With a plain projection, predicate pushdown would copy the expressions into later filters.
    flagged_df = split_df.withColumn(
        "broken", F.explode(F.array(F.transform("lines", rules.broken_by)))
    )
    passing_lines = F.filter(
        "lines", lambda _, line_no: F.col("broken")[line_no].isNull()
    )
    cleaned_df = flagged_df.withColumn("passing", F.explode(F.array(passing_lines)))

    n_chars, n_clean_chars = (
        F.length(F.array_join(name, "")) for name in ("lines", "passing")
    )
    removed_fraction = (n_chars - n_clean_chars) / F.greatest(n_chars, F.lit(1))
    base_failed = (F.col("words.n_words") < rules.min_words) | (
        100 * F.col("words.n_repeat_words")
        > rules.max_repeat_percent * F.col("words.n_words")
    )
    return cleaned_df.select(
        "doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        "words.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        *(
            _count_violating_lines(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        ),
        removed_fraction.alias("lost_share"),
        F.array_join("passing", "\n").alias("clean_text"),
    )


def _count_violating_lines(rule: str) -> Column:
    return F.size(F.filter("broken", lambda violation: violation == rule)).alias(
        f"n_{rule}_lines"
    )


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    stats = [np.empty((3, 0), np.int64)]
    for text_slice in iter_text_slices(texts):
        words = Words.split(texts[text_slice])
        # Count characters as UTF-8 non-continuation bytes, minus each word's trailing space.
        is_char_start = np.frombuffer(words.data, np.int8) >= -64
        text_starts = np.append(words.starts, len(words.data))[words.bounds]
        word_chars = run_sums(is_char_start, text_starts) - words.counts
        stats.append(
            [words.counts, word_chars, run_sums(_is_repeated(words), words.bounds)]
        )
    field_names = ["n_words", "word_chars", "n_repeat_words"]
    return pa.StructArray.from_arrays(list(np.concatenate(stats, axis=1)), field_names)


def _is_repeated(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a 5-gram repeated within the same text."""
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    )
    word_hashes = words.hashes()
    ngram_hashes = words.owners.astype(np.uint64)
    for offset in range(_REPEAT_WINDOW):
        ngram_hashes = extend_hash(ngram_hashes, np.roll(word_hashes, -offset))
    repeat_starts = starts[pd.Index(ngram_hashes[starts]).duplicated(keep=False)]
    repeat_mask = np.zeros(len(word_hashes), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return repeat_mask
