"""Integration tests for the predefined plans and the pipeline on the sample corpus."""

import os
import re
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadbay.llm import plans
from tests.llm.support import split_words
from tests.llm.test_simhash import (
    brute_force_similar_pairs,
    reference_fingerprint,
    reference_connected_components,
)
from tests.support import assert_matches_sql, assert_same_rows, read_rows


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(read_rows(corpus, "documents", "doc_id, text"))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def find_contaminated_ids(corpus, texts):
    items = [item.casefold() for (item,) in read_rows(corpus, "benchmark", "text")]
    casefolded = {doc_id: text.casefold() for doc_id, text in texts.items()}
    return {
        doc_id
        for doc_id, text in casefolded.items()
        if any(item in text for item in items)
    }


def group_near_duplicates(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    return reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints)
    )


def token_rows(doc_ids, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    rows, start = [], 0
    for doc_id in sorted(doc_ids):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        rows.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    return rows


def test_licence_scan_detects_all_notices(spark, corpus, texts):
    expected = {
        key for key, text in texts.items() if re.search("License|rights reserved", text)
    }
    actual = plans.licence_scan(spark, corpus).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id for row in actual if row.has_licence} == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, corpus, texts
):
    scores = plans.language_model_scores(spark, corpus).where("held_out").collect()
    assert {row.doc_id for row in scores} == {
        key for key in texts if assign_fold(key, 7) == 2
    }
    assert fmean(row.score > row.base_score for row in scores) > 0.8


def test_mixture_meets_budget_without_python_udfs(spark, corpus, texts, capsys):
    sampled_df = plans.source_mixture(spark, corpus)
    sampled_df.explain()
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    budget = plans.BUDGET_SHARE * sum(len(split_words(text)) for text in texts.values())
    shares = {
        name: n / budget
        for name, n in sampled_df.groupBy("domain").sum("n_tokens").collect()
    }
    assert shares == pytest.approx(plans.DOMAIN_WEIGHTS, abs=0.02)


def test_adding_shard_moves_rows_only_to_new_shard(spark, corpus, texts):
    actual = plans.jump_shards(spark, corpus).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "key") for key, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_toxicity_recall_and_precision_on_held_out_texts(spark, large_tables):
    labels = dict(read_rows(large_tables, "labels", "doc_id, toxic"))
    scores = plans.toxicity_scores(spark, large_tables).where("held_out").collect()
    assert all(assign_fold(row.doc_id, 4) == 2 for row in scores)
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in scores)
    assert (
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
        and confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.9
    )


def test_quality_results_match_sql_and_labels(spark, corpus):
    result_df = plans.quality_verdicts(spark, corpus)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), corpus, plans.QUALITY_MEASURES_SQL
    )
    passed_by_id = dict(result_df.select("doc_id", "kept").collect())
    labels = read_rows(corpus, "labels", "doc_id, quality")
    assert fmean(passed_by_id[doc_id] == quality for doc_id, quality in labels) > 0.96


def test_archived_pages_match_sql(spark, corpus):
    assert_matches_sql(
        plans.archived_pages(spark, corpus), corpus, plans.ARCHIVED_PAGES_SQL
    )


def test_each_pipeline_stage_consumes_previous_output(
    spark, corpus, texts, monkeypatch
):
    def capture_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            inputs.append([doc_id for (doc_id,) in docs.select("doc_id").collect()])
            return stage(spark, docs, sf_dir)

        return wrapper

    inputs = []
    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result_df = corpus_pipeline.run(spark, corpus)
    all_ids, non_toxic_ids, deduped_ids, clean_ids, sampled_ids = map(set, inputs)

    labels = read_rows(corpus, "labels", "doc_id, toxic")
    assert all_ids == texts.keys() and non_toxic_ids < all_ids
    assert (
        fmean((doc_id not in non_toxic_ids) == toxic for doc_id, toxic in labels) > 0.95
    )
    assert deduped_ids == set(
        group_near_duplicates(
            {doc_id: texts[doc_id] for doc_id in non_toxic_ids}
        ).values()
    )
    assert (
        clean_ids == deduped_ids - find_contaminated_ids(corpus, texts) != deduped_ids
    )
    assert sampled_ids < clean_ids and set(Counter(inputs[-1]).values()) == {1, 2}
    assert_same_rows(result_df, token_rows(inputs[-1], texts))
