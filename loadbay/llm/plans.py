"""Predefined plans that run each corpus operator on a full table with default settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
Where possible, a DuckDB reference query is defined next to the plan, and tests compare the results.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.llm import warc
from loadbay.llm.decontamination import flag_contaminated
from loadbay.llm.language_model import score_texts
from loadbay.llm.licences import common_licences, scan_licences
from loadbay.llm.mixing import MixtureLevel, Mixture, count_words
from loadbay.llm.quality import clean_documents
from loadbay.llm.selection import in_fold
from loadbay.llm.sharding import assign_shards, compute_shard
from loadbay.llm.simhash import fingerprint_to_hex, near_duplicate_groups
from loadbay.llm.token_files import read_token_files, write_token_files
from loadbay.llm.toxicity import ToxicityModel, train_toxicity
from loadbay.plans.tables import read_table
from loadbay.storage import ScratchSpace

N_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "science": ["src10", "src11"],
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences that match each document's full text or one of its lines."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), common_licences(spark)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), in_fold(2, 7))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the training mixture."""
    return training_mixture(read_table(spark, data_dir, "documents")).picks()


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(metadata_df, "doc_id", N_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", compute_shard(sharded_df, "doc_id", N_SHARDS + 1)
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token files and a checksum of its token ids."""
    return write_and_describe_tokens(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a quarter of the corpus out of training."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = toxicity_model(docs_df, labels_df).score(docs_df)
    return scores_df.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the match."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs_df, benchmark_df)


QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and cleaned text length."""
    cleaned_df = clean_documents(read_table(spark, data_dir, "documents"))
    return cleaned_df.withColumn("clean_chars", F.length("clean_text")).drop(
        "clean_text"
    )


# Every five hexadecimal digits are encoded as four Base32 characters.
ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digits, 1 + n // 4 * 5, 5))::INTEGER >> (15 - n % 4 * 5)) & 31)
       ] FOR n IN range(32)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM hashed
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's metadata."""
    archive_dir = ScratchSpace(spark).path()
    records_df = warc.build_page_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.deduplicate(records_df), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop(
        "record_id", "url"
    )


def toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train on all but the held-out quarter, using non-toxic labels only to estimate the prior."""
    train_labels_df = labels_df.filter(~in_fold(2, 4))
    is_toxic = F.col("toxic") == 1
    prior = train_labels_df.select(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity(
        docs_df.filter(~in_fold(2, 4)), train_labels_df.filter(is_toxic), prior
    )


def training_mixture(docs_df: DataFrame) -> Mixture:
    """Build the configured training mixture, using word counts as token counts."""
    domain_cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel("domain", F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", F.col("source")),
    ]
    return Mixture(
        docs_df, levels, count_words("text"), share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def write_and_describe_tokens(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files (to a scratch directory by default) and return per-document metadata."""
    spark = docs_df.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    output_dir = output_dir or ScratchSpace(spark).path()
    write_token_files(
        docs_df, output_dir, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
