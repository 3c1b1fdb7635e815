"""Licence detection by hashing canonicalized text.

Copies of a licence can differ in case, punctuation, line breaks, list markers, copyright lines and
spelling without changing its terms. Normalizing these gives equivalent texts the same digest, so a
scan is a single hash join regardless of the number of known licences. Texts with modified wording
intentionally do not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import create_local_df
from loadbay.llm.licence_texts import DIGESTS, known_licence_texts
from loadbay.llm.tasks import select_texts
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace

# Word stems that the SPDX matching guidelines treat as equivalent, mapped from variant to
# canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "emphasise": "emphasize",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "maximis": "maximiz",
    "modell": "model",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "signall": "signal",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol or year, so a wrapped line starting with "copyright notice" is kept.
# Strip at most 120 characters after it, to avoid hiding extra licence terms on the same line.
_COPYRIGHT_LINE = (
    r"(?:portions )?(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)\h*\d{4}).{0,120}"
    r"(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_IGNORED = rf"\n[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_PUNCTUATION = r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]"


def common_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``digest`` for the built-in licences and notices."""
    digests_df = licence_digests(
        create_local_df(spark, known_licence_texts(), "licence string, text string")
    )
    return digests_df.union(
        create_local_df(spark, DIGESTS, "licence string, digest string")
    )


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Return ``licence`` and ``digest`` for a directory of SPDX-style ``<licence>.txt`` files."""
    files_df = spark.read.text(licence_dir, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return licence_digests(
        files_df.select(licence.alias("licence"), F.col("value").alias("text"))
    )


def licence_digests(texts_df: DataFrame) -> DataFrame:
    """Return ``licence`` and ``digest`` for each row with a non-null ``licence`` and ``text``."""
    return _canonicalize_text(texts_df.select("licence", "text").dropna()).select(
        "licence", "digest"
    )


def scan_licences(docs_df: DataFrame, licences_df: DataFrame) -> DataFrame:
    """Detect known licences in each document.

    ``licences_df`` must have ``licence`` and ``digest`` columns. Returns ``doc_id``, ``digest``,
    ``text_licence``, ``licences`` and ``has_licence``. ``digest`` is the SHA-256 of the full
    canonical text, and ``text_licence`` is the licence with that digest, if any. ``licences`` is
    a sorted array of that licence and any whose notice matches an entire line.

    Null text is treated as empty and never matches. Results are deduplicated by id (including
    null) and digest. If known licences share a digest, the alphabetically first is used; entries
    with a null licence or no words are ignored. Other columns are not read, and there is no limit
    on text length.
    """
    lines = F.split("canonical", "\n")
    digests_df = _canonicalize_text(select_texts(docs_df)).select(
        "doc_id",
        "digest",
        F.posexplode(
            F.array_prepend(F.transform(lines, _digest), F.col("digest"))
        ).alias("line_no", "unit"),
    )
    joined_df = join_lookup(
        digests_df, _materialize_digests(licences_df).toDF("unit", "licence"), ["unit"]
    )
    is_full_text = F.col("line_no") == 0
    return (
        joined_df.filter(is_full_text | F.col("licence").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("licence"))).alias("text_licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
        .withColumn("has_licence", F.size("licences") > 0)
    )


def _materialize_digests(licences_df: DataFrame) -> DataFrame:
    non_null_df = licences_df.select("licence", "digest").dropna()
    digests_df = non_null_df.groupBy("digest").agg(F.min("licence").alias("licence"))
    return (
        ScratchSpace(licences_df.sparkSession)
        .keep(digests_df)
        .filter(F.col("digest") != _digest(F.lit("")))
    )


def _canonicalize_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``canonical`` (letters, digits and newlines only) and ``digest``."""
    lowercased = F.lower(F.concat_ws("\n", F.lit(""), "text"))
    stripped = F.replace(
        F.regexp_replace(lowercased, _IGNORED, "\n"), F.lit("&"), F.lit(" and ")
    )
    cleaned_df = df.withColumn("text", F.regexp_replace(stripped, _PUNCTUATION, " "))

    # Most texts have no spelling variants, so one regex check lets them skip all the replacements.
    normalized = text = F.col("text")
    for variant, replacement in SPELLINGS.items():
        pattern = r"(?<!\S)" + variant.replace(" ", r"\s+")
        normalized = F.regexp_replace(normalized, pattern, replacement)
    has_variant = text.rlike(r"\s(?:" + "|".join(SPELLINGS).replace(" ", r"\s+") + ")")
    canonical = F.replace(F.when(has_variant, normalized).otherwise(text), F.lit(" "))
    return (
        cleaned_df.withColumn("canonical", canonical)
        .withColumn("digest", _digest(F.replace("canonical", F.lit("\n"))))
        .drop("text")
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)
