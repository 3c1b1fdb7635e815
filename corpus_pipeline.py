"""Pipeline that converts raw documents into token files for training.

Each stage consumes the previous stage's output. Results are materialized as Parquet between
stages, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm import plans
from loadbay.llm.decontamination import drop_contaminated
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.plans.tables import read_table
from loadbay.storage import ScratchSpace, releasing_shuffles

# Path of a new output folder for token files. If unset, they last only until the application ends.
OUTPUT_SETTING = "spark.loadbay.tokens.folder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on documents labeled as toxic and drop the documents it flags."""
    return plans.toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the training data mixture. A document used in two epochs appears twice."""
    return plans.training_mixture(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location within them."""
    return plans.write_and_describe_tokens(docs, spark.conf.get(OUTPUT_SETTING, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = scratch.keep(stage_df)
    return docs
