"""From raw documents to a training mix, in stages that each write a table.

A stage takes the session, the documents that the stage before it kept, and the
folder of tables with labels and test items. All stages but the last return
documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcost.llm import decontamination, mixing, near_duplicates, quality_model, secret_scan
from shiftcost.llm.catalog import RANKS
from shiftcost.llm.tokenizers import vocabulary_path
from shiftcost.session import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # Only labelled documents are needed to fit the model.
    known = docs.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = quality_model.fit_on_documents(quality_model.text_features(known, "text", ["doc_id"]), labels)
    return quality_model.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of test items."""
    return decontamination.without_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.mask_documents(docs, vocabulary_path(RANKS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with the number of copies it takes."""
    return mixing.mixture(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_items),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, folder.rstrip("/")), "corpus_pipeline")
    return docs
