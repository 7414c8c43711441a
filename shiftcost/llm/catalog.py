"""Ready-to-run text preparation jobs over a folder of tables.

Each function takes a session and a folder with ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``conversations.parquet`` and
``pages.parquet`` and works on the whole of the tables it reads. Vocabulary
files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm import (decontamination, mixing, near_duplicates, page_text, perspectives, quality_model, quality_rules,
                           ranked_search, secret_scan, token_counts, token_files)
from shiftcost.llm.tokenizers import vocabulary_path
from shiftcost.session import materialise, new_run_dir

RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = secret_scan.secret_findings(F.col("text"), vocabulary_path(RANKS))
    return (_table(spark, folder, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", "found.base_sha256", "found.spans",
                    "found.n_random"))


def duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text, and whether fixed limits and learned rules keep it."""
    statistics = materialise(quality_rules.text_statistics(_table(spark, folder, "documents")), "rule_verdicts")
    rules = quality_rules.learn_rules(statistics, _table(spark, folder, "labels"))
    return quality_rules.apply_rules(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text from each participant's point of view."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page with its layout."""
    return page_text.render_pages(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of test items."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    features = materialise(quality_model.text_features(_table(spark, folder, "documents"), "text", ["doc_id"]), "quality_scores")
    model = quality_model.fit_on_documents(features, _table(spark, folder, "labels"))
    return quality_model.score_documents(features, model)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the corpus' flat files, with a checksum of the ids read back."""
    path = new_run_dir(spark, "token_files") + "/tokens"
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary_path(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each test item."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
