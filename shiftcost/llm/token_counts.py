"""Token counts per document, tokenizing each distinct pre-token once.

A byte-level tokenizer first splits a text into pre-tokens and then encodes
each on its own, so a document's count is the sum over its pre-tokens. The
corpus is read twice: once for the distinct pre-tokens, which are encoded, and
once for how often each document uses them. Pre-tokens that are frequent in
the corpus, a bounded number, are looked up while a document is read; only the
rare ones are joined by a shuffle. No token ids are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.tokenizers import tokenizer
from shiftcost.session import materialise

# The byte-level split: contractions, words, numbers, other characters and blanks.
PRE_TOKEN = regex.compile(r""" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MAX_FREQUENT = 200_000
MAX_FREQUENT_CHARS = 64
FLUSH_AT = 200_000


def split_special(text: str, special: regex.Pattern | None) -> tuple[list[str], int]:
    """The stretches of text between special tokens, and how many special tokens there are."""
    if special is None:
        return [text], 0
    parts = special.split(text)
    return parts, len(parts) - 1


def special_pattern(vocabulary: str) -> regex.Pattern | None:
    """Matches the vocabulary's added tokens, which count as one token each where a text contains them."""
    added = sorted((t.content for t in tokenizer(vocabulary).get_added_tokens_decoder().values()), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, added))) if added else None


def _pre_tokens(text: str | None, special: regex.Pattern | None) -> tuple[Counter, int]:
    parts, n_special = split_special(text or "", special)
    found: Counter = Counter()
    for part in parts:
        found.update(PRE_TOKEN.findall(part))
    return found, n_special


def distinct_pre_tokens(texts: DataFrame, vocabulary: str) -> DataFrame:
    """(piece, uses, n_tokens) for every distinct pre-token of the single text column, encoded once."""
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = special_pattern(vocabulary)
        uses: Counter = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["piece", "uses"])
        for batch in batches:
            for text in batch.column(0):
                uses.update(_pre_tokens(text.as_py(), special)[0])
                if len(uses) >= FLUSH_AT:
                    yield as_batch()
                    uses.clear()
        yield as_batch()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            encoded = encoder.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            counts = pa.array([len(e) for e in encoded], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["piece", "uses", "n_tokens"])

    return (texts.mapInArrow(count_pieces, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
            .mapInArrow(encode, "piece string, uses long, n_tokens int"))


def frequent_threshold(pieces: DataFrame, most: int = MAX_FREQUENT) -> int:
    """The least power of two such that at most ``most`` pre-tokens are used that often."""
    levels = dict(pieces.groupBy(F.floor(F.log2("uses")).cast("int").alias("level")).count().collect())
    level, total = 63, 0
    while level > 0 and total + levels.get(level - 1, 0) <= most:
        level -= 1
        total += levels.get(level, 0)
    return 2 ** level


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of the whole text.

    Counts equal those of the ``tokenizers`` library for the byte-level
    vocabulary file at path ``vocabulary``, without begin and end tokens. Null texts
    count as empty; rows that repeat a doc_id are counted apart.
    """
    spark = docs.sparkSession
    pieces = materialise(distinct_pre_tokens(docs.select("text"), vocabulary), "token_counts")
    often = (F.col("uses") >= frequent_threshold(pieces)) & (F.length("piece") <= MAX_FREQUENT_CHARS)
    frequent = spark.sparkContext.broadcast({r["piece"]: r["n_tokens"] for r in pieces.where(often).toLocalIterator()})

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with its known tokens, and one per rare pre-token in it.

        ``row`` numbers the documents of the task, which tells rows with the
        same id apart. The document's own row gets a key that no pre-token has.
        """
        known, special = frequent.value, special_pattern(vocabulary)
        row = TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def as_batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 5
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()))],
                ["row", "doc_id", "n_bytes", "piece", "uses"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found, tokens = _pre_tokens(text, special)
                for piece, uses in found.items():
                    n = known.get(piece)
                    if n is None:
                        out.append((row, None, None, piece, uses))
                    else:
                        tokens += n * uses
                out.append((row, doc_id, len(text.encode()), f"{row} ", tokens))
                row += 1
                if len(out) >= FLUSH_AT:
                    yield as_batch()
        yield as_batch()

    used = (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count_known, "row long, doc_id long, n_bytes long, piece string, uses long"))
    rare = pieces.where(~often).select("piece", "n_tokens")
    return (used.join(rare, "piece", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("uses") * F.coalesce("n_tokens", F.lit(1))).alias("n_tokens"))
            .drop("row"))
