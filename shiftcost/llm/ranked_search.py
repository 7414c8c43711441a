"""The best documents for each of many search texts, ranked by the words they share.

Scores follow the BM25 family in whole numbers, so that every run ranks alike. All
search texts are searched together by two trees. A node of one tree holds some search
texts and their terms; a node of the other holds some documents and, for every term,
the highest contribution that any of them gets from it. The sum of these over a
node's terms bounds the score of every pair below the two nodes. Pairs of nodes that
cannot reach the weakest of the best scores found so far are left out together,
so the ranking is exact.

Documents are read once for the terms that search texts use. What is kept of them
is searched in batches of bounded size, each of which becomes a tree of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.session import materialise

# Letters, digits and all that is not ASCII belong to terms; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LENGTH_PERCENT = 90
# Search texts with about so many terms are searched together; more take further passes over the documents.
BLOCK_TERMS = 20_000
# Terms read before they are counted, and cells of a batch's table of documents and terms.
READ_TERMS = 1_000_000
BATCH_CELLS = 2_000_000
FAN_OUT = 8
NO_DOC = np.iinfo(np.int64).max
POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """All terms of the whole text in UTF-8, in order and with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass(frozen=True)
class ItemNode:
    """Some search texts, by number, and all their terms; a single one has no children."""

    items: list[int]
    terms: np.ndarray
    children: list[ItemNode] = field(default_factory=list)


def item_tree(terms: dict[int, np.ndarray]) -> ItemNode:
    """A tree over search texts, given the terms of each; those that share terms come together."""
    def node(items: list[int]) -> ItemNode:
        union = np.unique(np.concatenate([terms[i] for i in items]))
        if len(items) == 1:
            return ItemNode(items, union)
        uses = Counter(term for i in items for term in terms[i].tolist())
        half = len(items) // 2
        shared = min(uses, key=lambda term: (abs(uses[term] - half), term))
        items = sorted(items, key=lambda i: (shared not in terms[i], i))
        cut = uses[shared] if half <= 2 * uses[shared] <= 3 * half else half
        return ItemNode(items, union, [node(items[:cut]), node(items[cut:])])

    return node(sorted(terms))


class BestDocuments:
    """The k best documents of each search text so far: highest score first, then least id."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.ids = [np.empty(0, np.int64)] * items
        self.scores = [np.empty(0)] * items
        # Scores from which on a document can still enter; without a positive score none does.
        self.weakest = np.ones(items)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[item], ids]), np.concatenate([self.scores[item], scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[item], self.scores[item] = ids[order], scores[order]
        if len(order) == self.k:
            self.weakest[item] = self.scores[item][-1]

    def search(self, root: ItemNode, ids: np.ndarray, table: np.ndarray) -> None:
        """Search documents, given what each (row) gets from each term (column)."""
        order = np.argsort(table.argmax(axis=1), kind="stable")  # documents with the same best term side by side
        ids, levels = ids[order], [table[order]]
        while len(levels[-1]) > FAN_OUT:
            below = levels[-1]
            levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN_OUT), axis=0))

        self._visit(root, ids, levels, len(levels) - 1, np.arange(len(levels[-1])))

    def _visit(self, node: ItemNode, ids: np.ndarray, levels: list[np.ndarray], level: int, rows: np.ndarray) -> None:
        """Follow the pairs of ``node`` and the document nodes ``rows`` of a level that can still reach the best."""
        bounds = levels[level][np.ix_(rows, node.terms)].sum(axis=1)
        reach = bounds >= self.weakest[node.items].min()
        rows = rows[reach]
        if not len(rows):
            return
        # Search texts are told apart first: bounds of a single one are close, and few nodes of documents are open yet.
        for child in node.children:
            self._visit(child, ids, levels, level, rows)
        if not node.children and level == 0:
            self.add(node.items[0], ids[rows], bounds[reach])
        elif not node.children:
            below = (rows[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            self._visit(node, ids, levels, level - 1, below[below < len(levels[level - 1])])


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def contributions(counts: np.ndarray, sizes: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What terms that occur ``counts`` times in documents of ``sizes`` terms add to a score, before their weight."""
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def _lists(values: np.ndarray, row_of: np.ndarray, rows: int) -> pa.ListArray:
    """``values``, ordered by row, as one list per row."""
    ends = np.searchsorted(row_of, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` with any term: doc_id, n_terms, and how often it has each of the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = shared.value, len(shared.value)
        ids, sizes, rows, found, read = [], [], [], [], 0

        def result() -> pa.RecordBatch:
            row_of = np.repeat(np.arange(len(rows)), list(map(len, rows)))
            keys, counts = np.unique(row_of * width + np.fromiter((t for row in rows for t in row), np.int64), return_counts=True)
            row_of, terms = np.divmod(keys, width)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _lists(terms, row_of, len(ids)),
                 _lists(counts, row_of, len(ids))], ["doc_id", "n_terms", "terms", "counts"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                ids.append(doc_id)
                sizes.append(len(terms))
                rows.append([number for term in terms if (number := known.get(term)) is not None])
                read += len(terms)
                if read >= READ_TERMS:
                    yield result()
                    ids, sizes, rows, read = [], [], [], 0
        if ids:
            yield result()

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(count, POSTINGS)


def documents_holding(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each numbered term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["term", "documents"])

    held = np.zeros(n_terms, np.int64)
    for term, documents in (postings.select("terms").mapInArrow(count, "term long, documents long")
                            .groupBy("term").agg(F.sum("documents")).collect()):
        held[term] = documents
    return held


def _search_block(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    """item_id, rank, doc_id and score for search texts that are few enough to be held in every task."""
    words = [set(terms_of(text)) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    postings = materialise(term_counts(docs, numbers), "ranked_search")
    documents, all_terms = postings.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.array([term_weight(documents, int(n)) for n in documents_holding(postings, len(numbers))], np.int64)
    terms = {i: np.array(sorted(map(numbers.get, held)), np.int64) for i, held in enumerate(words)}
    plan = docs.sparkSession.sparkContext.broadcast((item_tree(terms), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, weight = plan.value
        best, step = BestDocuments(len(terms), k), max(1, BATCH_CELLS // len(weight))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                of_doc, counts = (np.asarray(batch.column(i).flatten(), np.int64) for i in (2, 3))
                lengths = np.asarray(batch.column(2).value_lengths(), np.int64)
                row, sizes = np.repeat(np.arange(len(lengths)), lengths), np.asarray(batch.column(1), np.int64)
                # Doubles hold these whole numbers and their sums exactly.
                table = np.zeros((len(lengths), len(weight)))
                table[row, of_doc] = weight[of_doc] * contributions(counts, sizes[row], documents, all_terms)
                best.search(root, np.asarray(batch.column(0).fill_null(NO_DOC)), table)
        item = np.repeat(np.arange(len(terms)), list(map(len, best.ids)))
        ids = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(ids, mask=ids == NO_DOC), pa.array(np.concatenate(best.scores).astype(np.int64))],
            ["item", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = postings.mapInArrow(search, "item long, doc_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return best.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for every text of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones go by doc_id, null last. Texts that are null or without
    terms find nothing and are not found. Repeated rows of ``docs`` are ranked apart. A repeated
    row of ``items`` is searched once; different texts with one item_id are ranked apart.
    """
    asked = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    # A term takes about eight bytes with the blank behind it.
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // (8 * BLOCK_TERMS)))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = []
    for block in range(n_blocks):
        held = [(r.item_id, r.text) for r in asked.where(block_of == block).collect() if terms_of(r.text)]
        if held:
            found.append(_search_block(docs, sorted(held, key=str), k))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found, empty)
