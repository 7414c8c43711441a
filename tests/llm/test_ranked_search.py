import math
import random
import re
from collections import Counter

import pytest

from shiftcost.llm import ranked_search as rs
from tests.llm.samples import documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(rows, items, k):
    """Every score by the formula, one pair at a time."""
    docs = [(i, Counter(plain_terms(t))) for i, t, *_ in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n_docs, total = len(docs), sum(n for *_, n in docs)
    held = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c, n in docs:
            m = 100 - 90 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(plain_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_terms_are_split_and_lowered_in_ascii_only():
    text = "".join(map(chr, range(0, 0x300))) + " Émile's Σ_x ٣4 日本\x7fé"
    assert [t.decode() for t in rs.terms_of(text)] == plain_terms(text)
    assert rs.terms_of(None) == []


@pytest.mark.parametrize("cells, block_terms, k", [(8_000_000, 20_000, 10), (2_000, 20_000, 3), (20_000, 40, 4)])
def test_ranking_equals_the_plain_one(spark, monkeypatch, cells, block_terms, k):
    monkeypatch.setattr(rs, "BATCH_CELLS", cells)
    monkeypatch.setattr(rs, "BLOCK_TERMS", block_terms)
    rng = random.Random(cells)
    rows = [(i, prose(rng.choice([1, 5, 30, 200]), i), "s") for i in range(300)]
    rows += [(400 + i, rows[7][1], "s") for i in range(20)] + [(None, rows[7][1], "s"), (900, None, "s"), (901, " .,", "s"), (7, rows[7][1], "s")]
    items = [(i, " ".join(rng.sample(prose(40, i).split(), 12)).upper()) for i in range(25)]
    items += [(25, rows[7][1]), (25, rows[7][1]), (26, None), (27, "..."), (28, "nowhere"), (25, "other " + prose(3, 8)), (None, prose(9, 9))]
    docs = documents(spark, rows, extra=("terms", "item_id")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, rs.best_documents(docs, asked, k).collect()), key=str)
    assert got == plain_ranking(rows, items, k)


def test_empty_tables(spark):
    docs, asked = documents(spark, [(1, "a b", "s")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.best_documents(docs, asked.limit(0)).count() == 0
    assert rs.best_documents(docs.limit(0), asked).count() == 0
    assert rs.best_documents(docs, asked).columns == ["item_id", "rank", "doc_id", "score"]
