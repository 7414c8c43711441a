import random

import numpy as np

from shiftcost.llm import periodic_runs as pr
from tests.llm.samples import documents, prose


def plain_runs(words):
    """Every maximal stretch for every period, keeping the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def looping(rng, size):
    """Made-up text that loops: random letters with repeated stretches, some of them nested."""
    words = []
    while len(words) < size:
        piece = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            piece = piece * rng.randint(2, 4) + [rng.choice("abcd")]
        words += piece * rng.choice([1, 1, 2, 3, 5, 9]) + piece[:rng.randint(0, len(piece))]
    return words


def test_runs_equal_the_plain_search():
    rng = random.Random(5)
    texts = [looping(rng, rng.randint(1, 150)) for _ in range(400)]
    texts += [["a"] * n for n in (1, 23, 24, 25, 500)] + [["a", "b"] * 12, ["a", "b"] * 11 + ["a"], list("abcdefgh") * 3, list("abcdefghi") * 3, []]
    together = pr.runs_of_texts(texts)
    for i, words in enumerate(texts):
        want = plain_runs(words)
        assert together.get(i, []) == want, words
        numbers = np.array([ord(w) for w in words], np.int64)
        assert pr.find_runs(numbers) == want
    assert sum(map(len, together.values())) > 200


def test_one_long_loop_is_found_quickly():
    words = prose(700, 1).split() + ["x", "y", "x"] * 60_000 + prose(50, 2).split()
    assert pr.runs_of_texts([words]) == {0: [(700, 180_000, 3)]}


def test_rows_keep_their_texts_and_lose_repeats(spark, monkeypatch):
    monkeypatch.setattr(pr, "BLOCK_WORDS", 300)
    loop = "on and on we go " * 9
    rows = [(1, f"start\t{loop}\n stop", "s"), (1, f"start\t{loop}\n stop", "s"), (2, None, "s"), (3, "", "s"), (4, " \n", "s"),
            (None, loop, "s"), (5, prose(5000, 3), "s"), (6, "a\x1cb c d", "s")]
    got = pr.periodic_runs(documents(spark, rows, extra=("runs", "words"))).collect()
    assert got[0] == got[1] and [tuple(r) for r in got[0].runs] == [(1, 45, 5)]
    assert got[0].collapsed == "start on and on we go stop" and got[0].n_words == 47
    assert [(r.doc_id, r.n_words, r.runs, r.collapsed) for r in got[2:5]] == [(i, 0, [], "") for i in (2, 3, 4)]
    assert got[5].doc_id is None and got[5].collapsed == "on and on we go"
    assert got[6].collapsed == rows[6][1] and got[7].n_words == 2
    assert pr.periodic_runs(documents(spark, rows).limit(0)).count() == 0
