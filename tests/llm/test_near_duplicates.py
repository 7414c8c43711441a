import numpy as np

from shiftcost.llm import near_duplicates as nd
from tests.llm.samples import documents, edited, prose


def test_signatures_estimate_weighted_similarity():
    off = []
    for seed in range(40):
        text = prose(60 + 20 * seed, seed)
        a, b = nd.weighted_shingles(text), nd.weighted_shingles(edited(text, 3, seed) + " " + text[:100])
        agree = (nd.dart_signature(*a) == nd.dart_signature(*b)).mean()
        off.append(agree - nd.similarity(a, b))
    assert abs(np.mean(off)) < 0.02 and np.std(off) < 0.05


def classes(docs):
    out = {}
    for r in nd.duplicate_classes(docs).collect():
        out.setdefault(r.doc_id, []).append(r.class_id)
    return out


def test_copies_and_odd_rows(spark):
    base, line = prose(200, 1), "the same line again and again. "
    rows = [(10, base, "a"), (11, base, None), (12, edited(base, 3, 5), "a"), (13, prose(200, 2), "a"), (14, None, "a"),
            (15, "", "a"), (16, "one two", "a"), (17, "one  two", "a"), (18, prose(60, 3) + line * 90, "a"),
            (19, prose(60, 4) + line * 90, "a"), (20, "x", "b"), (20, "x", "b"), (None, base, "a"), (21, "long " * 50_000, "a")]
    got = classes(documents(spark, rows, extra=("class_id", "a")))
    assert got[10] == got[11] == got[12] == got[None] == [10] and got[13] == [13]
    assert got[14] == got[15] == [14] and got[16] == got[17] == [16] and got[20] == [20, 20]
    assert got[18] == [18] and got[19] == [19], "a common line does not make texts alike"


def test_large_group_of_near_copies_keeps_all_links(spark):
    """Every pair of texts that brute force finds similar ends in one class, and no others join."""
    base = prose(150, 9)
    texts = {i: edited(base, i % 9, i) for i in range(160)}
    chain = prose(300, 10)
    for i in range(200, 212):  # each differs little from the one before, and much from the first
        texts[i] = chain
        chain = edited(chain, 5, i)
    got = {k: v[0] for k, v in classes(documents(spark, [(i, t, "s") for i, t in texts.items()])).items()}
    shingles = {i: nd.weighted_shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    find = lambda i: i if label[i] == i else find(label[i])
    for i in texts:
        for j in texts:
            if i < j and nd.similarity(shingles[i], shingles[j]) >= nd.SIMILARITY:
                a, b = sorted((find(i), find(j)))
                label[b] = a
    assert got == {i: find(i) for i in texts}


def test_one_row_of_each_class_stays(spark):
    base = prose(80, 1)
    docs = documents(spark, [(3, base, "a"), (2, base, "b"), (2, base, "b"), (5, prose(80, 2), "a"), (None, "z", "a")], extra=("nth", "row"))
    kept = nd.one_of_each_class(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "None"]
    assert nd.one_of_each_class(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_texts_that_share_a_long_passage(spark):
    """Two near copies each, while all texts share most of their words and no other two are similar enough."""
    passage, texts = prose(304, 20), {}
    for i in range(400):
        texts[i] = f"{passage} {prose(20, 1000 + i // 2)} {prose(38, 2000 + i)}"
    shingles = {i: nd.weighted_shingles(t) for i, t in texts.items()}
    assert all((nd.similarity(shingles[i], shingles[j]) >= nd.SIMILARITY) == (j == i + 1) for i in range(0, 400, 2) for j in range(i + 1, min(i + 20, 400)))
    got = classes(documents(spark, [(i, t, "s") for i, t in texts.items()]))
    assert got == {i: [i // 2 * 2] for i in texts}
