import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shiftcost.llm import quality_model, quality_rules
from tests.llm.samples import documents, prose

LINE = "this very line comes back a few times\n"


def noisy(n, seed):
    return " ".join(w + "###" for w in prose(n, seed).split())


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_statistics_match_brute_force(spark):
    texts = [None, "", " \t\n", "one", prose(300, 1), LINE * 3 + prose(50, 2), "a b c d e a b c d e f", "x " * 40,
             "é|ß #1\x0b\x0c\r\nñ y $%", "a b c d a b c d a b c d", noisy(20, 3) + "\n\n" + noisy(20, 3)]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(3, "one", "s")], extra=("n_words", "_words"))
    rows = quality_rules.text_statistics(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_counts(texts[r.doc_id])


def labelled(spark, n=240):
    texts = [noisy(40 + i % 30, i) if i % 4 == 0 else prose(40 + i % 50, i) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(n)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    return documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), labels


def test_learned_rules_tell_noise_from_prose(spark):
    docs, labels = labelled(spark)
    statistics = quality_rules.text_statistics(docs)
    rules = quality_rules.learn_rules(statistics, labels)
    new = documents(spark, [(1, prose(60, 900), "s"), (2, noisy(60, 901), "s"), (3, None, "s")])
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(quality_rules.text_statistics(new), rules).collect()}
    assert kept == {1: True, 2: False, 3: False}
    assert quality_rules.learn_rules(statistics, labels.limit(0)) == []


def test_model_separates_held_out_documents(spark):
    docs, labels = labelled(spark)
    features = quality_model.text_features(docs, "text", ["doc_id"])
    model = quality_model.fit_on_documents(features, labels)
    rows = quality_model.score_documents(features, model).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and 40 < len(held) < 120
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_model_density_is_the_normal_density(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, len(quality_model.FEATURES)))
    x[:100] = x[:100] * 2 + 1
    rows = spark.createDataFrame([(*map(float, r), int(i >= 100)) for i, r in enumerate(x)], [*quality_model.FEATURES, "label"])
    model = quality_model.fit(rows, "label", shrinkage=0.2, floor=0.01)
    got = np.array([r[0] for r in rows.select(model.score()).collect()])

    def log_density(part):
        cov = np.cov(part.T, bias=True)
        cov = 0.8 * (cov + 0.01 * np.eye(len(cov))) + 0.2 * (np.diag(np.diag(cov)) + 0.01 * np.eye(len(cov)))
        apart = x - part.mean(0)
        return np.log(len(part)) - np.linalg.slogdet(cov)[1] / 2 - np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart) / 2

    assert np.allclose(got, 1 / (1 + np.exp(log_density(x[:100]) - log_density(x[100:]))), atol=1e-9)


def test_model_without_labels_and_odd_rows(spark):
    docs = documents(spark, [(1, None, "s"), (None, "", "s"), (1, "word " * 9000, "s")], extra=("length", "row", "_read"))
    features = quality_model.text_features(docs, "text", ["doc_id"])
    model = quality_model.fit_on_documents(features, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_model.score_documents(features, model).collect()] == [0.5] * 3
    kept = quality_model.keep_good_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3


def test_wrong_labels_cost_no_rule(spark):
    # Made-up texts: a fifth full of symbols, a fifth in capitals, and one label in 33 turned round.
    kinds = {0: lambda i: noisy(50 + i % 20, i), 1: lambda i: prose(50 + i % 30, i).upper()}
    texts = [kinds.get(i % 5, lambda i: prose(40 + i % 50, i))(i) for i in range(990)]
    labels = spark.createDataFrame([(i, int((i % 5 > 1) != (i % 33 == 7)), 0) for i in range(990)], "doc_id long, quality int, toxic int")
    statistics = quality_rules.text_statistics(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]))
    rows = quality_rules.apply_rules(statistics, quality_rules.learn_rules(statistics, labels)).collect()
    assert [r.doc_id for r in rows if r.kept != (r.doc_id % 5 > 1)] == []


def test_chance_is_no_rule():
    assert quality_rules._beyond_chance(6, 0, 0.25) and quality_rules._beyond_chance(97, 3, 0.3)
    assert not any(quality_rules._beyond_chance(*x) for x in ((0, 0, 0.5), (1, 0, 0.03), (3, 0, 0.3), (30, 70, 0.3), (9, 0, 1.0)))
