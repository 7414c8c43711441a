import random

from shiftcost.llm import decontamination as dc
from shiftcost.llm.token_counts import count_tokens, frequent_threshold
from shiftcost.llm.tokenizers import tokenizer, vocabulary_path
from tests.llm.samples import documents, prose

VOCABULARY = vocabulary_path("byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizers(spark):
    texts = ["<|endoftext|>a<|endoftext|>", "it's we'll IT'S 's", "  a\n\n b \t\r\n", "Ⅷ² ½x y 　z\x1c\x85", "日本語 é", "", "a" * 50_000,
             *("".join(map(chr, (c for c in range(k, k + 400) if not 0xD800 <= c < 0xE000))) for k in range(0, 0x20000, 400))]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(1, "again", "s"), (None, None, "s")]
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, rows, extra=("row", "piece")), VOCABULARY).collect())
    count = lambda t: len(tokenizer(VOCABULARY).encode(t or "", add_special_tokens=False).ids)
    assert got == sorted((str(i), len((t or "").encode()), count(t)) for i, t, _ in rows)
    assert count_tokens(documents(spark, rows).limit(0), VOCABULARY).count() == 0


def test_rare_and_frequent_pieces_are_split_by_number(spark):
    pieces = spark.createDataFrame([(f"p{i}", i) for i in range(1, 101)], "piece string, uses long")
    assert frequent_threshold(pieces, 1000) == 1 and frequent_threshold(pieces, 37) == 64 and frequent_threshold(pieces, 0) == 128


def plain_edit_match(pattern, text, anchored):
    column, best = list(range(len(pattern) + 1)), (len(pattern), 0)
    for end, c in enumerate(text, 1):
        new = [end if anchored else 0]
        for i, p in enumerate(pattern, 1):
            new.append(min(column[i - 1] + (p != c), column[i] + 1, new[-1] + 1))
        column = new
        best = min(best, (column[-1], end))
    return best


def test_bit_parallel_distance_equals_the_plain_one():
    rng = random.Random(3)
    for _ in range(1500):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 16)))
        for anchored in (False, True):
            assert dc.edit_match(pattern, text, anchored) == plain_edit_match(pattern, text, anchored)


def test_short_items_and_items_with_another_word_are_found():
    item = "a farmer sells seventeen baskets of apples at the market and keeps the others for winter"
    finder = dc.PassageFinder([(1, item), (2, "Name the red planet."), (3, "  "), (4, "what is the tallest mountain there")])
    ids = lambda text: [m[0] for m in finder.find(text)]
    words = item.split()
    for i, word in enumerate(words):  # made-up corruptions of the passage
        for other in ("envelope", "extraordinarily", "q"):
            text = "before it " + " ".join([*words[:i], other, *words[i + 1:]]) + " after it"
            assert ids(text) == [1], (word, other)
    assert ids("so: name the red planet. Mars") == [2] and ids("rename the red planet. Mars") == [] and ids("Name the red planets.") == []
    assert ids("what is the smallest mountain there") == [4] and ids("what was the highest mountain here") == []
    start, end = finder.find("x " + item.replace("baskets", "envelopes") + " y")[0][4:]
    assert (start, end) == (2, 2 + len(item) + 2)


def test_leaked_passages_are_found_with_small_edits(spark):
    item, other = prose(40, 1), prose(12, 2)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, other), (9, "too short"), (None, None)], "item_id long, text string")
    words = item.split()
    typo = item.replace(words[5], words[5][:-1] + "q", 1).upper()  # a made-up corruption of the passage
    rows = [(1, f"{prose(50, 3)} {item} {prose(5, 4)}", "s"), (2, typo, "s"), (3, prose(400, 5), "s"), (4, None, "s"), (5, "", "s"),
            (6, " ".join(words[:len(words) // 2 + 8]), "s"), (None, f"é {other}", "s")]
    docs = documents(spark, rows, extra=("match", "item_id"))
    found = dc.contaminated_documents(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id) for r in found) == [("1", 7)] * 2 + [("2", 7)] * 2 + [("6", 7)] * 2 + [("None", 8)]
    exact = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][exact.start:exact.end] == item and exact.errors == 0 and exact.parts == exact.parts_found
    assert [r.errors for r in found if r.doc_id == 2] == [1, 1]
    clean = dc.without_test_items(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]
    assert dc.without_test_items(docs, benchmark.limit(0)).count() == len(rows)


def test_common_words_and_instructions_remove_nothing(spark):
    instruction = "Read the following question with care and answer it in one short sentence, giving only the name that is asked for."
    long_item = f"{instruction} {prose(60, 21)}"
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "of the"), (3, long_item)], "item_id long, text string")
    docs = documents(spark, [(1, f"Yes, {prose(30, 22)} of the {prose(5, 23)}", "s"), (2, f"{instruction} {prose(40, 24)}", "s"), (3, f"x {long_item} y", "s")])
    assert sorted(r.doc_id for r in dc.without_test_items(docs, benchmark).collect()) == [1, 2]
    assert [(r.doc_id, r.item_id) for r in dc.contaminated_documents(docs, benchmark).collect()] == [(3, 3)]
