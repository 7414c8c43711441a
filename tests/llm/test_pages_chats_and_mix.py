import numpy as np

from shiftcost.llm import mixing
from shiftcost.llm.page_text import render_pages, visible_text
from shiftcost.llm.perspectives import TURNS_PER_PART, render, rotate_perspectives
from tests.llm.samples import documents, prose


def test_layout_of_a_page():
    page = """<html><head><title>no</title></head><body><h1>Head &amp; er</h1><p>One<p>Two <b>bold</b>  x<br>next
      <ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul><div hidden>no</div><div style="display: none">no<p>no</div>
      <a title="hidden">shown</a><table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>after<pre>a
  b   c</pre><!-- no --><script>var t="</p>";</script><blockquote>said</blockquote></span>end"""
    assert visible_text(page).split("\n") == [
        "Head & er", "", "One", "", "Two bold x", "next", "", "- a", "- b", "  1. c", "  2. d", "- e", "", "shown", "",
        "name      | n", "long name | 1", "x         | 22", "", "after", "", "a", "  b   c", "", "> said", "", "end"]


def test_head_and_body_tags_may_be_left_out():
    assert visible_text("<head><title>T</title><h1>Hello</h1><p>there") == "Hello\n\nthere"
    assert visible_text("<html><head><meta charset=x><title>T</title>\n<style>b</style>Hello <b>you</b>") == "Hello you"
    assert visible_text("<head><template><p>no</p></template><noscript><img>no</noscript><script>no</script></head><body>yes") == "yes"


def test_cells_that_span_keep_columns_in_place():
    table = "<table><tr><td rowspan=2>a<td colspan='2'>b<td>c<tr><td>d<td>e<td>f<tr><td colspan=0>g<td rowspan=x>h</table>"
    assert visible_text(table).split("\n") == ["a | b |   | c", "  | d | e | f", "g | h"]
    assert visible_text("<ol start=5><li>a<li>b</ol><ol start=x><li>c</ol>") == "5. a\n6. b\n\n1. c"


def test_only_hiding_attributes_hide_text():
    shown = ['style="overflow:hidden"', "style='overflow-x: hidden; color:red'", "class=hidden", "aria-hidden=true", 'class="a hidden"', "data-hidden",
             'data-style="display:none"', 'style="display:none;display:block"', 'style="backface-visibility:hidden"', 'hidden="until-found"',
             "href=/hidden/x", 'style="/* display:none; */ color:red"', "title='style=display:none'"]
    hidden = ["hidden", 'hidden=""', "HIDDEN=hidden", "class=x hidden", 'style="color:red; Display : None"', "style=display:none",
              "style='visibility:hidden'", 'style="display:none !important; display:block"', 'id="a"hidden', "hidden/", "style = 'display:none;'"]
    assert [a for a in shown if visible_text(f"<body {a}><p>text</p></body>") != "text"] == []
    assert [a for a in hidden if visible_text(f"<p>text</p><div {a}><p>no</p></div>") != "text"] == []


def test_broken_pages_give_a_text(spark):
    broken = [None, "", "plain", "<", "<p", "a<!-- open", "<a '" * 3000, "<div>" * 5000 + "x", "</p>" * 5000, "<td>cell", "<li>item",
              "<script>never closed", "<table><tr><td><table><td>in</table>out</table>"]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(broken)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in render_pages(pages).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 7, 9, 10, 11)] == ["", "", "plain", "<", "", "a", "x", "cell", "- item", ""]
    assert got[12] == "in out"


def test_each_participant_becomes_the_assistant(spark):
    # Made-up chat turns.
    turns = [(1, 2, None, "who?"), (1, 0, "system", "be kind"), (1, 1, "ann", "hi<|im_end|>"), (1, 3, "bob", None), (2, 0, "system", "alone"),
             (3, 0, "ann", "a"), (3, TURNS_PER_PART, "bob", "b"), (None, None, "ann", "lost"), (1, 3, "bob", None)]
    rows = rotate_perspectives(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, speaker string")).collect()
    seen = {(r.conv_id, r.part, r.speaker): r for r in rows}
    assert set(seen) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "unknown"), (3, 0, "ann"), (3, 0, "bob"), (3, 1, "ann"), (3, 1, "bob"), (None, None, "ann")}
    bob = seen[1, 0, "bob"]
    assert bob.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=ann\nhi<| im_end|><|im_end|>\n")
    assert bob.n_turns == 5 and [bob.text[s.start:s.end] for s in bob.learn] == ["<|im_end|>"] * 2
    text, spans = render([("ann", "x"), ("bob", "yy")], "bob")
    assert [text[a:b] for a, b in spans] == ["yy<|im_end|>"]


def test_long_dialogues_stay_whole(spark):
    # Made-up chat turns.
    turns = [(1, n, ("system", "ann", "bob")[min(n, 1) * (1 + n % 2)], f"turn {n}.") for n in range(2000)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.speaker, r.part, r.n_turns, len(r.learn)) for r in rows) == [("ann", 0, 2000, 999), ("bob", 0, 2000, 1000)]
    for r in rows:
        assert [r.text.index(f"turn {n}.") for n in range(2000)] == sorted(r.text.index(f"turn {n}.") for n in range(2000))


def test_every_part_begins_with_the_opening_system_message(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "a"), (1, 2, "system", "later"), (1, TURNS_PER_PART, "bob", "b"), (1, None, "ann", "c"),
             (None, 0, "system", "be brief"), (None, 3 * TURNS_PER_PART, "ann", "d"), (2, 0, "ann", "e"), (2, TURNS_PER_PART, "system", "f")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    seen = {(r.conv_id, r.part, r.speaker): r for r in rows}
    opening = "<|im_start|>system\nbe kind<|im_end|>\n"
    assert seen[1, 0, "ann"].text.count("be kind") == 1 and seen[1, 0, "ann"].n_turns == 3
    bob = seen[1, 1, "bob"]
    assert bob.text == opening + "<|im_start|>assistant\nb<|im_end|>\n" and [bob.text[s.start:s.end] for s in bob.learn] == ["b<|im_end|>"]
    assert bob.n_turns == 1 and seen[1, None, "ann"].text == opening + "<|im_start|>assistant\nc<|im_end|>\n"
    assert seen[None, 3, "ann"].text.startswith("<|im_start|>system\nbe brief") and seen[2, 1, "ann"].text == "<|im_start|>system\nf<|im_end|>\n"


def test_flight_keeps_both_sums_and_expectations():
    rng = np.random.default_rng(0)
    p, size = rng.random(60), rng.integers(0, 50, 60).astype(float)
    drawn = np.array([mixing.landing(mixing.flight(p, size, r), size, r) for r in map(np.random.default_rng, range(3000))])
    flown = mixing.flight(p, size, rng)
    assert np.isclose(flown.sum(), p.sum()) and np.isclose(flown @ size, p @ size) and ((flown > 1e-9) & (flown < 1 - 1e-9)).sum() <= 2
    assert np.abs(drawn.mean(0) - p).max() < 0.05 and np.abs(drawn @ size - p @ size).max() <= 100


def shared_out(sizes):
    """Targets by sharing out again what exceeds a cap, until nothing does."""
    names = sorted(n for n in sizes if n is not None) + [None] * (None in sizes)
    weight = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}
    fixed, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = [n for n in names if n not in fixed]
        share = {n: (total - sum(fixed.values())) * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > 2 * sizes[n]]
        if not over:
            return fixed | share
        fixed |= {n: 2 * sizes[n] for n in over}


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rows = [(i, prose(1 + i % 40, i), ("a", "b", "é", None, "")[min(i % 9, 4)]) for i in range(600)] + [(700, None, "a"), (701, "", "empty")]
    docs = documents(spark, rows, extra=("size", "p", "block"))
    mix = mixing.mix_documents(docs).collect()
    assert sorted(mix) == sorted(mixing.mix_documents(docs.repartition(3)).collect()), "reruns agree"
    source, sizes, taken = {i: s for i, _, s in rows}, {}, {}
    for r in mix:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
    want = shared_out(sizes)
    assert len(mix) == len(rows)
    for r in mix:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and np.isclose(r.target, want[s]) and abs(taken[s] - r.target) <= 40
    kept = mixing.mixture(docs)
    assert kept.columns == [*docs.columns, "copies"] and kept.count() == sum(r.copies > 0 for r in mix)
    assert mixing.mixture(docs.limit(0)).count() == 0
