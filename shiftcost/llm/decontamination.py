"""Find passages of test items in documents, allowing for small edits.

A test item is cut into parts of about 80 characters or more, and each part
may differ from the document in a small share of its characters or in one whole
word. Items too short for edits are found as exact copies between word limits. If a part
with at most k errors occurs in a text, then of any k + 1 pieces of it one
occurs there unchanged (the pigeonhole principle). One automaton finds all
pieces of all parts in a single pass over each whole text, and a bit-parallel
edit distance checks the surroundings of every hit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_CHARS = 80
ERROR_SHARE = 0.06
# Shorter items have to occur unchanged.
MIN_EDITED_CHARS = 30
# A word of at most half a part leaves one of four pieces untouched.
MIN_PIECES = 4
WORD = re.compile(r"\S+")
# Characters of test items that one automaton holds; longer benchmarks take several passes.
BLOCK_CHARS = 2_000_000

# What has to be found of an item before a document counts as holding it.
MIN_FOUND_CHARS, MIN_FOUND_SHARE = 30, 0.5

MATCHES = "array<struct<item_id:bigint,parts:int,parts_found:int,errors:int,start:int,end:int>>"
MATCH_NAMES = ("item_id", "parts", "parts_found", "errors", "start", "end")


def fold_case(text: str) -> str:
    """Lower case of the same length, so that positions stay valid."""
    lower = text.lower()
    if len(lower) == len(text):
        return lower
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def edit_match(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` closest to ``pattern``, by Myers' bit-parallel recurrence.

    The first of equally close ends counts. The substring starts anywhere, or
    at the text's start if ``anchored``.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = score, 0
    for end, c in enumerate(text, start=1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = ((equal & plus) + plus ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full | anchored, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best[0]:
            best = score, end
    return best


def replaced_word(part: str, text: str) -> tuple[int, int] | None:
    """(errors, end) if ``text`` begins with ``part`` but for one other word; the longer word's length counts as errors."""
    same = len(os.path.commonprefix([part, text]))
    word = next((w for w in WORD.finditer(part) if w.end() >= same), None)
    if word is None or word.start() > same or 2 * len(word[0]) > len(part):
        return None
    other = WORD.match(text, word.start())
    if other is None or not text.startswith(part[word.end():], other.end()):
        return None
    return max(len(word[0]), len(other[0])), other.end() + len(part) - word.end()


def stands_alone(text: str, start: int, end: int) -> bool:
    """True if the stretch neither begins nor ends within a word."""
    return not (start and text[start - 1].isalnum() and text[start].isalnum()
                or end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


@dataclass(frozen=True)
class Part:
    item: int
    text: str
    errors: int
    exact: bool = False


def parts_of(item: int, text: str) -> list[Part]:
    """The item's text in parts of near equal length; a short item is one exact part, a blank one has none."""
    text = fold_case(text)
    if len(text) < MIN_EDITED_CHARS:
        return [Part(item, text.strip(), 0, exact=True)] if text.strip() else []
    n = max(1, len(text) // PART_CHARS)
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [Part(item, text[a:b], int((b - a) * ERROR_SHARE)) for a, b in zip(cuts, cuts[1:])]


class PassageFinder:
    """All parts of some items and an automaton over their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        """``items`` are (item_id, text); items are told apart by position, so repeated ids do no harm."""
        self.ids = [item_id for item_id, _ in items]
        self.parts = [part for i, (_, text) in enumerate(items) for part in parts_of(i, text)]
        self.n_parts = [0] * len(items)
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, part in enumerate(self.parts):
            self.n_parts[part.item] += 1
            n = 1 if part.exact else max(part.errors + 1, MIN_PIECES)
            cuts = [len(part.text) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(part.text[a:b], []).append((number, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """(part number, where the part would start) for each piece found, each once."""
        seen = set()
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                hit = number, end + 1 - length - offset
                if hit not in seen:
                    seen.add(hit)
                    yield hit

    def find(self, text: str | None) -> list[tuple]:
        """Per item found in the whole text: id, parts, parts found, their errors, start and end (exclusive)."""
        if not text or not self.parts:
            return []
        text = fold_case(text)
        best: dict[int, tuple[int, int, int]] = {}
        for number, start in self._hits(text):
            part = self.parts[number]
            known = best.get(number)
            if known and known[0] == 0:
                continue
            size, slack = len(part.text), part.errors
            if part.exact:
                if stands_alone(text, start, start + size):
                    best[number] = 0, start, start + size
                continue
            if text.startswith(part.text, max(start, 0)):
                best[number] = 0, max(start, 0), max(start, 0) + size
                continue
            low = max(start - slack, 0)
            errors, end = edit_match(part.text, text[low:start + size + slack])
            if errors <= slack and (known is None or errors < known[0]):
                end += low
                _, length = edit_match(part.text[::-1], text[max(end - size - slack, 0):end][::-1], anchored=True)
                best[number] = errors, end - length, end
            elif errors > slack:
                # The piece found lies before the other word, or after it.
                stop = start + size
                if start >= 0 and (found := replaced_word(part.text, text[start:start + 2 * size])):
                    found = found[0], start, start + found[1]
                elif stop <= len(text) and (found := replaced_word(part.text[::-1], text[max(stop - 2 * size, 0):stop][::-1])):
                    found = found[0], stop - found[1], stop
                else:
                    continue
                if known is None or found[0] < known[0]:
                    best[number] = found
        items: dict[int, list[tuple[int, int, int]]] = {}
        for number, found in best.items():
            items.setdefault(self.parts[number].item, []).append(found)
        return [(self.ids[i], self.n_parts[i], len(found), sum(f[0] for f in found), min(f[1] for f in found),
                 max(f[2] for f in found)) for i, found in sorted(items.items())]


def passage_matches(benchmark: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the array of test items found in each whole text.

    ``benchmark`` has item_id and text. Items are held in blocks of bounded
    size, and a text is compared with every block. Null texts match nothing, and
    neither do blank items. Each match gives the item's number
    of parts, how many were found, their errors, and the stretch of text they span.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_CHARS)
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_blocks, 1)))
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(sorted(map(tuple, items.where(block_of == b).collect()), key=str))
              for b in range(n_blocks)]

    def search(block) -> Callable[[Column], Column]:
        @F.pandas_udf(MATCHES)
        def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = PassageFinder(block.value)
            for batch in texts:
                yield pd.Series([[dict(zip(MATCH_NAMES, m)) for m in finder.find(t)] for t in batch], dtype=object)
        return find

    finders = [search(block) for block in blocks]
    return lambda text: F.concat(*(find(text) for find in finders)) if finders else F.array().cast(MATCHES)


def holds_item(match: Column) -> Column:
    """True if a match shows that a text holds the item: half of its parts or more, and more than a few common words."""
    return ((match["parts_found"] >= MIN_FOUND_SHARE * match["parts"]) & (match["end"] - match["start"] >= MIN_FOUND_CHARS))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and test item it holds: doc_id, item_id, parts, parts_found, errors, start, end."""
    found = F.filter(passage_matches(benchmark)(F.col("text")), holds_item)
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def without_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no test item.

    An item that is a few common words, or an instruction shared by many items, removes nothing.
    """
    return docs.where(~F.exists(passage_matches(benchmark)(F.col("text")), holds_item))
