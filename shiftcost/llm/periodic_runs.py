"""Stretches of text that repeat a passage over and over, and texts without the repeats.

A run is a stretch of consecutive words whose smallest period fits into it at
least three times and that cannot be extended on either side; loops left by
generators and templates look like this. Runs are found in a suffix array of each
text's words. Suffixes that share their first d words form an interval of the
array. If suffixes i and i + d lie in one interval of depth d, the words at i
are a square: d words twice. It is enough to ask this for the suffixes outside
an interval's largest child. Each run has one square that its next word ends;
moving that square to the left as far as it goes gives the run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 24
MIN_PERIODS = 3
# Words whose texts are searched together; a longer text is searched alone.
BLOCK_WORDS = 200_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks of ``keys`` from 0, equal keys having equal ranks."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def window_ranks(keys: np.ndarray) -> list[np.ndarray]:
    """Ranks of the windows of 1, 2, 4, ... keys at every place, until all differ; -1 stands behind the end."""
    n, levels = len(keys), []
    ranks = _dense(keys)
    while True:
        levels.append(np.append(ranks, np.int32(-1)))
        width = 1 << len(levels) - 1
        if int(ranks.max()) == n - 1:
            return levels
        behind = np.zeros(n, np.int64)
        behind[:-width] = ranks[width:] + 1
        ranks = _dense(ranks * np.int64(n + 1) + behind)


def common_length(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many keys follow alike from each pair of different places."""
    length = np.zeros(len(one), np.int64)
    for k in reversed(range(len(levels))):
        length += (levels[k][one + length] == levels[k][other + length]).astype(np.int64) << k
    return length


def common_prefix_intervals(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Depth, first and last place of each interval, and for every place but the first the interval it divides.

    ``common[k]`` is the common length of the suffixes at places k and k + 1.
    The first interval has depth 0 and holds all suffixes.
    """
    depth, first, last, owner, open_ones = [0], [0], [len(common)], [], [0]
    for at, shared in enumerate(common.tolist()):
        begin = at
        while shared < depth[open_ones[-1]]:
            closed = open_ones.pop()
            begin, last[closed] = first[closed], at
        if shared > depth[open_ones[-1]]:
            open_ones.append(len(depth))
            depth.append(shared)
            first.append(begin)
            last.append(len(common))
        owner.append(open_ones[-1])
    return tuple(np.array(values, np.int64) for values in (depth, first, last, owner))


def _outside_largest_child(first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(interval, place) for the places of all intervals but the first, leaving out each one's largest child."""
    cut = np.flatnonzero(owner)
    whose = np.concatenate([np.arange(1, len(first)), owner[cut]])
    begin = np.concatenate([first[1:], cut + 1])
    order = np.lexsort((begin, whose))
    whose, begin = whose[order], begin[order]
    end = last[whose] + 1
    same = whose[1:] == whose[:-1]
    end[:-1][same] = begin[1:][same]
    size = end - begin
    by_size = np.lexsort((size, whose))
    largest = by_size[np.append(whose[by_size][1:] != whose[by_size][:-1], True)[:len(whose)]]
    size[largest] = 0
    ahead = np.cumsum(size) - size
    return np.repeat(whose, size), np.repeat(begin - ahead, size) + np.arange(size.sum())


def ending_squares(keys: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(end, period) of every square that the next key does not continue."""
    n, place = len(keys), levels[-1][:-1].astype(np.int64)
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    depth, first, last, owner = common_prefix_intervals(common_length(levels, suffixes[:-1], suffixes[1:]))
    interval, at = _outside_largest_child(first, last, owner)
    suffix, period = suffixes[at], depth[interval]
    found = []
    for shift in (0, -1):  # the suffix begins the square, or its second half
        start = suffix + shift * period
        other = suffix + (1 + 2 * shift) * period
        inside = (other >= 0) & (other < n)
        where = place[np.where(inside, other, 0)]
        inside &= (first[interval] <= where) & (where <= last[interval])
        found.append((start[inside] + 2 * period[inside]) * (n + 1) + period[inside])
    end, period = np.divmod(np.unique(np.concatenate(found)), n + 1)
    continued = (end < n) & (keys[np.minimum(end, n - 1)] == keys[end - period])
    return end[~continued], period[~continued]


def _start_of_run(keys: np.ndarray, end: int, period: int) -> int:
    """The first key of the longest stretch before ``end`` with that period."""
    at, step = end - period, 64
    while at > 0:
        low = max(at - step, 0)
        differ = np.flatnonzero(keys[low:at] != keys[low + period:at + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        at, step = low, 2 * step
    return 0


def find_runs(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of integers, by start, then period."""
    if len(keys) < MIN_WORDS:
        return []
    levels = window_ranks(keys)
    end, period = ending_squares(keys, levels)
    least = np.maximum(MIN_WORDS, MIN_PERIODS * period)
    fits = end >= least
    end, period, least = end[fits], period[fits], least[fits]
    long = common_length(levels, end - least, end - least + period) >= least - period
    runs, known_end, smaller = [], -1, []
    for stop, p in zip(end[long].tolist(), period[long].tolist()):
        if stop != known_end:
            known_end, smaller = stop, []
        # A multiple of a smaller period within that one's run is no period of its own.
        if any(p % q == 0 and length >= 2 * p for q, length in smaller):
            continue
        start = _start_of_run(keys, stop, p)
        smaller.append((p, stop - start))
        runs.append((start, stop - start, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_texts(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Numbers of the texts that may hold a run: those with a long enough window of words twice.

    Windows are compared by a hash, so a text without a run may be among them.
    """
    need = MIN_WORDS - MIN_WORDS // MIN_PERIODS  # a run repeats at least so many words one period later
    hashes = (codes.astype(np.uint64) + (text_of.astype(np.uint64) << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while 2 * width <= need and len(hashes) > width:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-width] * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text_of[:len(hashes)][np.isin(hashes, twice)]) if len(twice) else twice


def runs_of_texts(texts: list[list[str]]) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by number of the text, for those of ``texts`` (lists of words) that have any."""
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for words in texts for word in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    chosen = np.isin(text_of, repetitive_texts(codes, text_of))
    begin = (np.cumsum(sizes) - sizes).tolist()
    place = np.flatnonzero(chosen)
    found: dict[int, list[tuple[int, int, int]]] = {}
    # Words of different texts get different keys, so that nothing is shared or continued between texts.
    for start, length, period in find_runs((text_of[chosen] << 32) + codes[chosen]):
        text = int(text_of[place[start]])
        found.setdefault(text, []).append((int(place[start]) - begin[text], length, period))
    return found


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, with only the first period of every run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return " ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and the collapsed text, for every row of ``docs`` (doc_id, text).

    Words are whatever blanks, tabs and line breaks separate, numbered from 0. Runs are ordered by
    start, then period, and may overlap. In ``collapsed`` each run is left
    with its first period. A null or empty text has no words. A text is held in memory
    whole, with about 100 bytes for each of its words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list[int | None], texts: list[list[str]]) -> pa.RecordBatch:
            found = runs_of_texts(texts)
            runs = [found.get(i, []) for i in range(len(texts))]
            as_rows = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(as_rows, RUNS),
                 pa.array(map(without_repeats, texts, runs), pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WORD.findall(text.as_py() or "")
                if texts and size + len(words) > BLOCK_WORDS:
                    yield result(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
        if texts:
            yield result(ids, texts)

    return (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))
