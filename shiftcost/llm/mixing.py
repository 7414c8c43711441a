"""Mix sources to target sizes by balanced sampling with the cube method.

Every document of a source gets the same expected number of copies, target
over source size. The whole copies are certain; for the fraction, inclusion
probabilities are moved step by step within the null space of two constraints,
the expected number of documents and the expected number of words, until
almost all are 0 or 1. Sources are worked through in blocks of bounded size,
in parallel; what a block leaves open, two documents at most, goes on to the
next pass, until one block per source remains and its last documents are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.llm.text_stats import word_count
from shiftcost.session import materialise

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 5_000
SETTLED = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size), one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all words. No target exceeds ``most`` times its source's
    size; the excess goes to the other sources by weight. The windows run over
    one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    capped = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their cap in the order of cap over weight. Each row asks what a unit of
    # weight would get if exactly the sources before it were at their cap.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    shared = capped.withColumn("per_weight", left / F.sum("weight").over(after))
    full = F.col("per_weight") * F.col("weight") >= F.col("cap")
    level = F.max(F.when(~full, F.col("per_weight"))).over(everything)
    target = F.when(full, F.col("cap").cast("double")).otherwise(F.least(F.col("cap"), F.col("weight") * level))
    return shared.withColumn("target", target).select("source", "source_size", "target")


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their size-weighted sum; at most two stay open.

    Three open units always leave a direction that changes neither sum. A step
    goes as far as possible one way or the other, with odds that keep every
    unit's expectation.
    """
    p = p.astype(float).copy()
    waiting = [i for i in range(len(p)) if SETTLED < p[i] < 1 - SETTLED][::-1]
    draws = iter(rng.random(len(waiting)))
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = active
        step = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        _move(p, active, step, next(draws))
        active = [i for i in active if SETTLED < p[i] < 1 - SETTLED]
    return p


def _move(p: np.ndarray, units: list[int], step: tuple[float, ...], draw: float) -> None:
    ahead = min((1 - p[i]) / s if s > 0 else -p[i] / s for i, s in zip(units, step) if s)
    back = min(p[i] / s if s > 0 else (p[i] - 1) / s for i, s in zip(units, step) if s)
    by = ahead if draw * (ahead + back) < back else -back
    for i, s in zip(units, step):
        p[i] += by * s
        if abs(p[i] - round(p[i])) <= SETTLED:
            p[i] = round(p[i])


def landing(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle what a flight left open: two units keep the expected words as far as they can, the last one is drawn."""
    p = p.copy()
    open_units = [i for i in range(len(p)) if SETTLED < p[i] < 1 - SETTLED]
    if len(open_units) == 2:
        a, b = open_units
        _move(p, open_units, (float(size[b]), -float(size[a])), rng.random())
    return np.where((p > SETTLED) & (p < 1 - SETTLED), rng.random(len(p)) < p, p.round())


def _block_draw(turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The draw within one block of a source; its random numbers depend on the source, the block and the pass."""
    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], ignore_index=True)
        first = group.iloc[0]
        rng = np.random.default_rng(zlib.crc32(f"{first['source']}/{first['block']}/{turn}".encode()))
        group = group.iloc[rng.permutation(len(group))].reset_index(drop=True)
        p, size = group["p"].to_numpy(), group["size"].to_numpy(dtype=float)
        p = flight(p, size, rng)
        group["p"] = landing(p, size, rng) if first["blocks"] == 1 else p
        return group.drop(columns=["block", "blocks"])

    return draw


def _balanced_draw(rows: DataFrame) -> DataFrame:
    """``rows`` with p between 0 and 1; returns them with p at 0 or 1, balanced within each source."""
    settled = []
    passes = 0
    while True:
        counts = rows.groupBy("source").count().withColumnRenamed("count", "n")
        spread = rows.join(counts, rows["source"].eqNullSafe(counts["source"])).select(
            rows["*"], F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(passes)), F.col("blocks"))

        drawn = materialise(spread.withColumn("block", block).groupBy("source", "block")
                            .applyInPandas(_block_draw(passes), rows.schema), "mixing")
        left = (F.col("p") > SETTLED) & (F.col("p") < 1 - SETTLED)
        settled.append(drawn.where(~left))
        rows = drawn.where(left)
        passes += 1
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def mix_documents(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """How often the mix takes each document row: doc_id, size, source_size, target, copies and taken.

    ``size`` counts the words of the whole text (null: none) and ``taken`` the
    words that the mix takes, repeats counted. Every row of ``docs`` is
    returned. Draws depend only on the rows, so reruns agree. ``key`` adds a
    further column of that name's value, to tell rows with one doc_id apart.
    """
    extra = [] if key is None else [key.alias("key")]
    sizes = materialise(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *extra), "mixing")
    targets = materialise(source_targets(sizes), "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.floor(rate + SETTLED).cast("long"))
            .withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0))))
    copies = F.col("whole") + F.col("p").cast("long")
    return _balanced_draw(rows).select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                                       (F.col("size") * copies).alias("taken"), *(["key"] if extra else []))


def mixture(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns, and ``copies``, how often each is to be read.

    A column of ``docs`` that is itself named copies is replaced.
    """
    text_key = lambda: F.xxhash64("text")
    taken = (mix_documents(docs, text_key()).where("copies > 0").groupBy("doc_id", "key")
             .agg(F.max("copies").alias("copies")))
    plain = docs.drop("copies")
    return (plain.join(taken, plain["doc_id"].eqNullSafe(taken["doc_id"]) & (text_key() == taken["key"]))
            .select(plain["*"], taken["copies"]))
