"""Text quality rules: fixed limits and a learned decision list, in Spark expressions only.

The list is learned by sequential covering. Each rule is a conjunction of
thresholds on text statistics that singles out low-quality texts: conditions
are added one by one on a growing part of the labelled rows, then dropped
again where the pruning part shows that they do not help. Rows that a rule
covers are set aside and the next rule is sought. The driver only ever reads
histograms of the statistics; labelled rows stay in Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.text_stats import surface_counts, with_repeated_words
from shiftcost.session import materialise

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# What the rules may test, as SQL over the counts of a text.
MEASURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_marks / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every whole text, among them n_repeat_words and base_failed.

    A text fails the fixed limits with fewer than 10 words, or when more than
    20 percent of its words lie in repeated five-word windows. Null texts count
    as empty and fail.
    """
    counts = with_repeated_words(surface_counts(docs, "text", ["doc_id"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """Covers the texts that meet every condition."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return F.expr(" AND ".join(f"({c.sql()})" for c in self.conditions))


def decision_list(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a text, counted from 1; null for texts that no rule covers."""
    if not rules:
        return F.lit(None).cast("int")
    first = F.when(rules[0].column(), F.lit(1))
    for i, rule in enumerate(rules[1:], start=2):
        first = first.when(rule.column(), F.lit(i))
    return first


def _thresholds(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    """Candidate thresholds: halfway between neighbours among the quantiles of good and of bad texts."""
    shares = [i / bins for i in range(1, bins)]
    by_label = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(sql), shares, 1000).alias(name)
                                         for name, sql in MEASURES.items())).collect()
    values = {name: sorted({v for row in by_label for v in row[name] or []}) for name in MEASURES}
    return {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in values.items()}


def _cells(thresholds: dict[str, list[float]]) -> Column:
    """For each measure, how many of its thresholds a text's value exceeds."""
    def cell(name: str, cuts: list[float]) -> Column:
        value = F.expr(MEASURES[name])
        exceeded = F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < value)
        return F.struct(F.lit(name).alias("measure"), F.size(exceeded).alias("bin"))

    return F.array(*(cell(name, cuts) for name, cuts in thresholds.items()))


def _coverage(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[dict[Condition, tuple[int, int]], int, int]:
    """Bad and good rows that each candidate condition covers, and the totals, from one histogram per measure."""
    counts = (rows.select("bad", F.explode("cells").alias("cell"))
              .groupBy("cell.measure", "cell.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
              .collect())
    found, bad, good = {}, 0, 0
    for name, cuts in thresholds.items():
        cells = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["measure"] == name}
        bad, good = (sum(c[k] for c in cells.values()) for k in (0, 1))
        below = [0, 0]
        for i, cut in enumerate(cuts):
            below = [below[k] + cells.get(i, (0, 0))[k] for k in (0, 1)]
            found[Condition(name, False, cut)] = below[0], below[1]
            found[Condition(name, True, cut)] = bad - below[0], good - below[1]
    return found, bad, good


def _purity(bad: int, good: int) -> float:
    """Share of bad rows, drawn towards one half for small counts."""
    return (bad + 1) / (bad + good + 2)


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], min_purity: float, max_conditions: int) -> list[Condition]:
    """Add the condition that gains most, until the covered rows are pure or nothing gains."""
    chosen: list[Condition] = []
    while len(chosen) < max_conditions:
        found, bad, good = _coverage(rows, thresholds)
        before = _purity(bad, good)
        gain = lambda c: found[c][0] * (_purity(*found[c]) - before)
        best = max(found, key=lambda c: (gain(c), -found[c][1], c.measure, c.above, -c.threshold), default=None)
        if best is None or gain(best) <= 0:
            break
        chosen.append(best)
        rows = rows.where(Rule((best,)).column())
        if _purity(*found[best]) >= min_purity:
            break
    return chosen


def _prune(rows: DataFrame, conditions: list[Condition], good_cost: float) -> tuple[Rule, int, int]:
    """The leading part of the conditions that gains most on rows it was not grown on, with the bad and good rows it covers."""
    prefixes = [Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)]
    counted = rows.agg(*(F.coalesce(F.sum(F.when(rule.column(), value)), F.lit(0)).alias(f"{kind}{i}")
                         for i, rule in enumerate(prefixes)
                         for kind, value in (("bad", F.col("bad")), ("good", 1 - F.col("bad"))))).first()
    best = max(range(len(prefixes)), key=lambda i: (counted[f"bad{i}"] - good_cost * counted[f"good{i}"], -i))
    return prefixes[best], counted[f"bad{best}"], counted[f"good{best}"]


def _beyond_chance(bad: int, good: int, share: float, log_odds: float = math.log(100)) -> bool:
    """Whether rows drawn at random, of which ``share`` are bad, hold this many bad ones less than once in 100 times.

    By the Chernoff bound, so it errs towards chance.
    """
    n = bad + good
    if n == 0 or bad <= share * n:
        return False
    distance = sum(k * math.log(k / n / q) for k, q in ((bad, share), (good, 1 - share)) if k)
    return distance >= log_odds


def learn_rules(statistics: DataFrame, labels: DataFrame, min_purity: float = 0.98, bins: int = 24,
                max_conditions: int = 4, good_cost: float = 10, patience: int = 3) -> list[Rule]:
    """Learn ordered rules that cover low-quality texts from ``labels`` (doc_id, quality 0 or 1).

    Texts that fail the fixed limits are left out, as no rule decides on them.
    Conditions are added until ``min_purity`` of the covered rows are of low
    quality. A third of the labelled rows, by document id, only prunes and
    judges: a rule is kept if it covers more than ``good_cost`` low-quality rows
    there for each good one, and more of them than chance explains. So a few
    wrong labels cost no rule and make none. The rows of a rejected rule are
    set aside as well, and ``patience`` rejected rules in a row end the search.
    Without labelled rows, or without any of low quality, the list is empty.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    rows = materialise(statistics.where("NOT base_failed").join(known, "doc_id")
                       .withColumn("prunes", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "quality_rules")
    thresholds = _thresholds(rows, bins)
    rows = materialise(rows.withColumn("cells", _cells(thresholds)), "quality_rules")
    rules: list[Rule] = []
    rejected = 0
    while rejected < patience:
        conditions = _grow(rows.where("NOT prunes"), thresholds, min_purity, max_conditions)
        if not conditions:
            break
        judges = rows.where("prunes")
        rule, bad, good = _prune(judges, conditions, good_cost)
        share = judges.agg(F.avg("bad")).first()[0]
        if bad > good_cost * good and _beyond_chance(bad, good, share):
            rules.append(rule)
            rejected = 0
        else:
            rejected += 1
        rows = rows.where(~rule.column())
    return rules


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule`` (the first rule that covers the text, else null) and ``kept``."""
    return (statistics.withColumn("rule", decision_list(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
