"""Made-up texts for the tests; secrets and corrupted passages in them are invented."""

import random

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra", "so", "ti") for b in ("n", "rt", "sel", "vo", "x", "zing", "m", "")]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def edited(text: str, edits: int, seed: int) -> str:
    """``text`` with some words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"changed{rng.randrange(10 ** 6)}"
    return " ".join(words)


def documents(spark, rows, extra=()):
    """A documents table from (doc_id, text, source); ``extra`` adds columns whose names clash with results."""
    schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", `{c}` string" for c in extra)
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *(["x"] * len(extra))) for i, t, s in rows], schema)
