"""Chat training texts from each participant's point of view.

For every participant of a conversation the dialogue is written out with that
speaker as the assistant and all others as named users. Character spans mark
what the model is to learn: the assistant's own messages and their end marks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNNAMED = "system", "unknown"
# Dialogues are written whole. Only what no single text could hold, such as the rows of a stray
# conversation id, is written in parts of so many turn numbers.
TURNS_PER_PART = 100_000


def _plain(text: str | None) -> str:
    """The text with turn marks broken up, so that a message cannot end or begin a turn."""
    return (text or "").replace("<|im_", "<| im_")


def render(turns: list[tuple[str, str | None]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue as ``speaker`` would have it, and the (start, end) spans to learn; ends are exclusive.

    ``turns`` are (participant, message). System messages stay as they are.
    """
    parts, spans, at = [], [], 0
    for who, message in turns:
        role = "assistant" if who == speaker else SYSTEM if who == SYSTEM else f"user name={_plain(who)}"
        head, body = f"{START}{role}\n", f"{_plain(message)}{END}"
        if who == speaker:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), spans


def _rendered(turns: pd.Series, speaker: pd.Series) -> pd.DataFrame:
    rows = [render([(t["who"], t["text"]) for t in said], who) for said, who in zip(turns, speaker)]
    return pd.DataFrame({"text": [text for text, _ in rows],
                         "learn": [[{"start": a, "end": b} for a, b in spans] for _, spans in rows]})


def _openings(said: DataFrame) -> DataFrame:
    """(opened, opening) per conversation that system messages open: those before any participant's first turn."""
    numbered = said.where("turn IS NOT NULL")
    begun = (numbered.where(F.col("who") != SYSTEM).groupBy(F.col("conv_id").alias("of"))
             .agg(F.min(F.struct("turn", "who")).alias("begun")))
    system = numbered.where(F.col("who") == SYSTEM)
    return (system.join(begun, system["conv_id"].eqNullSafe(begun["of"]), "left")
            .where(F.col("begun").isNull() | (F.struct("turn", "who") < F.col("begun")))
            .groupBy(F.col("conv_id").alias("opened"))
            .agg(F.sort_array(F.collect_list(F.struct("part", "turn", "who", "text"))).alias("opening")))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """conv_id, part, speaker, n_turns, text and learn from (conv_id, turn, role, text), for every participant.

    Participants are the different roles besides ``system``; a missing role is
    the participant ``unknown``. Turns follow their number, then role and text;
    turns without a number form a last part of their own (part null). A missing
    text is an empty message. Repeated rows are repeated turns. A conversation of
    system messages alone has no participant and gives no row. Later parts begin
    with the system messages that opened the conversation; n_turns leaves these out.
    """
    said = turns.select("conv_id", F.floor(F.col("turn") / TURNS_PER_PART).alias("part"), "turn",
                        F.coalesce("role", F.lit(UNNAMED)).alias("who"), "text")
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "who", "text"))).alias("turns"))
    rendered = F.pandas_udf(_rendered, "text string, learn array<struct<start:int,end:int>>")
    # One narrow row per part and participant; the messages themselves are moved once, by conversation and part.
    speakers = said.where(F.col("who") != SYSTEM).select("conv_id", F.col("who").alias("speaker")).distinct()
    held, openings = said.select("conv_id", "part").distinct(), _openings(said)
    earlier = F.filter("opening", lambda m: F.col("in_part").isNull() | (m["part"] < F.col("in_part")))
    repeated = F.transform(earlier, lambda m: F.struct(m["turn"].alias("turn"), m["who"].alias("who"), m["text"].alias("text")))
    wanted = (held.join(speakers, held["conv_id"].eqNullSafe(speakers["conv_id"]))
              .select(held["conv_id"].alias("of"), held["part"].alias("in_part"), "speaker"))
    wanted = (wanted.join(openings, wanted["of"].eqNullSafe(openings["opened"]), "left")
              .select("of", "in_part", "speaker", F.coalesce(repeated, F.array()).alias("head")))
    views = parts.join(wanted, parts["conv_id"].eqNullSafe(wanted["of"]) & parts["part"].eqNullSafe(wanted["in_part"]))
    return (views.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
                         rendered(F.concat("head", "turns"), "speaker").alias("view"))
            .select("conv_id", "part", "speaker", "n_turns", "view.*"))
