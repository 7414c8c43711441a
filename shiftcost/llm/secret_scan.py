"""Find and mask secrets in texts: known formats, and random strings by token efficiency.

A subword vocabulary spends few tokens on words and many on random characters.
A long run of key characters that yields few characters per token is therefore
reported as ``random``, unless it is a known digest or identifier (hex digests,
UUIDs, ULIDs, groups of digits). Names and paths made of words pass by their token count.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.tokenizers import rank_encoding, vocabulary_path

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Every access key, hex string and random string lies inside one such run.
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KNOWN = re.compile(
    r"(?:[a-z]{1,6}[/_=-]?|\+)?[0-9]+(?:[/_=+-]+[0-9]+)*"           # numbers, dates, phone and invoice numbers
    r"|(?-i:01[0-9A-HJKMNP-TV-Z]{24})"                              # ULID
    r"|(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})"    # MD5, SHA-1, SHA-256, SHA-512
    r"|[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}",                # UUID
    re.IGNORECASE)
MIN_ASSIGNED, MIN_ACCESS, MIN_RANDOM = 12, 18, 20
MAX_CHARS_PER_TOKEN = 2.0

FINDINGS = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
FINDING_NAMES = [field.split()[0] for field in FINDINGS.split(", ")]


def is_random(run: str, encoding, max_ratio: float = MAX_CHARS_PER_TOKEN) -> bool:
    """True for a long run of few characters per token that is no known digest or identifier."""
    return (len(run) >= MIN_RANDOM and not KNOWN.fullmatch(run)
            and len(run) < max_ratio * len(encoding.encode_ordinary(run)))


def find_secrets(text: str, encoding) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret by start, then kind; ends are exclusive.

    Kinds are scanned apart, so spans of different kinds may overlap. A random
    string is reported only where it does not overlap a span of another kind.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    runs = [(m.start(), m.end(), m[0]) for m in KEY_RUN.finditer(text)]
    for at, _, run in runs:
        found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run) if len(m[0]) >= MIN_ACCESS]
        found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run)]
    found += [(start, 3, end) for start, end, run in runs
              if is_random(run, encoding) and not any(a < end and start < b for a, _, b in found)]
    return sorted(found)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every stretch of overlapping spans replaced by one [SECRET]."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _findings(text: str | None, encoding) -> tuple:
    spans = find_secrets(text or "", encoding)
    known = _joined(s for s in spans if s[1] < 3)
    counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
    return *counts, hashlib.sha256(known.encode()).hexdigest(), _joined(spans)


def secret_findings(text: Column, vocabulary: str) -> Column:
    """A struct per whole text: counts by kind, the digest of the known-format spans, and all spans.

    Spans read kind:start:end in code points and are joined by commas. Null
    texts count as empty. ``vocabulary`` is the path of a file of token ranks.
    """
    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        encoding = rank_encoding(vocabulary)
        return pd.DataFrame([_findings(t, encoding) for t in texts], columns=FINDING_NAMES)

    return scan(text)


def masked_text(text: Column, vocabulary: str) -> Column:
    """The text with every secret replaced by [SECRET]; null stays null."""
    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        encoding = rank_encoding(vocabulary)
        return pd.Series([None if t is None else mask(t, find_secrets(t, encoding)) for t in texts], dtype=object)

    return mask_all(text)


def mask_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` set to the new length; all rows and other columns stay."""
    masked = docs.withColumn("text", masked_text(F.col("text"), vocabulary))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked
