"""Tokenizers from vocabulary files, loaded once per Python process.

``folder`` is where the files lie on every machine; it defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import base64
import functools
import os

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def rank_encoding(path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def tokenizer(path: str):
    """A tokenizer of the ``tokenizers`` library, without padding or truncation."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_padding()
    loaded.no_truncation()
    return loaded
