"""Byte-level vocabularies: rank files and the split of texts into pieces."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The pieces that byte-level rank files of this family are merged within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Jobs read it once where they start and ship it to their tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoding(content: bytes) -> tiktoken.Encoding:
    """A ready tokenizer, built once per Python worker."""
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=parse_ranks(content), special_tokens={})
