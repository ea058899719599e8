"""A byte-level BPE tokenizer from a public rank file, in a form that can travel with tasks."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern by which the public rank files cut text before they merge its bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """The lines of a rank file. The first id after its ranks ends a document."""

    rank_lines: bytes
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Read ``path``, by default `DEFAULT_FILE` in the folder that ``TOKENIZER_DIR`` names."""
        lines = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        return cls(lines, max(map(int, lines.split()[1::2])) + 1)

    @property
    def id_type(self) -> np.dtype:
        """Little-endian ids of two bytes if the vocabulary allows it, else of four."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
