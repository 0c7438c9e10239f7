"""Load pretrained tokenizer vocabularies. The caller reads them once and broadcasts them to the executors."""

import base64
import os
from pathlib import Path

import tiktoken

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve a relative path against the ``TOKENIZER_DIR`` environment variable. Absolute paths are unchanged."""
    if os.path.isabs(name):
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give an absolute path for {name}, or name its folder in TOKENIZER_DIR."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken(name: str) -> tiktoken.Encoding:
    """Load an encoding from a rank file, which has a Base64 token and its rank on each line."""
    lines = resolve_vocabulary_path(name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
