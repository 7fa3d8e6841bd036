"""Subword ids from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: `folder`, else the variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def _encoders(folder: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
    special = {token.content: i for i, token in whole.get_added_tokens_decoder().items()}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks={t: r for t, r in ranks.items() if r not in special.values()},
                             special_tokens=special)
    return fast, whole


def encode(text: str, folder: str, special: bool = False) -> np.ndarray:
    """Ids of a text; names of special tokens in it are ordinary text unless `special`.

    Both libraries give the same ids. The first is several times faster but gives up on
    very long runs of white space, which the second takes.
    """
    fast, whole = _encoders(folder)
    try:
        return fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except (ValueError, RuntimeError):
        whole.encode_special_tokens = not special
        return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
