"""Token ids and token bytes of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# The pattern by which vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: visible Latin-1 characters stand for
    themselves, the other bytes are numbered from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteVocabulary:
    """A ``tokenizers`` file with a byte-level BPE model, encoded by ``tiktoken``, which gives the same ids
    in a fifth of the time. ``token_bytes`` holds every token's bytes by id.

    With ``specials``, the file's special tokens are recognised inside texts, as ``tokenizers`` does by
    default; without, their strings are ordinary text.
    """

    def __init__(self, file: bytes, specials: bool = True):
        spec = json.loads(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        cut = spec["pre_tokenizer"] or {}
        if merged != sorted(merged) or spec["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError("not a plain byte-level vocabulary numbered in the order of its merges")
        alphabet = byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(alphabet.get, piece)): k for piece, k in vocabulary.items() if piece not in added}
        self.specials = set(added) if specials else set()
        self.library = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for piece, k in [*ranks.items(), *((s.encode(), k) for s, k in added.items())]:
            self.token_bytes[k] = piece

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as 32-bit numbers."""
        return self.library.encode_to_numpy(text, allowed_special=self.specials, disallowed_special=())


@lru_cache(maxsize=2)
def shared_vocabulary(file: bytes) -> ByteVocabulary:
    """One vocabulary for all tasks of a worker."""
    return ByteVocabulary(file)
