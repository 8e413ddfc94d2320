"""Byte-level BPE encoding of whole texts with the vocabulary of a ``tokenizers`` file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level pre-tokenizer splits texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ByteTokens:
    """Encodes texts as the ``tokenizers`` library does with a byte-level BPE file, given by its content.

    No special tokens are added; ``special`` says whether their strings
    within texts become those tokens.

    Where the file's ids follow the order of its merges and it splits texts
    the usual way, ``tiktoken`` applies the merges, with the same ids in a
    quarter of the time.  Other files are left to ``tokenizers``.
    """

    def __init__(self, tokenizer: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special
        self.special = special
        rules = json.loads(tokenizer)
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        alphabet = byte_alphabet()
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.octets = [p.encode() if p in added or not set(p) <= alphabet.keys() else bytes(map(alphabet.get, p)) for p in pieces]
        self.merger = None
        if self._is_usual(rules, pieces):
            ranks = {octets: i for i, (octets, piece) in enumerate(zip(self.octets, pieces)) if piece not in added}
            self.merger = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    @staticmethod
    def _is_usual(rules: dict, pieces: list[str]) -> bool:
        model, split = rules["model"], rules.get("pre_tokenizer") or {}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
        return (
            model["type"] == "BPE"
            and not any(model.get(o) for o in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not rules.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"])
            and pieces[256 : 256 + len(merged)] == merged
        )

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers."""
        if self.merger is not None:
            try:
                return self.merger.encode_to_numpy(text, allowed_special="all" if self.special else set(), disallowed_special=())
            except ValueError:  # millions of white-space characters in a row exceed its stack
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
