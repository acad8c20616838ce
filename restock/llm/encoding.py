"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import json
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of the byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def _letters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Gives the ids of the tokenizer file it is made from, without adding special tokens.

    The string of a special token inside a text becomes that token, as the file says.
    tiktoken does the work: with the same vocabulary and split pattern its ids are the
    same, at four times the speed.  It refuses texts with a run of about a million spaces; those
    go to the tokenizers library itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._path, letters = path, _letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.n_vocab = self._bpe.n_vocab

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers; none for null."""
        if not text:
            return np.zeros(0, dtype=np.uint32)
        try:
            return self._bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once per Python worker."""
    return TextEncoder(path)
