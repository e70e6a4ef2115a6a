"""Token vocabularies that know the bytes of each of their tokens.

Both classes are made on the machine that submits a job from a file's content
(a few megabytes), travel to the tasks as such, and load their library there.
Strings of special tokens inside a text are plain text.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenBytes:
    """A vocabulary: ``tokens`` are the bytes of each id, ``encode`` gives the ids of texts after a leading blank."""

    tokens: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens], np.int64)

    def join(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        raise NotImplementedError

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "library"}


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte: its own, or one after 255 for blanks and control characters."""
    hidden = [*range(33), *range(127, 161), 173]
    return {chr(256 + hidden.index(b)) if b in hidden else chr(b): b for b in range(256)}


class ByteLevelTokens(TokenBytes):
    """A byte-level BPE vocabulary, from the content of its JSON file.

    Merges are applied in the order of the ids that they make.
    """

    def __init__(self, vocabulary: str):
        letters = _byte_alphabet()
        ids = json.loads(vocabulary)["model"]["vocab"]
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token)

    @staticmethod
    def fits(vocabulary: str) -> bool:
        """Whether a JSON vocabulary is byte-level, changes no text first, and numbers its merges in their order."""
        content = json.loads(vocabulary)
        split = content.get("pre_tokenizer") or {}
        if content.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            return False
        ids = content["model"]["vocab"]
        made = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in content["model"]["merges"]]
        return all(a < b for a, b in zip(made, made[1:]))

    @cached_property
    def library(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in enumerate(self.tokens)}
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        return [self.library.encode_ordinary(" " + (text or "")) for text in texts]


class PieceTokens(TokenBytes):
    """A SentencePiece model, from the content of its file; it writes the leading blank itself."""

    def __init__(self, model: bytes):
        self.model = model
        pieces = self.library
        self.tokens = [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        ]

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        return self.library.encode([text or "" for text in texts], num_threads=1)
