"""Whole texts to token ids, as quickly as the vocabulary allows.

Plain byte-level vocabularies are encoded by a library made for them.  For all
others, pieces of text that recur are encoded once per worker: a text falls
into pieces at single blanks, single line ends, and before a comma or full stop
that ends a word.  Vocabularies split there too, so the pieces' ids joined are
the ids of the whole text.  Texts with other white space are encoded whole.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from matchflow.llm.vocabularies import ByteLevelTokens

#: White space outside ASCII and the control characters that regex dialects class differently: such texts are encoded whole.
ODD_BLANKS = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
#: Pieces that a worker keeps at once, and the characters of the longest one kept.
MOST_PIECES, LONGEST_PIECE = 700_000, 40


def _byte_letter(byte: int) -> str:
    """The character that stands for a byte above 127 in byte-level vocabularies: its own if printable, else one after 255."""
    hidden = [*range(33), *range(127, 161), 173]
    return chr(256 + hidden.index(byte)) if byte in hidden else chr(byte)


class _Pieces(dict):
    """Ids of the pieces seen so far; a new piece is encoded when it is first looked up.

    ``lead`` is the blank before every piece, or nothing for pieces that begin a text or line.
    """

    def __init__(self, encoder: TextEncoder, lead: str):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, piece: str) -> bytes:
        own = self.encoder
        word = own.normalize(piece) if own.normalize and piece.isalpha() else piece
        if word.isalpha():
            # Byte-level vocabularies write each UTF-8 byte as one printable character.
            word = word if word.isascii() else word.encode().decode("latin-1").translate(own.letters)
            ids = array("I", [t.id for t in own.merge((own.space if self.lead else "") + word)]).tobytes()
        elif piece[-1:] in (",", ".") and piece[:-1].isalpha():
            ids = self[piece[:-1]] + own.line_start[piece[-1]]
        elif piece.count("\n") == 1 and piece[0] != "\n" != piece[-1]:
            before, after = piece.split("\n")
            ids = self[before] + own.line_end + own.line_start[after]
        else:
            ids = own.whole(self.lead + piece)
        if len(piece) <= LONGEST_PIECE:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the content of a byte-level BPE vocabulary file."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.plain = ByteLevelTokens(vocabulary).library if ByteLevelTokens.fits(vocabulary) else None
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalize = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        # How the vocabulary writes a blank before a word (some drop it), and every byte above ASCII.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.letters = {b: _byte_letter(b) for b in range(128, 256)}
        self.line_end = self.whole("\n")
        self.forget()

    def forget(self) -> None:
        self.line_start, self.after_blank = _Pieces(self, ""), _Pieces(self, " ")

    def whole(self, text: str) -> bytes:
        """The text's ids by the library alone."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (null: none) as bytes."""
        out = []
        for text in texts:
            text = text or ""
            if len(self.after_blank) + len(self.line_start) > MOST_PIECES:
                self.forget()
            if self.plain and not any(s in text for s in self.specials):
                out.append(self.plain.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes())
            elif not text or "  " in text or text[-1] == " " or ODD_BLANKS.search(text) or any(s in text for s in self.specials):
                out.append(self.whole(text))
            else:
                first, *rest = text.split(" ")
                out.append(self.line_start[first] + b"".join(map(self.after_blank.__getitem__, rest)))
        return out


_encoders: dict[int, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """This worker's encoder for the vocabulary, made once."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file on the machine that submits the job (about 2 MB; tasks receive a copy)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
