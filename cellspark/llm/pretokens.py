"""Split texts into the parts that a SentencePiece model encodes independently.

A piece never reaches over a white-space mark into the word before, and a line
break is in no piece.  So a text falls into words, and the ids of a text are
those of its words.  A word is written as a short string: plain if one space (or
the start of the text) comes before it, with a line break in front if that comes
before it, and with all spaces in front if there are several.
"""

from __future__ import annotations

import re

from sentencepiece import SentencePieceProcessor

MARK = "▁"
WORDS = re.compile("\n[^ \n]*| +[^ \n]*")


def split_words(text: str | None) -> list[str]:
    """Words of a text, in order; a null or empty text has none."""
    if not text:
        return []
    if text[0] == " " or "  " in text or MARK in text:
        return WORDS.findall(" " + text.replace(MARK, " "))
    return text.replace("\n", " \n").split(" ")


def load_model(model: bytes) -> SentencePieceProcessor:
    """The library's processor, if its model lets texts be split into words."""
    library = SentencePieceProcessor(model_proto=model)
    if library.normalize(" ａ  b ") != f"{MARK}{MARK}ａ{MARK}{MARK}b{MARK}":
        raise ValueError("the model changes texts before it encodes them")
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    if any("\n" in piece or re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
        raise ValueError("the model has pieces that reach over white space")
    return library


def read_model(path: str) -> bytes:
    """Model file as bytes: read where the job is started and sent to the workers, which need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()
