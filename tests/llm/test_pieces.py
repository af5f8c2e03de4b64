"""Piece ids against the encoder of the model itself."""

import math
import random
import struct

import pytest
import sentencepiece

from tasadora.llm import pieces

#: Texts made up for the test: runs of spaces, breaks, other scripts, repeated letters and words with shared beginnings.
TEXTS = ["", " ", "a", "  two  spaces  ", "line\n\nbreak \n end\n", "aaaaaaaaaaaaaaa aaaa aaa", "é 日本語 😀 naïve Straße",
         "untie untied unties untying un", "x" * 3000, "1234567890 12,345.67 --== ((()))", "\ttab\r\n", "the theme theatre The THE"]


def field(number, value):
    """One field of a model file: text, a number or a fraction."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, head = len(value), b""
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + head + bytes([size]) + value


def scored_model():
    """A small model whose pieces have probabilities, with byte pieces, in the library's file format."""
    draw = random.Random(3)
    parts = {"▁", *"abcd"} | {"".join(draw.choices("abcd", k=draw.randint(2, 5))) for _ in range(150)}
    parts |= {"▁" + x for x in list(sorted(parts))[:40] if "▁" not in x}
    rows = [("<unk>", 0.0, 2), *((f"<0x{k:02X}>", 0.0, 6) for k in range(256)),
            *((x, -math.log(draw.uniform(2, 900)), 1) for x in sorted(parts))]
    entries = b"".join(field(1, field(1, x.encode()) + field(2, score) + field(3, kind)) for x, score, kind in rows)
    byte_pieces = b"\x98\x02\x01"
    return entries + field(2, field(3, 1) + byte_pieces) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_ids_are_those_of_a_merge_model():
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    draw = random.Random(1)
    texts = TEXTS + [" ".join("".join(draw.choices("aeinorst", k=draw.randint(1, 14))) for _ in range(300)) for _ in range(20)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    ours = pieces.Pieces(model)
    assert [x.tolist() for x in ours.encode(texts)] == expected
    assert [ours.decode(x) for x in ours.encode(texts)] == texts


def test_ids_are_those_of_a_scored_model():
    model = scored_model()
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcd", k=draw.randint(1, 12))) for _ in range(50)) for _ in range(40)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [x.tolist() for x in pieces.Pieces(model).encode(texts)] == expected


def test_forgotten_pairs_change_nothing(monkeypatch):
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    expected = [x.tolist() for x in pieces.Pieces(model).encode(TEXTS)]
    monkeypatch.setattr(pieces, "MAX_PAIRS", 3)
    assert [x.tolist() for x in pieces.Pieces(model).encode(TEXTS)] == expected
