"""Byte-level byte-pair encoding and decoding.

The vocabulary is a rank file: one token per line, its bytes in base 64 and
its rank, which is both its id and its merge priority.  From it a
sentencepiece model is serialised directly, without training: every byte is
mapped to one character, every token becomes the piece of its mapped bytes
with the negative rank as score, and the normaliser is the identity.
Sentencepiece then merges the pair with the highest score first, leftmost
among equals, which is the lowest-rank merge order of the vocabulary.

The split pattern cuts a text into pre-tokens and no merge crosses a cut.  Nor
does any pre-token reach from a character into a space after it, so texts are
first cut there, and a worker remembers the ids of such chunks, up to ``KNOWN`` bytes.
The pre-tokens of the new chunks of ``TOGETHER`` texts go to sentencepiece in one
string, joined by a character that no piece holds.  Decoding looks every id up in
the inverse of the vocabulary and joins the bytes.

NULL and empty texts have no ids; no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the vocabulary's pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of chunks and their ids that a worker remembers, and texts encoded together.
KNOWN = 96 << 20
#: What a remembered chunk takes besides its characters.
CHUNK_BYTES = 150

TOGETHER = 100

#: Every byte as a character that is neither white space nor a mark of sentencepiece.
_BYTES = np.arange(256, dtype="<u2") + 0x100
_SPACE_AFTER_SPACE = re.compile(r" (?<!\S )").search
#: Stands between pre-tokens: a byte that UTF-8 never uses, and the character it becomes, which no piece holds.
_CUT, _CUT_BYTE, _CUT_PIECE = "\udcff", chr(0x1FF), "|"


def _field(number: int, value: int | bytes | float) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited value."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def _mapped(raw: bytes) -> str:
    return _BYTES[np.frombuffer(raw, np.uint8)].tobytes().decode("utf-16-le")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _mapped(token).encode()) + _field(2, float(-rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No character map, no dummy prefix, no white-space removal or escaping.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """An encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[token] for token in self.tokens] != list(range(len(ranks))):
            raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(SPLIT)
        self.pre_tokens = self.split.findall
        self._known: dict[str, bytes] = {"": b""}
        self._known_bytes = 0

    def _merged(self, pre_tokens: list[str]) -> np.ndarray:
        """Ids of the pre-tokens, with an id beyond the vocabulary at every cut between two."""
        cut = _CUT.join(pre_tokens).encode("utf-8", "surrogateescape")
        return np.array(self._model.encode(_mapped(cut).replace(_CUT_BYTE, _CUT_PIECE)), np.int32)

    def _chunks(self, text: str) -> list[str]:
        """Parts that are encoded alone, cut where a space follows another character."""
        if _SPACE_AFTER_SPACE(text):
            return self.pre_tokens(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def _learn(self, chunks: list[str]) -> None:
        parts = [self.pre_tokens(chunk) for chunk in chunks]
        merged = self._merged(list(chain.from_iterable(parts)))
        is_id = merged < len(self.tokens)
        # Where each pre-token ends among the ids alone, and so each chunk, in bytes.
        ends = np.cumsum(is_id)[np.append(~is_id, True).nonzero()[0] - 1]
        ends = (ends[np.cumsum([len(own) for own in parts]) - 1] * 4).tolist()
        ids = merged[is_id].tobytes()
        self._known.update(zip(chunks, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        self._known_bytes += CHUNK_BYTES * len(chunks) + len(ids) + 4 * sum(map(len, chunks))

    def _encoded(self, texts: list[str | None]) -> Iterator[tuple[list[str], list[bytes]]]:
        """The chunks of each text and their ids, four bytes each."""
        for at in range(0, len(texts), TOGETHER):
            cut = [self._chunks(text) if text else [] for text in texts[at:at + TOGETHER]]
            if self._known_bytes > KNOWN:
                self._known, self._known_bytes = {"": b""}, 0
            if new := [chunk for chunk in set(chain.from_iterable(cut)) if chunk not in self._known]:
                self._learn(new)
            for chunks in cut:
                yield chunks, list(map(self._known.__getitem__, chunks))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, as 32-bit integers."""
        return (np.frombuffer(b"".join(ids), np.int32) for _, ids in self._encoded(texts))

    def counted(self, texts: list[str | None]) -> Iterator[tuple[list[str], list[int]]]:
        """The chunks of each text and how many tokens each has."""
        return ((chunks, [len(own) // 4 for own in ids]) for chunks, ids in self._encoded(texts))

    def counts(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        ids = self._merged(pre_tokens)
        cuts = np.flatnonzero(ids == len(self.tokens))
        return np.diff([-1, *cuts, len(ids)]) - 1 if pre_tokens else cuts

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def shared(rank_file: bytes) -> ByteBpe:
    """The encoder of a vocabulary, built once per worker process."""
    return ByteBpe(rank_file)


def read_rank_file(path: str) -> bytes:
    """The vocabulary's bytes, read where the job starts; tasks receive them with their code."""
    with open(path, "rb") as file:
        return file.read()


def _id_lists(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    ids = list(bpe.encode(texts.to_pylist()))
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def _decoded(bpe: ByteBpe, lists: pa.Array) -> pa.Array:
    return pa.array([bpe.decode(row.values.tolist() if row.is_valid else []) for row in lists], pa.binary())


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of a text column, as ``array<int>``."""
    return F.arrow_udf(lambda texts: _id_lists(shared(rank_file), texts), "array<int>")(text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for."""
    return F.arrow_udf(lambda lists: _decoded(shared(rank_file), lists), "binary")(ids)


def round_trip(text: Column | str, rank_file: bytes) -> Column:
    """``ids``, and the bytes ``decoded`` from them, in one pass; decoding an encoded column would encode it twice."""
    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _id_lists(shared(rank_file), texts)
        return pa.StructArray.from_arrays([ids, _decoded(shared(rank_file), ids)], ["ids", "decoded"])

    return both(text)
