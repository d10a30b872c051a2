"""Packing token sequences with almost no padding by minimum bin slack.

Every task streams its documents: it tokenises them, cuts off whole sequences
and keeps what remains of each document in a small pool. While the pool is
full, a bitset subset-sum picks the remaining lengths that fill one sequence
closest to its capacity. Nothing is shuffled and memory doesn't grow with the
input. A lost task is simply run again and gives the same sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# The split pattern of the byte-level vocabulary below.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}

# The id that ends every document.
END = 1

# Pieces a task keeps to choose from.
POOL = 64


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the rest."""
        rest = Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens), rest


def encoding(folder: str) -> tiktoken.Encoding:
    """The 50,257-id byte-level encoding whose ranks lie in ``folder``."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take for a sum as near to ``room`` as possible, never above it.

    Bit ``s`` of a bitset says that the lengths so far can sum to ``s``. The
    bitsets before each length are kept, so the counts can be traced back.
    """
    mask, reach, before = (1 << (room + 1)) - 1, 1, []
    for length, count in counts.items():
        before.append((length, reach))
        for _ in range(min(count, room // length)):
            more = reach | (reach << length) & mask
            if more == reach:
                break
            reach = more
        if reach >> room:
            break
    left, taken = reach.bit_length() - 1, {}
    for length, reach in reversed(before):
        while not reach >> left & 1:
            taken[length] = taken.get(length, 0) + 1
            left -= length
    return taken


class Packer:
    """Turns pieces shorter than a sequence into full sequences."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.size = self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.pool[len(piece.ids)].append(piece)
        self.size += 1
        self.tokens += len(piece.ids)

    def take(self, length: int) -> Piece:
        same = self.pool[length]
        piece = same.pop()
        if not same:
            del self.pool[length]
        self.size -= 1
        self.tokens -= length
        return piece

    def sequence(self) -> list[Piece]:
        """The longest piece and those that best fill the room it leaves; a gap is closed by cutting another."""
        chosen = [self.take(max(self.pool))]
        room = self.capacity - len(chosen[0].ids)
        if room and self.pool:
            for length, count in fullest({x: len(same) for x, same in self.pool.items()}, room).items():
                chosen += [self.take(length) for _ in range(count)]
                room -= length * count
        if room and self.pool:
            head, rest = self.take(max(self.pool)).cut(room)
            self.add(rest)
            chosen.append(head)
        return chosen

    def last(self) -> Iterator[list[Piece]]:
        """What is left when less than a sequence remains, cut into sequences of a power of two each."""
        pieces = [self.take(length) for length in list(self.pool) for _ in range(len(self.pool[length]))]
        left = sum(len(x.ids) for x in pieces)
        while left:
            room, chosen = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                piece = pieces.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                chosen.append(piece)
                room -= len(piece.ids)
            yield chosen


def _sequences(batches: Iterator[pd.DataFrame], folder: str, capacity: int) -> Iterator[list[Piece]]:
    encode, packer = encoding(folder).encode, Packer(capacity)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = encode(text, allowed_special="all") if isinstance(text, str) else []
            ids = np.array([*ids, END], dtype="<u4")
            piece = Piece(None if pd.isna(doc_id) else int(doc_id), 0, ids, len(ids))
            while len(piece.ids) >= capacity:
                head, piece = piece.cut(capacity)
                yield [head]
            if len(piece.ids):
                packer.add(piece)
            while packer.size >= POOL and packer.tokens >= capacity:
                yield packer.sequence()
    while packer.tokens >= capacity:
        yield packer.sequence()
    yield from packer.last()


def _pieces(batches: Iterator[pd.DataFrame], folder: str, capacity: int) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    first, rows = TaskContext.get().partitionId() << 32, []
    for number, pieces in enumerate(_sequences(batches, folder, capacity)):
        offset = 0
        for x in pieces:
            rows.append((x.doc_id, x.start, len(x.ids), zlib.crc32(x.ids.tobytes()), x.doc_tokens, first + number, offset))
            offset += len(x.ids)
        if len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
            rows = []
    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def pack(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Deal the tokens of every row of ``docs`` (``doc_id``, ``text``) out to sequences of ``capacity`` tokens.

    Each document is its text's ids and the id 1; a null or empty text is that
    id alone. Returns one row per piece: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Every sequence is full, but for the last tokens of each input
    partition: those make up sequences of a power of two, which need no padding.

    ``vocabulary`` is the folder with the rank file, by default that in the
    variable TOKENIZER_DIR. Repeated rows are packed each; null ids are kept;
    other columns are ignored.
    """
    folder = vocabulary or os.environ["TOKENIZER_DIR"]
    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(
        lambda batches: _pieces(batches, folder, capacity),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
