"""Byte-level BPE: texts to token ids and back.

The split pattern cuts a text into pieces, and each piece is encoded by itself:
a short one by the tokenizer library, a longer one by halves down to a few
bytes. Two encoded neighbours are joined by
encoding only a window around the cut again. The tokens beside the window stay
if each of its edges is stable: two tokens that remain as they are when their
bytes are encoded alone are never merged across their border, whatever stands
around them. Otherwise the window grows on that side. So long pieces need no
pass over all their bytes for every merge. Decoding joins the bytes of halves.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Bytes that are merged at once, tokens of a first window, and pieces and pairs that a task remembers.
LEAF, WINDOW, REMEMBERED = 64, 2, 1 << 17

# Rows of a result batch, and ids that are decoded at once.
ROWS, BLOCK = 256, 1 << 12

# Above all ranks.
NEVER = 1 << 31


class BytePairs:
    """The encoding given by a file of base64 tokens and their ranks, which are also the ids."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        library = tiktoken.Encoding("pairs", pat_str=PATTERN.pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.piece = lru_cache(REMEMBERED)(
            lambda text: library.encode_ordinary(text) if len(text) <= LEAF else self.tree(text.encode())
        )
        self.stable = lru_cache(REMEMBERED)(
            lambda left, right: self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        )

    def merged(self, data: bytes) -> list[int]:
        """``data`` by merging the pair of the lowest rank, the leftmost of equals, until no pair is a token."""
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], NEVER) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < NEVER:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NEVER)
        return [self.ranks[x] for x in parts]

    def tree(self, data: bytes) -> list[int]:
        """The ids of one piece. It is cut at a power of two, where runs of one character mostly have a border."""
        if len(data) <= LEAF:
            return self.merged(data)
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.joined(self.tree(data[:half]), self.tree(data[half:]))

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of the bytes of two encoded neighbours together."""
        before, after = WINDOW, WINDOW
        while True:
            kept, rest = left[:-before], right[after:]
            data = self.decode(left[-before:] + right[:after])
            middle = self.tree(data) if kept or rest else self.merged(data)
            start = not kept or self.stable(kept[-1], middle[0])
            end = not rest or self.stable(middle[-1], rest[0])
            if start and end:
                return kept + middle + rest
            before, after = before * (1 if start else 2), after * (1 if end else 2)

    def encode(self, text: str) -> array:
        return array("i", chain.from_iterable(map(self.piece, map(itemgetter(0), PATTERN.finditer(text)))))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= BLOCK:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _replaced(df: DataFrame, column: str, new: str, kind: str, path: str | None, change) -> DataFrame:
    """``df`` with ``column`` changed row by row into ``new``, a few rows at a time as texts may be long."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    schema = df.withColumn(column, F.lit(None).cast(kind)).withColumnRenamed(column, new).schema
    place, result = df.columns.index(column), to_arrow_type(schema[new].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(path)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                few = batch.slice(start, ROWS)
                values = pa.array([change(pairs, x) for x in few[column]], result)
                yield few.set_column(place, new, values)

    return df.mapInArrow(run, schema)


def encode(texts: DataFrame, path: str | None = None) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) as ``doc_id`` and ``ids``, without special tokens.

    A null or empty text has no ids. Very long texts and words are encoded whole.
    Repeated rows and null document ids are kept; other columns are ignored.
    ``path`` is the file of ranks, by default the one for many languages in the
    folder that TOKENIZER_DIR names. Letters count as in the Unicode version of
    the installed ``regex`` library.
    """
    rows = texts.select(texts["doc_id"].cast("long"), texts["text"])
    return _replaced(rows, "text", "ids", "array<int>", path, lambda pairs, text: pairs.encode(text.as_py() or ""))


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` with ``bytes``, the text that they stand for, in place of ``ids``; null ids count as none."""

    def joined(pairs: BytePairs, ids: pa.ListScalar) -> bytes:
        return pairs.decode(ids.values.to_numpy().tolist()) if ids.is_valid else b""

    return _replaced(tokens, "ids", "bytes", "binary", path, joined)
