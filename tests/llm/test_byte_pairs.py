"""Token ids against the tokenizer library, and texts there and back."""

import os

import pytest
import tiktoken

from gridflex.llm import byte_pairs
from gridflex.llm.byte_pairs import BytePairs


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


@pytest.fixture(scope="module")
def library(pairs):
    pattern = byte_pairs.PATTERN.pattern
    return tiktoken.Encoding("library", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})


def long_pieces():
    """Pieces far longer than a leaf: runs, shifted runs, repeated syllables and characters of several bytes."""
    yield from ("x" * 5_001, " " + "=" * 3_333, "-=" * 1_500, "abcab" * 999, "數據庫" * 700, "9" * 2_047, "\n" * 900)
    yield from ("".join(chr(97 + i * i * step % 26) for i in range(4_000)) for step in (1, 3, 7))


def test_ids_equal_the_library(spark, documents, odd_rows, pairs, library):
    texts = [x[1] for x in odd_rows] + ["it's  we'll 'LL <|endoftext|> \t\n x", *long_pieces()]
    rows = [(i, text) for i, text in enumerate(texts)]
    tokens = byte_pairs.encode(documents(rows))
    got = {x["doc_id"]: x["ids"] for x in tokens.collect()}
    assert got == {i: library.encode_ordinary(text or "") for i, text in rows}
    back = {x["doc_id"]: bytes(x["bytes"]) for x in byte_pairs.decode(tokens).collect()}
    assert back == {i: (text or "").encode() for i, text in rows}


def test_odd_rows_are_kept(documents, odd_rows):
    tokens = byte_pairs.encode(documents(odd_rows))
    assert tokens.columns == ["doc_id", "ids"]
    assert tokens.count() == len(odd_rows)
    assert byte_pairs.encode(documents([])).count() == 0
    assert byte_pairs.decode(tokens.selectExpr("doc_id", "cast(null as array<int>) ids")).first()["bytes"] == b""


@pytest.mark.parametrize("cut", [1, 2, 3, 50, 99])
def test_windows_grow_until_the_ids_are_stable(pairs, cut):
    for data in (b"=" * 100, b"internationalisation" * 5, "Überschwänglichkeit".encode() * 5):
        assert pairs.joined(pairs.merged(data[:cut]), pairs.merged(data[cut:])) == pairs.merged(data)
