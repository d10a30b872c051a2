"""Counts that describe how a text is written, not what it says."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

from gridflex.llm.wording import SPACE, hashed_texts, windows

# The characters that count as symbols.
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)

# Words of a passage that counts as repeated.
PASSAGE = 8

_WHITE = " \t\n\v\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(_WHITE)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words in passages that occur twice or more, the first time included."""
    found = windows(words, PASSAGE)
    if len(found) < 2:
        return 0
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=len(words)), PASSAGE).sum())


def describe(texts: Iterable[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
    """The ``COUNTS`` of every text and how often each of the 256 byte values occurs in it.

    The counts come with ``n_echoes``, words equal to the word before. A null text counts as an empty one.
    """
    texts = [x if isinstance(x, str) else "" for x in texts]
    letters = np.zeros((len(texts), 256), dtype=np.int64)
    for row, text in zip(letters, texts):
        data = text.encode("utf-8", "surrogatepass")
        for at in range(0, len(data), 1 << 20):
            row += np.bincount(np.frombuffer(data[at : at + (1 << 20)], dtype=np.uint8), minlength=256)
    counts = [(len(x), _repeated_words(x), int((x[1:] == x[:-1]).sum())) for x in hashed_texts(texts)]
    first_bytes = np.r_[0:128, 192:256]
    frame = pd.DataFrame(
        {
            "n_words": [x[0] for x in counts],
            "word_chars": letters[:, first_bytes].sum(axis=1) - letters[:, SPACE].sum(axis=1),
            "n_symbols": letters[:, SYMBOLS].sum(axis=1),
            "n_dup_lines": [_repeated_lines(x) for x in texts],
            "n_repeat_words": [x[1] for x in counts],
            "n_echoes": [x[2] for x in counts],
        },
        dtype="int64",
    )
    return frame, letters
