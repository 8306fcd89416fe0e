"""Splitting text into the pieces that subword tokenizers work on."""

from __future__ import annotations

import re

# Characters up to U+024F that are letters, numbers and white space. Their classes are the same in
# every Unicode version, so texts made of them alone can be split by the standard library.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = "\t-\r \x85\xa0"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"

LATER = re.compile("[^\x00-ɏ]")
SPACED_PIECES = re.compile(
    f"{CONTRACTIONS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
PLAIN_PIECES = re.compile(f"{CONTRACTIONS}|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


def slices(texts: list[str], most_chars: int = 2_000_000):
    """Ranges (start, end) of ``texts`` with about ``most_chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
