"""Case, punctuation and whitespace normalization on arrays of Unicode code points."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

SPACE = ord(" ")


@functools.cache
def folding_table(categories: str) -> np.ndarray:
    """Map each code point to its lowercase form if its major Unicode category is in ``categories``, else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def normalize_text(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's folded code points, with runs of spaces collapsed, and a mask of the retained characters."""
    code_points = table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[:1] = True
    return code_points[keep_mask], keep_mask
