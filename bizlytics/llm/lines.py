"""Character and word statistics of the lines of a text."""

from __future__ import annotations

import unicodedata

import numpy as np

LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
N_CLASSES = 6


def character_classes() -> np.ndarray:
    """Class of every code point below 65,536; higher ones count as symbols."""
    table = np.full(65536, SYMBOL, np.uint8)
    for code in range(65536):
        kind = unicodedata.category(chr(code))
        if kind == "Lu":
            table[code] = UPPER
        elif kind[0] in "LM":
            table[code] = LOWER
        elif kind[0] == "N":
            table[code] = DIGIT
        elif kind[0] == "Z" or code in (9, 10, 11, 12, 13):
            table[code] = SPACE
    for char in ".,;:'\"()?-’“”«»¿¡–—":
        table[ord(char)] = PUNCTUATION
    return table


def class_counts(text: str, table: np.ndarray) -> np.ndarray:
    """Characters of each class in each line (split at line feeds)."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    line = np.cumsum(codes == 10)
    n_lines = int(line[-1]) + 1 if len(line) else 1
    kinds = table[np.minimum(codes, 65535)]
    counts = np.bincount(line * N_CLASSES + kinds, minlength=n_lines * N_CLASSES)
    return counts.reshape(n_lines, N_CLASSES)
