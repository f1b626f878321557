"""Hashed character n-grams of whole texts, as numpy count vectors."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

#: One odd multiplier for each place of an n-gram; the sum's high bits are its bucket.
PLACE_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def letter_table() -> np.ndarray:
    """For every code point: its number if it is a letter, else 32 (a blank)."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[[i for i in range(0x110000) if unicodedata.category(chr(i))[0] != "L"]] = 32
    return table


def letters(text: str | None) -> np.ndarray:
    """Lower-cased text as code points, every other sign a blank; a blank at either end."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    return letter_table()[codes]


def ngram_counts(codes: np.ndarray, bits: int, orders: int = 3) -> np.ndarray:
    """How often each bucket of 1- to ``orders``-grams occurs."""
    total = np.zeros(1 << bits, np.int64)
    block = 1 << 18  # bounded memory for texts of any length
    for start in range(0, len(codes), block):
        part = codes[start : start + block + orders - 1]
        key = np.zeros(len(part), np.uint32)
        keys = []
        for n in range(min(orders, len(part))):
            size = min(len(part) - n, block)
            key = key[:size] + part[n : n + size] * PLACE_FACTORS[n]
            keys.append(key >> np.uint32(32 - bits))
        total += np.bincount(np.concatenate(keys), minlength=1 << bits)
    return total
