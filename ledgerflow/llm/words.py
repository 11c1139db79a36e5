"""Hashes of words and of five-word shingles, straight from a text's bytes."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.sliding import mix

SHINGLE = 5
#: Bytes of a text that are looked at together.
SPAN = 1 << 22

# ASCII letters (lower-cased) and digits make words, and so does every byte of other letters.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)
_PLACE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word. Case of ASCII letters, white
    space and signs between words make no difference to the hashes."""
    found, at = [], 0
    while at < len(raw):
        end = len(raw) if len(raw) - at <= SPAN else max(raw.rfind(b" ", at, at + SPAN), raw.rfind(b"\n", at, at + SPAN)) + 1
        end = end if end > at else at + SPAN  # a word as long as that is cut
        letters = _FOLD[np.frombuffer(raw, np.uint8, end - at, at)]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], letters > 0, [0]]).astype(np.int8)))
        start, stop = edge[::2], edge[1::2]
        if len(start):
            inside = np.arange(len(letters)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(letters)]))
            found.append((mix(np.add.reduceat(letters * _PLACE[inside % 256], start)), start + at, stop + at))
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def shingles(word: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of every ``size`` neighbouring words; of all, if there are fewer."""
    size = min(size, len(word))
    if not size:
        return word
    out = np.zeros(len(word) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + word[i : len(word) - size + 1 + i]
    return mix(out)
