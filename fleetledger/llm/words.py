"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Words up to this size use vectorized hashing, eight bytes at a time; the rare longer ones are hashed individually.
_TYPICAL_WORD_BYTES = 32


def _make_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    source, target = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower else ("", "")
    )
    return bytes.maketrans(
        (separators + source).encode(), (" " * len(separators) + target).encode()
    )


_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Tokenization rules. Non-ASCII characters are always treated as word characters.
WHITESPACE_DELIMITED = _make_translation_table(string.whitespace, lower=False)
WHITESPACE_DELIMITED_LOWER = _make_translation_table(string.whitespace, lower=True)
ALPHANUMERIC_LOWER = _make_translation_table(_NOT_ALPHANUMERIC, lower=True)
ALPHABETIC_LOWER = _make_translation_table(
    _NOT_ALPHANUMERIC + string.digits, lower=True
)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.

    ``data`` holds all words, each followed by one space; word ``i`` starts at ``offsets[i]``. ``source`` holds the
    original texts, each followed by one space; there, word ``i`` spans ``starts[i]:ends[i]`` and text ``t`` starts at
    ``origins[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: bytes):
        encoded = encode_utf8(texts)
        self.source = b" ".join([*encoded, b""])
        self.origins = lengths_to_offsets([len(text) + 1 for text in encoded])
        translated = np.frombuffer(self.source.translate(rule), np.uint8)
        keep_mask = translated != SPACE
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        keep_mask[self.ends] = True
        self.data = translated[keep_mask].tobytes()
        self.offsets = lengths_to_offsets(self.ends - self.starts + 1)
        self.bounds = np.searchsorted(word_boundaries, self.origins) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words from ``start`` to ``end`` (exclusive), joined by single spaces."""
        return self.data[self.offsets[start] : self.offsets[end]][:-1]

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _TYPICAL_WORD_BYTES, 8):
            chunk = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                sizes[pending] - offset, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending] = np.array(
            [xxh3_64_intdigest(self.phrase(i, i + 1)) for i in pending], np.uint64
        )
        return hashes

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only the entries at ``window_starts`` are valid."""
        ngram_hashes = self.hashes + np.uint64(ngram_size)
        for shift in range(1, ngram_size):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes)
