"""Tokenization and word shingling for a batch of texts, using 64-bit hashes."""

from typing import NamedTuple

import numpy as np

from linkrank.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    spread,
)
from linkrank.llm.batches import Texts, pack_texts

IS_NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# UTF-8 prefixes and bytes per character of the Latin-1, general and CJK punctuation blocks.
PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))

# UTF-8 lead byte range of kana and CJK ideographs, which are written without spaces.
FIRST_UNSPACED, LAST_UNSPACED = 0xE3, 0xE9


class Hashes(NamedTuple):
    """Ragged array with one row of hashes per text."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


class Words(NamedTuple):
    """Byte spans of the words in a batch, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    rolling: RollingHash

    def hashes(self) -> Hashes:
        return Hashes(self.rolling.digests(self.starts, self.ends), self.offsets)


def tokenize_whitespace(texts: Texts) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _words_from_mask(
        ASCII_LOWER.take(texts.data),
        IS_NOT_SPACE.take(texts.data),
        texts.offsets,
        texts.offsets,
    )


def tokenize_alphanumeric(texts: Texts) -> Words:
    """Split texts into case-folded alphanumeric words, dropping punctuation. Each CJK character is its own word."""
    data, offsets = pack_texts([text.casefold().encode() for text in texts.strings()])
    word_mask = IS_WORD_BYTE.take(data)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    for prefix, length in PUNCTUATION_BLOCKS:
        matches = multibyte_starts
        for position, byte in enumerate(prefix):
            matches = matches[data[matches + position] == byte]
        word_mask[matches[:, None] + np.arange(length)] = False
    cjk_starts = multibyte_starts[
        (data[multibyte_starts] >= FIRST_UNSPACED)
        & (data[multibyte_starts] <= LAST_UNSPACED)
    ]
    return _words_from_mask(
        data, word_mask, offsets, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )


def shingles(words: Hashes, size: int) -> Hashes:
    """Hash each text's windows of ``size`` consecutive words, in order. A shorter text with words is one shingle."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = spread(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, size), counts)
    return Hashes(
        RollingHash(words.values).digests(starts, ends), sizes_to_offsets(counts)
    )


def distinct(hashes: Hashes) -> Hashes:
    """Sort and deduplicate the hashes within each row."""
    hashes = Hashes(hashes.values.copy(), hashes.offsets)
    for index in range(len(hashes.offsets) - 1):
        hashes.row(index).sort()
    run_starts = run_offsets(hashes.values, offsets_to_row_indices(hashes.offsets))[:-1]
    return Hashes(
        hashes.values[run_starts], np.searchsorted(run_starts, hashes.offsets)
    )


def _words_from_mask(
    data: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), RollingHash(data))
