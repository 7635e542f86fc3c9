"""Prefix-free parsing and the suffix ordering derived from it (Boucher et al., 2019).

A *trigger* is a window of text selected solely by its rolling hashes, and a *phrase* runs from one trigger to the
end of the next. No phrase suffix containing the closing trigger is a proper prefix of another. Corpus suffixes can
therefore be ordered by their phrase suffixes, with ties broken by the parse suffixes that follow.

Here a window is a trigger if its minimum rolling hash is at its first or last position. Unlike the usual modulo
test, this rule bounds the phrase length: every string of ``depth`` bytes contains a complete phrase suffix.
"""

from typing import NamedTuple

import numpy as np

from linkrank.llm.arrays import (
    RollingHash,
    lookup_sorted,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    sliding_extreme,
    spread,
)
from linkrank.llm.batches import Texts

HASH_WINDOW = 8
BLOCK_BYTES = 1 << 18

# Suffixes per piece in each successive round of splitting phrases whose trigger is a hot key.
PIECE_SIZES = (16, 4, 1)


class ParseEntries(NamedTuple):
    """Parse entries, each a phrase occurrence with the suffixes of at least ``depth`` bytes that start in it."""

    trigger: np.ndarray  # digest of the phrase's closing trigger
    content: (
        np.ndarray
    )  # digest of the phrase and the following text, up to the comparison depth
    copies: np.ndarray  # number of identical entries merged into this one
    start: np.ndarray  # offset of the first suffix
    n_suffixes: np.ndarray
    lead: np.ndarray  # bytes from the start to the closing trigger


def trigger_width(depth: int) -> int:
    """Return the largest trigger width that guarantees a trigger in every window of ``depth`` bytes."""
    return (depth + HASH_WINDOW + 1) // 2


def find_triggers(hasher: RollingHash, width: int) -> np.ndarray:
    hashes = (hasher.windows(HASH_WINDOW) >> np.uint64(32)).astype(np.uint32)
    min_hashes = sliding_extreme(np.minimum, hashes, width - HASH_WINDOW + 1)
    return np.flatnonzero(
        (min_hashes == hashes[: len(min_hashes)])
        | (min_hashes == hashes[width - HASH_WINDOW :])
    )


def parse(
    texts: Texts, depth: int, crowded: np.ndarray
) -> tuple[np.ndarray, ParseEntries]:
    """Return the distinct parse entries, each with the row index of a text that contains it.

    ``crowded`` lists the triggers that are hot keys. A phrase ending in one is split into pieces with wider
    triggers, which distinguish more of its variants. A piece is split again only if its own trigger is also hot.
    """
    blocks = [
        _parse_block(texts, block_start, depth, crowded)
        for block_start in range(0, len(texts.data) + 1, BLOCK_BYTES)
    ]
    entries = _merge_duplicate_entries(blocks)
    rows = np.searchsorted(texts.offsets, entries.start, "right") - 1
    return rows, entries._replace(start=entries.start - texts.offsets[rows])


def _parse_block(
    texts: Texts, block_start: int, depth: int, crowded: np.ndarray
) -> ParseEntries:
    """Return the parse entries for the suffixes that start in one block of bytes."""
    data = texts.data[block_start : block_start + BLOCK_BYTES + depth - 1]
    boundaries = np.clip(texts.offsets - block_start, 0, len(data))
    hasher = RollingHash(data)
    width = trigger_width(depth)
    trigger_starts = find_triggers(hasher, width)
    rows = np.searchsorted(boundaries, trigger_starts, "right") - 1
    starts = np.maximum(np.append(0, trigger_starts + 1)[:-1], boundaries[rows])
    sizes = np.minimum(trigger_starts, boundaries[rows + 1] - depth) - starts + 1
    trigger_starts, starts, sizes = (
        column[sizes > 0] for column in (trigger_starts, starts, sizes)
    )
    trigger_digests = hasher.digests(trigger_starts, trigger_starts + width).view(
        np.int64
    )
    content_digests = hasher.digests(starts, starts + sizes + depth - 1).view(np.int64)
    entries = _merge_duplicate_entries(
        [
            ParseEntries(
                trigger_digests,
                content_digests,
                np.ones_like(starts),
                starts,
                sizes,
                trigger_starts - starts,
            )
        ]
    )
    non_hot_entries = []
    for piece_size in PIECE_SIZES:
        is_hot = lookup_sorted(crowded, entries.trigger) >= 0
        non_hot_entries.append(ParseEntries(*(column[~is_hot] for column in entries)))
        entries = _split_entries(
            ParseEntries(*(column[is_hot] for column in entries)),
            piece_size,
            hasher,
            depth,
        )
    entries = _concat_entries([*non_hot_entries, entries])
    return entries._replace(start=block_start + entries.start)


def _split_entries(
    entries: ParseEntries, piece_size: int, hasher: RollingHash, depth: int
) -> ParseEntries:
    """Split entries every ``piece_size`` bytes back from their trigger, so equal suffixes land in matching pieces.

    A piece's trigger combines its parent's trigger with the bytes covered by every suffix of such a piece.
    """
    min_piece = (entries.lead - entries.n_suffixes + 1) // piece_size
    max_piece = entries.lead // piece_size
    piece_indices = spread(min_piece, max_piece - min_piece + 1)
    parents = ParseEntries(
        *(np.repeat(column, max_piece - min_piece + 1) for column in entries)
    )
    trigger_starts = parents.start + parents.lead - piece_indices * piece_size
    starts = np.maximum(trigger_starts - piece_size + 1, parents.start)
    ends = np.minimum(trigger_starts + 1, parents.start + parents.n_suffixes)
    shared_digests = hasher.digests(
        trigger_starts, trigger_starts - piece_size + 1 + depth
    )
    trigger_digests = (
        shared_digests + mix64((parents.trigger + piece_indices).view(np.uint64))
    ).view(np.int64)
    content_digests = hasher.digests(starts, ends + depth - 1).view(np.int64)
    return ParseEntries(
        trigger_digests,
        content_digests,
        parents.copies,
        starts,
        ends - starts,
        trigger_starts - starts,
    )


def _concat_entries(parts: list[ParseEntries]) -> ParseEntries:
    return ParseEntries(*map(np.concatenate, zip(*parts, strict=True)))


def _merge_duplicate_entries(parts: list[ParseEntries]) -> ParseEntries:
    entries = _concat_entries(parts)
    order = np.argsort(entries.content)
    runs = run_offsets(entries.content[order], entries.trigger[order])
    first_indices = order[runs[:-1]]
    return ParseEntries(*(column[first_indices] for column in entries))._replace(
        copies=row_sums(entries.copies[order], runs)
    )


def repeated_suffixes(
    contents: Texts, trigger_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask over the entries' suffixes, marking those that share their first ``depth`` bytes with another.

    Suffixes are sorted by dictionary suffix and then by parse suffix, which makes those with the longest common
    prefixes adjacent.
    """
    width = trigger_width(depth)
    trigger_starts = contents.offsets[:-1] + trigger_offsets
    triggers = _padded_substrings(
        contents, trigger_starts, trigger_starts + width, width
    )
    heads = _padded_substrings(
        contents, contents.offsets[:-1], trigger_starts, depth - width
    )
    tails = _padded_substrings(
        contents, trigger_starts + width, contents.offsets[1:], depth - width
    )

    # Build the dictionary of distinct phrases, encoding each closing trigger as one symbol above the byte range.
    trigger_ranks = _row_ranks(triggers)
    phrase_keys = (
        trigger_ranks * len(trigger_offsets) + _row_ranks(heads)
    ) * depth + trigger_offsets
    _, first_indices, phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    phrase_offsets = sizes_to_offsets(trigger_offsets[first_indices] + 1)
    symbols = contents.data[
        spread(contents.offsets[first_indices], trigger_offsets[first_indices] + 1)
    ].astype(np.int64)
    symbols[phrase_offsets[1:] - 1] = 256 + trigger_ranks[first_indices]
    dictionary_ranks = suffix_ranks(symbols, phrase_offsets)

    # Parse suffixes are ordered by the text they expand to, of which only `depth` bytes matter.
    parse_ranks = _row_ranks(tails)

    offsets = sizes_to_offsets(np.diff(contents.offsets) - depth + 1)
    entry_ids = offsets_to_row_indices(offsets)
    offset_in_entry = np.arange(len(entry_ids)) - offsets[entry_ids]
    phrase_suffix_ranks = dictionary_ranks[
        phrase_offsets[phrase_ids[entry_ids]] + offset_in_entry
    ]
    order = np.argsort(
        phrase_suffix_ranks * len(trigger_offsets) + parse_ranks[entry_ids]
    )
    tie_indices = np.flatnonzero(np.diff(phrase_suffix_ranks[order]) == 0)
    left = order[tie_indices]
    right = order[tie_indices + 1]
    is_mismatch = tails[entry_ids[left]] != tails[entry_ids[right]]
    tail_lcp = np.where(is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), depth)
    is_match = (
        trigger_offsets[entry_ids[left]] - offset_in_entry[left] + width + tail_lcp
        >= depth
    )
    is_repeated = np.zeros(len(entry_ids), bool)
    is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the given strings by prefix doubling. Equal suffixes get the same rank."""
    suffix_lengths = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
        len(symbols)
    )
    ranks, prefix_length = symbols, 1
    while prefix_length < suffix_lengths.max(initial=0):
        next_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
        )
        ranks = np.unique(ranks * (ranks.max() + 2) + next_ranks, return_inverse=True)[
            1
        ]
        prefix_length *= 2
    return ranks


def _padded_substrings(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(width)
    return texts.data.take(positions, mode="clip") * (positions < ends[:, None])


def _row_ranks(rows: np.ndarray) -> np.ndarray:
    return np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_inverse=True)[1]
