"""Byte-level BPE tokenization by merge replay.

Instead of encoding one word at a time, each task collects the distinct words in a large slice of the corpus and
applies the vocabulary's merges to all of them at once, in rank order. An inverted index maps each mergeable
token pair to its positions, and a merge updates only the two adjacent pairs. Words are tokenized
independently, so no shuffle is needed and the token ids do not depend on partitioning.
"""

import base64
import heapq
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from linkrank.llm.arrays import (
    lookup_sorted,
    sizes_to_offsets,
    row_groups,
    row_sums,
    run_offsets,
)
from linkrank.llm.batches import (
    SLICE_BYTES,
    Texts,
    list_column,
    lists_from_arrow,
    map_texts,
    pack_texts,
)

# GPT-2 style pre-tokenization pattern, which splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Bytes of text processed per merge replay.
REPLAY_BYTES = 12 << 20

NONE = -1


class Vocabulary:
    """A BPE vocabulary and its merge table. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.split_pattern = split_pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] * self.size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs = np.array([pair for pair, _ in merges], np.int64)
        self.pair_ranks = np.array([*(rank for _, rank in merges), NONE], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NONE`` if the pair cannot be merged."""
        return self.pair_ranks[
            lookup_sorted(self.pairs, left.astype(np.int64) * self.size + right)
        ]

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list gives empty bytes; a null or unknown id gives null."""
        values, offsets = lists_from_arrow(ids)
        is_known = (values >= 0) & (values < self.size)
        known_ids = pa.array(
            np.where(is_known, values, 0).astype(np.int32), mask=~is_known
        )
        return pc.binary_join(list_column(self.tokens.take(known_ids), offsets), b"")


def load_vocabulary(
    path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a local file of ``<base64 token> <rank>`` lines. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as lines:
        fields = (line.split() for line in lines if line.strip())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in fields},
            split_pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` and return the ``carry`` columns and ``token_ids``, plus ``decoded`` bytes if ``round_trip``.

    Special token strings are treated as ordinary text. Each input row produces one output row, regardless of
    its id. Null and empty texts produce no tokens, invalid UTF-8 is replaced with U+FFFD, and texts and words
    are never truncated.
    """

    def encode_slice(texts: Texts) -> list[pa.Array]:
        ids = encode_texts(texts, vocabulary)
        return [ids, _ids_to_bytes(ids, vocabulary)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return map_texts(docs, encode_slice, schema, carry, REPLAY_BYTES)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``carry`` columns and the ``decoded`` bytes.

    ``decoded`` is empty for a null or empty list, and null if any id is unknown.
    """
    carry = [name for name in carry if name.lower() != "decoded"]
    schema = docs.selectExpr(*carry, "CAST(NULL AS BINARY) AS decoded").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(carry).append_column(
                "decoded", _ids_to_bytes(batch["token_ids"], vocabulary)
            )

    return docs.select(*dict.fromkeys([*carry, "token_ids"])).mapInArrow(
        decode_batches, schema
    )


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> pa.Array:
    """Return a list of token ids for each text."""
    split_words = regex.compile(vocabulary.split_pattern).findall
    word_to_id = defaultdict(itertools.count().__next__)
    word_ids = array("i")
    offsets = [0]
    for text in texts.strings():
        word_ids.extend(map(word_to_id.__getitem__, split_words(text)))
        offsets.append(len(word_ids))
    words = [word.encode() for word in word_to_id]
    word_to_id.clear()
    encoded = MergeReplay(words, vocabulary).run().take(np.asarray(word_ids))
    return list_column(encoded.values, encoded.offsets.to_numpy()[offsets])


class MergeReplay:
    """Applies BPE merges to words stored as linked lists of tokens, each indexed by the offset of its first byte."""

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        data, self.offsets = pack_texts(words)
        self.tokens = vocabulary.byte_tokens[data]
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.offsets[1:] - 1] = self.before[self.offsets[:-1]] = NONE

        # A word that is in the vocabulary maps directly to that token, regardless of what merging would produce.
        word_tokens = (
            pc.index_in(pa.array(words, pa.binary()), vocabulary.tokens)
            .fill_null(NONE)
            .to_numpy()
        )
        in_known_word = np.repeat(word_tokens != NONE, np.diff(self.offsets))
        self.tokens[in_known_word] = self.after[in_known_word] = NONE
        self.tokens[self.offsets[:-1][word_tokens != NONE]] = word_tokens[
            word_tokens != NONE
        ]

        self.pair_at = np.full(
            len(data), NONE, np.int32
        )  # rank of the pair that starts at each position
        self.index: dict[int, list[np.ndarray]] = (
            {}
        )  # pair rank -> positions, which may be stale
        self.pending: list[int] = []  # min-heap of the ranks in the index
        for start in range(0, len(data), SLICE_BYTES):
            self._index_pairs(
                np.arange(start, min(start + SLICE_BYTES, len(data)), dtype=np.int32)
            )

    def run(self) -> pa.Array:
        """Apply all merges and return a list of token ids for each word."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pair_at[positions] == rank]
            if len(positions):
                self._merge(self._leftmost(np.sort(positions)), rank)
            if self.pending and self.pending[0] < rank:
                raise ValueError(
                    f"The ranks are no merge order: token {self.pending[0]} is made from token {rank}."
                )
        is_token = self.tokens != NONE
        return list_column(
            self.tokens[is_token], sizes_to_offsets(row_sums(is_token, self.offsets))
        )

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other pair starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - chain_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pair_at[right_positions] = self.pair_at[
            positions
        ] = NONE
        self.after[positions] = next_positions
        has_next = next_positions != NONE
        self.before[next_positions[has_next]] = positions[has_next]
        prev_positions = self.before[positions]
        prev_positions = prev_positions[
            (prev_positions != NONE) & (self.tokens[prev_positions] != rank)
        ]
        self._index_pairs(np.concatenate([prev_positions, positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self.after[positions] != NONE]
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pair_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        for start, end in itertools.pairwise(run_offsets(ranks).tolist()):
            if (rank := int(ranks[start])) != NONE:
                if rank not in self.index:
                    heapq.heappush(self.pending, rank)
                self.index.setdefault(rank, []).append(positions[start:end])


def _ids_to_bytes(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    groups = row_groups(ids.offsets.to_numpy().astype(np.int64), SLICE_BYTES)
    return pa.chunked_array(
        [vocabulary.spell(ids[start:end]) for start, end in groups], pa.binary()
    ).combine_chunks()
