"""An inverted index with batched block-max WAND search.

Items are grouped into blocks of consecutive ids, and the index stores each term's maximum weight per block.
A query skips blocks whose score upper bound is below its threshold (the live-block variant of Dimopoulos et
al., 2013). In the remaining blocks, WAND cursors advance from pivot to pivot, and only pivots are scored.
No item that reaches the threshold is pruned, so the results match an exhaustive search.
"""

from typing import NamedTuple

import numpy as np

from linkrank.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    row_groups,
    row_sums,
    run_offsets,
    spread,
)

# Tolerance for comparing scores, since floating-point rounding depends on summation order.
SLACK = 1e-9

# Number of block maxima summed per batch. This bounds the memory usage of a search.
BOUNDS_AT_ONCE = 1 << 18


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format, with positive weights and no duplicate terms within a row."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = spread(self.offsets[rows], sizes)
        return SparseRows(
            self.terms[indices], self.weights[indices], sizes_to_offsets(sizes)
        )


def term_counts(
    rows: np.ndarray, terms: np.ndarray, n_rows: int, n_terms: int
) -> SparseRows:
    """Compute per-row term frequencies from one (row, term) pair per occurrence."""
    keys = np.sort(rows * n_terms + terms)
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) * n_terms)
    return SparseRows(
        keys - offsets_to_row_indices(offsets) * n_terms,
        np.diff(runs).astype(float),
        offsets,
    )


class Matches(NamedTuple):
    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(column[selection] for column in self))


class BlockMaxIndex:
    """Index for inner product search over ``items``. Pruning works best when similar items have adjacent ids."""

    def __init__(self, items: SparseRows, n_terms: int, block_size: int):
        self.n_items = items.n_rows
        self.n_blocks = items.n_rows // block_size + 1
        order = np.argsort(items.terms, kind="stable")
        terms = items.terms[order]
        self.items = offsets_to_row_indices(items.offsets)[order]
        self.weights = items.weights[order]
        self.keys = terms * self.n_items + self.items
        # A *list* is the posting list of one term within one block.
        self.list_offsets = run_offsets(terms, self.items // block_size)
        list_starts = self.list_offsets[:-1]
        self.list_blocks = self.items[list_starts] // block_size
        self.list_maxima = np.maximum.reduceat(self.weights, list_starts)
        self.term_lists = np.searchsorted(terms[list_starts], np.arange(n_terms + 1))

    def above(
        self, queries: SparseRows, thresholds: np.ndarray, best_block_only: bool = False
    ) -> Matches:
        """Return all items that share a term with a query and score at or above its threshold."""
        matches = [Matches(np.empty(0, int), np.empty(0, int), np.empty(0))]
        lists_per_term = np.diff(self.term_lists)
        cost_offsets = sizes_to_offsets(
            row_sums(lists_per_term[queries.terms], queries.offsets) + self.n_blocks
        )
        for start, end in row_groups(cost_offsets, BOUNDS_AT_ONCE):
            terms, weights, offsets = queries.take(np.arange(start, end))
            sizes = lists_per_term[terms]
            list_ids = spread(self.term_lists[terms], sizes)
            weights = np.repeat(weights, sizes)
            # A *cell* is a (query, block) pair.
            cells = (
                np.repeat(offsets_to_row_indices(offsets) * self.n_blocks, sizes)
                + self.list_blocks[list_ids]
            )
            bounds = np.bincount(
                cells,
                weights * self.list_maxima[list_ids],
                (end - start) * self.n_blocks,
            )
            min_scores = np.repeat(thresholds[start:end] - SLACK, self.n_blocks)
            is_live = bounds >= min_scores
            if best_block_only:
                is_live &= (
                    np.arange(self.n_blocks)
                    == bounds.reshape(-1, self.n_blocks).argmax(1)[:, None]
                ).ravel()
            live = np.flatnonzero(is_live[cells])
            for hit_cells, items, scores in self._wand(
                cells[live], list_ids[live], weights[live], min_scores
            ):
                matches.append(
                    Matches(start + hit_cells // self.n_blocks, items, scores)
                )
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))

    def nearest(self, queries: SparseRows, k: int, copies: np.ndarray) -> Matches:
        """Return each query's top items by descending score, until their total ``copies`` reaches ``k``.

        Ties are broken by lowest item id. The block with the highest upper bound is searched first to get a
        lower bound on the k-th best score, which is then used to prune the other blocks.
        """
        candidates = _top_k_matches(
            self.above(queries, np.zeros(queries.n_rows), best_block_only=True),
            k,
            copies,
        )
        thresholds = np.full(queries.n_rows, np.inf)
        np.minimum.at(thresholds, candidates.queries, candidates.scores)
        thresholds[
            np.bincount(candidates.queries, copies[candidates.items], queries.n_rows)
            < k
        ] = 0
        return _top_k_matches(self.above(queries, thresholds), k, copies)

    def _wand(
        self,
        cells: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_scores: np.ndarray,
    ):
        """Run WAND on all cells in lockstep, with one cursor per posting list, and yield each iteration's hits."""
        pos = self.list_offsets[list_ids]
        ends = self.list_offsets[list_ids + 1]
        bounds = weights * self.list_maxima[list_ids]
        cursors = np.arange(len(list_ids))
        while len(cursors):
            cursors = cursors[
                np.argsort(cells[cursors] * self.n_items + self.items[pos[cursors]])
            ]
            current = self.items[pos[cursors]]
            runs = run_offsets(cells[cursors])
            starts, sizes = runs[:-1], np.diff(runs)
            active_cells = cells[cursors[starts]]

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            cum_bounds = np.cumsum(bounds[cursors])
            meets_threshold = cum_bounds >= np.repeat(
                min_scores[active_cells] + cum_bounds[starts] - bounds[cursors[starts]],
                sizes,
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, current, self.n_items), starts
            )
            pivot = np.repeat(pivots, sizes)

            has_pivot = pivot < self.n_items
            behind = has_pivot & (current < pivot)
            pos[cursors[behind]] = np.searchsorted(
                self.keys, self.keys[pos[cursors[behind]]] + (pivot - current)[behind]
            )
            postings = np.minimum(pos[cursors], ends[cursors] - 1)
            on_pivot = self.items[postings] == pivot
            scores = np.add.reduceat(
                on_pivot * weights[cursors] * self.weights[postings], starts
            )
            is_hit = (pivots < self.n_items) & (scores >= min_scores[active_cells])
            yield active_cells[is_hit], pivots[is_hit], scores[is_hit]

            pos[cursors] += on_pivot
            cursors = cursors[has_pivot & (pos[cursors] < ends[cursors])]


def count_preceding_copies(queries: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``copies`` within each query. Matches must be grouped by query."""
    prefix_sums = np.cumsum(copies) - copies
    runs = run_offsets(queries)
    return prefix_sums - np.repeat(prefix_sums[runs[:-1]], np.diff(runs))


def _top_k_matches(matches: Matches, k: int, copies: np.ndarray) -> Matches:
    ranked = matches.take(
        np.lexsort((matches.items, -np.round(matches.scores / SLACK), matches.queries))
    )
    return ranked.take(count_preceding_copies(ranked.queries, copies[ranked.items]) < k)
