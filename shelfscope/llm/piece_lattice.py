"""Batched Viterbi search over piece lattices, and max-plus composition of transfer matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfscope.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from shelfscope.llm.piece_model import SEPARATOR, PieceModel


class Lattice:
    """Segmentation lattice for a batch of non-empty, normalised texts.

    Each piece occurrence is a node. Edges connect adjacent nodes that the model allows in sequence.
    """

    def __init__(self, model: PieceModel, texts: Sequence[str]) -> None:
        self._model = model
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._points = np.insert(code_points, np.cumsum(lengths), SEPARATOR)
        self._offsets = counts_to_offsets(lengths + 1)
        self._starts, self._ends, self._ids = model.occurrences(self._points)
        self._texts = counts_to_group_ids(lengths + 1)[self._starts]
        self._scores = model.scores[self._ids]

        start_counts = np.bincount(self._starts, minlength=len(self._points))
        sources = counts_to_group_ids(start_counts[self._ends])
        targets = concat_ranges(
            counts_to_offsets(start_counts)[self._ends], start_counts[self._ends]
        )
        edges = np.flatnonzero(model.may_follow(self._ids[sources], self._ids[targets]))
        self._depths = self._starts - self._offsets[self._texts]
        by_depth = np.sort(self._depths[targets[edges]] << 32 | edges)
        edges = by_depth & 0xFFFFFFFF
        self._before = sources[edges]
        self._after = targets[edges]
        self._levels = np.append(
            np.flatnonzero(mark_run_starts(by_depth >> 32)), len(edges)
        ).tolist()

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of each text's best path, and per-text offsets."""
        path_scores = self._forward(np.where(self._depths == 0, self._scores, -np.inf))
        backpointers = np.full(len(path_scores), -1)
        is_best_edge = (
            path_scores[self._before] + self._scores[self._after]
            == path_scores[self._after]
        )
        backpointers[self._after[is_best_edge]] = self._before[is_best_edge]

        end_nodes = np.flatnonzero(self._points[self._ends] == SEPARATOR)
        end_nodes = end_nodes[
            np.lexsort((-path_scores[end_nodes], self._texts[end_nodes]))
        ]
        nodes = end_nodes[mark_run_starts(self._texts[end_nodes])]
        on_path = np.zeros(len(path_scores), bool)
        while len(nodes):
            on_path[nodes] = True
            nodes = backpointers[nodes]
            nodes = nodes[nodes >= 0]
        return self._spelled_out(np.flatnonzero(on_path))

    def transfer_matrices(
        self, entries: np.ndarray, exits: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's matrix of best entry-to-exit state scores, and its exit overhangs.

        A state is a node that covers the character before a boundary; its overhang is how far it
        extends past the boundary. At boundary 0 the states are the initial nodes, and their own
        scores are included.
        """

        def find_boundary_states(
            boundaries: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            boundary = (self._offsets[:-1] + boundaries)[self._texts]
            nodes = np.flatnonzero((self._starts < boundary) & (boundary <= self._ends))
            return nodes, np.bincount(self._texts[nodes], minlength=len(boundaries))

        sources, heights = find_boundary_states(np.maximum(entries, 1))
        targets, widths = find_boundary_states(exits)
        state_indices = concat_ranges(np.zeros_like(heights), heights)
        rows = []
        for state in range(heights.max()):
            nodes, initial_scores = sources[state_indices == state], np.full(
                len(self._ids), -np.inf
            )
            initial_scores[nodes] = np.where(
                entries[self._texts[nodes]] == 0, self._scores[nodes], 0
            )
            rows.append(self._forward(initial_scores)[targets])
        overhangs = (
            self._ends[targets] - (self._offsets[:-1] + exits)[self._texts[targets]]
        )
        split_indices = np.cumsum(widths)[:-1]
        matrices = np.split(np.array(rows), split_indices, axis=1)
        per_text = zip(
            matrices, heights, np.split(overhangs, split_indices), strict=True
        )
        return [(matrix[:height], overhang) for matrix, height, overhang in per_text]

    def _forward(self, path_scores: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass in place, one character position per step."""
        for start, end in zip(self._levels, self._levels[1:], strict=False):
            targets = self._after[start:end]
            np.maximum.at(
                path_scores,
                targets,
                path_scores[self._before[start:end]] + self._scores[targets],
            )
        return path_scores

    def _spelled_out(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert nodes to piece ids and offsets, using byte fallback for unknown characters.

        Without byte fallback, each run of unknown characters collapses into one unknown piece.
        """
        ids = self._ids[nodes]
        counts = np.ones(len(nodes), np.int64)
        is_unknown = ids == self._model.unknown
        if self._model.byte_ids is None:
            counts[
                is_unknown
                & ~mark_run_starts(ids)
                & ~mark_run_starts(self._texts[nodes])
            ] = 0
            ids = np.repeat(ids, counts)
        else:
            code_points = self._points[self._starts[nodes[is_unknown]]]
            counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            utf8_bytes = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(ids, counts)
            ids[np.repeat(is_unknown, counts)] = self._model.byte_ids[utf8_bytes]
        return ids, counts_to_offsets(np.bincount(self._texts[nodes], counts))


def compute_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's exit state for each transfer matrix in a chain.

    The max-plus product is associative, so the matrices are combined by pairwise tree reduction.
    A top-down pass then recovers each product's middle state from its entry and exit states.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        pairs = zip(level[::2], level[1::2], strict=False)
        products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
        levels.append(products + level[2 * len(products) :])
    (root,) = levels.pop()
    states = list(np.unravel_index(root.argmax(), root.shape))
    for level in reversed(levels):
        level_states = states[:1]
        for index, exit_state in enumerate(states[1:]):
            if len(pair := level[2 * index : 2 * index + 2]) == 2:
                level_states.append(
                    (pair[0][level_states[-1]] + pair[1][:, exit_state]).argmax()
                )
            level_states.append(exit_state)
        states = level_states
    return states[1:]
