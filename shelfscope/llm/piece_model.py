"""A SentencePiece model represented as scores in the max-plus semiring.

Encoding a text means finding the best path through the pieces that occur in it. A unigram model
scores each piece. A BPE model scores adjacent pairs as 0 or minus infinity: a sequence is the BPE
encoding of its text if and only if every adjacent pair is the BPE encoding of that pair's text.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfscope.llm.arrays import mix64

SPACE = "▁"
# Larger than any Unicode code point, so no piece can contain it.
SEPARATOR = 2**21 - 1
# Appending these protobuf fields to a model disables all normalisation and the leading space.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_MAX_CACHED_PAIRS = 2**21


class PieceModel:
    """A serialized model's vocabulary, stored in a trie that supports vectorised lookups."""

    def __init__(self, model_proto: bytes) -> None:
        self._verbatim = model = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALIZER_SPEC
        )
        self.normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self._texts = [model.id_to_piece(i) for i in range(len(model))]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        usable_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]

        self.unknown = model.unk_id()
        self._is_unigram = _is_unigram(model)
        self.scores = np.zeros(len(model))
        if self._is_unigram:
            self.scores[usable_ids] = [model.get_score(i) for i in usable_ids]
            self.scores[self.unknown] = self.scores.min() - 10
        else:
            usable_ids = [i for i in usable_ids if model.encode(self._texts[i]) == [i]]
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.byte_ids = None if self.unknown in byte_ids else byte_ids
        self.longest = max(len(self._texts[i]) for i in usable_ids)
        spans_words = re.compile(f"[^{SPACE}]{SPACE}").search
        self.splits_at_words = not any(spans_words(self._texts[i]) for i in usable_ids)
        self._build_trie(usable_ids)
        self._splits_between = _build_split_mask([self._texts[i] for i in usable_ids])
        self._pairs = np.full(_MAX_CACHED_PAIRS, -1)

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries in normalised UTF-8 text that no piece can span."""
        is_boundary = np.zeros(len(data), bool)
        # Without byte fallback, a run of unknown characters is one piece and must not be split.
        if self.byte_ids is not None:
            is_boundary[1:] = self._splits_between[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
        lead, middle, last = SPACE.encode()
        is_space = (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        is_boundary[3:-2] |= is_space[3:] & ~is_space[:-3] & self.splits_at_words
        return is_boundary

    def occurrences(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match, sorted by start and end.

        Out-of-vocabulary characters match the unknown piece. The input must end with ``SEPARATOR``.
        """
        starts = np.flatnonzero(code_points != SEPARATOR)
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in range(1, self.longest + 1):
            nodes = (
                self._steps.get_indexer(nodes << 21 | code_points[starts + length - 1])
                + 1
            )
            ids = self._piece_at[nodes]
            if length == 1:
                ids[ids < 0] = self.unknown
            matches.append((starts[ids >= 0], starts[ids >= 0] + length, ids[ids >= 0]))
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
        starts, ends, ids = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], ids[order]

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces has a finite score, using a fixed-size cache."""
        if self._is_unigram:
            return np.ones(len(left), bool)
        pair_keys = left * len(self._texts) + right
        slots = mix64(pair_keys.view(np.uint64)).view(np.int64) & _MAX_CACHED_PAIRS - 1
        entries = self._pairs[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_valid = np.array(
                [self._stays_apart(key) for key in unique_keys.tolist()]
            )
            self._pairs[slots[misses]] = entries[misses] = (
                unique_keys << 1 | is_valid
            )[inverse]
        return (entries & 1).astype(bool)

    def _stays_apart(self, pair_key: int) -> bool:
        ids = list(divmod(pair_key, len(self._texts)))
        pair_text = "".join(self._texts[i] for i in ids)
        return self.unknown in ids or self._verbatim.encode(pair_text) == ids

    def _build_trie(self, piece_ids: list[int]) -> None:
        transitions, terminals = {}, {}
        for piece_id in piece_ids:
            node = 0
            for character in self._texts[piece_id]:
                node = transitions.setdefault(
                    node << 21 | ord(character), len(transitions) + 1
                )
            terminals[node] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[list(terminals)] = list(terminals.values())


def piece_surfaces(model_proto: bytes) -> pa.BinaryArray:
    """Return two decoded surface forms per piece id: mid-text, then start-of-text.

    A final extra pair decodes out-of-range ids as the unknown piece.
    """
    model = SentencePieceProcessor(model_proto=model_proto)

    def get_surface_forms(piece_id: int) -> list[bytes]:
        text = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return [bytes.fromhex(text[3:5])] * 2
        start_form = model.decode([piece_id])
        is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
        return [
            (start_form if is_special else text.replace(SPACE, " ")).encode(),
            start_form.encode(),
        ]

    piece_ids = [*range(len(model)), model.unk_id()]
    return pa.array(
        [surface for i in piece_ids for surface in get_surface_forms(i)], pa.binary()
    )


def _build_split_mask(pieces: list[str]) -> np.ndarray:
    """Return a mask of byte pairs that are in no piece and whose second byte starts a character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in pieces for pair in itertools.pairwise(piece.encode())
    }:
        can_split[pair] = False
    return can_split.ravel()


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        model.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
