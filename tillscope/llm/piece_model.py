"""Encode and decode text with a SentencePiece BPE model using a lattice of pieces.

The distinct words in a batch are concatenated and indexed with a suffix array. Each piece is located
by binary search, and each occurrence becomes an edge from its start to its end. Edges are sorted by
position and relaxed from left to right, vectorized across words. The text is processed one window
at a time, which bounds the number of edges in memory even for a multi-megabyte word.

BPE scores are merge priorities, so the highest-scoring path is not the model's encoding. The encoding
is the unique path on which every pair of adjacent pieces is reproduced by running BPE on just that
pair's characters (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). An edge is
therefore relaxed only if its piece can follow the piece that ends at its start. The resulting ids
match the sentencepiece library's, but encoding only uses the library to load the model and normalize text.
"""

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillscope.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_code_points,
    factorize,
    memoize_predicate,
    take_rows,
)
from tillscope.llm.suffix_array import find_occurrences

# SentencePiece's whitespace marker.
SPACE = "▁"

_SEPARATOR = 0x110000
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_REMEMBERED_PAIRS = 1 << 22
_RECENT_PAIRS = 1 << 14
_WINDOW_CHARACTERS = 1 << 18
# Minimum number of words for a vectorized step to be worth its overhead.
_WORDS_PER_STEP = 16


class PieceModel:
    """A BPE model with byte fallback and no user-defined pieces. Other model types raise ValueError.

    In the lattice, a piece is represented by its id, and an out-of-vocabulary character by `size` plus its code point.
    """

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        piece_ids = list(range(self.size))
        pieces = processor.id_to_piece(piece_ids)
        is_byte = processor.is_byte(piece_ids)
        type_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        special_mask = np.any(
            [type_check(piece_ids) for type_check in type_checks], axis=0
        )

        self._spellings = [
            "" if is_special else piece
            for piece, is_special in zip(pieces, special_mask)
        ]
        self._patterns = flatten_code_points(pa.array(self._spellings))
        self._scores = {
            piece: score
            for piece, score in zip(self._spellings, processor.get_score(piece_ids))
            if piece
        }
        self._stays_in_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._spellings
        )
        self._can_adjoin = np.zeros((256, 256), bool)
        self._can_adjoin[
            *zip(
                *(
                    pair
                    for piece in self._spellings
                    for pair in pairwise(piece.encode())
                )
            )
        ] = True
        self._can_adjoin[:, _CONTINUATION_BYTES] = True
        self._byte_ids = {
            int(pieces[piece_id][3:5], 16): piece_id
            for piece_id in piece_ids
            if is_byte[piece_id]
        }
        self._can_follow = lru_cache(_RECENT_PAIRS)(self._stay_apart)
        self._which_can_follow = memoize_predicate(self._can_follow, _REMEMBERED_PAIRS)

        surfaces = [
            (piece.replace(SPACE, " ") or processor.decode([piece_id])).encode()
            for piece_id, piece in enumerate(self._spellings)
        ]
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._has_added_space = np.char.startswith(
            self._spellings, SPACE
        ) & processor.normalize("a").startswith(SPACE)
        self._require_same_ids_as_library()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        words, text_offsets = self._words(
            pa.array(map(self._library.normalize, texts.to_pylist()), pa.large_string())
        )
        codes, unique_words = factorize(words)
        code_points, char_offsets = flatten_code_points(unique_words)
        path = self._path(np.insert(code_points, char_offsets[1:], _SEPARATOR))
        ids, piece_offsets = self._spelled_out(path)
        all_ids, word_offsets = take_rows(
            ids, piece_offsets[np.append(True, path == self.size + _SEPARATOR)], codes
        )
        return all_ids, word_offsets[text_offsets]

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> list[str]:
        """Decode each row of ids to text. Control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._library.unk_id())
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        starts = byte_offsets[row_offsets[:-1]]
        ends = byte_offsets[row_offsets[1:]]
        is_nonempty = starts < ends
        starts[is_nonempty] += self._has_added_space[
            ids[np.searchsorted(byte_offsets, starts[is_nonempty], "right") - 1]
        ]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, ends)
        ]

    def _words(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span: between bytes never adjacent in a piece, and before runs of spaces."""
        data, offsets = flatten_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_adjoin[data[:-1], data[1:]]
        is_boundary[offsets] = True
        if self._stays_in_words:
            first, second, third = SPACE.encode()
            space_positions = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_positions[np.diff(space_positions, prepend=-4) > 3]] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return words, np.searchsorted(boundaries, offsets)

    def _path(self, text: np.ndarray) -> np.ndarray:
        """Return the pieces on the lattice path through `text`. Every word must end with a separator."""
        incoming_pieces = np.full(len(text) + 1, self.size + _SEPARATOR, np.int32)
        backpointers = np.zeros_like(incoming_pieces)
        for window_start in range(0, len(text), _WINDOW_CHARACTERS):
            self._relax(
                text,
                slice(window_start, window_start + _WINDOW_CHARACTERS),
                incoming_pieces,
                backpointers,
            )

        on_path = np.zeros(len(incoming_pieces), bool)
        positions = np.flatnonzero(text == _SEPARATOR) + 1
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[text[positions - 1] != _SEPARATOR]
        return incoming_pieces[on_path]

    def _edges(self, text: np.ndarray, window: slice) -> np.ndarray:
        """Return the starts, ends and pieces of the edges whose last character is in the window."""
        piece_lengths = np.diff(self._patterns[1])
        offset = max(window.start - piece_lengths.max(), 0)
        segment = text[offset : window.stop]
        starts, pieces = find_occurrences(segment, *self._patterns)
        lengths = piece_lengths[pieces]
        oov_starts = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=len(segment)) == 0
        )
        vocab_edges = np.array([starts, starts + lengths, pieces], np.int32)
        edges = np.hstack(
            [
                vocab_edges,
                np.array(
                    [oov_starts, oov_starts + 1, self.size + segment[oov_starts]],
                    np.int32,
                ),
            ]
        )
        edges[:2] += offset
        return edges.compress(edges[1] > window.start, axis=1)

    def _relax(
        self,
        text: np.ndarray,
        window: slice,
        incoming_pieces: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Relax the window's edges, recording the incoming piece and its start for each reachable position."""
        edges = self._edges(text, window)
        code_points = text[window]
        word_starts = np.append(0, np.flatnonzero(code_points == _SEPARATOR) + 1)
        lengths = np.diff(word_starts, append=len(code_points))
        positions_in_word = np.arange(len(code_points)) - np.repeat(
            word_starts, lengths
        )
        last_char_positions = positions_in_word.astype(
            np.min_scalar_type(lengths.max())
        )[edges[1] - 1 - window.start]
        edges = edges.take(np.argsort(last_char_positions, kind="stable"), axis=1)

        n_vectorized_steps = (
            np.sort(lengths)[-_WORDS_PER_STEP] if len(lengths) >= _WORDS_PER_STEP else 0
        )
        *edge_batches, remaining_edges = np.split(
            edges,
            np.cumsum(np.bincount(last_char_positions)[:n_vectorized_steps]),
            axis=1,
        )
        for starts, ends, pieces in edge_batches:
            relaxed = np.flatnonzero(
                self._which_can_follow(
                    incoming_pieces[starts].astype(np.int64) << 32 | pieces
                )
            )
            incoming_pieces[ends[relaxed]], backpointers[ends[relaxed]] = (
                pieces[relaxed],
                starts[relaxed],
            )

        incoming_view = memoryview(incoming_pieces)
        backpointer_view = memoryview(backpointers)
        for start, end, piece in zip(*map(memoryview, remaining_edges)):
            if self._can_follow(incoming_view[start] << 32 | piece):
                incoming_view[end], backpointer_view[end] = piece, start

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether BPE merges (highest score first, then leftmost) on two pieces' characters reproduce the pair."""
        pieces = [
            piece_text
            for piece_text in map(self._spelling, divmod(packed_pair, 1 << 32))
            if piece_text
        ]
        symbols = list("".join(pieces))
        while merge_scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_index = merge_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == pieces

    def _spelling(self, piece: int) -> str:
        if piece < self.size:
            return self._spellings[piece]
        return "" if piece == self.size + _SEPARATOR else chr(piece - self.size)

    def _spelled_out(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a path to token ids and per-piece offsets, using byte fallback for out-of-vocabulary characters."""
        codes, unique_pieces = factorize(path)
        rows = [
            (
                [piece]
                if piece < self.size
                else [self._byte_ids[byte] for byte in self._spelling(piece).encode()]
            )
            for piece in unique_pieces.to_pylist()
        ]
        ids = np.array([token_id for row in rows for token_id in row], np.int32)
        return take_rows(
            ids, lengths_to_offsets(np.array([len(row) for row in rows])), codes
        )

    def _require_same_ids_as_library(self) -> None:
        sample_text = "".join(self._spellings[:: max(1, self.size // 1000)]).replace(
            SPACE, " "
        )
        if len(self._byte_ids) != 256 or self.encode(pa.array([sample_text]))[
            0
        ].tolist() != self._library.encode(sample_text):
            raise ValueError(
                "Expected a SentencePiece model of type BPE with byte fallback"
            )
