"""Token counting for SentencePiece BPE models, using vectorized rank-ordered merges.

The distinct words in a batch of texts are stored as one ragged array of symbols. Words are split
further between any two characters that are never adjacent in a vocabulary piece, so scripts without
spaces also produce short words. Each iteration merges the lowest-ranked pair of every word at once,
and a word is finished when it has no mergeable pair. The remaining symbols are counted without
building token id sequences. There is no shuffle, and only the size-checked model is broadcast.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from matinee.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_arrays,
    utf8_bytes,
)
from matinee.llm.columns import evaluate_once

# The character SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_PIECES = 1 << 20
# Bytes of text per batch. Larger batches benefit more from word deduplication.
BATCH_BYTES = 1 << 22
# Each vectorized iteration scans the whole word to apply one merge. Words above this length use a
# heap instead, which applies the same merges in the same order without taking quadratic time.
LONG_WORD_THRESHOLD = 512

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in each row's full ``text``.

    The model must be BPE with byte fallback and no normalization other than a leading space. BOS
    and EOS tokens are not counted, and special token strings are treated as ordinary text. Null or
    empty text has 0 tokens, and there is no length limit. Rows are counted independently, including
    duplicates. An existing ``n_tokens`` column is overwritten. Empty input gives empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(_load_model(model_path))

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge_table = _MergeTable(**model_broadcast.value)
        for texts in slice_arrays(batches, BATCH_BYTES):
            words, offsets = _split_words(texts)
            counts = merge_table.count(words.dictionary)
            yield pa.array(row_sums(counts[words.indices.to_numpy()], offsets))

    text = make_valid_utf8(col("text").cast("string"))
    normalized = concat(lit(" "), replace(text, lit(SPACE_MARK), lit(" ")))
    return docs.withColumn(
        "n_tokens",
        evaluate_once(count_tokens_udf(when(octet_length("text") > 0, normalized))),
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each run of spaces, which no piece crosses. Return words and text offsets."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:] &= data != ord(" ")
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


class _MergeTable:
    """BPE merges keyed by symbol pair. The symbol ``n_pieces`` is the out-of-vocabulary sentinel."""

    def __init__(
        self,
        symbol_of_character: np.ndarray,
        n_pieces: int,
        pairs: np.ndarray,
        ranks: np.ndarray,
        results: np.ndarray,
        neighbors: np.ndarray,
    ):
        self.symbol_of_character = symbol_of_character
        self.n_pieces = n_pieces
        self.pairs = pd.Index(pairs)
        self.neighbors = pd.Index(neighbors)
        # Looking up an unknown pair returns index -1, which selects the appended _NO_MERGE.
        self.ranks = np.append(ranks, _NO_MERGE)
        self.results = results
        self.by_pair = dict(zip(pairs.tolist(), zip(ranks.tolist(), results.tolist())))

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each word."""
        code_points = np.frombuffer(
            str(utf8_bytes(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        symbols = self.symbol_of_character.take(code_points).astype(np.int64)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        # An out-of-vocabulary character falls back to one token per UTF-8 byte.
        oov_positions = np.flatnonzero(symbols == self.n_pieces)
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_positions], side="right"
        )
        counts = row_sums(extra_bytes, oov_positions.searchsorted(offsets))

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbors.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return counts + row_sums(
            self._survivors(symbols, boundaries), boundaries.searchsorted(offsets)
        )

    def _survivors(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        counts = lengths.copy()
        short_indices = np.flatnonzero((lengths > 1) & (lengths <= LONG_WORD_THRESHOLD))
        short_symbols = symbols[
            concat_ranges(offsets[short_indices], lengths[short_indices])
        ]
        counts[short_indices] = self._merge_in_step(
            short_symbols, lengths[short_indices]
        )
        for i in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            counts[i] = self._merge_by_heap(
                symbols[offsets[i] : offsets[i + 1]].tolist()
            )
        return counts

    def _find(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(symbols[positions] << 32 | symbols[positions + 1])

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all words at once and return each word's final symbol count."""
        counts = np.zeros(len(lengths), np.int64)
        active_words = np.arange(len(lengths))
        # Merge rank of the pair starting at each symbol.
        ranks = np.full(len(symbols), _NO_MERGE)
        pair_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - 1)
        ranks[pair_starts] = self.ranks[self._find(symbols, pair_starts)]
        while len(active_words):
            # Pack the position into the low bits so that rank ties go to the leftmost pair.
            starts = lengths_to_offsets(lengths)[:-1]
            min_keys = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            can_merge = min_keys >> 32 != _NO_MERGE
            counts[active_words[~can_merge]] = lengths[~can_merge]

            positions = min_keys[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.results[self._find(symbols, positions)]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_words = active_words[can_merge]
            lengths = lengths[can_merge] - 1
            pos_in_word = positions - starts[can_merge]

            positions = lengths_to_offsets(lengths)[:-1] + pos_in_word
            ranks[positions] = _NO_MERGE
            changed_pairs = np.append(
                positions[pos_in_word > 0] - 1, positions[pos_in_word < lengths - 1]
            )
            ranks[changed_pairs] = self.ranks[self._find(symbols, changed_pairs)]
        return counts

    def _merge_by_heap(self, symbols: list[int]) -> int:
        """Apply BPE merges to one long word using a heap and return its final symbol count."""
        n_symbols, tombstone = len(symbols), self.n_pieces
        symbols.append(tombstone)
        next_pos = list(range(1, n_symbols + 2))
        prev_pos = list(range(-1, n_symbols))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(pos: int) -> tuple[int, int] | None:
            return self.by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (merge := lookup_merge(pos)):
                heapq.heappush(heap, (merge[0], pos, merge[1]))

        for pos in range(n_symbols):
            push_candidate(pos)
        while heap:
            rank, pos, merged_symbol = heapq.heappop(heap)
            if lookup_merge(pos) == (rank, merged_symbol):
                symbols[pos], symbols[next_pos[pos]], n_symbols = (
                    merged_symbol,
                    tombstone,
                    n_symbols - 1,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return n_symbols


@cache
def _load_model(path: str) -> dict:
    """Load and validate a model as `_MergeTable` arguments. SentencePiece only reads the file."""
    model = SentencePieceProcessor(model_file=path)
    n_pieces = len(model)
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    vocab = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(n_pieces)
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    sample_text = "  A\t\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT} "
    if (
        n_pieces > MAX_PIECES
        or sum(map(model.is_byte, range(n_pieces))) != 256
        or model.normalize(sample_text).replace(SPACE_MARK, " ") != f" {sample_text}"
        or any(
            " " in piece.lstrip(" ") or not vocab.keys() >= set(piece)
            for piece in vocab
        )
    ):
        raise ValueError(
            f"{path} is no byte-fallback BPE model over unnormalized words."
        )

    symbol_of_character = np.full(sys.maxunicode + 1, n_pieces, np.int32)
    merges = {}
    for piece, piece_id in vocab.items():
        if len(piece) == 1:
            symbol_of_character[ord(piece)] = piece_id
        for split in range(1, len(piece)):
            if piece[:split] in vocab and piece[split:] in vocab:
                merges[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = piece_id
    neighbors = {
        vocab[a] << 32 | vocab[b] for piece in vocab for a, b in pairwise(piece)
    }
    scores = np.array([model.get_score(piece_id) for piece_id in merges.values()])
    return {
        "symbol_of_character": symbol_of_character,
        "n_pieces": n_pieces,
        "pairs": np.array(list(merges), np.int64),
        "ranks": np.unique(-scores, return_inverse=True)[1],
        "results": np.array(list(merges.values()), np.int64),
        "neighbors": np.array(sorted(neighbors), np.int64),
    }
