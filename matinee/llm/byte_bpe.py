"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. Each prefix of a text
therefore has exactly one valid last token: the suffix token that is compatible with the last token
of the preceding prefix. A table of last tokens, one per byte, is filled from left to right and
backtracked to recover the ids. No entry depends on later bytes, so re-encoding after an append or
edit is cheap and exact.

Rows are encoded without a shuffle, and encoding is vectorized over the distinct words in a batch.
Only the vocabulary is broadcast, and its size is validated.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_arrays,
    to_list_array,
    utf8_bytes,
)
from matinee.llm.columns import evaluate_once, with_struct_fields

# Pre-tokenization pattern used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1 << 20
# These only affect speed and memory: the bytes of text per batch, the number of remaining words at
# which encoding switches from vectorized to sequential, and the pair compatibility cache size.
BATCH_BYTES = 1 << 20
FEW_WORDS = 256
REMEMBERED = 1 << 16


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text`` using the given rank file.

    A null or empty text has no tokens, and special token strings are encoded as ordinary text.
    Runtime is linear in the text length, even for a single very long word. Rows are encoded
    independently, including duplicates, and any existing ``token_ids`` column is replaced. Empty
    input returns an empty result.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_load_batch_encoder(ranks_path))

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, encoder.value, pattern)

    return docs.withColumn("token_ids", evaluate_once(encode_udf(_valid_utf8_text())))


def decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, or null if the ids are null or unknown."""
    tokens = docs.sparkSession.sparkContext.broadcast(
        _load_vocabulary(ranks_path)["tokens"]
    )

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            texts for _, texts in _decode_batches(slice_arrays(batches), tokens.value)
        )

    return docs.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, using one Python worker per task instead of two."""
    encoder = docs.sparkSession.sparkContext.broadcast(_load_batch_encoder(ranks_path))

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _encode_batches(batches, encoder.value, pattern)
        for columns in _decode_batches(ids, encoder.value.single.tokens):
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return with_struct_fields(
        docs, round_trip_udf(_valid_utf8_text()), "token_ids", "decoded"
    )


def reencode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Incrementally `encode` texts that change over time, storing the DP table in ``last_tokens``.

    If a row has a table from an earlier call, the entries before the first changed byte and after
    the last changed word are reused, and only those in between are recomputed. The ids match a full
    encoding. The added ``table_hash`` column ties the table to the rank file and pattern. If the
    hash is missing or does not match, the existing ``last_tokens`` value is ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_load_vocabulary(ranks_path))

    @arrow_udf("last_tokens array<int>, token_ids array<int>")
    def reencode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _PrefixEncoder(**vocabulary.value)
        split = regex.compile(pattern).findall
        for batch in batches:
            tables = []
            for row in batch:
                old_table, text = row["table"].as_py() or [], row["text"].as_py()
                old_text = b"".join(
                    encoder.tokens[token] for token in encoder.read_back(old_table)
                ).decode()
                tables.append(
                    array("i", encoder.update(old_table, split(old_text), split(text)))
                )
            columns = [tables, [encoder.read_back(table) for table in tables]]
            yield pa.StructArray.from_arrays(
                [
                    _unpack_token_ids([ids.tobytes() for ids in column])
                    for column in columns
                ],
                ["last_tokens", "token_ids"],
            )

    tokenizer_hash = hashlib.sha256(
        Path(ranks_path).read_bytes() + pattern.encode()
    ).hexdigest()
    table_hash = xxhash64(lit(tokenizer_hash), size("last_tokens"), "last_tokens")
    cached_table = lit(None)
    if {("last_tokens", "array<int>"), ("table_hash", "bigint")} <= set(docs.dtypes):
        cached_table = when(col("table_hash") == table_hash, col("last_tokens"))
    result = reencode_udf(
        struct(
            _valid_utf8_text().alias("text"),
            cached_table.cast("array<int>").alias("table"),
        )
    )
    encoded_df = with_struct_fields(docs, result, "last_tokens", "token_ids")
    return encoded_df.withColumn("table_hash", table_hash)


class _PrefixEncoder:
    """Sequential encoder that builds the last-token table for one word at a time."""

    def __init__(
        self,
        tokens: list[bytes | None],
        ranks: dict[bytes, int],
        halves: dict[int, tuple[int, int]],
        endings: dict[bytes, tuple[int, ...]],
    ):
        self.tokens = tokens
        self.ranks = ranks
        self.halves = halves
        self.endings = endings
        self.lengths = [len(token or b"") for token in tokens]
        self.longest = max(self.lengths)
        self.verdicts: dict[int, bool] = {}

    def extend(self, table: list[int], word: bytes) -> list[int]:
        """Extend ``table``, which covers a prefix of ``word``, to cover the whole word."""
        endings = self.endings
        lengths = self.lengths
        pair_cache = self.verdicts
        start = max(0, len(table) - self.longest)
        for end in range(len(table) + 1, len(word) + 1):
            while (candidates := endings.get(word[start:end])) is None:
                start += 1
            for token in candidates:
                if not (token_start := end - lengths[token]):
                    break
                pair = table[token_start - 1] * MAX_TOKENS + token
                if (compatible := pair_cache.get(pair)) is None:
                    if len(pair_cache) >= REMEMBERED:
                        pair_cache.clear()
                    compatible = pair_cache[pair] = self.fit_together(
                        table[token_start - 1], token
                    )
                if compatible:
                    break
            table.append(token)
        return table

    def update(self, table: list[int], old: list[str], new: list[str]) -> list[int]:
        """Build the table for the ``new`` words, reusing the ``table`` for the ``old`` words."""
        n_prefix = len(os.path.commonprefix([old, new]))
        n_suffix = len(
            os.path.commonprefix([old[n_prefix:][::-1], new[n_prefix:][::-1]])
        )
        start = len("".join(old[:n_prefix]).encode())
        result = table[:start]
        old_word = "".join(old[n_prefix : n_prefix + 1]).encode()
        for word in map(str.encode, new[n_prefix : len(new) - n_suffix]):
            n_reused = len(os.path.commonprefix([old_word, word]))
            result += self.extend(table[start : start + n_reused], word)
        return (
            result
            + table[len(table) - len("".join(new[len(new) - n_suffix :]).encode()) :]
        )

    def read_back(self, table: Sequence[int]) -> array:
        ids, end = array("i"), len(table)
        while end > 0:
            ids.append(token := table[end - 1])
            end -= self.lengths[token]
        ids.reverse()
        return ids

    def fit_together(self, left: int, right: int, limit: float = math.inf) -> bool:
        """Return whether merges ranked below ``limit`` preserve the boundary between two tokens.

        Undoes the merges that built both tokens in reverse order. The tokens are incompatible if,
        at any step, the parts next to the boundary form a token that would have merged earlier.
        """
        while self.ranks.get(self.tokens[left] + self.tokens[right], math.inf) >= limit:
            if left in self.halves and (left > right or right not in self.halves):
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # On equal ranks the leftmost pair merges first, which is the one at the boundary.
                limit, right = right + 1, self.halves[right][0]
            else:
                return True
        return False


class _BatchEncoder:
    """Vectorized encoder that builds the tables for many words, one byte position per step.

    Uses an Aho-Corasick automaton (Aho and Corasick 1975). A word's state, or *stem*, is its
    longest suffix that is also a token prefix. The candidates for its last token are the state's
    ``longest`` suffix token, followed by each ``shorter`` one.
    """

    def __init__(self, encoder: _PrefixEncoder):
        ranks, endings = encoder.ranks, encoder.endings
        states = {prefix: state for state, prefix in enumerate([*endings, b""])}
        self.single = encoder
        self.empty_stem = states[b""]
        self.sizes = np.array(encoder.lengths)
        self.stems = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in endings]
        )
        suffix_chains = (
            (prefix[i:] for i in range(1, len(prefix) + 1)) for prefix in endings
        )
        self.fallback = np.array(
            [next(states[s] for s in chain if s in states) for chain in suffix_chains]
        )
        self.longest = np.array([tokens[0] for tokens in endings.values()])
        self.shorter = np.array(
            [endings.get(token, [0])[:2][-1] for token in encoder.tokens]
        )
        self.halves = np.array(
            [encoder.halves.get(n, (n, n)) for n in range(len(self.sizes))]
        ).T
        merges = {
            ranks[token[:i]] * MAX_TOKENS + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        # The last rank is a sentinel for pairs that do not merge into a token.
        self.pairs = pd.Index([*merges])
        self.pair_ranks = np.array([*merges.values(), MAX_TOKENS])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and the offsets of each word's ids."""
        data, offsets = utf8_bytes(words)
        table = np.zeros(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        lengths, prefix_len = np.diff(offsets), 0
        (active,) = lengths.nonzero()
        states = np.full(len(active), self.empty_stem)
        while len(active) > FEW_WORDS:
            pos = offsets[active] + prefix_len
            prefix_len = prefix_len + 1
            states = self._next_stems(states, data[pos])
            self._fill(table, pos, prefix_len, self.longest[states])
            has_more = lengths[active] > prefix_len
            active = active[has_more]
            states = states[has_more]

        for start, end in zip(offsets[active], offsets[active + 1]):
            prefix_table = table[start : start + prefix_len].tolist()
            table[start:end] = word_table = self.single.extend(
                prefix_table, data[start:end].tobytes()
            )
            is_token_end[
                start - 1 + self.sizes[self.single.read_back(word_table)].cumsum()
            ] = True
        start = offsets[:-1][lengths <= prefix_len]
        pos = offsets[1:][lengths <= prefix_len] - 1
        while (in_bounds := pos >= start).any():
            start, pos = start[in_bounds], pos[in_bounds]
            is_token_end[pos] = True
            pos -= self.sizes[table[pos]]
        return table[is_token_end], np.flatnonzero(is_token_end).searchsorted(offsets)

    def _next_stems(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = found = self.stems.get_indexer(
                states * 256 + next_bytes[pending]
            )
            pending = pending[found < 0]
            states = self.fallback[states[found < 0]]
        return next_states

    def _fill(
        self, table: np.ndarray, at: np.ndarray, length: int, candidates: np.ndarray
    ) -> None:
        """Write the last tokens of prefixes of the same ``length``, trying ``candidates`` first."""
        while len(at):
            table[at] = candidates
            has_previous = self.sizes[candidates] < length
            at = at[has_previous]
            candidates = candidates[has_previous]
            previous_tokens = table[at - self.sizes[candidates]].astype(np.int64)
            pair_indices, pairs = pd.factorize(
                previous_tokens * MAX_TOKENS + candidates
            )
            incompatible = ~self._fit_together(*np.divmod(pairs, MAX_TOKENS))[
                pair_indices
            ]
            at = at[incompatible]
            candidates = self.shorter[candidates[incompatible]]

    def _fit_together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility, as a vectorized `_PrefixEncoder.fit_together`."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        limit = MAX_TOKENS
        while len(pending):
            rank = self.pair_ranks[self.pairs.get_indexer(left * MAX_TOKENS + right)]
            compatible[pending] = boundary_intact = rank >= limit
            (splittable,) = (
                boundary_intact & (self.sizes[left] + self.sizes[right] > 2)
            ).nonzero()
            pending = pending[splittable]
            left = left[splittable]
            right = right[splittable]
            split_left = (self.sizes[left] > 1) & (
                (left > right) | (self.sizes[right] == 1)
            )
            limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self.halves[1, left], left)
            right = np.where(split_left, right, self.halves[0, right])
        return compatible


@cache
def _load_batch_encoder(path: str) -> _BatchEncoder:
    return _BatchEncoder(_PrefixEncoder(**_load_vocabulary(path)))


@cache
def _load_vocabulary(path: str) -> dict:
    """Load the `_PrefixEncoder` arguments from a file with a base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= MAX_TOKENS
    ):
        raise ValueError(
            f"{path} must rank all 256 bytes, and at most {MAX_TOKENS} tokens."
        )
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    # Map each token prefix to the tokens that are suffixes of it, longest first.
    prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
    endings = {
        prefix: tuple(
            ranks[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in ranks
        )
        for prefix in prefixes
    }
    vocabulary = {"tokens": tokens, "ranks": ranks, "halves": {}, "endings": endings}
    encoder = _PrefixEncoder(**vocabulary)
    for rank, token in enumerate(tokens):
        for i in range(1, encoder.lengths[rank]):
            pair = ranks.get(token[:i], rank), ranks.get(token[i:], rank)
            if max(pair) < rank and encoder.fit_together(*pair, limit=rank):
                encoder.halves[rank] = pair
                break
        if encoder.lengths[rank] > 1 and rank not in encoder.halves:
            raise ValueError(
                f"{path}: the token {rank} is no merge of two earlier ones."
            )
    return vocabulary


def _encode_batches(
    batches: Iterable[pa.Array], encoder: _BatchEncoder, pattern: str
) -> Iterator[pa.Array]:
    """Yield the token ids for each batch of texts, encoding each distinct word once per batch."""
    # Python workers are single-threaded, so releasing the GIL on every match only adds overhead.
    split = partial(regex.compile(pattern).findall, concurrent=False)
    for texts in slice_arrays(batches, BATCH_BYTES):
        words = [pa.array(split(text), pa.string()) for text in texts.to_pylist()]
        dict_array = pa.concat_arrays(words).dictionary_encode()
        (ids, offsets), indices = (
            encoder.encode(dict_array.dictionary),
            dict_array.indices.to_numpy(),
        )
        n_ids = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets([len(row) for row in words])
        yield to_list_array(
            ids[concat_ranges(offsets[indices], n_ids)],
            lengths_to_offsets(n_ids)[text_offsets],
        )


def _decode_batches(
    batches: Iterable[pa.Array], tokens: list[bytes | None]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield each batch of token ids together with its decoded bytes."""
    token_lookup = pa.array([*tokens, None], pa.binary())
    for batch in batches:
        ids = batch.flatten().fill_null(-1).to_numpy().clip(-1, len(tokens)) % len(
            token_lookup
        )
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(to_list_array(token_lookup.take(ids), offsets), b"")
        yield batch, pc.if_else(batch.is_valid(), decoded, None)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), np.int32)
    return to_list_array(
        ids, lengths_to_offsets([len(row) // ids.itemsize for row in packed])
    )
