"""Per-task logic of a block join: score each query's pairs and keep the top-k candidates.

Uses Gustavson's row-wise sparse matrix multiplication, with queries batched to fit the CPU cache.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.scores import SCORE_SCALE
from matinee.functions.vectors import (
    RaggedArray,
    to_matrix,
    distinct,
    find_sorted,
    find_indices,
    concat_ranges,
)

PRODUCTS_AT_ONCE = 48_000
# Maximum number of pairs a task buffers in addition to its top-k results.
SPARE_PAIRS = 500_000
# A block's queries are ranked in bands: target top-k slots per band, and maximum band count.
BAND_PLACES = 100_000
MAX_BANDS = 32
PER_ROW = {"weight", "mass", "shared"}
PER_ID = {"k", "slices", "bar", "norm", "vector", "held_norm", "held_count"}

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds a pair must meet, and whether weights can be negative."""

    min_score: float = 0.0
    min_shared: int = 1
    signed: bool = False


class JoinSide:
    """One side of the join. Ids are indexed in ascending order, so indices can break ties."""

    def __init__(self, table: pa.Table, key: str):
        self.ids = pc.unique(table[key]).sort()
        self.number = find_indices(table[key], self.ids)
        names = set(table.column_names)
        self.per_row = {name: table[name].to_numpy() for name in names & PER_ROW}
        self.per_id = {}
        self.describe(table, self.number)

    def describe(self, table: pa.Table, number: np.ndarray) -> None:
        """Load per-id metadata from each id's first row; ``number`` maps rows to id indices."""
        names = set(table.column_names) & PER_ID
        first_rows = table.select(list(names)).take(
            np.unique(number, return_index=True)[1]
        )
        self.per_id |= {
            name: first_rows[name].to_numpy() for name in names - {"vector"}
        }
        if "vector" in names:
            vectors = to_matrix(first_rows["vector"])
            self.per_id["vector"] = np.nan_to_num(vectors)
            self.per_id["present"] = np.packbits(~np.isnan(vectors), axis=1)

    def scaled(self) -> JoinSide:
        """Return this side with weights divided by their id's ``norm``, if present."""
        if "norm" not in self.per_id:
            return self
        side = copy(self)
        norms = self.per_id["norm"][self.number]
        side.per_row = self.per_row | {"weight": self.per_row["weight"] / norms}
        return side

    def only(self, rows: np.ndarray) -> JoinSide:
        """Select ``rows`` in the given order, preserving their id indices."""
        subset = copy(self)
        subset.number = self.number[rows]
        subset.per_row = {name: values[rows] for name, values in self.per_row.items()}
        return subset

    def strength(self) -> np.ndarray:
        """Return each row's factor in the score of a pair that shares only that row's feature."""
        return self.per_row["weight"] / self.per_row.get("mass", 1)


class Products(NamedTuple):
    """Indices of each product: query ``row``, batch-local ``query`` and posting list ``entry``."""

    row: np.ndarray
    query: np.ndarray
    entry: np.ndarray


class Postings:
    """Maps each query row to the posting list entries it must be multiplied with.

    Normally this is the whole posting list. When one list is much longer than the query's other
    lists, it is truncated to its strongest entries, since a match found only in that list is scored
    by that entry alone. The tail is looked up only for matches found through the other lists.
    """

    def __init__(
        self,
        queries: JoinSide,
        matches: JoinSide,
        list_idx: np.ndarray,
        lengths: np.ndarray,
    ):
        self.queries, self.matches = queries, matches
        # Append an empty list so that index -1 (a feature with no posting list) resolves to it.
        lengths = np.append(lengths, 0).astype(np.int64)
        self.starts = (lengths.cumsum() - lengths)[list_idx]
        self.sizes = lengths[list_idx]
        self.entry_at = np.arange(len(matches.number))
        self.cut_row = np.full(len(queries.ids), -1)
        self.keys = self.key_at = np.empty(0, dtype=np.int64)

    def cut_dominant_lists(self) -> None:
        query = self.queries.number
        metadata = self.queries.per_id
        # Each product from another list, and each exclusion, can eliminate one entry.
        margin = np.bincount(query, self.sizes + 1).astype(np.int64)[query] - self.sizes
        head_size = metadata["k"][query] + margin
        is_complete = metadata["slices"][query] == 1
        (rows,) = ((self.sizes > 2 * head_size) & is_complete).nonzero()
        starts, first_idx = np.unique(self.starts[rows], return_index=True)
        gaps = self._sort_lists(starts, self.sizes[rows[first_idx]])
        # Scores are rounded and ties are broken by id, so don't truncate a list where entries of
        # different strength could round to the same score.
        score_gaps = (
            self.queries.strength()[rows]
            * gaps[self.starts[rows] + head_size[rows] - 1]
        )
        rows = rows[score_gaps > 2 / SCORE_SCALE]
        self.sizes[rows], self.cut_row[query[rows]] = head_size[rows], rows

    def products(self, rows: np.ndarray, local: np.ndarray) -> Products:
        sizes = self.sizes[rows]
        entries = self.entry_at[concat_ranges(self.starts[rows], sizes)]
        head_products = Products(rows.repeat(sizes), local.repeat(sizes), entries)
        truncated_row = self.cut_row[self.queries.number[rows]]
        (lookup_idx,) = (
            ((truncated_row >= 0) & (truncated_row != rows)).repeat(sizes).nonzero()
        )
        if not len(lookup_idx):
            return head_products
        tail_products = self._look_up(
            Products(*[column[lookup_idx] for column in head_products])
        )
        return Products(*map(np.append, head_products, tail_products))

    def _sort_lists(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sort these posting lists by descending strength and index positions by (list, match).

        Returns, for each position, the gap to the nearest different strength in the same list.
        """
        pos = concat_ranges(starts, lengths)
        start = starts.repeat(lengths)
        match = self.matches.number[pos]
        strength = self.matches.strength()[pos].round(12)
        order = np.lexsort((match, -strength, start))
        self.entry_at[pos] = pos[order]
        self.keys, first_idx = np.unique(start << 32 | match[order], return_index=True)
        self.key_at = pos[first_idx]

        deltas = np.where(pos == start, np.inf, -np.diff(strength[order], prepend=0))
        steps = np.append(deltas[deltas > 0], np.inf)
        run_idx = np.cumsum(deltas > 0) - 1
        gaps = np.zeros(len(self.entry_at))
        gaps[pos] = np.minimum(steps[run_idx], steps[run_idx + 1])
        return gaps

    def _look_up(self, hits: Products) -> Products:
        """Return the products skipped by truncation for pairs with ``hits`` in other lists."""
        row = self.cut_row[self.queries.number[hits.row]]
        hit_idx, key_idx = find_sorted(
            self.keys, self.starts[row] << 32 | self.matches.number[hits.entry]
        )
        row = row[hit_idx]
        query = hits.query[hit_idx]
        pos = self.key_at[key_idx]
        unique_idx = np.unique(row << 32 | pos, return_index=True)[1]
        tail_idx = unique_idx[(pos >= self.starts[row] + self.sizes[row])[unique_idx]]
        return Products(row[tail_idx], query[tail_idx], self.entry_at[pos[tail_idx]])


class TopKCandidates:
    """Incrementally tracks the pairs that can still reach the top ``k`` of their ``query``.

    Each pair has a ``match_id`` and lower and upper bounds (``worst``, ``best``) on its quantized
    score. A pair is pruned when its upper bound is below the query's threshold, ``floor``. Ranking
    makes several copies of the pairs, so it runs on one band of queries at a time.
    """

    def __init__(self, k: np.ndarray):
        self.floor = np.full(len(k), np.finfo(float).min)
        n_bands = min(math.ceil(k.sum(dtype=float) / BAND_PLACES), MAX_BANDS) or 1
        self.width = width = math.ceil(len(k) / n_bands)
        self.bands = [
            _QueryBand(
                i, k[i : i + width], self.floor[i : i + width], SPARE_PAIRS // n_bands
            )
            for i in range(0, len(k), width)
        ]

    def add(self, pairs: pa.Table) -> None:
        band_idx = pairs["query"].to_numpy().astype(np.int64) // self.width
        rows_by_band = np.split(
            _stable_argsort(band_idx), np.bincount(band_idx).cumsum()
        )
        for band, rows in zip(self.bands, rows_by_band):
            if len(rows):
                band.add(pairs.take(rows))

    def surplus(self) -> Iterator[pa.Table]:
        """Evict and yield unresolved pairs outside the top k if they exceed the buffer limit."""
        return chain.from_iterable(band.surplus() for band in self.bands)

    def ranked(self) -> Iterator[pa.Table]:
        """Yield any remaining pairs with their ``rank``."""
        return chain.from_iterable(band.ranked() for band in self.bands)


class _QueryBand:
    """`TopKCandidates` state for a query range starting at ``first``, with a view of ``floor``."""

    def __init__(
        self, offset: int, k: np.ndarray, thresholds: np.ndarray, max_overflow: int
    ):
        self.first = offset
        self.k = k
        self.floor = thresholds
        self.n_spare = max_overflow
        self.parts: list[pa.Table] = []
        self.n_placed = self.n_settled = self.n_held = 0

    def add(self, pairs: pa.Table) -> None:
        self.parts.append(pairs)
        self.n_held += len(pairs)
        if self.n_held > 1.5 * self.n_settled:
            self._settle()

    def surplus(self) -> Iterator[pa.Table]:
        if self.n_settled > self.n_spare + self.n_placed:
            (pairs,) = self.ranked()
            is_overflow = (
                pairs["rank"].to_numpy()
                > self.k[pairs["query"].to_numpy() - self.first]
            )
            self.parts = [pairs.drop_columns("rank").filter(~is_overflow)]
            self.n_settled = self.n_held = self.n_placed
            yield pairs.filter(is_overflow)

    def ranked(self) -> Iterator[pa.Table]:
        if self.n_held > self.n_settled:
            self._settle()
        if self.n_held:
            query = self.parts[0]["query"].to_numpy() - self.first
            rank = _exclusive_cumsum(np.ones_like(query), query).astype(np.int32) + 1
            yield self.parts[0].append_column("rank", pa.array(rank))

    def _settle(self) -> None:
        pairs, self.parts = pa.concat_tables(self.parts).combine_chunks(), []
        sort_keys = [
            ("query", "ascending"),
            ("worst", "descending"),
            ("match_id", "ascending"),
        ]
        order = pc.sort_indices(pairs, sort_keys).to_numpy()
        query, worst, best = (
            pairs[name].to_numpy() for name in ("query", "worst", "best")
        )
        query = query - self.first
        counts = np.bincount(query, minlength=len(self.k))
        starts = counts.cumsum() - counts
        is_full = counts >= self.k
        self.floor[is_full] = worst[order[starts[is_full] + self.k[is_full] - 1]]
        keep_mask = ((best > worst) & (best >= self.floor[query]))[order]
        top_k_idx = concat_ranges(starts, np.minimum(counts, self.k))
        keep_mask[top_k_idx] = True
        self.parts, self.n_placed = [pairs.take(order[keep_mask])], len(top_k_idx)
        self.n_settled = self.n_held = len(self.parts[0])


def scan_block(
    asked: pa.Table, lists: pa.Table, columns: list[str], rule: MatchRule
) -> pa.Table:
    """Return ``query_id, match_id, k, rank`` and ``columns`` for the block's candidate pairs."""
    entries = pa.RecordBatch.from_struct_array(
        lists["entries"].combine_chunks().flatten()
    )
    queries = JoinSide(asked, "query_id").scaled()
    matches = JoinSide(pa.table(entries), "match_id").scaled()
    list_idx = find_indices(asked["feature"], lists["listed"].combine_chunks())
    lengths = pc.list_value_length(lists["entries"]).to_numpy()
    excluded = np.full(len(asked), -1)
    if "exclude" in asked.column_names:
        excluded = find_indices(asked["exclude"], matches.ids)
    thresholds = np.full(len(queries.ids), np.finfo(float).min)
    batches = _scan(
        Postings(queries, matches, list_idx, lengths),
        excluded,
        thresholds,
        columns,
        rule,
    )
    return _with_ids(pa.concat_tables(batches), queries, columns)


def scan_shards(
    asked: pa.Table, shards: Iterator[pa.Table], columns: list[str], rule: MatchRule
) -> Iterator[pa.Table]:
    """Like `scan_block`, but stream matches from ``shards``, each match with all its ``entries``."""
    (queries, shards), features = _read_query_metadata(asked, shards), pc.unique(
        asked["feature"]
    )
    order = _stable_argsort(queries.number)
    queries, list_idx = (
        queries.only(order),
        find_indices(asked["feature"], features)[order],
    )
    if has_exclusions := "exclude" in asked.column_names:
        excluded_ids = pc.unique(asked["exclude"])
        exclusion_idx = find_indices(asked["exclude"], excluded_ids)[order]
    candidates = TopKCandidates(queries.per_id["k"])
    del asked, order

    def scan_shard(shard: pa.Table) -> Iterator[pa.Table]:
        matches, lengths = _build_inverted_index(shard, features)
        excluded = np.full(len(list_idx), -1)
        if has_exclusions:
            excluded = find_indices(excluded_ids, matches.ids)[exclusion_idx]
        (rows,) = ((lengths > 0)[list_idx] | (excluded >= 0)).nonzero()
        postings = Postings(queries.only(rows), matches, list_idx[rows], lengths)
        return _scan(postings, excluded[rows], candidates.floor, columns, rule)

    for pairs in chain.from_iterable(map(scan_shard, shards)):
        is_partial = queries.per_id["slices"][pairs["query"].to_numpy()] > 1
        if is_partial.any():
            yield _with_ids(pairs.filter(is_partial), queries, columns)
            pairs = pairs.filter(~is_partial)
        candidates.add(pairs.drop_columns("rank"))
        for overflow in candidates.surplus():
            yield _with_ids(overflow, queries, columns)
    for pairs in candidates.ranked():
        yield _with_ids(pairs, queries, columns)


def scan_triangle(asked: pa.Table, shards: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield ``query_id, match_id, shared, score`` for overlapping pairs with query_id < match_id."""
    (queries, shards), features = _read_query_metadata(asked, shards), pc.unique(
        asked["feature"]
    )
    order = _stable_argsort(queries.number)
    queries = queries.only(order)
    list_idx = find_indices(asked["feature"], features)[order]
    for shard in shards:
        matches, lengths = _build_inverted_index(shard, features)
        (hit_rows,) = (lengths > 0)[list_idx].nonzero()
        postings = Postings(
            queries.only(hit_rows), matches, list_idx[hit_rows], lengths
        )
        for rows, local, query_idx in _batch_queries(
            queries.number[hit_rows], postings.sizes
        ):
            sums = _aggregate_pairs(postings, rows, local, np.full(len(rows), -1))
            ids = queries.ids.take(query_idx[sums["local"]]), matches.ids.take(
                sums["match"]
            )
            pairs = [*ids, sums["shared"], sums["weight"]]
            yield pa.table(pairs, ["query_id", "match_id", "shared", "score"]).filter(
                pc.less(*ids)
            )


def _read_query_metadata(
    asked: pa.Table, tables: Iterator[pa.Table]
) -> tuple[JoinSide, Iterator[pa.Table]]:
    """Return the queries, with metadata from the first table if it has any, and the other tables."""
    queries = JoinSide(asked, "query_id")
    peeked = list(islice(tables, 1))
    if peeked and "query_id" in peeked[0].column_names:
        metadata = peeked.pop()
        queries.describe(metadata, find_indices(metadata["query_id"], queries.ids))
    return queries.scaled(), chain(iter(peeked), tables)


def _build_inverted_index(
    shard: pa.Table, features: pa.Array
) -> tuple[JoinSide, np.ndarray]:
    """Return a shard's entries as one posting list per feature, and the length of each list."""
    entries = RaggedArray(shard["entries"])
    feature_idx = find_indices(entries.items.field("feature"), features)
    order = _stable_argsort(feature_idx)
    matches = JoinSide(shard.drop_columns("entries"), "match_id").only(
        entries.owner[order]
    )
    names = PER_ROW & {field.name for field in entries.items.type}
    matches.per_row = {name: entries[name][order] for name in names}
    if (mass := matches.per_row.get("mass")) is not None:
        matches.per_row["mass"] = np.where(
            np.isnan(mass), matches.per_row["weight"], mass
        )
    return matches.scaled(), np.bincount(feature_idx, minlength=len(features))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, packing key and position into one integer for speed."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _scan(
    postings: Postings,
    excluded: np.ndarray,
    thresholds: np.ndarray,
    columns: list[str],
    rule: MatchRule,
) -> Iterator[pa.Table]:
    """Yield candidate pairs that can reach their query's threshold, in `TopKCandidates` format."""
    queries = postings.queries
    matches = postings.matches
    if rule.min_shared == 1 and not rule.signed and "vector" not in queries.per_id:
        postings.cut_dominant_lists()

    names = ["query", "match", "worst", "best", *columns]
    empty_batch = dict.fromkeys([*names, "rank"], np.empty(0, dtype=np.int32))
    buffer, n_buffered = [empty_batch], 0
    for rows, local, query_idx in _batch_queries(queries.number, postings.sizes):
        pairs = _aggregate_pairs(postings, rows, local, excluded[rows])
        pairs["query"] = query_idx[pairs["local"]]
        worst, best = _score_bounds(pairs, queries, matches, rule)
        # A query split across several blocks has only partial sums here, so keep all its pairs.
        is_partial = queries.per_id["slices"][query_idx] > 1
        if is_partial.any():
            best = np.where(is_partial[pairs["local"]], np.inf, best)
        pairs |= {"worst": worst, "best": best}
        (eligible,) = (best >= thresholds[pairs["query"]]).nonzero()
        if len(eligible):
            k = queries.per_id["k"][query_idx]
            selected, rank = _prune_candidates(
                pairs["local"][eligible], worst[eligible], best[eligible], k
            )
            buffer.append(
                {name: pairs[name][eligible[selected]] for name in names}
                | {"rank": rank}
            )
            n_buffered += len(selected)
        if n_buffered > SPARE_PAIRS:
            yield _concat_pair_batches(buffer, matches)
            buffer, n_buffered = [empty_batch], 0
    yield _concat_pair_batches(buffer, matches)


def _concat_pair_batches(batches: list[Columns], matches: JoinSide) -> pa.Table:
    pairs = {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
    return pa.table(
        {
            "match_id": matches.ids.take(pairs.pop("match")),
            **{name: pairs.pop(name).astype(np.int32) for name in ("query", "rank")},
            **{
                name: values.astype(np.float64, copy=False)
                for name, values in pairs.items()
            },
        }
    )


def _with_ids(pairs: pa.Table, queries: JoinSide, columns: list[str]) -> pa.Table:
    """Map query indices to ids. ``rank`` is null if a query is split or has deferred features."""
    query = pairs["query"].to_numpy()
    is_partial = queries.per_id["slices"][query] > 1
    if "held_count" in queries.per_id:
        is_partial |= queries.per_id["held_count"][query] > 0
    return pa.table(
        {
            "query_id": queries.ids.take(query),
            "match_id": pairs["match_id"],
            "k": queries.per_id["k"][query],
            "rank": pa.array(pairs["rank"].to_numpy(), mask=is_partial),
            **{name: pairs[name] for name in columns},
        }
    )


def _batch_queries(
    query: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch queries of similar cost; yield (rows, batch-local query per row, query indices)."""
    cost = np.bincount(query, sizes)
    cost_order = np.argsort(cost, kind="stable")[np.count_nonzero(cost == 0) :]
    counts = np.bincount(query)
    row_order = np.argsort(query, kind="stable")
    starts = counts.cumsum() - counts
    batch_idx = cost[cost_order].cumsum() // PRODUCTS_AT_ONCE
    for query_idx in np.split(
        cost_order, np.flatnonzero(np.diff(batch_idx, prepend=-1))
    )[1:]:
        rows = row_order[concat_ranges(starts[query_idx], counts[query_idx])]
        yield rows, np.arange(len(query_idx)).repeat(counts[query_idx]), query_idx


def _aggregate_pairs(
    postings: Postings, rows: np.ndarray, local: np.ndarray, excluded: np.ndarray
) -> Columns:
    """Sum a batch's products per pair, ordered by ``local`` query and ``match``."""
    queries = postings.queries
    matches = postings.matches
    row, query, entry = postings.products(rows, local)
    bits = len(matches.ids).bit_length()
    keys, pair_idx = distinct(query << bits | matches.number[entry])
    allowed = np.ones(len(keys), dtype=bool)
    allowed[find_sorted(keys, (local << bits | excluded)[excluded >= 0])[1]] = False

    pairs = {
        "local": keys >> bits,
        "match": keys & ((1 << bits) - 1),
        "allowed": allowed,
    }
    for name in {"shared", *queries.per_row, *matches.per_row}:
        terms = matches.per_row[name][entry] if name in matches.per_row else None
        if name in queries.per_row:
            query_values = queries.per_row[name][row]
            terms = query_values if terms is None else query_values * terms
        pairs[name] = np.bincount(pair_idx, terms)
    return pairs


def _score_bounds(
    pairs: Columns, queries: JoinSide, matches: JoinSide, rule: MatchRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's quantized score; -inf if it fails the rule."""

    def gather_sides(name: str) -> tuple[np.ndarray, np.ndarray]:
        return (
            queries.per_id[name].take(pairs["query"], 0),
            matches.per_id[name].take(pairs["match"], 0),
        )

    def quantize_and_mask(value: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        qualifies = (
            pairs["allowed"] & (value > rule.min_score) & (n_shared >= rule.min_shared)
        )
        if "bar" in queries.per_id:
            qualifies &= value >= queries.per_id["bar"][pairs["query"]]
        return np.where(qualifies, np.rint(value * SCORE_SCALE), -np.inf)

    score = pairs["weight"] / pairs["mass"] if "mass" in pairs else pairs["weight"]
    shared = pairs["shared"]
    if "vector" in queries.per_id:
        pairs["dense"] = np.einsum("ij,ij->i", *gather_sides("vector"))
        pairs["dense_shared"] = sum(
            np.bitwise_count(np.bitwise_and(*gather_sides("present"))).T
        )
        score = score + pairs["dense"]
        shared = shared + pairs["dense_shared"]
    if "held_norm" not in queries.per_id:
        return (quantize_and_mask(score, shared),) * 2
    max_residual = np.multiply(*gather_sides("held_norm"))
    best = quantize_and_mask(
        score + max_residual, shared + np.minimum(*gather_sides("held_count"))
    )
    return (
        quantize_and_mask(score - max_residual if rule.signed else score, shared),
        best,
    )


def _prune_candidates(
    query: np.ndarray, worst: np.ndarray, best: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and ranks of pairs whose upper bound is not outranked by ``k`` lower bounds.

    Input is sorted by query and match, so ties are broken by position.
    """
    # A query's cutoff is its k-th largest lower bound, read from a matrix of sorted per-query rows.
    counts = np.diff(np.searchsorted(query, np.arange(len(k) + 1)))
    width = counts.max() + 1
    lower_bounds = np.full((len(k), width), -np.inf)
    lower_bounds.ravel()[concat_ranges(np.arange(len(k)) * width, counts)] = worst
    lower_bounds.sort()
    cutoffs = lower_bounds[np.arange(len(k)), width - np.minimum(k, width)]

    (eligible,) = (
        best >= np.maximum(cutoffs, np.finfo(float).min).repeat(counts)
    ).nonzero()
    query = query[eligible]
    worst = worst[eligible]
    best = best[eligible]
    # Keep pairs that can at most tie with the cutoff only while top-k slots remain.
    cutoff = cutoffs[query]
    free_slots = k - np.bincount(query, worst > cutoff, len(k))
    n_prior_ties = _exclusive_cumsum(worst == cutoff, query)
    (selected,) = ((best > cutoff) | (n_prior_ties < free_slots[query])).nonzero()
    selected = selected[np.lexsort((-best[selected], query[selected]))]
    return (
        eligible[selected],
        _exclusive_cumsum(np.ones_like(selected), query[selected]) + 1,
    )


def _exclusive_cumsum(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum within each group; ``group`` must be sorted ascending."""
    totals = np.bincount(group, values)
    return values.cumsum() - values - (totals.cumsum() - totals)[group]
