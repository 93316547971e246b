"""Count keys across all shards of a corpus, with a message count linear in the number of shards.

A key combines a bucket ID and a 32-bit slot, with one bucket per shard. Each shard sends its local
counts to the buckets and receives the global counts of the keys that occur more than once. Counts
are pre-aggregated, so a sender emits each key once regardless of its frequency.

An all-to-all exchange would need a number of messages quadratic in the corpus size. Messages are
instead routed through a butterfly network: each hop resolves one digit of the destination address
and sums the counts by key, and no node sends to more than `MAX_FAN_OUT` others. Replies follow the
same route in reverse.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)

MAX_FAN_OUT = 512
# With more nodes than this, a task processes several nodes sequentially.
MAX_TASKS = 1 << 16


class CountExchange(NamedTuple):
    fan_out: int
    n_hops: int

    @classmethod
    def for_at_least(cls, n_shards: int) -> CountExchange:
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
        return cls(next(n for n in count(1) if n**n_hops >= n_shards), n_hops)

    @property
    def n_shards(self) -> int:
        return self.fan_out**self.n_hops

    @property
    def n_tasks(self) -> int:
        return min(self.n_shards, MAX_TASKS)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) % (self.n_shards << 32)).view(np.int64)

    def schema(self, hop: int = 0) -> str:
        """Return the message schema. Last-hop keys fit in 4 bytes as the receiver is the bucket."""
        slot_type = "int" if hop == self.n_hops - 1 else "bigint"
        return f"sender int, receiver int, slots array<{slot_type}>, counts array<int>"

    def send(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build a node's messages. Keys with count 1 (the majority) go last and omit the count."""
        stride = self.fan_out**hop
        digits = (keys >> 32) // stride % self.fan_out
        order = np.argsort(
            (digits << 1 | (counts == 1)).astype(np.uint16), kind="stable"
        )
        sizes = np.bincount(digits)
        receivers = (
            sender + (np.flatnonzero(sizes) - sender // stride % self.fan_out) * stride
        )
        headers = pa.table(
            [np.full(len(receivers), sender, np.int32), receivers.astype(np.int32)],
            ["sender", "receiver"],
        )
        return self._filled(
            headers,
            keys[order],
            counts[order],
            lengths_to_offsets(sizes[sizes > 0]),
            hop,
        )

    def answers(self, messages_df: DataFrame, hop: int = 0) -> DataFrame:
        """Return replies to ``messages_df``, partitioned by ``sender``, for `global_key_counts`."""

        def sum_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, counts = _unpack_messages(messages)
            codes, unique_keys = pd.factorize(keys)
            sums = np.bincount(codes, counts).clip(0, np.iinfo(np.int32).max)
            return unique_keys, sums.astype(np.int32), codes

        def forward_counts(messages: pa.Table) -> pa.Table:
            return self.send(
                messages["receiver"][0].as_py(), *sum_by_key(messages)[:2], hop + 1
            )

        def build_replies(messages: pa.Table) -> pa.Table:
            keys, sums, codes = sum_by_key(messages)
            return self._repeated(messages, keys[codes], sums[codes], hop)

        def propagate_replies(
            messages: pa.Table, next_hop_replies: pa.Table
        ) -> pa.Table:
            keys = _unpack_messages(messages)[0]
            return self._repeated(
                messages, keys, global_key_counts(keys, next_hop_replies), hop
            )

        by_receiver = messages_df.repartitionById(self.n_tasks, "receiver").groupBy(
            "receiver"
        )
        if hop == self.n_hops - 1:
            replies_df = by_receiver.applyInArrow(build_replies, self.schema(hop))
        else:
            next_hop_df = self.answers(
                by_receiver.applyInArrow(forward_counts, self.schema(hop + 1)), hop + 1
            )
            cogrouped = by_receiver.cogroup(next_hop_df.groupBy("sender"))
            replies_df = cogrouped.applyInArrow(propagate_replies, self.schema(hop))
        return replies_df.repartitionById(self.n_tasks, "sender")

    def _repeated(
        self, messages: pa.Table, keys: np.ndarray, sums: np.ndarray, hop: int
    ) -> pa.Table:
        offsets = lengths_to_offsets(sums > 1)[flatten_lists(messages["slots"])[1]]
        headers = messages.select(["sender", "receiver"])
        replies = self._filled(headers, keys[sums > 1], sums[sums > 1], offsets, hop)
        return replies.filter(np.diff(offsets) > 0)

    def _filled(
        self,
        headers: pa.Table,
        keys: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
        hop: int,
    ) -> pa.Table:
        slots = keys.astype(np.int32) if hop == self.n_hops - 1 else keys
        explicit_counts = to_list_array(
            counts[counts > 1].astype(np.int32), lengths_to_offsets(counts > 1)[offsets]
        )
        return headers.append_column(
            "slots", to_list_array(slots, offsets)
        ).append_column("counts", explicit_counts)


def global_key_counts(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Look up the global counts of a node's ``keys`` in its ``replies``, defaulting to 1."""
    repeated_keys, counts = _unpack_messages(replies)
    return np.append(counts, 1)[pd.Index(repeated_keys).get_indexer(keys)]


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into flat arrays of keys and counts."""
    keys, offsets = flatten_lists(messages["slots"])
    if keys.dtype == np.int32:
        buckets = (
            messages["receiver"].to_numpy().astype(np.int64).repeat(np.diff(offsets))
        )
        keys = buckets << 32 | keys.view(np.uint32)
    explicit_counts, count_offsets = flatten_lists(messages["counts"])
    counts = np.ones(len(keys), np.int32)
    counts[concat_ranges(offsets[:-1], np.diff(count_offsets))] = explicit_counts
    return keys, counts
