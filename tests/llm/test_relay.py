"""Test single-hop and multi-hop count exchanges against an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from matinee.llm import relay
from matinee.llm.relay import CountExchange


@pytest.mark.parametrize(
    "route", [CountExchange(9, 1), CountExchange(3, 2), CountExchange(2, 3)], ids=str
)
def test_each_shard_receives_global_counts_for_its_keys(spark, route):
    rng = np.random.default_rng(1)
    key_pool = route.keys(rng.integers(-(2**63), 2**63 - 1, 2000))
    shards = [
        key_pool[rng.zipf(1.2, 150 * shard) % 2000] for shard in range(route.n_shards)
    ]
    requests = [
        route.send(n, *np.unique(keys, return_counts=True))
        for n, keys in enumerate(shards)
    ]
    assert max(map(len, requests)) == route.fan_out

    rows = [row for messages in requests for row in messages.to_pylist()]
    responses = route.answers(spark.createDataFrame(rows, route.schema())).toArrow()
    expected = Counter(np.concatenate(shards).tolist())
    for shard, keys in enumerate(shards):
        actual = relay.global_key_counts(
            keys, responses.filter(pc.field("sender") == shard)
        )
        assert actual.tolist() == [expected[key] for key in keys.tolist()]


@pytest.mark.parametrize("n_shards", [1, 94, 513, 1_600_000])
def test_fan_out_and_shard_overhead_are_bounded(n_shards):
    route = CountExchange.for_at_least(n_shards)
    assert (
        route.fan_out <= relay.MAX_FAN_OUT
        and n_shards <= route.n_shards <= 1.1 * n_shards
    )
