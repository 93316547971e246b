"""Rows are shuffled to their tasks in a few compressed batches (parcels) without data loss."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr

from matinee.operators import pair_scan, parcels, tasks, tfidf
from tests.support import assert_rows, plan_of


def test_packs_rows_into_one_compressed_batch_per_task(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id", "4d weight", "int(id % 3 * 2) task"
    )
    packed = parcels.pack_by_task(df, parcels.OWN).toArrow()
    assert (
        packed["task"].to_pylist() == [0, 2, 4] and packed["parcel"].nbytes < 30_000 * 4
    )
    for first_id, payload in enumerate(packed["parcel"]):
        assert parcels.unpack(payload)["id"].to_pylist() == list(
            range(first_id, 30_000, 3)
        )


def test_routes_sharded_records_to_tasks_beyond_first_bitmask(spark):
    def sum_weights(task_rows, shards):
        total = sum(
            entry["weight"] for shard in shards for entry in shard["entries"][0].as_py()
        )
        yield pa.table({"key": task_rows["key"], "total": [total]})

    assigned_df = spark.range(3).selectExpr(
        "id % 2 key", f"int(id * {parcels.MASK_BITS // 2}) task"
    )
    records = spark.range(10).select(
        (col("id") % 2).alias("key"), col("id").alias("weight")
    )
    routed_df = parcels.send(
        records, parcels.build_routes(assigned_df, "key"), ["key"], ("weight", 2)
    )
    result = parcels.apply_per_task_packed(
        assigned_df,
        routed_df,
        parcels.MASK_BITS + 1,
        sum_weights,
        "key long, total long",
    )
    assert_rows(result, [(0, 20), (1, 25), (0, 20)])


def run_shared_lookup(spark, monkeypatch):
    """Run six tasks that look up the same 100 records.

    Return the record count seen by each row and the output of every `parcels.send` call.
    """
    sent_dfs, original_send = [], parcels.send

    def send_spy(*args):
        sent_dfs.append(original_send(*args))
        return sent_dfs[-1]

    def count_records(task_rows, records):
        return pa.table({"id": task_rows["id"], "n": [len(records)] * len(task_rows)})

    monkeypatch.setattr(parcels, "send", send_spy)
    monkeypatch.setattr(tasks, "SHARED_ENTRIES", 0)
    monkeypatch.setattr(tasks, "TASK_ENTRIES", 1000)
    lookup = tasks.LookupTable(
        spark.range(100).selectExpr("id key", "sequence(0, 9) list"), 1000
    )
    df = spark.range(60)
    keys = expr("sequence(0L, 99L)")
    return lookup.run(df, keys, 6000, count_records, "id long, n long"), sent_dfs


def test_lookup_records_shared_by_many_tasks_are_sent_in_batches(spark, monkeypatch):
    result, sent_dfs = run_shared_lookup(spark, monkeypatch)
    assert_rows(result, [(row_id, 100) for row_id in range(60)])
    assert 6 <= sum(df.count() for df in sent_dfs) < 100


def test_lookup_records_are_replicated_one_task_wave_at_a_time(spark, monkeypatch):
    monkeypatch.setattr("matinee.operators.waves.WAVE_TASKS", 2)
    result, sent_dfs = run_shared_lookup(spark, monkeypatch)
    assert_rows(result, [(row_id, 100) for row_id in range(60)])
    assert [df.select("task").distinct().count() for df in sent_dfs] == [2, 2, 2]


def test_tfidf_weights_large_inputs_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "TASK_COUNTS", 40)
    words = spark.range(300).selectExpr(
        "nullif(id % 7, 6) doc_id", "string(id * id % 97) term"
    )
    counts = tfidf.count_terms(words, "doc_id")
    vocabulary = tfidf.vocabulary(counts, 7).filter("term <> '4'")
    result = tfidf.vectors(counts, vocabulary, "doc_id", counts.count())
    assert "Join" not in plan_of(result)
    assert_rows(result, tfidf.vectors(counts, vocabulary, "doc_id").collect())


def test_pack_compresses_ids_and_ratings_and_round_trips():
    rng, n = np.random.default_rng(1), 300_001
    table = pa.table(
        {"id": rng.integers(2**24, size=n), "rating": rng.integers(1, 11, n) / 2}
    )
    assert len(parcels.pack(table)) < 3.8 * n
    edge_cases = pa.table(
        {"flag": [True, None], "list": [[{"at": -1, "weight": None}], None]}
    )
    for rows in (
        table,
        table[5:8],
        table[:0],
        edge_cases,
        edge_cases.append_column("term", [["noir", None]]),
    ):
        assert parcels.unpack(pa.scalar(parcels.pack(rows))).equals(rows)


def test_records_are_read_and_joined_once_across_task_waves(spark, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr("matinee.operators.waves.WAVE_TASKS", 2)
    monkeypatch.setattr(pair_scan, "BLOCK_ROWS", 16)
    pairs = spark.range(40).selectExpr("id query_id", "id % 10 match_id")
    queries = spark.range(40).selectExpr("id query_id", "1L feature", "2d weight")
    matches = spark.range(12).selectExpr(
        "id match_id", "1L feature", "double(id) weight"
    )
    result = pair_scan.sum_products(
        pairs, queries, matches.mapInArrow(count_rows, matches.schema)
    )
    assert_rows(result, [(i, i % 10, i % 10 * 2.0, 1) for i in range(40)])
    assert n_read.value == 12
