"""Partitioned processing that holds a block of rows in memory and streams matching records to it.

A join would shuffle a record once per referencing row. Here it is shuffled once per task that needs
it, in *parcels*: compressed Arrow tables of many records. A task decompresses parcels incrementally,
so they need not all fit in memory, and its block can be large enough for rows to share most records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from matinee.functions.vectors import to_struct_lists, find_indices

# Bytes of records that a sending task serializes at a time. Shards use larger chunks, because each
# chunk repeats the header columns of its records.
CHUNK_BYTES = 1 << 24
SHARD_CHUNK_BYTES = 1 << 26
# Minimum row count that justifies a separate task.
MIN_TASK_ROWS = 100_000
# Maximum number of rows per output batch.
BATCH_ROWS = 65_536
STRETCH_BYTES = 1 << 20
MASK_BITS = 64
# Reserved shard IDs that sort before all others: a task's own rows, then their metadata.
OWN, NOTES = -2, -1
PARCELS = "task int, parcel binary"

TaskFn = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def count_tasks(rows: DataFrame, n_rows: float, most: float) -> int:
    """Return a task count for ``n_rows`` that caps rows per task at ``most`` and keeps cores busy."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(n_rows / most, min(cores, n_rows / MIN_TASK_ROWS), 1))


def assign_task(key: str, n_tasks: int, salt: Column | int = 0) -> Column:
    """Return a ``task`` column by hashing ``key``. Use ``salt`` to spread the rows of a hot key."""
    return (
        ((pmod(xxhash64(key), lit(n_tasks)) + salt) % n_tasks).cast("int").alias("task")
    )


def build_routes(assigned_df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the tasks containing each ``key``, with one ``mask`` per ``word`` index."""
    word = floor(col("task") / MASK_BITS).cast("int").alias("word")
    bit = expr(f"shiftleft(1L, task % {MASK_BITS})")
    return assigned_df.groupBy(key, word).agg(bit_or(bit).alias("mask"))


def pack_by_task(rows: DataFrame, shard: int | None) -> DataFrame:
    """Serialize rows into parcels by ``task``. Each task reads a ``shard`` as one table.

    Narrow rows take a fraction of the space they would need if shuffled individually.
    """
    packed_df = _fill_null_arrays(rows).mapInArrow(_pack_by_task, PARCELS)
    return packed_df.withColumn("shard", lit(shard).cast("int"))


def send(
    records: DataFrame,
    to: DataFrame | None,
    head: Sequence[str],
    shards: tuple[str, int] | None = None,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Serialize ``records`` into parcels for the tasks in ``to``, the output of `build_routes`.

    ``head`` lists the header columns. The first is the grouping key and must determine the rest.
    Each group arrives as one or a few rows, with the remaining columns nested in ``entries``.
    Given ``shards`` as (column, count), records are partitioned by that column and each shard
    arrives as one table. When sharding by the grouping key, ``notes`` can supply extra header
    columns, with one row per key. If ``to`` is None, ``records`` must have ``word`` and ``mask``.
    """
    routed_df = records if to is None else records.join(to, to.columns[0])
    if shards:
        sharded_df = pack_by_task(routed_df.select("*", assign_task(*shards)), 0)
        if notes is not None:
            sharded_df = sharded_df.union(
                pack_by_task(notes.select("*", assign_task(*shards)), NOTES)
            )
        return (
            sharded_df.repartitionById(shards[1], "task")
            .sortWithinPartitions("shard")
            .mapInArrow(partial(_pack_shard, head=list(head)), PARCELS)
            .withColumn("shard", spark_partition_id())
        )
    if len(head) < len(records.drop("word", "mask").columns):
        routed_df = routed_df.sortWithinPartitions(
            "word", *_packing_order(head, records.columns)
        )
    packed_df = routed_df.mapInArrow(partial(_pack_chunks, head=list(head)), PARCELS)
    return packed_df.withColumn("shard", lit(None).cast("int"))


def apply_per_task(
    assigned_df: DataFrame,
    parcels_df: DataFrame,
    n_tasks: int,
    task_fn: TaskFn,
    schema: str,
) -> DataFrame:
    """Call ``task_fn`` with the rows of each ``task`` in ``assigned_df`` and the tables sent to it.

    Null arrays become empty arrays, as Spark takes quadratic time to convert a run of them to Arrow.
    """
    columns = assigned_df.drop("task").columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches, parcel_batches = [], []
        for batch in batches:
            n_task_rows = batch["parcel"].null_count
            row_batches.append(batch.select(columns)[:n_task_rows])
            if n_task_rows < len(batch):
                parcel_batches.append(batch[n_task_rows:])
                break
        if any(map(len, row_batches)):
            for result in task_fn(
                pa.Table.from_batches(row_batches),
                _unpack_batches(chain(parcel_batches, batches)),
            ):
                yield from result.to_batches(BATCH_ROWS)

    return (
        assigned_df.unionByName(parcels_df, allowMissingColumns=True)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(
            when(col("parcel").isNotNull(), coalesce("shard", lit(0)))
        )
        .drop("task")
        .transform(_fill_null_arrays)
        .mapInArrow(process_partition, schema)
    )


def apply_per_task_packed(
    assigned_df: DataFrame,
    parcels_df: DataFrame,
    n_tasks: int,
    task_fn: TaskFn,
    schema: str,
) -> DataFrame:
    """Like `apply_per_task`, but also pack ``assigned_df`` into parcels. Suits many small rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None and first_batch["shard"][0].as_py() == OWN:
            tables = _unpack_batches(chain([first_batch], batches))
            for result in task_fn(next(tables), tables):
                yield from result.to_batches(BATCH_ROWS)

    return (
        pack_by_task(assigned_df, OWN)
        .unionByName(parcels_df)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(asc_nulls_last("shard"))
        .mapInArrow(process_partition, schema)
    )


def coalesce_tables(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Merge many small tables into fewer tables of bounded size."""
    return map(
        pa.table,
        _coalesce_batches(batch for table in tables for batch in table.to_batches()),
    )


def pack(table: pa.Table) -> bytes:
    """Serialize and compress ``table``.

    IDs and ratings use few of their eight bytes, so a table without strings is first transposed
    into *byte planes*: the first byte of every value, then the second, and so on.
    """
    use_byte_planes = not any(_has_text(field.type) for field in table.schema)
    options = pa.ipc.IpcWriteOptions(
        compression=None if use_byte_planes else "zstd", use_threads=False
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    if not use_byte_planes:
        return bytes(8) + sink.getvalue().to_pybytes()
    planes = _transpose_bytes(
        np.frombuffer(sink.getvalue(), np.uint8), into_planes=True
    )
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpack(parcel: pa.Scalar) -> pa.Table:
    buffer = parcel.as_buffer()
    stream = buffer[8:]
    if n_bytes := int.from_bytes(buffer[:8].to_pybytes()):
        planes = np.frombuffer(pa.decompress(stream, n_bytes, "zstd"), np.uint8)
        stream = pa.py_buffer(_transpose_bytes(planes, into_planes=False))
    return pa.ipc.open_stream(
        stream, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _has_text(kind: pa.DataType) -> bool:
    if pa.types.is_nested(kind):
        return any(_has_text(kind.field(i).type) for i in range(kind.num_fields))
    return not pa.types.is_primitive(kind)


def _transpose_bytes(data: np.ndarray, into_planes: bool) -> np.ndarray:
    """Transpose eight-byte values to or from byte planes, in blocks that fit the CPU cache."""
    result = np.empty_like(data)
    for start in range(0, len(data), STRETCH_BYTES):
        src = data[start : start + STRETCH_BYTES]
        dst = result[start : start + STRETCH_BYTES]
        for i in range(8):
            if into_planes:
                dst.reshape(8, -1)[i] = src[i::8]
            else:
                dst[i::8] = src.reshape(8, -1)[i]
    return result


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    parcels = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, rows in groupby(parcels, itemgetter(0)):
        tables = (unpack(parcel) for _, parcel in rows)
        yield from (
            tables if shard is None else [pa.concat_tables(tables).combine_chunks()]
        )
        pa.default_memory_pool().release_unused()


def _fill_null_arrays(rows: DataFrame) -> DataFrame:
    array_columns = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    return rows.withColumns({name: coalesce(name, array()) for name in array_columns})


def _packing_order(head: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return sort columns that make equal values adjacent, which improves compression."""
    return [head[0], *{"weight"} & set(columns)]


def _build_parcel_batch(task: int, table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {"task": pa.array([task], pa.int32()), "parcel": [pack(table)]}
    )


def _pack_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        tasks = chunk["task"].to_numpy()
        rows = chunk.drop_columns("task")
        groups = np.split(np.argsort(tasks, kind="stable"), np.bincount(tasks).cumsum())
        for task, row_indices in enumerate(groups):
            if len(row_indices):
                yield _build_parcel_batch(task, pa.table(rows.take(row_indices)))


def _pack_shard(
    batches: Iterator[pa.RecordBatch], head: list[str]
) -> Iterator[pa.RecordBatch]:
    metadata_tables = []

    def iter_record_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, parcel in zip(batch["shard"].to_pylist(), batch["parcel"]):
                if shard == NOTES:
                    metadata_tables.append(unpack(parcel))
                else:
                    yield from unpack(parcel).to_batches()

    for chunk in _coalesce_batches(iter_record_batches(), SHARD_CHUNK_BYTES):
        sort_keys = [
            (name, "ascending") for name in _packing_order(head, chunk.column_names)
        ]
        yield from _pack_chunk(chunk.sort_by(sort_keys), head, metadata_tables)


def _pack_chunks(
    batches: Iterator[pa.RecordBatch], head: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        yield from _pack_chunk(chunk, head)


def _pack_chunk(
    chunk: pa.RecordBatch, head: list[str], notes: Sequence[pa.Table] = ()
) -> Iterator[pa.RecordBatch]:
    words = chunk["word"].to_numpy()
    masks = chunk["mask"].to_numpy().view(np.uint64)
    group_ids = find_indices(chunk[head[0]], pc.unique(chunk[head[0]]))
    entry_columns = [
        name for name in chunk.column_names if name not in (*head, "word", "mask")
    ]
    headers = pa.table(
        chunk.select(head).take(np.unique(group_ids, return_index=True)[1])
    )
    if notes:
        metadata = pa.concat_tables(notes)
        metadata_indices = find_indices(
            headers[head[0]], metadata[head[0]].combine_chunks()
        )
        for name in metadata.drop_columns(head[0]).column_names:
            headers = headers.append_column(name, metadata[name].take(metadata_indices))
    for word in np.unique(words).tolist():
        word_masks = np.where(words == word, masks, 0)
        combined_mask = int(np.bitwise_or.reduce(word_masks))
        for bit in (bit for bit in range(MASK_BITS) if combined_mask >> bit & 1):
            row_indices = np.flatnonzero(word_masks & np.uint64(1 << bit) != 0)
            group_starts = np.flatnonzero(np.diff(group_ids[row_indices], prepend=-1))
            table = headers.take(group_ids[row_indices[group_starts]])
            if entry_columns:
                fields = {name: chunk[name].take(row_indices) for name in entry_columns}
                entries = to_struct_lists(
                    np.diff(group_starts, append=len(row_indices)), **fields
                )
                table = table.append_column("entries", entries)
            yield _build_parcel_batch(word * MASK_BITS + bit, table)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in chain(batches, [None]):
        if buffered and (batch is None or n_bytes >= size):
            chunk = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield from chunk.to_batches()
            pa.default_memory_pool().release_unused()
        if batch is not None:
            buffered.append(batch)
            n_bytes += batch.nbytes
