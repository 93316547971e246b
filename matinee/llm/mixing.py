"""Mix sources to target weights using Poisson resampling in pure Spark SQL.

A source of size S must be repeated w * T / S times to make up a fraction w of a mix of size T. Each
document's copy count is sampled from a Poisson distribution with that mean. Sampling evaluates the
inverse CDF at a hash of the document, so it requires no ordering within the source and is
deterministic across retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from matinee.llm.columns import unique_column_name
from matinee.llm.lookups import look_up
from matinee.scratch import materialize_with_metrics

# Beyond this many standard deviations, the Poisson tail is too small for a 53-bit uniform sample.
TAIL_DEVIATIONS = 10
# Chunk size used to distribute one document's copies across tasks.
COPIES_PER_TASK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    total: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle ``docs`` (doc_id, text, source) to match the source ``weights``.

    Weights are proportions of the expected ``total`` size, which defaults to the input size. A
    document's ``size`` defaults to its character count. If weights are omitted, each source is
    weighted by its size to the power 1 / ``temperature``. Returns one row per copy in random order,
    with all input columns plus ``copy_no`` (1-based), ``n_copies`` and the sort key
    ``shuffle_key``. Existing columns with those names are overwritten.

    A null source is treated as a separate source. Sources with no weight or size produce no rows,
    and the total is divided among the rest. Null text has size 0. Rows with a null text or id are
    sampled like any other, and duplicate rows each get the same copy count. Empty input returns an
    empty DataFrame.
    """
    rates = repetition_rates(
        docs, weights, temperature=temperature, total=total, size=size
    )
    return replicate(docs, rates, seed)


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    total: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return ``source, rate``: the mean copy count each source needs to meet its target weight."""
    if (
        temperature <= 0
        or (total or 0) < 0
        or any(w < 0 for w in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and no weight or total negative."
        )
    size = length("text") if size is None else size
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    sources, metrics = materialize_with_metrics(
        docs.groupBy("source")
        .agg(F.sum(size).cast("double").alias("size"))
        .filter(col("size") > 0)
        .withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    total = (metrics["size"] or 0.0) if total is None else total
    rate = col("weight") / (metrics["weight"] or 1.0) * total / col("size")
    # Round to single precision to discard the low-order bits that depend on summation order.
    return sources.select("source", rate.cast("float").cast("double").alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's ``rate`` and shuffle the copies. See `mix_sources`."""
    source_key = struct("source")
    source_counts = docs.groupBy(source_key.alias("source")).agg(
        F.count("*").alias("copies")
    )
    cdf_tables, metrics = materialize_with_metrics(
        _poisson_tables(rates).join(source_counts, "source"),
        most=F.max(col("least") + F.size("cumulative")),
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    uniform = shiftrightunsigned(doc_hash, 11) / float(1 << 53)

    uniform_col = unique_column_name(docs, "draw")
    chunk_col = unique_column_name(docs, "lot")
    sampled, cdf_col = look_up(
        docs.withColumn(uniform_col, uniform),
        source_key,
        cdf_tables,
        "source",
        col(uniform_col),
    )
    cdf_prefix = F.filter(f"{cdf_col}.cumulative", lambda p: p <= col(uniform_col))
    sampled = sampled.withColumn(
        "n_copies", col(f"{cdf_col}.least") + F.size(cdf_prefix)
    ).drop(cdf_col)

    n_copies = col("n_copies")
    one = lit(1).cast("bigint")
    chunks = sampled.withColumn(
        chunk_col,
        explode(when(n_copies > 0, sequence(one, n_copies, one * COPIES_PER_TASK))),
    )
    if (metrics["most"] or 0) > COPIES_PER_TASK:
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, uniform_col, chunk_col
        )
    chunk_end = least(n_copies, col(chunk_col) + COPIES_PER_TASK - 1)
    return (
        chunks.withColumn("copy_no", explode(sequence(chunk_col, chunk_end)))
        .withColumn("shuffle_key", xxhash64(uniform_col, "copy_no"))
        .drop(uniform_col, chunk_col)
        .orderBy("shuffle_key")
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source").cast("string")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(weight, lit(0.0))
    )


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``) for counts starting at ``least``.

    Each probability is computed from the previous one and all are normalised to sum to 1, because
    exp(-rate) underflows for large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = TAIL_DEVIATIONS * (sqrt(rate) + 1)
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    log_pmf_ratio = when(count > col("least"), log(rate / count)).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .withColumn("least", greatest(floor(rate - half_width), lit(0)))
        .withColumn("count", explode(sequence("least", ceil(rate + half_width))))
        .withColumn("step", log_pmf_ratio)
        .withColumn("mass", exp(F.sum("step").over(cumulative_window)))
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .withColumn("share", col("mass") / F.max("mass").over(source_window))
        .groupBy("source", "least")
        .agg(sort_array(collect_list("share")).alias("cumulative"))
        # Wrap the source in a struct to make the join key null-safe.
        .withColumn("source", struct("source"))
    )
