"""Measure vocabulary divergence between a language's sources and find their distinctive terms.

Texts are deduplicated within each language, keeping the number of copies per source. Each distinct
text is tokenized once, and its term and document frequencies are weighted by those copy counts.
All later steps work on the aggregated counts.

The divergence of two sources is a sum over the whole vocabulary, but all terms missing from a
source share the same smoothed *floor* probability. Terms in neither source therefore reduce to one
product, terms in one source are aggregated by count, and only shared terms are evaluated
individually for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    first,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from matinee.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    slice_batches,
)
from matinee.llm.columns import digest
from matinee.llm.tiles import hash_to_block, explode_blocks
from matinee.llm.words import LETTERS, split_words
from matinee.scratch import materialize, release

# Probabilities are fixed-point integers in billionths, so all arithmetic is exact.
UNITS = 10**9
BATCH_BYTES = 1 << 23
# Term counts per task when comparing shared terms, and sources per block in the pairwise join.
LANE_COUNTS = 1 << 18
BLOCK_SOURCES = 64

GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """Compute term and document frequencies per source as ``lang, source, term, n, n_docs``.

    Terms are runs of ASCII letters and characters of any other script in the full ``text``, with
    A-Z lowercased. A null text, ``lang`` or ``source`` is treated as the empty string, and other
    columns are ignored. Every row is counted, including duplicates.
    """
    hashed_docs = _select_filled_strings(docs, *GROUP, "text").withColumn(
        "digest", digest(col("text"))
    )
    dedup_keys = ["lang", "digest"]
    # Both aggregations combine duplicate texts map-side, before the shuffle and join.
    texts = hashed_docs.groupBy(dedup_keys).agg(
        first(col("text").cast("binary")).alias("text")
    )
    source_copies = (
        hashed_docs.groupBy(*dedup_keys, "source")
        .agg(count("*").alias("copies"))
        .groupBy(dedup_keys)
        .agg(collect_list(struct("source", "copies")).alias("holders"))
    )
    return (
        texts.join(source_copies.hint("merge"), dedup_keys)
        .drop("digest")
        .sortWithinPartitions("lang", col("holders")[0]["source"])
        .mapInArrow(
            _count, "lang string, source string, term binary, n bigint, n_docs bigint"
        )
        .groupBy(*GROUP, col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Report source divergences and distinctive terms for ``docs`` (text, lang, source).

    Returns ``lang, source, part, item, value, rank``.

    A language's vocabulary is the V terms from `count_terms` that occur in at least
    ``min_documents`` of its documents. In a source, or the whole language, with N occurrences of
    these terms, a term that occurs n times has probability 1 + floor(10**9 (n + 1) / (N + V)).
    A source's probability p contributes floor((p - q)**2 / q) to the chi-square divergence, where
    q is the reference probability. The report has two parts:

    ``pair``  ``item`` is each other source in the language; ``value`` is the sum over all V terms.
    ``term``  ``item`` is a term that occurs in the source and is more probable there than in the
              whole language. Limited to ``top_terms`` rows per source.

    Ranks start at 1 within each source and part, ordered by descending value and then by the bytes
    of ``item``. A source with no terms still has pair rows, with value 0 if the vocabulary is
    empty. A language's only source has no pair rows. Empty input gives empty output.
    """
    counts = materialize(count_terms(docs))
    term_window = Window.partitionBy("lang", "term")
    vocab_counts = materialize(
        counts.withColumns(
            {
                "n_in_lang": F.sum("n").over(term_window),
                "n_docs": F.sum("n_docs").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        ).filter(col("n_docs") >= min_documents)
    )
    release(counts)
    count_histogram = materialize(
        vocab_counts.groupBy(*GROUP, "n").agg(
            count("*").alias("n_terms"), count_if("is_first").alias("n_first")
        )
    )
    sources = materialize(
        _source_totals(_select_filled_strings(docs, *GROUP).distinct(), count_histogram)
    )

    source_prob = _smoothed_probability("n", "total")
    lang_prob = _smoothed_probability("n_in_lang", "lang_total")
    terms = vocab_counts.join(sources, GROUP).withColumn("p", source_prob)
    distinctive_terms = (
        terms.withColumn("q", lang_prob)
        .filter(col("p") > col("q"))
        .select(
            *GROUP, col("term").alias("item"), _chi_square_term("p", "q").alias("value")
        )
    )
    pairs = (
        _disjoint_baseline(
            count_histogram.join(sources, GROUP).withColumn("p", source_prob), sources
        )
        .union(_shared_term_corrections(terms))
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )
    return _rank_report_part(pairs, "pair").union(
        _rank_report_part(distinctive_terms, "term").filter(col("rank") <= top_terms)
    )


def _select_filled_strings(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select([col(name).cast("string") for name in names]).fillna("")


def _smoothed_probability(n: str, total: str) -> Column:
    # Use DECIMAL because the product overflows 64 bits for a term with ten billion occurrences.
    return expr(
        f"1 + CAST({n} + 1 AS DECIMAL(20)) * {UNITS} div ({total} + vocabulary)"
    )


def _chi_square_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _rank_report_part(rows: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(GROUP).orderBy(desc("value"), "item"))
    return rows.select(
        *GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _source_totals(sources: DataFrame, count_histogram: DataFrame) -> DataFrame:
    """Compute each source's ``total`` and ``floor``, along with language-level statistics."""
    sum_exprs = {
        "total": col("n") * col("n_terms"),
        "n_terms": "n_terms",
        "n_first": "n_first",
    }
    lang_window = Window.partitionBy("lang")
    floor = _smoothed_probability("0", "total")
    return (
        sources.unionByName(count_histogram, allowMissingColumns=True)
        .groupBy(GROUP)
        .agg(
            *[
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in sum_exprs.items()
            ]
        )
        .select(
            *GROUP,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("n_first").over(lang_window).alias("vocabulary"),
            ceil(F.sum("n_terms").over(lang_window) / LANE_COUNTS).alias("n_lanes"),
            ceil(count("*").over(lang_window) / BLOCK_SOURCES).alias("n_blocks"),
        )
        .withColumn("floor", when(col("vocabulary") > 0, floor).otherwise(1))
    )


def _disjoint_baseline(count_histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Return partial divergences (``lang, source, item, value``) assuming no terms are shared."""
    other_sources = sources.select(
        "lang",
        hash_to_block("source", "n_blocks").alias("block"),
        col("source").alias("item"),
        col("floor").alias("q"),
    )

    def join_other_sources(rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("block", explode_blocks("n_blocks")).join(
            other_sources, ["lang", "block"]
        )
        return joined.filter(col("source") != col("item"))

    floor_divergence = col("vocabulary") * _chi_square_term("floor", "q")
    forward_delta = col("n_terms") * (
        _chi_square_term("p", "q") - _chi_square_term("floor", "q")
    )
    reverse_delta = col("n_terms") * (
        _chi_square_term("q", "p") - _chi_square_term("q", "floor")
    )
    deltas = stack(
        lit(2), "source", "item", forward_delta, "item", "source", reverse_delta
    )
    baseline = join_other_sources(sources).select(
        *GROUP, "item", floor_divergence.alias("value")
    )
    return baseline.union(join_other_sources(count_histogram).select("lang", deltas))


def _shared_term_corrections(terms: DataFrame) -> DataFrame:
    """Sum corrections to `_disjoint_baseline` per source pair and term hash bucket (``lane``)."""
    return (
        terms.select(
            *GROUP, hash_to_block("term", "n_lanes").alias("lane"), "term", "p", "floor"
        )
        .groupBy("lang", "lane")
        .applyInArrow(
            _compute_corrections,
            "lang string, source string, item string, value bigint",
        )
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each text once and add its term counts to every source that contains the text."""
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        words = split_words(batch["text"], LETTERS)
        row_keys = np.arange(len(batch) + 1) << 32
        occurrences = row_keys[:-1].repeat(words.counts()) | words.numbers
        text_term_pairs, term_counts = np.unique(occurrences, return_counts=True)
        offsets = text_term_pairs.searchsorted(row_keys)

        n_sources = pc.list_value_length(batch["holders"]).to_numpy()
        text_idx = np.arange(len(batch)).repeat(n_sources)
        source_copies = batch["holders"].flatten()
        langs = batch["lang"].take(text_idx)
        sources = source_copies.field("source")
        group_keys = _dictionary_encode(langs)[1] << 32 | _dictionary_encode(sources)[1]
        _, first_idx, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        sizes = np.diff(offsets)[text_idx]
        copies = source_copies.field("copies").to_numpy()

        for chunk in batch_slices(sizes):
            pair_idx = concat_ranges(offsets[text_idx[chunk]], sizes[chunk])
            weight = copies[chunk].repeat(sizes[chunk])
            key = (
                first_idx[group_ids[chunk]].repeat(sizes[chunk]) << 32
                | text_term_pairs[pair_idx] & 0xFFFFFFFF
            )
            weighted_counts = pa.table(
                {"key": key, "n": weight * term_counts[pair_idx], "n_docs": weight}
            )
            sums = weighted_counts.group_by("key", use_threads=False).aggregate(
                [("n", "sum"), ("n_docs", "sum")]
            )
            source_idx, term_ids = np.divmod(sums["key"].to_numpy(), 1 << 32)
            key_columns = (
                langs.take(source_idx),
                sources.take(source_idx),
                words.dictionary.take(term_ids),
            )
            yield from pa.table(
                [
                    *key_columns[:2],
                    key_columns[2].cast(pa.binary()),
                    sums["n_sum"],
                    sums["n_docs_sum"],
                ],
                [*GROUP, "term", "n", "n_docs"],
            ).to_batches()


def _compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each source to the sources that share its terms and sum the corrections per pair."""

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    bucket = pa.concat_batches(list(batches))
    term_ids = _dictionary_encode(bucket["term"])[1]
    bucket, term_ids, n_sources = (
        bucket.take(term_ids.argsort()),
        np.sort(term_ids),
        np.bincount(term_ids),
    )
    term_offsets, (source_names, source_ids) = lengths_to_offsets(
        n_sources
    ), _dictionary_encode(bucket["source"])
    probs = bucket["p"].to_numpy()
    floors = bucket["floor"].to_numpy()

    for source_rows in np.split(
        source_ids.argsort(), np.bincount(source_ids).cumsum()[:-1]
    ):
        matched_rows = concat_ranges(
            term_offsets[term_ids[source_rows]], n_sources[term_ids[source_rows]]
        )
        p, p_floor = (
            probs[source_rows].repeat(n_sources[term_ids[source_rows]]),
            floors[source_rows[0]],
        )
        q, q_floor = probs[matched_rows], floors[matched_rows]
        baseline = (
            chi_square(p, q_floor)
            + chi_square(p_floor, q)
            - chi_square(p_floor, q_floor)
        )
        corrections = np.zeros(len(source_names), np.int64)
        np.add.at(corrections, source_ids[matched_rows], chi_square(p, q) - baseline)
        corrections[source_ids[source_rows[0]]] = 0
        (other_ids,) = corrections.nonzero()
        pairs = bucket.select(GROUP).take(np.full_like(other_ids, source_rows[0]))
        yield pairs.append_column("item", source_names.take(other_ids)).append_column(
            "value", corrections[other_ids]
        )


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
