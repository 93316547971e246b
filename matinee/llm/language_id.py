"""Language identification for documents that may be multilingual.

Each language is modelled as a distribution over hashed byte n-grams, counted across all labelled
documents. A text is split into short spans, each assumed to be monolingual. Expectation-
maximisation (EM) estimates the mixture weights, and a language is selected for a document only if
it improves the log likelihood by more than a penalty (based on Lui, Lau and Baldwin 2014). An extra
uniform component absorbs noise and languages not seen in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct, when

from matinee.llm.arrays import (
    byte_windows,
    lengths_to_offsets,
    concat_ranges,
    slice_arrays,
    to_list_array,
    utf8_bytes,
)
from matinee.llm.columns import with_struct_fields
from matinee.scratch import materialize_with_count, release

UNDETERMINED = "und"
# N-gram lengths in bytes. Each must be at most 4.
ORDERS = (2, 4)
FEATURE_BITS = 18
# Limits the size of the broadcast model, which takes 1 MB per language.
MAX_LANGUAGES = 256
SPAN_BYTES = 32
EM_STEPS = 20
# Maximum number of languages whose counts a task buffers before flushing.
OPEN_COUNTS = 32

RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_SPACE = ord(" ")
# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else _SPACE
    for b in range(256)
)


class LanguageModel(NamedTuple):
    """Sorted language names, with one row of n-gram log probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(labelled_docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit a model on each row's ``lang`` and full ``text``, skipping rows where either is null.

    Rows are not deduplicated. Empty input returns a model with no languages.
    """
    counts, n_languages = materialize_with_count(
        labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, feature int, count bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(collect_list(struct("feature", "count")).alias("seen"))
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"A model holds at most {MAX_LANGUAGES} languages, not {n_languages}."
        )
    counts_table = counts.toArrow().sort_by("lang")
    release(counts)
    log_probabilities = np.full((n_languages, 1 << FEATURE_BITS), smoothing, np.float32)
    for row, ngrams in zip(log_probabilities, counts_table["seen"]):
        row[ngrams.values.field("feature").to_numpy()] += ngrams.values.field(
            "count"
        ).to_numpy()
        row[:] = np.log(row / row.sum(dtype=np.float64))
    return LanguageModel(counts_table["lang"].to_pylist(), log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 1.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, using only each row's full ``text``.

    ``languages`` lists the selected languages and their shares in descending order, and
    ``lang_pred`` is the first. Each additional language is penalised by ``penalty`` times the log
    of the text length. The score, from 0 to 1, is the top language's share, reduced when an
    unselected language fits the text almost as well. Pure noise gets the closest language and a
    score of 0.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the
    model has no languages. Ties are broken by language name. Rows are scored independently,
    including duplicates, and existing columns with the output names are overwritten. Empty input
    returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, log_probabilities = broadcast_model.value
        for texts in slice_arrays(batches):
            yield _identify_batch(texts, languages, log_probabilities, penalty)

    text = col("text").cast("string")
    prediction = identify(when(lit(bool(model.languages)) & has_letter(text), text))
    return with_struct_fields(docs, prediction, "lang_pred", "score", "languages")


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Normalise texts and return the hashed n-gram at each byte, per order, plus text offsets."""
    space, empty = pa.array([" ", ""], texts.type)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(space, texts, space, empty))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    windows = byte_windows(data[~is_extra_space], 4).copy()
    for remaining in (1, 2, 3):
        windows[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= (
            1 << 8 * remaining
        ) - 1
    # Multiplicative hashing with the 32-bit golden ratio constant.
    return [
        ((windows & (1 << 8 * order) - 1) * 0x9E3779B1 >> 32 - FEATURE_BITS).astype(
            np.intp
        )
        for order in ORDERS
    ], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            features = np.flatnonzero(counts).astype(np.int32)
            columns = [pa.repeat(lang, len(features)), features, counts[features]]
            yield pa.record_batch(columns, ["lang", "feature", "count"])

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            if lang not in counts_by_lang and len(counts_by_lang) == OPEN_COUNTS:
                yield from flush_counts()
            counts = counts_by_lang.setdefault(
                lang, np.zeros(1 << FEATURE_BITS, np.int64)
            )
            for texts in slice_arrays(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                for features in _extract_ngrams(texts)[0]:
                    counts += np.bincount(features, minlength=len(counts))
    yield from flush_counts()


def _identify_batch(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.StructArray:
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    top_lang = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(languages)))
    if is_valid.any():
        span_loglik, n_spans, lengths = _span_log_likelihoods(
            texts.drop_null(), log_probabilities
        )
        doc_loglik = _sum_per_document(span_loglik, n_spans)
        mixture, mixture_loglik = _select_mixtures(
            span_loglik, n_spans, doc_loglik, penalty * np.log(lengths)
        )
        unselected_odds = np.exp(
            np.where(mixture > 0, -np.inf, doc_loglik - mixture_loglik)
        ).sum(axis=0)
        shares[is_valid] = mixture[:-1].T
        top_share = mixture[:-1].max(axis=0)
        top_lang[is_valid] = np.where(
            top_share > 0, mixture[:-1].argmax(axis=0), doc_loglik[:-1].argmax(axis=0)
        )
        score[is_valid] = np.minimum(top_share / (1 + unselected_odds), 1)

    labels = pa.array([*languages, UNDETERMINED])
    rows, lang_ids = np.nonzero(shares)
    lang_ids = lang_ids[np.lexsort((-shares[rows, lang_ids], rows))]
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_ids), shares[rows, lang_ids]], ["lang", "share"]
    )
    language_lists = to_list_array(
        entries, lengths_to_offsets(np.count_nonzero(shares, axis=1))
    )
    return pa.StructArray.from_arrays(
        [labels.take(top_lang), score, language_lists],
        ["lang_pred", "score", "languages"],
    )


def _span_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log likelihoods by component and span, plus each text's span count and length.

    Log likelihoods are relative to each span's maximum. The last component is noise.
    """
    features, offsets = _extract_ngrams(texts)
    lengths = np.diff(offsets)
    n_spans = np.maximum(lengths // SPAN_BYTES, 1)
    span_starts = concat_ranges(offsets[:-1], n_spans, SPAN_BYTES)
    lang_loglik = [
        sum(
            np.add.reduceat(lang_log_probs.take(ngrams), span_starts)
            for ngrams in features
        )
        for lang_log_probs in log_probabilities
    ]
    noise_loglik = (
        np.diff(span_starts, append=offsets[-1])
        * len(ORDERS)
        * -FEATURE_BITS
        * math.log(2)
    )
    # Overlapping n-grams count every byte sum(ORDERS) times.
    span_loglik = np.array([*lang_loglik, noise_loglik]) / sum(ORDERS)
    return span_loglik - span_loglik.max(axis=0), n_spans, lengths


def _select_mixtures(
    span_loglik: np.ndarray,
    n_spans: np.ndarray,
    doc_loglik: np.ndarray,
    penalty: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture weights and log likelihood of each document's best set of components.

    Candidates are the best single component, then the top two, three and so on by weight in the
    full mixture. The log likelihood never exceeds 0, which allows early stopping.
    """
    components = np.arange(len(span_loglik))[:, None]
    mixture = (components == doc_loglik.argmax(axis=0)).astype(float)
    best_loglik = doc_loglik.max(axis=0)
    penalised_loglik = best_loglik.copy()
    ranks = np.zeros(mixture.shape, int)
    for n_extra in range(1, len(span_loglik)):
        active_docs = np.flatnonzero(penalised_loglik < -n_extra * penalty)
        if not len(active_docs):
            break
        spans = concat_ranges(
            lengths_to_offsets(n_spans)[active_docs], n_spans[active_docs]
        )
        likelihoods = np.exp(span_loglik.take(spans, axis=1))
        if n_extra == 1:
            all_components = np.ones((len(span_loglik), len(active_docs)), bool)
            weights, _ = _fit_mixture_weights(
                likelihoods, n_spans[active_docs], all_components
            )
            ranks[:, active_docs] = np.argsort(-weights, axis=0, kind="stable").argsort(
                axis=0
            )
        weights, loglik = _fit_mixture_weights(
            likelihoods, n_spans[active_docs], ranks[:, active_docs] <= n_extra
        )
        is_better = (
            loglik - n_extra * penalty[active_docs] > penalised_loglik[active_docs]
        )
        improved_docs = active_docs[is_better]
        mixture[:, improved_docs], best_loglik[improved_docs] = (
            weights[:, is_better],
            loglik[is_better],
        )
        penalised_loglik[improved_docs] = (
            best_loglik[improved_docs] - n_extra * penalty[improved_docs]
        )
    return mixture, best_loglik


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_spans: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights for the components in ``component_mask`` with EM, vectorised over documents."""
    weights = component_mask / component_mask.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = likelihoods * np.repeat(weights, n_spans, axis=1)
        marginal = joint.sum(axis=0)
        weights = _sum_per_document(joint / marginal, n_spans) / n_spans
    return weights, _sum_per_document(np.log(marginal), n_spans)


def _sum_per_document(values: np.ndarray, n_spans: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(n_spans)[:-1], axis=-1)
