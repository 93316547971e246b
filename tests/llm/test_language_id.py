"""Test mixture estimation on synthetic languages and accuracy on held-out documents."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import queries
from matinee.llm.language_id import fit_languages, identify_languages
from tests.llm.support import DOCUMENT_SCHEMA, collect_columns, generate_text, table
from tests.support import plan_of

RESULT_COLUMNS = ("lang_pred", "score", "languages")
LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": "ka to mi ra su",
    "zh": "zhe vsk dry pol ych",
    "el": "πα το λη ρο σε",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (lang, generate_text(rng, 400, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    edge_cases = [(None, "unlabelled"), ("textless", None), ("ka", "")]
    return fit_languages(
        table(spark, rows + edge_cases, LABELLED_SCHEMA, "feature", "count")
    )


def run_language_id(spark, model, texts):
    result = identify_languages(
        table(spark, enumerate(texts), DOCUMENT_SCHEMA, *RESULT_COLUMNS), model
    )
    return [
        row[1:] for row in sorted(collect_columns(result, "doc_id", *RESULT_COLUMNS))
    ]


def test_recovers_languages_and_proportions(spark, model):
    rng = random.Random(4)
    mixtures = [
        {"zh": 60},
        {"ka": 700, "zh": 200},
        {"ka": 900, "el": 20_000, "zh": 9_000},
    ]
    segments = [
        {lang: generate_text(rng, n, SYLLABLES[lang]) for lang, n in mix.items()}
        for mix in mixtures
    ]
    rows = run_language_id(
        spark, model, [" ".join(texts.values()) for texts in segments]
    )
    for texts, (lang_pred, score, languages) in zip(segments, rows, strict=True):
        sizes = {lang: len(text.encode()) for lang, text in texts.items()}
        proportions = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(languages) == pytest.approx(proportions, abs=0.02)
        assert [lang for lang, _ in languages] == sorted(
            proportions, key=proportions.get, reverse=True
        )
        assert lang_pred == languages[0].lang and score == pytest.approx(
            proportions[lang_pred], abs=0.02
        )


def hash_byte_ngrams(text):
    """Return the 2-gram and 4-gram hashes at each byte offset of the normalized text."""
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".encode().lower())
    ngrams = [
        [normalized[pos : pos + n] for n in (2, 4)] for pos in range(len(normalized))
    ]
    packed = np.array(
        [[int.from_bytes(ngram, "little") for ngram in pair] for pair in ngrams],
        np.uint32,
    )
    return packed * 0x9E3779B1 >> 14


def run_reference_em(text, log_probabilities):
    """Return the EM mixture weights (languages, then noise) and the score for one text."""
    features = hash_byte_ngrams(text)
    bounds = [32 * n for n in range(max(len(features) // 32, 1))] + [len(features)]
    spans = [np.ravel(features[start:end]) for start, end in zip(bounds, bounds[1:])]
    log_liks = [
        [*log_probabilities[:, s].sum(axis=1), len(s) * math.log(2**-18)] for s in spans
    ]
    log_liks = (np.array(log_liks) - np.max(log_liks, axis=1, keepdims=True)) / 6

    def fit_mixture(components):
        weights = np.isin(range(log_liks.shape[1]), components) / len(components)
        for _ in range(20):
            joint = np.exp(log_liks) * weights
            weights = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return weights, np.log(joint.sum(axis=1)).sum()

    ranked = np.argsort(-fit_mixture(range(log_liks.shape[1]))[0], kind="stable")
    candidates = [
        [log_liks.sum(axis=0).argmax()],
        *[ranked[:n] for n in range(2, len(ranked) + 1)],
    ]
    weights, best_log_lik = fit_mixture(
        max(
            candidates,
            key=lambda s: fit_mixture(s)[1] - len(s) * math.log(len(features)),
        )
    )
    return weights, weights[:-1].max() / (
        1 + np.exp(log_liks.sum(axis=0) - best_log_lik)[weights == 0].sum()
    )


def test_query_matches_reference_em_without_label_leakage(spark, tmp_path):
    rng = random.Random(6)
    languages = sorted(SYLLABLES)
    rows = []
    counts = np.full((len(languages), 2**18), 0.01)
    for doc_id in range(160):
        if zlib.crc32(b"%d" % doc_id) % 4 == 2:
            syllable_sets = rng.choices(
                [*SYLLABLES.values(), "qx jf wb"], k=rng.randint(1, 3)
            )
            text = " ".join(
                generate_text(rng, rng.randint(1, 60), syllables)
                for syllables in syllable_sets
            )
            lang = "leak"
        else:
            text = generate_text(rng, 50, SYLLABLES[lang := rng.choice(languages)])
            np.add.at(
                counts[languages.index(lang)], np.ravel(hash_byte_ngrams(text)), 1
            )
        rows.append({"doc_id": doc_id, "text": text, "lang": lang})
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    results = queries.document_languages(spark, str(tmp_path)).collect()
    assert {len(row.languages) for row in results} >= {0, 1, 2}
    for row in results:
        weights, score = run_reference_em(rows[row.doc_id]["text"], log_probabilities)
        expected = {name: weight for name, weight in zip(languages, weights) if weight}
        assert dict(row.languages) == pytest.approx(expected, abs=1e-4)
        assert row.score == pytest.approx(score, abs=1e-4)
        assert row.lang_pred in (
            [max(expected, key=expected.get)] if expected else languages
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        table(spark, [("b", "kato mira"), ("a", "kato mira")] * 50, LABELLED_SCHEMA)
    )
    assert run_language_id(spark, tied_model, ["kato mira"]) == [
        ("a", pytest.approx(0.5), [("a", 1.0)])
    ]


def test_edge_case_texts(spark, model):
    assert model.languages == ["el", "ka", "zh"]
    non_alphabetic = [None, "", " \n", "12 + 34 = 46 \N{GRINNING FACE}"]
    rows = run_language_id(
        spark, model, [*non_alphabetic, "qxjfwbgq" * 30, "q", "KATOMI!", "KATOMI!"]
    )
    assert rows[:4] == [("und", 0.0, [])] * 4
    assert rows[4][1:] == (0.0, [])
    assert all(
        lang_pred in model.languages and 0 <= score <= 1
        for lang_pred, score, _ in rows[4:]
    )
    assert rows[6] == rows[7] == run_language_id(spark, model, ["katomi"])[0]
    assert rows[6][0] == "ka"


def test_empty_tables(spark, model):
    assert run_language_id(spark, model, []) == []
    assert run_language_id(
        spark, fit_languages(table(spark, [], LABELLED_SCHEMA)), ["ka"]
    ) == [("und", 0, [])]


def test_filter_on_result_does_not_evaluate_udf_twice(spark, model):
    filtered = identify_languages(
        table(spark, [(1, "ka")], DOCUMENT_SCHEMA), model
    ).filter("score > 0.5")
    assert plan_of(filtered).count("ArrowEvalPython") == 1


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_dir).join(labels, "doc_id").collect()
    )
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.97
