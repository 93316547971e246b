"""End-to-end pipeline tests on a synthetic corpus with a case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, assert_same_rows, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each stage, keyed by stage name."""
    inputs = {}

    def wrap_stage(name, stage):
        def stage_spy(spark, docs, sf_dir):
            inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, stage_spy

    stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def run(spark, data_dir, rows):
    docs = table(spark, rows, SCHEMA, "score", "n_removed", "token_ids")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_every_stage_takes_effect(spark, tmp_path, stage_inputs):
    rng = random.Random(9)
    texts = {n: generate_text(rng, 150) for n in range(200)}
    texts |= {200: generate_text(rng, 50_000), None: generate_text(rng, 30)}
    expected_texts = dict(texts)
    footer = generate_text(rng, 9)
    texts[0] = expected_texts[0] = f"{texts[0]}\n{footer}"
    texts[1] = f"{texts[1]}\n{footer}s"
    texts |= {
        300: texts[2],
        301: f"{texts[3]} kato mira",
        302: None,
        303: "",
        304: "1 2 3",
    }
    rows = [
        (n, text, "ka", "large" if (n or 0) % 10 else "small", len(text or ""))
        for n, text in texts.items()
    ]
    rows += [
        (4, texts[4], "ka", "large", len(texts[4])),
        (305, "qxjfwbgq" * 20, None, None, None),
    ]
    expected_texts[306] = generate_text(rng, 40)
    result = run(spark, tmp_path, [*rows, (306, expected_texts[306], None, None, None)])

    def get_input_ids(stage: str) -> set:
        return {row.doc_id for row in stage_inputs[stage]}

    assert get_input_ids("language_id") - get_input_ids("line_dedup") == {
        302,
        303,
        304,
        305,
    }
    assert get_input_ids("line_dedup") - get_input_ids("jaccard_join") == {300}
    assert get_input_ids("jaccard_join") - get_input_ids("mix_sources") == {301}
    deduplicated = stage_inputs["mix_sources"]
    mixed = stage_inputs["byte_bpe"]
    assert {row.doc_id: row.text for row in deduplicated} == expected_texts
    assert len(deduplicated) == len(expected_texts)
    assert all(
        row.n_chars in (None, len(row.text)) and row.lang == "ka"
        for row in deduplicated
    )
    assert list(mixed[0].asDict()) == corpus_pipeline.COLUMNS
    assert set(mixed) < set(deduplicated) and len(set(mixed)) < len(mixed)
    assert len(result) == len(mixed)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(spark, [(1, "kato", None, None, 4), (2, "42", None, None, 2)], SCHEMA)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [row.doc_id for row in filtered.collect()] == [1]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    blank_rows = [
        (1, None, None, "web", None),
        (2, "", "ka", "web", 0),
        (None, " ", None, None, 1),
    ]
    duplicate_row = (3, "kato mira", "ka", "web", 9)
    rows = [*blank_rows, duplicate_row, duplicate_row]
    docs = table(spark, rows, SCHEMA, "n_removed", "copies", "n_copies", "token_ids")

    def run_stage(stage, *columns: str) -> list[tuple]:
        return [
            tuple(row)
            for row in stage(spark, docs, "").select(*columns or "*").collect()
        ]

    assert_same_rows(run_stage(corpus_pipeline.remove_repeated_lines), rows)
    assert_same_rows(
        run_stage(corpus_pipeline.remove_near_duplicates), [*blank_rows, duplicate_row]
    )
    mixed = run_stage(corpus_pipeline.mix_to_weights)
    assert set(mixed) <= set(rows) and mixed.count(duplicate_row) % 2 == 0
    tokenized = run_stage(corpus_pipeline.tokenize, "doc_id", "n_tokens", "round_trip")
    assert_same_rows(
        [
            (doc_id, n_tokens > 0, round_trip)
            for doc_id, n_tokens, round_trip in tokenized
        ],
        [(doc_id, bool(text), True) for doc_id, text, *_ in rows],
    )


def test_mix_stage_respects_weights_and_total(spark):
    rows = [(n, "kato mira", "ka", "books" if n % 2 else "web", 9) for n in range(200)]
    mixed = corpus_pipeline.mix_to_weights(
        spark, table(spark, rows, SCHEMA), "", {"books": 1}, 9000
    )
    ((source, n_rows),) = mixed.groupBy("source").count().collect()
    assert source == "books" and 900 < n_rows < 1100
