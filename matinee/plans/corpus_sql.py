"""What the jobs in ``corpus`` return, as plain DuckDB SQL that the tests compare them with.

DuckDB's ``strip_accents`` agrees with the jobs except on Hangul and on spacing marks.
"""


def _build_stop_word_filter(words: str, list_name: str) -> str:
    return f"list_filter({words}, lambda w: NOT list_contains({list_name}_words, w))"


STOP_LISTS = """
(SELECT coalesce(list(word) FILTER (list_name = 'clean'), []) AS clean_words,
        coalesce(list(word) FILTER (list_name = 'vector'), []) AS vector_words FROM stop_words)
"""

_WORDS = (
    r"regexp_extract_all(strip_accents(lower(text)), '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')"
)
_TOKENS = r"regexp_extract_all(cleaned, '[\p{L}\p{N}_]{2,}')"

CORPUS_FOLD_ACCENTS = "SELECT doc_id, strip_accents(text) AS folded FROM documents"

CORPUS_CLEAN = f"""
SELECT doc_id,
       if(text IS NULL, NULL, coalesce(array_to_string({_build_stop_word_filter(_WORDS, "clean")}, ' '), ''))
           AS cleaned
FROM documents, {STOP_LISTS}
"""


def term_counts(longest: int = 2) -> str:
    """The counts of all runs of up to ``longest`` tokens."""
    words = [f"word_{n}" for n in range(1, longest + 1)]
    shifted = ", ".join(
        f"unnest(tokens[{n}:]) AS {word}" for n, word in enumerate(words, 1)
    )
    runs = ", ".join(" || ' ' || ".join(words[:n]) for n in range(1, longest + 1))
    return f"""
    WITH tokenized AS (
        SELECT doc_id, {_build_stop_word_filter(_TOKENS, "vector")} AS tokens FROM ({CORPUS_CLEAN}), {STOP_LISTS}
    ), words AS (SELECT doc_id, {shifted} FROM tokenized)
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest([{runs}]) AS term FROM words)
    WHERE term IS NOT NULL GROUP BY ALL
    """


def build_tfidf_sql(longest: int = 2) -> str:
    return f"""
    SELECT doc_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
    FROM (
        SELECT *, tf * (ln((1 + n) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
        FROM ({term_counts(longest)}), (SELECT count(*) AS n FROM documents)
    )
    """


CORPUS_TFIDF = build_tfidf_sql()
