"""Check trigram index searches against a brute-force scan of synthetic titles."""

import random
import re

import pyarrow as pa

from matinee.operators import title_index
from matinee.operators.title_index import TitleIndex
from tests.support import assert_rows


def prepared(spark, titles, patterns):
    movies = spark.createDataFrame(
        pa.table({"movie_id": range(len(titles)), "title": titles})
    )
    searches = pa.table({"search_id": range(len(patterns)), "title_regex": patterns})
    return TitleIndex.build(movies), spark.createDataFrame(searches)


def brute_force_title_search(titles, patterns):
    for search_id, pattern in enumerate(patterns):
        try:
            search = re.compile(pattern, re.ASCII).search
        except (re.error, TypeError):
            yield search_id, False, 0, None, None
            continue
        matches = [
            row for row in enumerate(titles) if row[1] is not None and search(row[1])
        ]
        yield search_id, True, len(matches), *(matches[0] if matches else (None, None))


def test_index_search_matches_brute_force_for_random_regexes(spark, monkeypatch):
    monkeypatch.setattr(title_index, "LANE_TITLES", 16)
    rng = random.Random(1)
    alphabet = "aaabbc 1|.(é\n\x00\x01\N{GRINNING FACE}"
    titles = [
        None,
        "",
        *["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(300)],
    ]
    atoms = [
        *"aaabbbc 1.é\x00\x01\N{GRINNING FACE}",
        r"\|",
        r"\.",
        r"\(",
        r"\d",
        r"\x61",
    ]
    atoms += ["[ab]", "[^a|]", "[]a]", "(ab|c)", "(?:b)", "((a)b)", "(?i:A)"]
    quantifiers = [""] * 12 + ["*", "+", "?", "{2}", "{0,1}", "*?"]

    def make_alternative():
        parts = [
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 5))
        ]
        return (
            rng.choice(["", "", "^", "(?!ab)"])
            + "".join(parts)
            + rng.choice(["", "", "$"])
        )

    patterns = [
        "|".join(make_alternative() for _ in range(rng.choice([1, 1, 2])))
        for _ in range(1500)
    ]
    patterns += [None, "", "a|", "(?i)AAB", "[19", "a (", "zzz", "zzz|ab", "ab", "ab"]
    index, searches = prepared(spark, titles, patterns)
    assert_rows(index.search(searches), brute_force_title_search(titles, patterns))


def test_bulk_search_prunes_candidates_without_collecting_to_driver(spark, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(10_000)]
    titles = [
        f"{rng.choice(words)} {rng.choice(words)} ({1900 + n % 120})"
        for n in range(600)
    ]
    patterns = [
        rng.choice(["{}", "^{}", r"{}.* \(19[0-9]+\)"]).format(word) for word in words
    ]
    index, searches = prepared(spark, titles, patterns)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toLocalIterator", "toArrow"):
            patch.setattr(type(searches), method_name, None)
        results = index.search(searches)
    assert_rows(results, brute_force_title_search(titles, patterns))
    assert index.candidates(searches.select("title_regex")).count() < 10_000 * 600 / 500
