"""Batch regex search over titles using a trigram index (Cox 2012).

Each regex alternative has literal text that any match must contain. The rarest trigram of that text
is joined to the index, and the regex is evaluated only on the resulting candidates. Searches stay
in DataFrames and are never collected to the driver or inlined in a query plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    forall,
    left,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    try_reflect,
    when,
    xxhash64,
)

from matinee.scratch import materialize, materialize_with_metrics

# Target number of titles per salt bucket. Frequent trigrams are split across several buckets.
LANE_TITLES = 8192
# Java regex flag that treats only the line feed as a line terminator, matching other dialects.
UNIX_LINES = "(?d)"

# Regex syntax supported by literal extraction. Patterns that use anything else, such as flags or
# nested groups, fall back to a full scan of the titles.
_LITERAL = r"\\[^A-Za-z0-9]|[^\\.^$|?*+()\[\]{}]"
_SET = r"[.^$]|\\[bBdDsSwW]|\[\^?+(?:[^\\\[\]]|\\[^A-Za-z0-9]|\\[dDsSwW])++\]"
_REPEAT = r"(?:[*+?]|\{[0-9,]+\})*+"
_GROUP = rf"\((?:\?:)?+(?:(?:{_LITERAL}|{_SET}){_REPEAT}|\|)*+\)"
_ELEMENT = rf"\G(?:(?:{_LITERAL}|{_SET}|{_GROUP}){_REPEAT}|\|)"
# Sentinels that mark non-literal text and alternation in a simplified pattern.
_GAP, _OR = "\x00", "\x01"


def build_title_ngrams(movies: DataFrame) -> DataFrame:
    """Return ``gram, movie_id`` for each title's trigrams and shorter trailing n-grams."""
    return movies.select(
        explode(_extract_ngrams(col("title"))).alias("gram"), "movie_id"
    )


def count_ngrams(postings: DataFrame) -> DataFrame:
    return postings.groupBy("gram").agg(count("*").alias("n_titles"))


def extract_required_ngrams(regex: Column) -> Column:
    """Return the n-grams (n <= 3) that a match must contain, for each alternative of ``regex``."""

    def simplify(token: Column) -> Column:
        character = right(token, lit(1))
        is_literal = token.rlike(rf"\A(?:{_LITERAL})\z") & (character != _OR)
        return when(token == "|", _OR).when(is_literal, character).otherwise(_GAP)

    tokens = regexp_extract_all(regex, lit(_ELEMENT), 0)
    is_supported = array_join(tokens, "") == regex
    simplified = when(
        is_supported, array_join(transform(tokens, simplify), "")
    ).otherwise(_GAP)
    return transform(split(simplified, _OR), _extract_ngrams)


@dataclass(frozen=True)
class TitleIndex:
    """An inverted index over ``movies``, with n-gram ``counts`` and a posting list loader."""

    movies: DataFrame
    counts: DataFrame
    postings_for: Callable[[DataFrame], DataFrame]

    @classmethod
    def build(cls, movies: DataFrame) -> TitleIndex:
        postings = materialize(build_title_ngrams(movies))
        return cls(movies, count_ngrams(postings), lambda _: postings)

    def search(self, searches: DataFrame) -> DataFrame:
        """Return ``search_id, valid, n_matches, movie_id, title`` for each search.

        The returned movie is the match with the lowest ``movie_id``. A null or malformed
        ``title_regex`` is invalid and has no matches. Null titles never match.
        """
        pattern = concat(lit(UNIX_LINES), "title_regex")
        compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
        validated = searches.select(
            "search_id",
            "title_regex",
            (pattern.isNotNull() & compiled.isNotNull()).alias("valid"),
        )
        first_match = F.min(struct("movie_id", "title")).alias("first")
        matches = (
            self.candidates(validated.filter("valid").select("title_regex").distinct())
            .filter(regexp_like("title", pattern))
            .groupBy("title_regex")
            .agg(count("*").alias("n_matches"), first_match)
        )
        results = validated.join(matches, "title_regex", "left").fillna(
            {"n_matches": 0}
        )
        return results.select(
            "search_id", "valid", "n_matches", "first.movie_id", "first.title"
        )

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Return candidate matches for each distinct pattern as ``title_regex, movie_id, title``."""
        probes, metrics = materialize_with_metrics(
            self._probes(patterns), n_blind=count_if(col("gram").isNull())
        )
        titles = self.movies.select("movie_id", "title")
        ngrams = (
            probes.filter(col("gram").isNotNull()).select("gram", "n_titles").distinct()
        )
        postings = self.postings_for(ngrams).join(ngrams, "gram")
        hits = (
            _salted_join(probes, postings, "gram")
            .select("title_regex", "movie_id")
            .distinct()
        )
        pairs = hits.join(titles, "movie_id").select("title_regex", *titles.columns)
        if not metrics["n_blind"]:
            return pairs
        count_column = {"n_titles": lit(max(titles.count(), 1))}
        full_scans = probes.filter(col("gram").isNull()).withColumns(count_column)
        return pairs.union(
            _salted_join(full_scans, titles.withColumns(count_column)).select(
                pairs.columns
            )
        )

    def _probes(self, patterns: DataFrame) -> DataFrame:
        """Select the posting lists to read, returning ``title_regex, gram, n_titles``.

        A null ``gram`` means the pattern has no required literal and needs a full scan.
        """
        alternatives = extract_required_ngrams(col("title_regex"))
        is_indexable = forall(alternatives, lambda ngrams: size(ngrams) > 0)
        required = patterns.select(
            "title_regex", posexplode_outer(when(is_indexable, alternatives))
        ).select("title_regex", "pos", explode_outer("col").alias("start"))
        # A one- or two-character literal needs the posting lists of all n-grams with that prefix.
        prefixes = array_distinct(array(*[left("gram", lit(n)) for n in (1, 2, 3)]))
        prefix_index = self.counts.withColumn("start", explode(prefixes))
        cost = struct(coalesce("n", lit(0)), "start")
        return (
            required.join(
                prefix_index.groupBy("start").agg(F.sum("n_titles").alias("n")),
                "start",
                "left",
            )
            .groupBy("title_regex", "pos")
            .agg(F.min(cost)["start"].alias("start"))
            .join(prefix_index, "start", "left")
            .filter(col("gram").isNotNull() | col("start").isNull())
            .select("title_regex", "gram", "n_titles")
        )


def _extract_ngrams(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=([^\x00]{1,3})).")))


def _salted_join(searches: DataFrame, titles: DataFrame, *join_keys: str) -> DataFrame:
    """Join each search to all ``n_titles`` in its posting list, salting the key to reduce skew."""
    n_buckets = ceil(col("n_titles") / LANE_TITLES)
    replicated = searches.withColumn("lane", explode(sequence(lit(0), n_buckets - 1)))
    salted = titles.withColumn("lane", pmod(xxhash64("movie_id"), n_buckets))
    return replicated.join(salted.drop("n_titles"), [*join_keys, "lane"])
