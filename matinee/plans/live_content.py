"""A persisted content model that is updated incrementally."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from matinee.operators import documents, tfidf_upkeep
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize_with_count, run_concurrently
from matinee.sources.store import Table

# The upsert and partition key of each model table.
TABLE_KEYS = {
    "counts": "movie_id",
    "frequencies": "term",
    "sums": "movie_id",
    "digests": "movie_id",
}


class LiveContentModel:
    """An incremental TF-IDF model stored in four tables that are updated together.

    Each update is first staged in full in one pending table per model table, with the digests
    written last. Once staged, it is applied exactly once, by the next run if this one stops early.
    """

    def __init__(self, workspace: Workspace):
        self.work = workspace

    def stored(self, name: str) -> Table:
        return self.work.table(f"live_content/{name}", TABLE_KEYS[name])

    def pending(self, name: str) -> Table:
        return self.work.table(f"live_content/pending_{name}")

    def start(self, movies: DataFrame, tags: DataFrame) -> None:
        """Build the model if it does not exist, or resume an interrupted update."""
        counts = self.stored("counts").read_or_start(lambda: self._count(movies, tags))
        frequencies = self.stored("frequencies").read_or_start(
            lambda: counts.groupBy("term").agg(count("*").alias("df"))
        )
        self.stored("sums").read_or_start(
            lambda: tfidf_upkeep.norm_sums(counts, frequencies)
        )
        self.stored("digests").read_or_start(
            lambda: tfidf_upkeep.source_digests(movies, tags)
        )
        self._apply_pending()

    def take_in(
        self, movies: DataFrame, tags: DataFrame, among: DataFrame | None = None
    ) -> None:
        """Update the model to match ``movies`` and ``tags``, tokenizing only changed movies.

        If ``among`` lists every movie that may have changed, ``tags`` need only cover those movies.
        """
        counts, frequencies, norm_sums, digests = (
            self.stored(name).read() for name in TABLE_KEYS
        )
        if among is not None:
            movies = movies.join(
                among.select("movie_id").distinct(), "movie_id", "semi"
            )
            digests = self.stored("digests").read_for(among)
        changed_digests, n_changed = materialize_with_count(
            tfidf_upkeep.source_digests(movies, tags)
            .join(digests.toDF("movie_id", "earlier"), "movie_id", "full")
            .filter(~col("digest").eqNullSafe(col("earlier")))
            .drop("earlier")
        )
        if not n_changed:
            return
        changed_inputs = [
            df.join(changed_digests, "movie_id", "semi") for df in (movies, tags)
        ]
        added_counts = self.pending("counts").replace(self._count(*changed_inputs))
        revision = tfidf_upkeep.revise(
            counts, frequencies, norm_sums, changed_digests, added_counts
        )
        run_concurrently(
            lambda: self.pending("frequencies").replace(revision.frequencies),
            lambda: self.pending("sums").replace(revision.sums),
        )
        self.pending("digests").replace(changed_digests)
        self._apply_pending()

    def vectors(self) -> DataFrame:
        """Return the current TF-IDF vectors as ``movie_id, term, weight``."""
        *tables, digests = (self.stored(name).read() for name in TABLE_KEYS)
        return tfidf_upkeep.vectors(*tables, digests.count())

    def _count(self, movies: DataFrame, tags: DataFrame) -> DataFrame:
        return documents.term_counts(movies, tags, self.work.stop_words)

    def _apply_pending(self) -> None:
        if not (batch_id := self.pending("digests").n_writes()):
            return
        added_counts, frequencies, norm_sums, changed_digests = (
            self.pending(name).read() for name in TABLE_KEYS
        )
        changes = {
            "counts": (added_counts, changed_digests),
            "frequencies": (frequencies.filter(col("df") > 0), frequencies),
            "sums": (
                norm_sums,
                norm_sums.select("movie_id").union(changed_digests.select("movie_id")),
            ),
            "digests": (changed_digests.dropna(), changed_digests),
        }
        run_concurrently(
            *[
                partial(
                    self.stored(name).upsert,
                    updates,
                    [TABLE_KEYS[name]],
                    batch_id,
                    affected_keys,
                )
                for name, (updates, affected_keys) in changes.items()
            ]
        )
