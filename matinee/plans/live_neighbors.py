"""A persisted neighbor model that is updated incrementally with new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.functions.ratings import USER_MOVIE_KEY, is_rated
from matinee.operators import matrix, reserves
from matinee.plans.workspace import Workspace, log
from matinee.scratch import run_concurrently


class LiveNeighborModel:
    """Stores the matrix cells, a bounded candidate reserve per movie, and its top neighbors.

    User histories affected by new ratings are first staged in a pending table. Every other table
    records the upstream version it was derived from, so the next run can resume the update.
    Each user-movie pair keeps its highest rating, so out-of-order and duplicate ratings are safe.
    """

    def __init__(self, workspace: Workspace):
        self.cells = workspace.table("refreshed_cells", "user_id")
        self.pending = workspace.table("refresh_in_progress")
        self.state = workspace.table("neighbor_reserves")
        self.model = workspace.table("refreshed_neighbors")

    def start(self, ratings: DataFrame) -> None:
        """Build the model from ``ratings`` if it is missing, or resume an interrupted update."""
        if not self.state.exists():
            stored_cells = self.cells.read_or_start(lambda: matrix.rated_cells(ratings))
            self.state.replace(reserves.build(stored_cells), self.pending.version())
        self._apply_pending()

    def take_in(self, ratings: DataFrame) -> None:
        """Update the reserves and recompute only the neighbor lists they cannot determine."""
        new_ratings = ratings.filter(is_rated()).select(*USER_MOVIE_KEY, "rating")
        self.pending.replace(
            reserves.merge_user_histories(self.cells.read_for(new_ratings), new_ratings)
        )
        self._apply_pending()

    def links(self) -> DataFrame:
        """Return the current neighbors as ``movie_id, rank, neighbor_id, similarity``."""
        return self.model.read()

    def _apply_pending(self) -> None:
        cells = self.cells
        pending = self.pending
        state = self.state
        if (
            state.label() != pending.version()
            and not pending.read().filter("rise > 0").isEmpty()
        ):
            changed_histories = pending.read()
            changed_cells = changed_histories.filter("rise > 0").drop("rise")
            (updated_reserves, n_unresolved), _ = run_concurrently(
                lambda: reserves.revise(state.read(), changed_histories),
                lambda: cells.upsert(
                    changed_cells, USER_MOVIE_KEY, batch=pending.n_writes()
                ),
            )
            log.info("Searching %d neighbour lists again", n_unresolved)
            state.replace(
                reserves.repair_reserves(updated_reserves, n_unresolved, cells.read()),
                pending.version(),
            )
        if self.model.label() != state.version():
            self.model.replace(
                reserves.select_top_neighbors(state.read()), state.version()
            )
