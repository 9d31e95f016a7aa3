"""Rank the candidates in each query's probed cells without exploding to a row per query and cell.

Larger collections need more probes, so each query row holds its cells as an array. Query-cell pairs
are expanded only within a task, which emits the query's top hits across those cells.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.tiles import combine_incrementally, iter_groups
from foliovec.search.ranking import Ranking


@dataclass(frozen=True)
class CellRanking(Ranking):
    """A `Ranking` that scores a query only against candidates whose `cell` is in its `cells`.

    `per_cell` names query array columns aligned with `cells`; the scorer receives the element for
    the current cell. If the queries are too large to broadcast, each is shuffled once per probed
    region of `cells_per_region` cells.
    """

    cells_per_region: int = 1
    per_cell: Sequence[str] = ()

    def by_region(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's top hits within every region it probes."""
        region_sql = f"cell DIV {self.cells_per_region}"
        query_regions = F.expr(
            f"explode(array_distinct(transform(cells, cell -> {region_sql})))"
        )
        join = replace(self.block_join(candidates, queries), on=["region", *self.on])
        keyed_candidates = candidates.withColumn("region", F.expr(region_sql))
        return join.run_streamed(
            keyed_candidates, queries.withColumn("region", query_regions), ["cell"]
        )

    def _hits(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        broadcast_hits = self.block_join(candidates, queries).run_if_small(
            candidates, queries
        )
        return (
            self.by_region(candidates, queries)
            if broadcast_hits is None
            else broadcast_hits
        )

    def _best_of_block(self, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        hits = (
            Ranking._best_of_block(self, *pair)
            for pair in self._by_cell(candidates, queries)
        )
        return pa.concat_tables(
            list(combine_incrementally(hits, self._best_of_task)) or [pa.table({})]
        )

    def _by_cell(
        self, candidates: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[pa.Table, ...]]:
        """Yield the candidates in each probed cell together with the queries that probe it."""
        cells = pc.list_flatten(queries["cells"]).to_numpy()
        probe_indices = np.flatnonzero(
            np.isin(cells, pc.unique(candidates["cell"]).to_numpy())
        )
        probe_indices = probe_indices[np.argsort(cells[probe_indices], kind="stable")]
        end_offsets = np.cumsum(pc.list_value_length(queries["cells"]).to_numpy())
        probed_cells = cells[probe_indices]
        query_indices = np.searchsorted(end_offsets, probe_indices, side="right")
        per_cell_values = {
            name: pc.list_flatten(queries[name]).take(probe_indices)
            for name in self.per_cell
        }
        base_queries = queries.drop_columns(["cells", *self.per_cell])
        for (cell,), cell_candidates in iter_groups(candidates, ["cell"]):
            start, stop = np.searchsorted(probed_cells, [cell, cell + 1])
            if start < stop:
                cell_queries = base_queries.take(query_indices[start:stop])
                for name, values in per_cell_values.items():
                    cell_queries = cell_queries.append_column(name, values[start:stop])
                yield cell_candidates, cell_queries
