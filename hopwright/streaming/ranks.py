"""Incremental PageRank under link insertions, accurate to a given tolerance.

Each vertex stores an unscaled rank and a residual: the amount that one more iteration would add to
the rank. If every residual is within some fraction of the reset probability, that fraction bounds
the relative error of every rank. New links change the residuals of a few vertices, and residuals
above the threshold are pushed to their out-neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, zeroifnull

from hopwright.operators.pagerank import (
    RANK_COLUMN,
    RESET_PROB,
    iterate_ranks,
    rescale_ranks,
)
from hopwright.plans.blocks import link_matrix, select_vectors
from hopwright.plans.lineage import checkpoint
from hopwright.plans.loops import MAX_CHECKPOINT_INTERVAL
from hopwright.plans.numbering import IdIndexer
from hopwright.sources.graph_files import filter_malformed_lines, parse_edges
from hopwright.sources.runs import BroadcastVertices, Snapshot
from hopwright.streaming.fixpoints import FixpointJob


class IncrementalPageRankJob(FixpointJob):
    """Maintains `pagerank` per `id` within a relative `tolerance`, from a stream of edge file lines.

    Links and states are keyed by vertex index, so a folder must always be used with the same `ids`.
    Rescaling changes every rank, so each batch writes a full snapshot.
    """

    def __init__(
        self,
        ids: DataFrame,
        folder: str,
        tolerance: float,
        reset_prob: float = RESET_PROB,
    ) -> None:
        super().__init__(ids.sparkSession, folder)
        self._numbering = IdIndexer(ids.select("id"))
        self._reset_prob = reset_prob
        # A rank and the mean used to normalize it may have errors in opposite directions.
        self._max_residual = reset_prob * tolerance / (2 + tolerance)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._rejects.write(filter_malformed_lines(batch), batch_id)
        super().process(batch, batch_id)
        ranks = checkpoint(super().table().select("id", RANK_COLUMN))
        self._output.write(self._numbering.restore(rescale_ranks(ranks)), batch_id)

    def table(self) -> DataFrame:
        return self._output.read(range(self._output.count())[-1:])

    def edges_of(self, batch: DataFrame) -> DataFrame:
        links = self._numbering.encode_edges(parse_edges(batch).select("src", "dst"))
        return links.withColumn("copies", lit(1))

    def combine_edges(self, edges: DataFrame) -> DataFrame:
        return edges.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))

    def combine(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in (RANK_COLUMN, "residual"))
        )

    def first_offers(
        self, new_edges: DataFrame, edges: Snapshot, states: Snapshot
    ) -> DataFrame:
        """Retract each source's rank from its old links and redistribute it over all its links."""
        sources = BroadcastVertices(new_edges.select(col("src").alias("id")).distinct())
        ranks = broadcast(
            self.combine(states.of(sources)).selectExpr("id AS src", RANK_COLUMN)
        )
        links = edges.of(sources)
        old_links = self.combine_edges(
            links.unionByName(new_edges.withColumn("copies", -col("copies")))
        )
        additions = links.join(ranks, "src").withColumn("sends", col(RANK_COLUMN))
        retractions = (
            old_links.filter("copies > 0")
            .join(ranks, "src")
            .withColumn("sends", -col(RANK_COLUMN))
        )
        return self.send(additions).unionByName(self.send(retractions))

    def react(self, messages: DataFrame, current_states: DataFrame) -> DataFrame:
        total_residual = col("residual") + col("earlier")
        pushed_residual = when(
            F.abs(total_residual) > self._max_residual, total_residual
        )
        return messages.join(
            current_states.selectExpr("id", "residual AS earlier"), "id"
        ).select(
            "id",
            zeroifnull(pushed_residual).alias(RANK_COLUMN),
            (col("residual") - zeroifnull(pushed_residual)).alias("residual"),
            pushed_residual.alias("sends"),
        )

    def send(self, out_edges: DataFrame) -> DataFrame:
        degrees = broadcast(
            out_edges.groupBy("src").agg(F.sum("copies").alias("degree"))
        )
        contribution = (
            (1 - self._reset_prob) * col("sends") * col("copies") / col("degree")
        )
        return out_edges.join(degrees, "src").select(
            col("dst").alias("id"),
            lit(0.0).alias(RANK_COLUMN),
            contribution.alias("residual"),
        )

    def settle(
        self, new_edges: DataFrame, edges: DataFrame, states: DataFrame | None
    ) -> DataFrame:
        previous_column = f"{RANK_COLUMN}_before"
        with link_matrix(edges, self._numbering.n_vertices) as matrix:
            if states is None:
                ranks = matrix.constant({RANK_COLUMN: 1.0})
            else:
                ranks = matrix.pack(checkpoint(states.select("id", RANK_COLUMN)))
            while True:
                previous_ranks = iterate_ranks(
                    matrix, ranks, self._reset_prob, MAX_CHECKPOINT_INTERVAL
                )
                ranks = iterate_ranks(matrix, previous_ranks, self._reset_prob, 1)
                rank_pairs = matrix.unpack(
                    [previous_column, RANK_COLUMN],
                    select_vectors(previous_ranks, [RANK_COLUMN], "_before"),
                    ranks,
                )
                new_states = rank_pairs.selectExpr(
                    "id",
                    f"{previous_column} AS {RANK_COLUMN}",
                    f"{RANK_COLUMN} - {previous_column} AS residual",
                )
                if (
                    new_states.agg(F.max(F.abs("residual"))).first()[0] or 0
                ) <= self._max_residual:
                    break
        if states is None:
            return new_states
        return self.combine(
            new_states.union(states.selectExpr("id", f"-{RANK_COLUMN}", "-residual"))
        )
