"""Vertex embeddings by iterated random projection (Zhang et al.'s RandNE; Chen et al.'s FastRP).

Random vectors are repeatedly multiplied by the normalized adjacency matrix. This is power
iteration towards its leading eigenvectors: vertices with overlapping random walks get similar
embeddings. It requires neither walk sampling nor a model that fits on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from hopwright.graph import Graph
from hopwright.plans.blocks import Vectors, link_matrix, select_vectors
from hopwright.plans.lineage import checkpoint_and_measure


def embed_vertices(
    graph: Graph, dimensions: int = 32, iterations: int = 8, seed: int = 0
) -> DataFrame:
    """Return the vertices with an L2-normalized `embedding`, to be compared by dot product.

    Edges are treated as undirected. Isolated vertices keep a random vector.
    """
    indexer = graph.numbering
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    vectors = indexer.ids.selectExpr(
        "id", *(f"hash({seed}, '{dim}', id) / 2147483648D AS {dim}" for dim in dim_cols)
    )
    self_loops = indexer.ids.selectExpr("id AS src", "id AS dst")
    edges = graph.ties.unionByName(self_loops).withColumn("copies", lit(1))

    # The square-root factors of symmetric normalization combine between iterations, so scale once.
    def scale_by_sqrt_degree(inputs: Vectors) -> Vectors:
        return {dim: inputs[dim] * inputs["degree"] ** 0.5 for dim in dim_cols}

    with link_matrix(edges, indexer.n_vertices, dimensions) as matrix:
        initial_vectors = matrix.combine(
            scale_by_sqrt_degree, matrix.pack(vectors), matrix.degrees
        )
        # Dimensions are independent, so they can be propagated in small batches.
        batches = [
            matrix.spread(
                select_vectors(
                    initial_vectors, dim_cols[start : start + matrix.max_width]
                ),
                max(iterations, 1),
            )
            for start in range(0, dimensions, matrix.max_width)
        ]
    means = expr(f"array({', '.join(f'avg({dim})' for dim in dim_cols)})")
    vectors, metrics = checkpoint_and_measure(
        _l2_normalize(matrix.unpack(dim_cols, *batches), dim_cols), means=means
    )

    # Subtract the mean: a component shared by all vertices carries no similarity information.
    centred_df = vectors.selectExpr(
        "id",
        *(
            f"{dim} - {mean or 0}D AS {dim}"
            for dim, mean in zip(dim_cols, metrics["means"])
        ),
    )
    embedding = array(*dim_cols).cast("array<float>").alias("embedding")
    return indexer.restore(_l2_normalize(centred_df, dim_cols).select("id", embedding))


def _l2_normalize(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    sum_of_squares = " + ".join(f"{dim} * {dim}" for dim in dim_cols)
    with_norm_df = vectors.selectExpr(
        "*", f"greatest(sqrt({sum_of_squares}), 1e-300D) AS length"
    )
    return with_norm_df.selectExpr(
        "id", *(f"{dim} / length AS {dim}" for dim in dim_cols)
    )
