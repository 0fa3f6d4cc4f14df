"""Taste clusters: groups of films rented by the same customers.

Film embeddings are computed by subspace iteration: a customer's embedding is the mean of their films, a film's is the
mean of its customers, and whitening decorrelates the dimensions. Spherical k-means then clusters the embeddings.

Every step is a join and a sum, so a popular film uses all of its renters while its rows stay spread across tasks.
Coordinates are fixed-point integers with exact sums, so the clusters do not depend on partitioning or row order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, desc, expr, lit, xxhash64

from starloom.operators.aggregates import summarize, summarize_for_lookup
from starloom.operators.projection import project
from starloom.plans.scratch import IterationCheckpointer, materialize

NUM_TASTE_CLUSTERS = 24

_EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(16)]
_FIXED_POINT_SCALE = 2**14
_ITERATIONS = 3
_WALKS_PER_ITERATION = 2
_KMEANS_ITERATIONS = 4


def cluster_films_by_taste(history: DataFrame) -> DataFrame:
    """Assign each film a 1-based ``taste`` cluster from the (``customer_id``, ``film_id``) pairs in ``history``."""
    initial_embedding = {
        axis: xxhash64("film_id", lit(axis)) % _FIXED_POINT_SCALE
        for axis in _EMBEDDING_COLUMNS
    }
    rentals = history.withColumns(initial_embedding)
    checkpointer = IterationCheckpointer()
    for _ in range(_ITERATIONS):
        for _ in range(_WALKS_PER_ITERATION):
            films = _average_embeddings(
                history.join(
                    _average_embeddings(rentals, "customer_id"), "customer_id"
                ),
                "film_id",
            )
            rentals = history.join(films, "film_id")
        films = _whiten_embeddings(checkpointer.advance(films))
        rentals = history.join(films, "film_id")
    return materialize(
        _run_spherical_kmeans(
            checkpointer.advance(
                project(films, "film_id", "rows", point=array(*_EMBEDDING_COLUMNS))
            )
        )
    )


def _average_embeddings(rentals: DataFrame, key: str) -> DataFrame:
    means = {axis: expr(f"sum({axis}) div count(*)") for axis in _EMBEDDING_COLUMNS}
    return summarize_for_lookup(rentals, [key], rows=count("*"), **means)


def _whiten_embeddings(films: DataFrame) -> DataFrame:
    """Rotate and scale the embeddings to zero mean, unit variance and no correlation, weighted by rental count."""
    points = project(films, "film_id", "rows", point=array(lit(1), *_EMBEDDING_COLUMNS))
    exploded = points.selectExpr("rows", "point", "posexplode(point) AS (line, value)")
    moments = _exact_weighted_sums(
        exploded, "CAST(rows AS DECIMAL(19)) * value", len(_EMBEDDING_COLUMNS) + 1
    )
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] / max(moments[0, 0], 1) - np.outer(mean, mean)
    )
    whitening = (
        eigenvectors * _FIXED_POINT_SCALE / np.sqrt(np.maximum(eigenvalues, 1))
    ).T
    whitened = points.withColumn(
        "point",
        _matrix_vector_product(np.column_stack([-whitening @ mean, whitening])).cast(
            "array<long>"
        ),
    )
    return project(
        whitened,
        "film_id",
        "rows",
        **{axis: col("point")[i] for i, axis in enumerate(_EMBEDDING_COLUMNS)},
    )


def _run_spherical_kmeans(films: DataFrame) -> DataFrame:
    """Run spherical k-means, using the most rented films as the initial centroids."""
    centroids = np.array(
        [
            film.point
            for film in films.orderBy(desc("rows"), "film_id").take(NUM_TASTE_CLUSTERS)
        ],
        float,
    )
    if not len(centroids):
        return project(films, "film_id", taste=lit(1))
    norm_expr = "sqrt(aggregate(point, 1D, (sum, each) -> sum + double(each) * each))"
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _with_nearest_centroid(films, centroids).withColumn(
            "line", col("taste") - 1
        )
        centroids = _exact_weighted_sums(
            assignments,
            f"CAST({_FIXED_POINT_SCALE**2} * sqrt(rows) / {norm_expr} AS DECIMAL(19))",
            len(_EMBEDDING_COLUMNS),
        )
    return _with_nearest_centroid(films, centroids).select("film_id", "taste")


def _with_nearest_centroid(films: DataFrame, centroids: np.ndarray) -> DataFrame:
    unit_centroids = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1
    )
    scored = films.withColumn("closeness", _matrix_vector_product(unit_centroids))
    return scored.withColumn(
        "taste", expr("int(array_position(closeness, array_max(closeness)))")
    )


def _exact_weighted_sums(df: DataFrame, weight_expr: str, num_dims: int) -> np.ndarray:
    """Sum the ``point`` vectors for each ``line``, weighted by the integer SQL expression ``weight_expr``."""
    elements = df.selectExpr("line", f"{weight_expr} AS weight", "point").selectExpr(
        "*", "posexplode(point) AS (place, each)"
    )
    sums = summarize(
        elements, ["line", "place"], total=expr("double(sum(weight * each))")
    ).collect()
    matrix = np.zeros(
        (max((row_idx + 1 for row_idx, _, _ in sums), default=num_dims), num_dims)
    )
    for row_idx, col_idx, total in sums:
        matrix[row_idx, col_idx] = total
    return matrix


def _matrix_vector_product(matrix: np.ndarray) -> Column:
    matrix_expr = f"from_json('{matrix.tolist()}', 'array<array<double>>')"
    return expr(
        f"transform({matrix_expr}, line -> aggregate(zip_with(line, point, (a, b) -> a * b), 0D, (a, b) -> a + b))"
    )
