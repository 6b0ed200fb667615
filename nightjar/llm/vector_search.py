"""Exact top-k search by inner product as a Voronoi join.

Pivots divide the vectors into cells. From a short summary of each cell (its radius and
the distances of the vectors nearest to its pivot) every query learns a score that its
k-th best match reaches at least, and the score that no vector of a cell can exceed. It is
sent only to cells that can still matter, and solved there with one matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.corpus import saved, table

CELL_ROWS = 20_000
QUERY_ROWS = 20_000


def whole_vectors(rows: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x). Rows without an id or
    vector, and vectors holding null or non-finite components, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of doubles; missing last components count as zero. Doubles hold the
    inner products exactly below 2^53."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def search(vectors: DataFrame, is_query, k: int = 20, pivots: int = 32) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query row
    with all other rows, ties to the smaller id; fewer if there are fewer rows.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on them. There are
    ``pivots`` cells, or more where a cell would hold over ``CELL_ROWS`` vectors on average. Large
    cells are split in chunks and their queries in blocks, so no task holds more than ``CELL_ROWS``
    vectors and ``QUERY_ROWS`` queries on average, however many are alike. A vector is copied only
    for the blocks of queries that need its cell, and not at all if none does."""
    spark = vectors.sparkSession
    pivots = max(pivots, vectors.count() // CELL_ROWS)
    chosen = vectors.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots)
    centres = [r.vector for r in vectors.join(F.broadcast(chosen), "vec_id", "left_semi").orderBy("vec_id").limit(pivots).collect()]
    if not centres:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    middle = matrix(centres, width)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = matrix(frame["vector"], width)
            far = np.maximum((x * x).sum(1)[:, None] - 2 * x @ middle.T + (middle * middle).sum(1), 0)
            yield frame.assign(cell=far.argmin(1).astype(np.int32), far=np.sqrt(far.min(1)))

    placed = saved(vectors.select("vec_id", "vector", is_query.alias("is_query"))
                   .mapInPandas(assign, "vec_id long, vector array<long>, is_query boolean, cell int, far double"), "vector-search")
    nearest = Window.partitionBy("cell").orderBy("far")
    near = (placed.select("cell", "far").withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .select("cell", "far").collect())
    cells = placed.groupBy("cell").agg(F.max("far").alias("radius")).orderBy("cell").collect()
    ids, radius = np.array([r["cell"] for r in cells]), np.array([r["radius"] for r in cells])
    close_cell, close_far = np.array([r["cell"] for r in near]), np.array([r["far"] for r in near])

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every cell that may hold one of its best."""
        for whole in frames:
            for at in range(0, len(whole), 1000):
                frame = whole.iloc[at:at + 1000]
                q = matrix(frame["vector"], width)
                size, to = np.sqrt((q * q).sum(1))[:, None], q @ middle.T
                sure = to[:, close_cell] - size * close_far
                # One of the k + 1 best bounds may belong to the query's own row.
                least = np.sort(sure, 1)[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)
                slack = 1e-9 * (1 + np.abs(to[:, ids]) + size * radius)
                row, cell = np.nonzero(to[:, ids] + size * radius + slack >= least[:, None])
                yield frame.iloc[row][["vec_id", "vector"]].assign(cell=ids[cell].astype(np.int32), least=least[row] - 1e-6)

    def solve(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        order = data["vec_id"].to_numpy().argsort(kind="stable")
        own, x = data["vec_id"].to_numpy()[order], matrix(data["vector"], width)[order]
        for at in range(0, len(queries) if len(own) else 0, 500):
            some = queries.iloc[at:at + 500]
            score = matrix(some["vector"], width) @ x.T
            score[some["vec_id"].to_numpy()[:, None] == own] = -np.inf
            # Everything from the k-th score up is a candidate; among equals the smaller ids stay.
            edge = np.partition(score, len(own) - k, 1)[:, len(own) - k] if len(own) > k else np.full(len(some), -np.inf)
            row, col = np.nonzero((score >= np.maximum(edge, some["least"].to_numpy())[:, None]) & (score > -np.inf))
            value = score[row, col]
            best = np.lexsort((col, -value, row))
            row, col, value = row[best], col[best], value[best]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, col, value = row[place < k], col[place < k], value[place < k]
            found.append(pd.DataFrame({"query_id": some["vec_id"].to_numpy()[row], "vec_id": own[col], "score": value.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    sent = saved(placed.where("is_query").select("vec_id", "vector")
                 .mapInPandas(route, "vec_id long, vector array<long>, cell int, least double"), "vector-search-queries")
    # One row a cell, as many as there are pivots.
    split = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("chunks"))
                        .join(sent.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "cell"))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(of)), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    data = placed.join(split, "cell").select("vec_id", "vector", "cell", part("chunks").alias("chunk"), every("blocks").alias("block"))
    queries = sent.join(split, "cell").select("vec_id", "vector", "cell", "least", every("chunks").alias("chunk"), part("blocks").alias("block"))
    key = ["cell", "chunk", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (data.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(solve, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all embeddings."""
    return search(whole_vectors(table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)
