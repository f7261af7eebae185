"""Exact search for the vectors with the highest integer inner products.

Candidates lie in blocks of neighbouring ids. A block knows the greatest and least value of
each component, which bounds its scores for a query. Every query visits blocks by falling
bound and stops when the next bound is below its k-th score, so the result is exact. Queries
go to all candidates in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicube.llm.texts import kept, read_table

#: Candidates in a block, and queries that travel together.
BLOCK, QUERIES = 1024, 16_384
FOUND = "query long, vec_id long, score long"


def whole_components(vector: str, scale: float) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds a null or
    non-finite component."""
    x = F.col(vector)
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~broken, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each list, short ones filled up with zeros."""
    many = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < many[:, None]] = vectors.flatten().to_numpy()
    return out


def product_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which all inner products of the two are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_of_blocks(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query as (query, id, score); ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    kind = product_type(queries, vectors)
    edges = np.arange(0, len(ids), BLOCK)
    own, rows = queries.astype(kind), vectors.astype(kind)
    highest, lowest = np.maximum.reduceat(rows, edges), np.minimum.reduceat(rows, edges)
    bounds = np.maximum(own, 0) @ highest.T + np.minimum(own, 0) @ lowest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(own), k), -np.iinfo(np.int64).max)
    places = np.full((len(own), k), len(ids))
    going = np.arange(len(own))
    for turn in range(len(edges)):
        going = going[bounds[going, visits[going, turn]] >= scores[going, -1]]
        for block in np.unique(visits[going, turn]):
            q = going[visits[going, turn] == block]
            a, b = edges[block], min(edges[block] + BLOCK, len(ids))
            new = (own[q] @ rows[a:b].T).astype(np.int64)
            both = np.concatenate([scores[q], new], axis=1)
            where = np.concatenate([places[q], np.broadcast_to(np.arange(a, b), new.shape)], axis=1)
            top = np.lexsort((where, -both), axis=1)[:, :k]
            scores[q], places[q] = np.take_along_axis(both, top, 1), np.take_along_axis(where, top, 1)
    query, column = np.nonzero(places < len(ids))
    return query, ids[places[query, column]], scores[query, column]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of each row of ``queries`` among all other rows of ``vectors``:
    query_id, rank (from 1), vec_id, score. ``queries`` are rows of ``vectors``.

    Components become floor(scale * x). Vectors that are null or hold a null or non-finite
    component, and rows without an id, take no part; shorter vectors count as filled up with
    zeros. Rows that share an id are different rows: each is a candidate for the others, and
    each query row has a list of its own."""

    def whole(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), whole_components(vector, scale).alias("x")).where("vec_id is not null and x is not null")

    candidates, asked = whole(vectors), whole(queries)
    width, count = asked.agg(F.max(F.size("x")), F.count("*")).first()
    width = max(width or 0, candidates.agg(F.max(F.size("x"))).first()[0] or 0)
    groups = -(-count // QUERIES) or 1

    def search(own: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows and len(own):
                    # One more than asked for, since a query also finds itself.
                    found = best_of_blocks(own, batch.column("vec_id").to_numpy(), matrix(batch.column("x"), width), k + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["query", "vec_id", "score"])

        return run

    results = []
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("vec_id", "x"), F.lit(groups)) == group).toArrow().combine_chunks()
        own = part.column("x").combine_chunks() if len(part) else pa.array([], pa.list_(pa.int64()))
        numbers = matrix(own, width)
        names = pa.table({"query": np.arange(len(part)), "query_id": part.column("vec_id"), "self_score": (numbers * numbers).sum(axis=1)})
        found = candidates.mapInArrow(search(numbers), FOUND)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
        known = top.join(vectors.sparkSession.createDataFrame(names), "query")
        itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("self_score"))
        own_place = F.min(F.when(itself, F.col("place"))).over(Window.partitionBy("query"))
        others = known.withColumn("own_place", F.coalesce(own_place, F.lit(k + 2))).where("place != own_place")
        rank = F.col("place") - (F.col("place") > F.col("own_place")).cast("int")
        results.append(kept(others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k), "top-products"))
    return reduce(DataFrame.unionByName, results)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
