"""Exact top-k search by inner product with a pivot-distance index.

With one more coordinate every vector gets the same length, and the largest
inner product becomes the smallest distance.  Each vector is keyed by its
nearest pivot and its distance to it, which cuts the data into rings.  A query
first searches the ring it would lie in.  By the triangle inequality, a ring
whose distances differ from the query's by more than its k-th best distance
holds nothing better; only the others are searched.  Rings are dealt in parts of
bounded size, so that many copies of one vector do not meet in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import stored, table
from methylframe.llm.shingles import mixed

PART_VECTORS, PART_QUERIES = 16_384, 4_096
MOST_PIVOTS, RINGS = 64, 8
SCALE = 64


def _rows(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def quantised(embedding: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null for a vector that holds a null or non-finite one."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= floor)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _search(k: int):
    """The k best of one part of a ring for each query sent to it, where they reach the query's floor."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if queries.num_rows and vectors.num_rows:
            ids, rows = vectors["vec_id"].to_numpy(), _rows(vectors["v"])
            asked, floors, wanted = queries["query_id"].to_numpy(), queries["floor"].to_numpy(), _rows(queries["v"])
            for start in range(0, len(asked), 256):
                for query, floor, scores in zip(asked[start:], floors[start:], wanted[start : start + 256] @ rows.T):
                    near = np.flatnonzero((scores >= floor) & (ids != query))
                    near = near[_best(scores[near], ids[near], k)]
                    out[0].append(np.full(len(near), query))
                    out[1].append(ids[near])
                    out[2].append(scores[near].astype(np.int64))
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], flat)))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best others.

    Vectors are quantised to integers, and the score is their exact inner
    product (below 2 ** 53); ties go to the smaller id.  ``is_query`` is a
    condition on the column ``vec_id``.  Null vectors, and those with a null or
    non-finite component or another length than the commonest, take no part.
    Of repeated rows with one id, each is a candidate for other queries.
    """
    rows = (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), quantised(F.col(f"`{embedding}`"), scale).alias("v"))
            .where("vec_id is not null and v is not null"))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    width, count = sizes[0] if sizes else (1, 0)
    rows = rows.where(F.size("v") == width)
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest = float(rows.agg(F.max(square)).first()[0] or 0)
    wanted = int(min(MOST_PIVOTS, count // PART_VECTORS + 1))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("v").collect()
    pivots = np.array([r["v"] for r in sample], float).reshape(-1, width)
    height = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))

    def keyed(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                x = _rows(part.column(1))
                own = np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
                apart = np.sqrt(np.maximum(2 * longest - 2 * (x @ pivots.T + np.outer(own, height)), 0))
                pivot = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pivot), pa.array(apart.min(axis=1))], names=["vec_id", "v", "pivot", "distance"])

    index = stored(rows.mapInArrow(keyed, "vec_id long, v array<long>, pivot long, distance double")) if count else rows.withColumns(
        {"pivot": F.lit(0).cast("long"), "distance": F.lit(0.0)})
    width_of_ring = (2 * longest) ** 0.5 / RINGS / 2 + 1e-9
    index = index.withColumn("ring", F.floor(F.col("distance") / width_of_ring))
    # At most MOST_PIVOTS * RINGS * 2 rings, whatever the number of vectors.
    rings = index.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("pivot", "ring").collect()
    shape = np.array(rings, float).reshape(-1, 5)
    parts = np.ceil(shape[:, 4] / PART_VECTORS).astype(int)
    query_parts = int(count // PART_QUERIES // 16 + 1)

    def sent(first: bool):
        """Queries by ring part: first to their own ring, then to all others that the bound leaves."""

        def run(batches):
            for batch in batches:
                ids, q, floors = batch.column(0).to_numpy(), _rows(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
                square = (q**2).sum(axis=1)
                apart = np.sqrt(np.maximum((square + longest)[:, None] - 2 * q @ pivots.T, 0))[:, shape[:, 0].astype(int)]
                gap = np.maximum(np.maximum(shape[:, 2] - apart, apart - shape[:, 3]), 0)
                own = gap.argmin(axis=1)
                best = (square[:, None] + longest - gap**2) / 2 + 1e-6 * (1 + longest)
                chosen = np.zeros(gap.shape, bool)
                chosen[np.arange(len(ids)), own] = True
                if not first:
                    chosen = ~chosen & (best >= floors[:, None])
                at, ring = np.nonzero(chosen)
                copies = parts[ring]
                at, ring = np.repeat(at, copies), np.repeat(ring, copies)
                part = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
                for a in range(0, len(at), 8192):
                    s = slice(a, a + 8192)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at[s]]), batch.column(1).take(pa.array(at[s])), pa.array(floors[at[s]]), pa.array(ring[s]), pa.array(part[s]),
                         pa.array((mixed(ids[at[s]].astype(np.uint64)) % np.uint64(query_parts)).astype(np.int64))], names=["query_id", "v", "floor", "ring_no", "part", "queries"])

        return run

    number = F.create_map(*[F.lit(x) for i, r in enumerate(rings) for x in (f"{r[0]} {r[1]}", i)]) if rings else F.create_map(F.lit(""), F.lit(0))
    ring_no = F.element_at(number, F.concat_ws(" ", "pivot", "ring")).cast("long")
    copies = F.element_at(F.lit([int(p) for p in parts] or [1]), F.col("ring_no").cast("int") + 1)
    dealt = (index.select("vec_id", "v", ring_no.alias("ring_no")).withColumn("part", F.pmod(F.xxhash64("vec_id"), copies).cast("long"))
             .withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long")))))
    key = ["ring_no", "part", "queries"]

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        asked = queries.mapInArrow(sent(first), "query_id long, v array<long>, floor double, ring_no long, part long, queries long")
        return asked.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(_search(k), "query_id long, vec_id long, score long")

    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    queries = index.where(is_query).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "v")
    near = stored(searched(queries.withColumn("floor", F.lit(float("-inf"))), True))
    ranked = F.sort_array(F.collect_list(F.struct(F.col("score"), (-F.col("vec_id")).alias("order"))), asc=False)

    def merged(found: DataFrame) -> DataFrame:  # a part gives k rows at most for a query, so few meet here
        return found.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("best"))

    floors = merged(near).where(F.size("best") == k).select("query_id", F.element_at("best", -1)["score"].cast("double").alias("floor"))
    others = searched(queries.join(floors, "query_id", "left").select("query_id", "v", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")), False)
    best = merged(near.union(others)).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), (-F.col("hit.order")).alias("vec_id"), F.col("hit.score").alias("score"))


def top_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding among all others."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
