"""Interleaving of sources to target weights by worst-case fair queueing.

Each source's documents form blocks, in an order shuffled by a hash.  Dealt in
arbitrarily small parts, every source would get its weight's share of each
turn, and block k of a source of weight w would begin when the parts dealt per
unit of weight reach k / w and end when they reach (k + 1) / w.  A block may go
once it has begun there, and of these the one that ends first goes next.  So at
every turn each source has had its exact share to within less than one block,
however long the mix is.

A source that runs out leaves its turns to the others, whose shares keep their
proportions.  Only the sizes of the sources are needed to work the turns out;
they are stored piece by piece, and every document looks its block's turn up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylframe.llm.common import stored, table

# Of all turns, for a source without a weight.
LEAST_SHARE = 1 / 500
BLOCK_DOCUMENTS = 4
ROWS_TOGETHER = 500
TURNS_TOGETHER = 1 << 20


def scheduled(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The place in ``blocks`` of the source that has each turn, until all blocks are dealt."""
    ends = sorted((n / w, w) for n, w in zip(blocks, weights) if n)
    later, ready = [(0.0, i) for i, n in enumerate(blocks) if n], []
    active = list(accumulate(w for _, w in reversed(ends)))  # the last is the weight of all sources that still have blocks
    done, run_out = [0] * len(blocks), 0
    turn, level = 0.0, 0.0  # when a source last ran out, and the parts dealt per unit of weight until then
    for now in range(1, sum(blocks) + 1):
        while len(active) > 1 and turn + (ends[run_out][0] - level) * active[-1] <= now:
            end = ends[run_out][0]
            turn, level, run_out = turn + (end - level) * active.pop(), end, run_out + 1
        reached = level + (now - turn) / active[-1]
        while later and (later[0][0] < reached or not ready):
            i = heapq.heappop(later)[1]
            heapq.heappush(ready, ((done[i] + 1) / weights[i], i))
        end, i = heapq.heappop(ready)
        done[i] += 1
        if done[i] < blocks[i]:
            heapq.heappush(later, (end, i))
        yield i


def _turns(spark: SparkSession, names: list[str], blocks: list[int], weights: list[float]) -> DataFrame:
    """``source``, ``_block`` and ``turn`` of every block."""
    order, dealt, pieces = scheduled(blocks, weights), np.zeros(len(names), np.int64), []
    for start in range(0, max(1, sum(blocks)), TURNS_TOGETHER):
        own = np.fromiter(islice(order, TURNS_TOGETHER), np.int64)
        by_source = np.argsort(own, kind="stable")
        counts = np.bincount(own, minlength=len(names))
        numbers = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts - dealt, counts)
        dealt += counts
        source = pa.DictionaryArray.from_arrays(pa.array(own[by_source]), pa.array(names, pa.string())).cast(pa.string())
        piece = pa.table({"source": source, "_block": pa.array(numbers, pa.int64()), "turn": pa.array(start + by_source, pa.int64())})
        pieces.append(stored(spark.createDataFrame(piece, "source string, _block long, turn long")))
    return reduce(DataFrame.unionAll, pieces)


def mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, doc_id: str = "doc_id", source: str = "source",
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``source``, ``turn`` and ``place`` of every row; sorted by the last two, the sources are mixed.

    ``turn`` is the block's position in the mix and ``place`` the row's within
    its block.  ``weights`` are relative; by default a source weighs the
    square root of its size.  A source without a weight gets LEAST_SHARE of the
    turns, and a null source counts as the empty string.  Repeated rows and null ids
    each keep a place of their own.  An empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"))
    count = docs.count()
    dealt = rows.withColumn("_hash", F.xxhash64(F.lit("mix"), "doc_id")).withColumn("_bin", F.pmod("_hash", F.lit(count // ROWS_TOGETHER + 1)))
    bins = stored(dealt.groupBy("source", "_bin").count())
    before = F.sum("count").over(Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1))
    offsets = bins.select("source", "_bin", F.coalesce(before, F.lit(0)).alias("_before"))

    sizes = bins.groupBy("source").agg(F.sum("count").alias("rows")).orderBy("source").collect()
    shares = [max(0.0, float(weights.get(r.source, 0))) if weights is not None else r.rows ** 0.5 for r in sizes]
    least = (sum(shares) or 1.0) * LEAST_SHARE
    turns = _turns(docs.sparkSession, [r.source for r in sizes], [-(-r.rows // block_documents) for r in sizes], [s or least for s in shares])

    ordinal = F.col("_before") + F.row_number().over(Window.partitionBy("source", "_bin").orderBy("_hash", "doc_id")) - 1
    return (dealt.join(offsets, ["source", "_bin"]).withColumn("_ordinal", ordinal)
            .withColumn("_block", F.floor(F.col("_ordinal") / block_documents)).join(turns, ["source", "_block"])
            .select("doc_id", "source", "turn", (F.col("_ordinal") % block_documents).cast("int").alias("place")))


def mixed_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixed_order(table(spark, tables_dir, "documents"))
