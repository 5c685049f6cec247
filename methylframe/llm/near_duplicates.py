"""Near-duplicate documents by bottom-k sketches from one hash function.

1. A document's set holds the hashes of its distinct five-word shingles, and
   its sketch the smallest of them.  Equal sets collapse into one class.
2. Inverted lists of a few retained values per sketch bring similar classes
   together.  Values that very many sketches retain (boilerplate) give way to
   a document's rarer ones, and lists with equal members are worked once.
3. Within a list, the sketch of the union estimates each similarity.  Links
   that may reach the threshold are kept as a spanning forest, so a group of
   g copies passes on g - 1 links and not g * g.
4. Components of these links bound where real links can lie.  In each, exact
   Jaccard on the full sets confirms links, again as a spanning forest.
   A large component is dealt in pairs of blocks, which bounds a task's memory
   and loses no pair.

With 48 retained values, 8 of them listed, a link of similarity 0.85 is missed
with a probability of about one in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import by_group, slices, stored, string_bytes, table
from methylframe.llm.components import connected_components
from methylframe.llm.shingles import shingle_sets

RETAINED = 48
LISTED = 8
# Standard deviations of a sketch's estimate by which it may fall short of the threshold.
MARGIN = 5.5
COMMON = 512
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 1 << 20


def _features(batches):
    for batch in batches:
        data, offsets = string_bytes(batch.column(1))
        for a, b in slices(offsets):
            sets = shingle_sets(data, offsets[a : b + 1])
            with np.errstate(over="ignore"):
                sums = [(int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(s * (s | np.uint64(1))))) if len(s) else (0, 0) for s in sets]
            keys = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array([s[:RETAINED].tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "key_a", "key_b", "sketch"])


def _listed(common: dict[int, int]):
    """For each sketch its listed values, dealt in block pairs where very many documents list them."""
    known = np.array(sorted(common), np.uint64)

    def run(batches):
        for batch in batches:
            ids, values, low, high = [], [], [], []
            for doc_id, sketch in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = np.frombuffer(sketch, np.uint64)
                hot = np.isin(held, known)
                if hot[:LISTED].any():  # rarer values first, and some of the common ones where those are few
                    rare = held[~hot][: RETAINED // 2]
                    chosen = rare if len(rare) == RETAINED // 2 else np.concatenate([rare, held[hot][:LISTED]])
                else:
                    chosen = held[:LISTED]
                for value in chosen.tolist():
                    blocks = -(-common.get(value, 1) // BLOCK_MEMBERS)
                    own = doc_id % blocks
                    for other in range(blocks):
                        ids.append(doc_id)
                        values.append(value)
                        low.append(min(own, other))
                        high.append(max(own, other))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.array(values, np.uint64).view(np.int64)), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
                names=["doc_id", "value", "low", "high"])

    return run


def spanning_links(count: int, similar) -> list[tuple[int, int]]:
    """Links of a spanning forest of the graph in which ``similar(i, others)`` marks i's neighbours.

    A node is compared only with those not yet reached, so a dense group costs
    little more than one comparison for each member.
    """
    rest, links = np.arange(count), []
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = similar(node, rest)
            if near.any():
                found = rest[near].tolist()
                links += [(node, other) for other in found]
                reached += found
                rest = rest[~near]
    return links


def _links_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table | None:
    if not links:
        return None
    ends = ids[np.array(links)]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _estimated(threshold: float):
    """Links of one inverted list whose estimated similarity may reach the threshold."""
    floor = threshold - MARGIN * (threshold * (1 - threshold) / RETAINED) ** 0.5

    def work(group: pa.Table) -> pa.Table | None:
        ids = group["doc_id"].to_numpy()
        sizes = group["n_shingles"].to_numpy()
        sketches = np.full((len(ids), RETAINED), np.iinfo(np.uint64).max, np.uint64)
        for row, sketch in zip(sketches, group["sketch"].to_pylist()):
            row[: len(sketch) // 8] = np.frombuffer(sketch, np.uint64)
        place = np.arange(1, RETAINED + 1)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            close = np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])
            if not close.any():
                return close
            own = sketches[i][: sizes[i]]
            theirs = sketches[others[close]]
            at = np.searchsorted(own, theirs)
            both = (own[np.minimum(at, len(own) - 1)] == theirs) & (place <= sizes[others[close]][:, None])
            shared = np.cumsum(both, axis=1)
            rank = place + at + both - shared  # of each value in the sorted union
            union = np.minimum(RETAINED, np.minimum(sizes[others[close]], RETAINED) + len(own) - shared[:, -1])
            close[close] = (both & (rank <= RETAINED)).sum(axis=1) >= floor * union
            return close

        return _links_table(ids, spanning_links(len(ids), similar))

    return work


def _confirmed(percent: int):
    """Links of one block pair whose full sets reach the threshold exactly."""

    def work(group: pa.Table) -> pa.Table | None:
        ids = group["doc_id"].to_numpy()
        data, offsets = string_bytes(group["text"])
        sets = [s for a, b in slices(offsets) for s in shingle_sets(data, offsets[a : b + 1])]
        sizes = np.array([len(s) for s in sets])
        if not sizes.any():
            return None
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        own = np.zeros(flat.max() + 1, bool)
        held = {"rest": None}

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            if held["rest"] is None or len(held["rest"]) != len(others) or held["rest"][0] != others[0]:
                held.update(rest=others, values=np.concatenate([flat[bounds[o] : bounds[o + 1]] for o in others]),
                            starts=np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
            mine = flat[bounds[i] : bounds[i + 1]]
            own[mine] = True
            common = np.add.reduceat(own[held["values"]], held["starts"], dtype=np.int64)
            own[mine] = False
            return 100 * common >= percent * (sizes[others] + sizes[i] - common)

        return _links_table(ids, spanning_links(len(ids), similar))

    return work


def near_duplicates(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles
    of the two (``percent`` of 80 or more).  ``component_id`` is the smallest
    id reachable by links, and that document is ``kept``.  Words are runs of
    characters that are not ASCII white space, with A-Z lower-cased; fewer than
    five words count as one shingle.  A null or blank text has no shingles and
    is linked with nothing; a row without an id is kept and linked with
    nothing.  Repeated rows share their id and are returned each time.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    long = "long"
    features = stored(texts.mapInArrow(_features, f"doc_id {long}, n_shingles {long}, key_a {long}, key_b {long}, sketch binary"))
    key = ["key_a", "key_b", "n_shingles"]
    classes = stored(features.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                     .agg(F.min(F.struct("doc_id", "sketch")).alias("first")).select(*key, "first.*"))

    retained = classes.count() * RETAINED
    hot = max(COMMON, retained >> 18)  # so many values at most can be common: retained / hot <= 2 ** 18
    common = _common_values(classes, hot)
    lists = classes.select("doc_id", "sketch").mapInArrow(_listed(common), "doc_id long, value long, low int, high int")
    place = ["value", "low", "high"]
    members = (lists.groupBy(*place)
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
               .where("n > 1").groupBy("n", "x", "y").agg(F.min(F.struct(*place)).alias("place")).select("place.*"))
    listed = (lists.join(members, place, "left_semi").join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
              .repartition(*place).sortWithinPartitions(*place))
    possible = listed.mapInArrow(by_group(place, _estimated(percent / 100)), "a long, b long")

    groups = stored(connected_components(possible))
    blocks = (groups.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (groups.join(blocks, "component")
             .select(F.col("node").alias("doc_id"), "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    place = ["component", "low", "high"]
    full = texts.join(dealt, "doc_id").repartition(*place).sortWithinPartitions(*place)
    links = full.mapInArrow(by_group(place, _confirmed(percent)), "a long, b long")

    found = (classes.select(*key, F.col("doc_id").alias("node"))
             .join(connected_components(links), "node", "left").select(*key, F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (features.select("doc_id", *key).join(found, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _common_values(classes: DataFrame, least: int) -> dict[int, int]:
    """Values that more than ``least`` sketches retain, with their number; at most 2 ** 18 by the choice of ``least``."""

    def unpack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64))], names=["value"])

    counts = classes.select("sketch").mapInArrow(unpack, "value long").groupBy("value").count().where(F.col("count") > least)
    return {row.value % (1 << 64): row["count"] for row in counts.collect()}


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(table(spark, tables_dir, "documents"))
