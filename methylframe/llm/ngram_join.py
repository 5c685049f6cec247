"""Exact Jaccard join of documents on their four-word shingles, by prefixes of token combinations.

1. Documents with equal sets collapse into one class.
2. Tokens (hashed shingles) that are frequent in the corpus are told from rare
   ones.  All documents order their tokens alike: rare ones first.
3. Two documents above the threshold lack few of each other's tokens, so they
   share one of the first few.  A rare token is indexed alone.  Frequent
   tokens are dealt to small groups and indexed in pairs within a group, which
   far fewer documents share.  A missing token can spoil all pairs of its
   group, so the prefix is extended by one token for each group that it enters.
4. Documents of one list are compared by parity bitmaps.  The bits in which
   two bitmaps differ never outnumber the tokens in which the sets differ, so
   this loses no link.  Links are kept as a spanning forest.
5. Components of these links bound where real links can lie.  There, exact
   Jaccard on the full sets confirms links.  A large component is first
   compared in parts that share one document.  Only what this leaves apart is
   then compared with everything, so copies in a large group aren't compared
   pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import by_group, slices, stored, string_bytes, table
from methylframe.llm.components import connected_components
from methylframe.llm.near_duplicates import spanning_links
from methylframe.llm.shingles import mixed, shingle_sets

WIDTH = 4
# A token is frequent if it makes up more than one of so many tokens, so there are at most so many.
FREQUENT_SHARE = 1 << 18
LEAST_FREQUENT = 64
COUNTED_AT_ONCE = 1 << 22
# A set has about one group of frequent tokens for so many tokens.
GROUP_TOKENS = 8
LIST_MEMBERS = 4096
BLOCK_SHINGLES = 1 << 20


def _sets(column: pa.Array):
    """Row ranges of a text column with their shingle sets."""
    data, offsets = string_bytes(column)
    for a, b in slices(offsets):
        yield a, b, shingle_sets(data, offsets[a : b + 1], WIDTH)


def _level(size: int) -> int:
    return size.bit_length() - 1


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of tokens fell on them; as many bits as the set has tokens, down to a power of two."""
    bits = max(64, 1 << _level(len(tokens)))
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bitmap: bytes, length: int) -> np.ndarray:
    """A parity bitmap of ``length`` bytes from one that is as long or longer."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, length // 8), axis=0)


def _features(batches):
    for batch in batches:
        for a, b, sets in _sets(batch.column(1)):
            keys = np.array([(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * (s | np.uint64(1)))) if len(s) else (0, 0) for s in sets], np.uint64)
            keys = keys.reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array([parity_bitmap(s) if len(s) else b"" for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bitmap"])


def _counted(batches):
    """Tokens that occur often in a stretch of documents; a token that is frequent overall does so somewhere."""
    held, size = [], 0

    def often():
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        many = counts >= max(4, size // (2 * FREQUENT_SHARE))
        return pa.RecordBatch.from_arrays([pa.array(tokens[many].view(np.int64)), pa.array(counts[many])], names=["token", "documents"])

    for batch in batches:
        for _, _, sets in _sets(batch.column(0)):
            held += sets
            size += sum(len(s) for s in sets)
            if size >= COUNTED_AT_ONCE:
                yield often()
                held, size = [], 0
    if held:
        yield often()


def frequent_tokens(texts: DataFrame, total: int) -> np.ndarray:
    """The corpus's frequent tokens, sorted; at most ``FREQUENT_SHARE`` of them."""
    counts = texts.mapInArrow(_counted, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents"))
    rows = counts.where(F.col("documents") > max(LEAST_FREQUENT, total // FREQUENT_SHARE)).select("token").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What one set is indexed by: two different sets that reach the threshold share at least one of these values.

    ``tokens`` are sorted.  Groups depend on the set's level (its size, down to
    a power of two).  A set that may match one of the level below is indexed
    for that level too.
    """
    size = len(tokens)
    spare = size * (100 - percent) // 100  # tokens that a match may lack
    common = np.zeros(size, bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
    alone, often = tokens[~common][: spare + 1], tokens[common]
    level, found = _level(size), []
    for at in (level, level - 1) if size * percent <= 100 * ((1 << level) - 1) else (level,):
        salt = np.uint64((at + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        found.append(mixed(alone ^ salt))
        if len(alone) > spare:
            continue
        group = mixed(often) % np.uint64(max(1, (1 << at) // GROUP_TOKENS))
        lasting = np.ones(len(often), np.int64)  # missing tokens that the pairs outlast; a group's first token adds none
        lasting[np.unique(group, return_index=True)[1]] = 0
        taken = int(np.searchsorted(np.cumsum(lasting), spare + 1 - len(alone))) + 1
        order = np.argsort(group[:taken], kind="stable")
        members, group = often[:taken][order], group[:taken][order]
        for gap in range(1, len(members)):
            pair = group[gap:] == group[:-gap]
            if not pair.any():
                break
            found.append(mixed(mixed(members[:-gap][pair] ^ salt) + members[gap:][pair]))
    return np.unique(np.concatenate(found))


def _indexed(frequent: np.ndarray, percent: int):
    def run(batches):
        for batch in batches:
            for a, b, sets in _sets(batch.column(1)):
                values = [signatures(s, frequent, percent) if len(s) > 1 else s[:0] for s in sets]
                ids = np.repeat(batch.column(0)[a:b].to_numpy(zero_copy_only=False), [len(v) for v in values])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(ids, pa.int64())], names=["signature", "doc_id"])

    return run


def _shared(batches):
    """Rows whose signature another row has too; rows come sorted by signature."""
    names = ["signature", "doc_id"]
    last, matched = np.zeros((2, 0), np.int64), np.zeros(0, bool)
    for batch in batches:
        rows = np.concatenate([last, [column.to_numpy() for column in batch.columns]], axis=1)
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.concatenate([matched, np.zeros(rows.shape[1] - len(matched), bool)])
        keep[1:] |= same
        keep[:-1] |= same
        last, matched = rows[:, -1:], keep[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, :-1][:, keep[:-1]]], names=names)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in last[:, matched]], names=names)


def _linked(group: pa.Table, similar) -> pa.Table | None:
    """The spanning forest of one group's documents under ``similar``."""
    links = spanning_links(len(group), similar)
    if not links:
        return None
    ends = group["doc_id"].to_numpy()[np.array(links)]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _possible(percent: int):
    """Links of one list that the parity bitmaps allow."""

    def work(group: pa.Table) -> pa.Table | None:
        sizes = group["n_shingles"].to_numpy()
        bitmaps = group["bitmap"].to_pylist()
        length = min(map(len, bitmaps))
        bits = np.array([folded(b, length) for b in bitmaps])

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            apart = np.maximum(apart, abs(sizes[others] - sizes[i]))
            return (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])

        return _linked(group, similar)

    return work


def _confirmed(percent: int):
    """Links of one group whose full sets reach the threshold."""

    def work(group: pa.Table) -> pa.Table | None:
        sets = [s for column in group["text"].chunks for _, _, some in _sets(column) for s in some]
        sizes = np.array([len(s) for s in sets])
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        owned = np.zeros(len(tokens), bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            mine = tokens[starts[i] : starts[i + 1]]
            owned[mine] = True
            common = np.add.reduceat(owned[tokens], starts[:-1], dtype=np.int64)[others]
            owned[mine] = False
            return 100 * common >= percent * (sizes[others] + sizes[i] - common)

        return _linked(group, similar)

    return work


def _compared(texts: DataFrame, dealt: DataFrame, place: list[str], percent: int) -> DataFrame:
    """Confirmed links among the documents dealt to each place."""
    full = texts.join(dealt, "doc_id").repartition(*place).sortWithinPartitions(*place)
    return stored(full.mapInArrow(by_group(place, _confirmed(percent)), "a long, b long"))


def _part(parts: str):
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _all_parts(parts: str):
    return F.sequence(F.lit(0), F.col(parts) - 1)


def confirmed_components(texts: DataFrame, sizes: DataFrame, possible: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` under exact links, given ``possible`` links whose components hold all exact ones."""
    groups = connected_components(possible).withColumnRenamed("node", "doc_id").join(sizes, "doc_id")
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    groups = stored(groups.join(parts, "component"))
    # The document that names the component meets every part, so most copies are joined by one comparison each.
    part = F.explode(F.when(F.col("doc_id") == F.col("component"), _all_parts("parts")).otherwise(F.array(_part("parts"))))
    links = _compared(texts, groups.select("doc_id", "component", part.alias("part")), ["component", "part"], percent)
    found = connected_components(links)

    large = groups.where("parts > 1").join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("joined")), "doc_id", "left")
    large = stored(large.withColumn("apart", F.coalesce("joined", "doc_id") != F.col("component")))
    rest = large.where("apart").groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("rests"))
    if large.where("apart").isEmpty():
        return found
    large = large.join(rest, "component")
    every = large.select("doc_id", "component", _part("parts").alias("part"), F.explode(_all_parts("rests")).alias("rest"))
    apart = large.where("apart").select("doc_id", "component", F.explode(_all_parts("parts")).alias("part"), _part("rests").alias("rest"))
    more = _compared(texts, every.union(apart).distinct(), ["component", "part", "rest"], percent)
    return connected_components(links.union(more))


def similar_documents(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles
    of the two (``percent`` above 50).  ``component_id`` is the smallest id
    reachable by links.  Words are runs of characters that are not ASCII white
    space, with A-Z lower-cased; fewer than four words count as one shingle.  A
    null or blank text has no shingles and is linked with nothing, nor is a row
    without an id.  Repeated rows are returned each time; rows with one id but
    different texts are linked through either text.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    features = stored(texts.mapInArrow(_features, "doc_id long, n_shingles long, key_a long, key_b long, bitmap binary"))
    key = ["key_a", "key_b", "n_shingles"]
    classes = stored(features.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                     .agg(F.min(F.struct("doc_id", "bitmap")).alias("first")).select(*key, "first.*"))
    frequent = frequent_tokens(texts.select("text"), features.agg(F.sum("n_shingles")).first()[0] or 0)

    entries = texts.join(classes.select("doc_id"), "doc_id", "left_semi").mapInArrow(_indexed(frequent, percent), "signature long, doc_id long")
    shared = stored(entries.repartition("signature").sortWithinPartitions("signature").mapInArrow(_shared, "signature long, doc_id long"))
    # Lists with equal members are compared once, and very long ones in pairs of blocks.
    lists = (shared.groupBy("signature")
             .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
             .groupBy("n", "x", "y").agg(F.min("signature").alias("signature"))
             .select("signature", F.ceil(F.col("n") / LIST_MEMBERS).cast("int").alias("blocks")))
    own = _part("blocks")
    place = ["signature", "low", "high"]
    listed = (shared.join(lists, "signature").select("signature", "doc_id", own.alias("own"), F.explode(_all_parts("blocks")).alias("other"))
              .select("signature", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .join(classes.select("doc_id", "n_shingles", "bitmap"), "doc_id").repartition(*place).sortWithinPartitions(*place))
    possible = listed.mapInArrow(by_group(place, _possible(percent)), "a long, b long")

    sizes = classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    found = confirmed_components(texts, sizes, possible, percent)
    named = classes.select(*key, F.col("doc_id").alias("node")).join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    return features.join(named, key, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by four-word shingles at a similarity of 0.85."""
    return similar_documents(table(spark, tables_dir, "documents"))
