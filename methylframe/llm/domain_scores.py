"""Documents scored by cross-entropy difference between two language models.

A target model and a background model hold the exact counts of all words and
word pairs of whole tables, with one vocabulary, order and smoothing.  The
background counts are scaled to the target's amount of text, so neither model
is sharper only for having read more.  A document's score is its mean loss per
word under the background less that under the target: the higher, the closer
to the target.

Documents are dealt into chunks.  Each chunk sends its distinct words and pairs,
as 64-bit keys in order, to buckets by ranges of keys.  A bucket adds them up
and sends every chunk the counts of the keys that it asked for, in their order.
A frequent key comes once from each chunk, so no bucket is crowded, and no task
holds more than a chunk or a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import slices, string_bytes, table
from methylframe.llm.shingles import BASE, hashed_words, mixed

CHUNK_BYTES = 1 << 23
SMOOTHING = 4.0
# The lowest two bits of a key.
WORD, BEFORE, PAIR = 0, 1, 2
TARGET = -1


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, of their predecessors (texts begin with 0) and of the pairs, as three rows; n + 1 offsets of the texts."""
    data, offsets = string_bytes(column)
    parts, bounds = [np.zeros((3, 0), np.uint64)], [np.zeros(1, np.int64)]
    for a, b in slices(offsets):
        words, ends = hashed_words(data, offsets[a : b + 1])
        before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
        before[ends[:-1][ends[:-1] < len(words)]] = 0
        kinds = ((words, WORD), (before, BEFORE), (mixed(before * np.uint64(BASE) + words), PAIR))
        parts.append(np.stack([x & ~np.uint64(3) | np.uint64(kind) for x, kind in kinds]))
        bounds.append(ends[1:] + bounds[-1][-1])
    return np.concatenate(parts, axis=1), np.concatenate(bounds)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs; all highest bytes stand together, as they compress well."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    size = len(data) // n
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, n).T).view(f"u{size}").ravel().astype(np.uint64)


def _asked(column: pa.Array, chunk: int, buckets: int) -> pa.Table:
    """The distinct keys of some texts and their counts, a row for every bucket."""
    keys, counts = np.unique(_keys(column)[0], return_counts=True)
    edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    cuts = list(zip(edges, edges[1:]))
    return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "chunk": pa.array([chunk] * buckets, pa.int32()),
                     "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                     "counts": pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary()), "n": pa.array([int(b - a) for a, b in cuts], pa.int64())})


def _answered(rows: pa.Table) -> pa.Table:
    """A bucket's counts over all texts, for every chunk in the order of its keys, with the bucket's number of words and their totals."""
    sizes, chunks = rows["n"].to_pylist(), rows["chunk"].to_pylist()
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(rows["counts"].to_pylist(), sizes)])
    keys = np.concatenate([np.cumsum(_unpacked(k, n), dtype=np.uint64) for k, n in zip(rows["keys"].to_pylist(), sizes)])
    distinct, place = np.unique(keys, return_inverse=True)
    target = np.repeat(np.array(chunks) == TARGET, sizes)
    sums = [np.bincount(place, counts * own, len(distinct)).astype(np.int64) for own in (target, ~target)]
    is_word = distinct & np.uint64(3) == WORD
    ends = np.cumsum([0, *sizes])
    asking = [i for i, chunk in enumerate(chunks) if chunk != TARGET]
    found = {name: pa.array([_packed(s[place[ends[i] : ends[i + 1]]]) for i in asking], pa.binary()) for name, s in zip(("wanted", "general"), sums)}
    totals = {"words": is_word.sum(), "wanted_total": sums[0][is_word].sum(), "general_total": sums[1][is_word].sum()}
    return pa.table({"chunk": pa.array([chunks[i] for i in asking], pa.int32()), "bucket": pa.array([rows["bucket"][0].as_py()] * len(asking), pa.int32()),
                     "n": pa.array([sizes[i] for i in asking], pa.int64()), **found, **{k: pa.array([int(v)] * len(asking), pa.int64()) for k, v in totals.items()}})


def _loss(counts: np.ndarray, total: int, words: int, scale: float, own: int) -> np.ndarray:
    """Negative log probability of each word after its predecessor, without ``own`` occurrences of itself."""
    word, before, pair = np.maximum(counts.astype(np.float64) - own, 0) * scale
    single = (word + 1) / (total * scale + words)
    return -np.log((np.minimum(pair, before) + SMOOTHING * single) / (before + SMOOTHING))


def _scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The scores of a chunk's documents from the answers of all buckets."""
    keys, bounds = _keys(docs["text"])
    place = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
    answers = answers.sort_by("bucket")
    wanted, general = (np.concatenate([_unpacked(c, n) for c, n in zip(answers[name].to_pylist(), answers["n"].to_pylist())]) for name in ("wanted", "general"))
    words, *totals = (sum(answers[name].to_pylist()) for name in ("words", "wanted_total", "general_total"))
    scale = min(1.0, max(totals[0], 1) / max(totals[1], 1))
    counts = np.diff(bounds)
    losses = [np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) / np.maximum(counts, 1) for x in
              (_loss(wanted[place], totals[0], words, 1.0, 0), _loss(general[place], totals[1], words, scale, 1))]
    return pa.table({"doc_id": docs["doc_id"], "n_words": counts, "target_loss": losses[0], "background_loss": losses[1], "score": losses[1] - losses[0]})


def domain_scores(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` of every whole text of ``docs``.

    ``target`` is a one-column table of texts of the wanted kind; ``docs`` are
    the background, each scored without its own words.  Null and blank texts
    have no words and losses and a score of 0.  With an empty target all words
    are equally likely under it.
    """
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    chunks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    buckets = chunks

    def asked_by_target(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0))
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                yield from _asked(pa.chunked_array(held), TARGET, buckets).to_batches()
                held, size = [], 0
        if held:
            yield from _asked(pa.chunked_array(held), TARGET, buckets).to_batches()

    def asked_by_chunk(key, rows):
        return _asked(rows["text"], key[0].as_py(), buckets)

    asked = "bucket int, chunk int, keys binary, counts binary, n long"
    wanted = target.select(F.col(f"`{target.columns[0]}`").cast("string")).mapInArrow(asked_by_target, asked)
    answers = dealt.groupBy("chunk").applyInArrow(asked_by_chunk, asked).unionAll(wanted).groupBy("bucket").applyInArrow(
        _answered, "chunk int, bucket int, n long, wanted binary, general binary, words long, wanted_total long, general_total long")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")


def domain_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document is to the language of the conversations."""
    return domain_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "conversations").select("text"))
