"""Draws the documents that look most like a target collection, by importance resampling.

A document's features are its runs of one to three words.  They fall into
buckets by the CRC-32 of their bytes.  How much likelier the target is than
the corpus to use a bucket gives the bucket's gain, and a document's weight is
the sum over its features.  Adding Gumbel noise to the weights and taking the
highest scores draws documents in proportion to their weights, without
replacement.

CRCs are worked out for many features at once: distinct features of equal
length form a two-dimensional byte array, whose columns update all CRCs of
that length together.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylframe.llm.common import slices, stored, string_bytes, table
from methylframe.llm.shingles import mixed

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
WORDS_AT_ONCE = 1 << 17
# Features longer than this are rare (they hold junk words), and are hashed one by one.
LONG_BYTES = 96

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Digits, letters and everything beyond ASCII form words.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SPACE = 0x20
BYTE_CODE = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``data[start:start + length]``."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for length, members in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if length > LONG_BYTES:
            found[members] = [zlib.crc32(data[a : a + length]) for a in starts[members].tolist()]
        elif length:
            matrix = np.lib.stride_tricks.sliding_window_view(data, length)[starts[members]]
            crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(matrix.T):
                crc = CRC_TABLE[(crc ^ column).astype(np.uint8)] ^ (crc >> np.uint32(8))
            found[members] = ~crc
    return found


def joined_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words, each followed by one space; where each word ends; and n + 1 offsets into the words."""
    offsets = offsets - offsets[0] + np.arange(len(offsets))
    spaced = np.insert(data, offsets[1:] - np.arange(1, len(offsets)), SPACE)  # no word spans two texts
    spaced = LOWER[spaced]
    inside = IN_WORD[spaced]
    after = np.zeros(len(inside), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    bounds = np.searchsorted(np.flatnonzero(after), offsets)
    spaced[after] = SPACE
    words = spaced[inside | after]
    return words, np.flatnonzero(words == SPACE), bounds


def feature_buckets(words: np.ndarray, ends: np.ndarray, bounds: np.ndarray, first: int, last: int) -> np.ndarray:
    """Buckets of the runs that begin at the words ``first`` to ``last``, a row for each run length; -1 where none fits."""
    text_end = bounds[np.searchsorted(bounds, np.arange(first, last), side="right")]
    begin = int(ends[first - 1]) + 1 if first else 0
    stop = min(last + LONGEST_RUN - 1, len(ends))
    data, ends = words[begin : int(ends[stop - 1]) + 1], ends[first:stop] - begin
    starts = np.concatenate([[0], ends[:-1] + 1])
    steps = np.full(len(data), BASE, np.uint64)
    back = np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODE[data] * np.cumprod(steps), dtype=np.uint64)])
    back = np.cumprod(back)
    count = last - first
    buckets = np.full((LONGEST_RUN, count), -1, np.int16)
    places, begins, lengths, keys = [], [], [], []
    for run in range(LONGEST_RUN):
        fits = np.flatnonzero(np.arange(first, last) + run < text_end)
        a, b = starts[fits], ends[fits + run]
        places.append(fits + run * count)
        begins.append(a)
        lengths.append(b - a)
        keys.append(mixed((total[b] - total[a]) * back[a]))
    _, example, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    crc = crc32_of_slices(data, np.concatenate(begins)[example], np.concatenate(lengths)[example])
    buckets.reshape(-1)[np.concatenate(places)] = (crc % BUCKETS).astype(np.int16)[which]
    return buckets


def _per_slice(batches):
    """For slices of the batches: first column, word offsets, and an iterator over (first word, buckets)."""
    for batch in batches:
        data, offsets = string_bytes(batch.column(batch.num_columns - 1))
        for a, b in slices(offsets):
            words, ends, bounds = joined_words(data[offsets[a] : offsets[b]], offsets[a : b + 1])
            parts = ((i, feature_buckets(words, ends, bounds, i, min(i + WORDS_AT_ONCE, len(ends)))) for i in range(0, len(ends), WORDS_AT_ONCE))
            yield batch.column(0)[a:b], bounds, parts


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of features in each bucket over all rows of ``texts``, a DataFrame of one text column."""

    def count(batches):
        counts = np.zeros(BUCKETS + 1, np.int64)
        for _, _, parts in _per_slice(batches):
            for _, buckets in parts:
                counts += np.bincount(buckets.reshape(-1) + 1, minlength=BUCKETS + 1)
        used = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1:][used])], names=["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratio = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _weights(gains: np.ndarray):
    worth = np.concatenate([[0], gains])

    def run(batches):
        for ids, bounds, parts in _per_slice(batches):
            before = np.zeros(int(bounds[-1]) + 1, np.int64)  # weight of all runs that begin before a word
            for first, buckets in parts:
                each = worth[buckets + 1].sum(axis=0)
                before[first + 1 : first + 1 + len(each)] = before[first] + np.cumsum(each)
            words = np.diff(bounds)
            features = sum(np.maximum(words - run, 0) for run in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words), pa.array(features), pa.array(np.diff(before[bounds]))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
              doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with 20 words or more are drawn, rounded
    down.  Drawn documents have ranks from 1, by falling score and then by id;
    the others have none.  A null or empty text has no features and a weight
    of 0.  Repeated rows have equal scores and are ranked each.  A row without
    an id takes part, with the noise of an empty id.  An empty target favours
    buckets that the corpus seldom uses.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(target.select(F.col(f"`{target_text}`").cast("string"))))
    weighed = stored(texts.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long"))  # sorting reads it twice

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.select("doc_id", "n_features", "weight", score.alias("score"), (F.col("n_words") >= LEAST_WORDS).alias("_fit"))

    # A sorted and stored table's rows are numbered by their part and their place in it.
    ordered = stored(scored.orderBy(F.desc("_fit"), F.desc("score"), "doc_id")).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"), F.count_if("_fit").alias("_fitting"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("_fitting").over(Window.partitionBy()) * percent / 100)
    starts = parts.select("_part", before.alias("_start"), drawn.alias("_drawn"))
    rank = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("_drawn"), rank).cast("long").alias("rank")))


def resampled_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw 5% of all documents, with the benchmark texts as the target."""
    return resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
