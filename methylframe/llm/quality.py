"""Quality scores from document statistics.

Every text is reduced to a few statistics.  Random Fourier features of these
approximate a Gaussian kernel; each partition sums its part of the normal
equations, and their solution is a ridge regression on the labels.  An
isotonic curve, fitted on binned sums of the training scores, turns its output
into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import remainder_of_id, slices, stored, string_bytes, table
from methylframe.llm.shingles import hashed_words

FOURIER = 192
RIDGE = 1e-3
WIDTH = 2.5
SCORE_BINS = 1000

# Kinds of bytes that the statistics count.
KINDS = ["lower", "upper", "digit", "space", "line_end", "stop", "symbol", "other"]
KIND = np.full(256, KINDS.index("symbol"), np.int64)
KIND[97:123], KIND[65:91], KIND[48:58] = 0, 1, 2
KIND[[32, 9, 11, 12, 13]], KIND[10], KIND[[44, 46, 59, 58, 63, 39, 45]], KIND[128:] = 3, 4, 5, 7
STATISTICS = [*KINDS, "log_bytes", "word_length", "repeated_neighbours", "distinct_words", "top_word", "worst_symbols", "worst_upper", "worst_repeats"]
WINDOW_BYTES, WINDOW_WORDS = 512, 64


def _worst(flags: np.ndarray, window: int) -> float:
    """The largest share of set flags in any full window (or in all, if fewer)."""
    if not len(flags):
        return 0.0
    total = np.concatenate([[0], np.cumsum(flags)])
    width = min(window, len(flags))
    return float((total[width:] - total[:-width]).max()) / width


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text."""
    words, bounds = hashed_words(data, offsets)
    out = np.zeros((len(offsets) - 1, len(STATISTICS)))
    for i, row in enumerate(out):
        kinds = KIND[data[offsets[i] : offsets[i + 1]]]
        own = words[bounds[i] : bounds[i + 1]]
        if not len(own):
            continue
        row[:8] = np.bincount(kinds, minlength=8) / len(kinds)
        same = own[1:] == own[:-1]
        _, counts = np.unique(own, return_counts=True)
        row[8:] = (np.log1p(len(kinds)), min(len(kinds) / len(own), 50), same.mean() if len(same) else 0, len(counts) / len(own) ** 0.9,
                   counts.max() / len(own), _worst(kinds == 6, WINDOW_BYTES), _worst(kinds == 1, WINDOW_BYTES), _worst(same, WINDOW_WORDS))
    return out


def _measured(batches):
    for batch in batches:
        data, offsets = string_bytes(batch.column(1))
        for a, b in slices(offsets):
            flat = text_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).ravel()
            ends = np.arange(b - a + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "x"])


class FourierRidge:
    """The fitted model: scaling, random frequencies, weights and the calibration curve."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(7)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1)
        self.frequency = random.normal(size=(len(mean), FOURIER)) / (WIDTH * len(mean) ** 0.5 / 2)
        self.phase = random.uniform(0, 2 * np.pi, FOURIER)
        self.weights = np.zeros(FOURIER + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequency + self.phase) * (2 / FOURIER) ** 0.5
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, -0.5, 1.5)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.curve)


def isotonic(centres: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to the bins' smoothed hit rates: pool neighbours that are out of order."""
    blocks: list[list[float]] = []
    # Each bin takes half a document of average quality.  Smoothed later, pooled rates could fall again.
    for c, h, n in zip(centres, hits + 0.5 * hits.sum() / counts.sum(), counts + 0.5):
        blocks.append([c * n, h, n])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(labelled: DataFrame) -> FourierRidge:
    """Fit on ``labelled(x, y)``; only sums of fixed size reach the driver.  Without rows every score is 0.5."""
    stats = [f for i in range(len(STATISTICS)) for f in (F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i]))]
    scale = labelled.agg(*[s.alias(f"s{i}") for i, s in enumerate(stats)]).first()
    if scale[0] is None:
        return FourierRidge(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = FourierRidge(np.array(scale[0::2]), np.array(scale[1::2]))

    def equations(batches):
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in batches:
            z, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
            total += z.T @ np.column_stack([z, y])
        if total[-1, -2]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = labelled.select("x", "y").mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    sums = np.zeros((FOURIER + 1) * (FOURIER + 2))
    sums[[c[0] for c in cells]] = [c[1] for c in cells]
    sums = sums.reshape(FOURIER + 1, -1)
    count = sums[-1, -2]
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * count / FOURIER * np.eye(FOURIER + 1), sums[:, -1])

    def binned(batches):
        for batch in batches:
            at = ((model.raw(_matrix(batch.column(0))) + 0.5) / 2 * SCORE_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "y"])

    bins = sorted(labelled.select("x", "y").mapInArrow(binned, "bin long, y double").groupBy("bin").agg(F.sum("y"), F.count("*")).collect())
    at, hits, counts = np.array(bins, float).T
    model.curve = isotonic((at + 0.5) / SCORE_BINS * 2 - 0.5, hits, counts)
    return model


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the statistics ``x`` of every whole text, kept for the fit and the scores."""
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string"))
    return stored(texts.mapInArrow(_measured, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, x array<double>"))


def fit_on_labels(statistics: DataFrame, labels: DataFrame, held_out, doc_id: str = "doc_id", label: str = "quality") -> FourierRidge:
    """The model for ``measured`` documents; labels of rows for which ``held_out`` holds are not learnt from."""
    known = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("y")).dropna()
    return fit(stored(statistics.join(known.where(~held_out), "doc_id").select("x", "y")))


def score_of_text(model: FourierRidge):
    """A column function from a text to its score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = string_bytes(texts)
        parts = [model.score(text_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in slices(offsets)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) of every whole text.

    ``held_out`` is a condition on the column ``doc_id``; labels of such rows
    are never learnt from.  Null and blank texts get the score of a text whose
    statistics are all 0.  Null labels are skipped; a document with several
    labels counts once for each.  Without any label every score is 0.5.
    """
    statistics = measured(docs, doc_id, text)
    model = fit_on_labels(statistics, labels, held_out, doc_id, label)

    def scored(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=["doc_id", "score"])

    scores = statistics.mapInArrow(scored, f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, score double")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a third of the ids is never learnt from."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), remainder_of_id("doc_id", 3) == 1)
