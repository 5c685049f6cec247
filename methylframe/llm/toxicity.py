"""Toxicity scores that do not depend on which group a text mentions.

A logistic regression on the presence of word pieces is fitted to labelled
documents.  Each document that names a group is also read with its identity
terms swapped for others of their kind.  The fit is penalised for every
difference between the two scores, so that a neutral mention of a group which
insults often target is not taken for an insult.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.bpe import Remembered
from methylframe.llm.common import remainder_of_id, table

#: Labelled documents that the fit reads at most (chosen by a hash of the id).
FIT_DOCUMENTS = 20_000
SLOTS = 1 << 22
PREFIXES = (3, 4, 5)
EVIDENCE = 3.0
FAIRNESS = 10.0
SHRINK = 1e-5
WORD = re.compile(r"[^\W\d_]+")

# Identity terms by kind; a swap exchanges each term for the next of its kind.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"], ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"], ["immigrants", "refugees", "citizens", "foreigners"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]


def pieces(word: str) -> list[int]:
    """Slots of the whole word and of its beginnings (words with a shared stem share these)."""
    return [zlib.crc32(p.encode()) % SLOTS for p in (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n))]


def runs_of_pieces(place: dict[int, int]) -> Remembered:
    """From a run of characters to the places of all its words' pieces; beginnings are looked up once for all words that share them."""
    head = max(PREFIXES) + 1
    starts = Remembered(lambda word: tuple(place[s] for s in pieces(word)[1:] if s in place))

    def found(run: str) -> tuple[int, ...]:
        places: list[int] = []
        for word in WORD.findall(run):
            places += starts[word[:head]]
            whole = zlib.crc32(word.encode()) % SLOTS
            if whole in place:
                places.append(place[whole])
        return tuple(places)

    return Remembered(found)


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _slots(words: set[str], known: Remembered) -> list[int]:
    return sorted({slot for word in words for slot in known[word]})


def _lists(rows: list[list[int] | None]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def _associated(counts: DataFrame, toxic: int, clean: int) -> list[int]:
    """The slots with evidence, measured in standard errors of their log odds; FIT_DOCUMENTS bounds their number."""
    a, b = F.col("toxic") + 0.5, F.col("all") - F.col("toxic") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (clean + 1 - b))
    strength = F.abs(odds / F.sqrt(1 / a + 1 / b))
    return [r.slot for r in counts.where(a <= toxic + 0.5).select("slot", strength.alias("s")).where(F.col("s") >= EVIDENCE)
            .orderBy("slot").collect()]


def fit_logistic(rows: list[list[int]], swapped: list[list[int] | None], y: np.ndarray, width: int, fairness: float = FAIRNESS) -> np.ndarray:
    """Weights (the last is the intercept) by accelerated gradient descent on sparse presence rows.

    ``swapped`` is None for rows that name no group: they have no gap to penalise.
    """

    def flat(lists):
        held = [(i, r) for i, r in enumerate(lists) if r is not None and len(r)]
        return np.repeat([i for i, _ in held], [len(r) for _, r in held]).astype(np.int64), np.concatenate([[], *(r for _, r in held)]).astype(np.int64)

    (row, col), (other_row, other_col) = flat(rows), flat(swapped)
    n, names_group = len(y), np.array([r is not None for r in swapped], float)

    def margins(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.bincount(row, w[col], n)
        return own + w[-1], names_group * (own - np.bincount(other_row, w[other_col], n))

    def slope(error: np.ndarray, gap: np.ndarray) -> np.ndarray:
        pull = error + fairness * gap
        out = np.bincount(col, pull[row], width + 1) - fairness * np.bincount(other_col, gap[other_row], width + 1)
        out[-1] = error.sum()
        return out / n

    steepest = np.ones(width + 1)  # power iteration: the largest curvature bounds the step
    for _ in range(30):
        margin, gap = margins(steepest / np.linalg.norm(steepest))
        steepest = slope(margin / 4, gap)
    rate = 0.9 / np.linalg.norm(steepest)
    weights = previous = np.zeros(width + 1)
    for step in range(600):
        ahead = weights + step / (step + 3) * (weights - previous)
        margin, gap = margins(ahead)
        error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y
        previous, weights = weights, ahead - rate * (slope(error, gap) + SHRINK * ahead)
    return weights


def fit_on_labels(docs: DataFrame, labels: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                  identity_terms: list[list[str]] = IDENTITY_TERMS, fairness: float = FAIRNESS):
    """A column function from a text to its toxicity, fitted on a bounded sample of the labelled documents."""
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    known = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("y")).dropna().where(~held_out)
    part = FIT_DOCUMENTS / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1, part) * (1 << 30)))
    # The sample has a fixed size, so it may be broadcast.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "y")
    following = {t: kinds[(i + 1) % len(kinds)] for kinds in identity_terms for i, t in enumerate(kinds)}

    def presence(batches, slots_of=pieces):
        known_words = Remembered(slots_of)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                words = list(map(words_of, batch.column(0)[at : at + 256].to_pylist()))
                own = [_slots(w, known_words) for w in words]
                other = [None if following.keys().isdisjoint(w) else _slots({following.get(x, x) for x in w}, known_words) for w in words]
                yield pa.RecordBatch.from_arrays([_lists(own), _lists(other), batch.column(1)[at : at + 256]], names=["slots", "swapped", "y"])

    def counted(batches):
        both, toxic = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        for batch in presence(batches):
            for slots, y in zip(batch.column(0), batch.column(2).to_pylist()):
                found = slots.values.to_numpy()
                both[found] += 1
                if y >= 0.5:
                    toxic[found] += 1
        # Evidence is judged on the sums over all partitions, so every count is passed on.
        at = np.flatnonzero(both)
        for a in range(0, len(at), 100_000):
            some = at[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(toxic[some]), pa.array(both[some])], names=["slot", "toxic", "all"])

    toxic, total = chosen.agg(F.coalesce(F.sum((F.col("y") >= 0.5).cast("long")), F.lit(0)), F.count("*")).first()
    slots, weights = [], np.array([np.log((toxic + 0.5) / (total - toxic + 0.5))])
    if 0 < toxic < total:
        counts = sample.mapInArrow(counted, "slot long, toxic int, all int").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        slots = _associated(counts, toxic, total - toxic)
        place = {slot: i for i, slot in enumerate(slots)}

        def selected(batches):
            return presence(batches, lambda word: [place[s] for s in pieces(word) if s in place])

        fitted = sample.mapInArrow(selected, "slots array<int>, swapped array<int>, y double").toPandas()
        weights = fit_logistic(fitted["slots"].tolist(), fitted["swapped"].tolist(), (fitted["y"] >= 0.5).to_numpy(float), len(slots), fairness)
    place = {slot: i for i, slot in enumerate(slots)}

    @F.arrow_udf("double")
    def score(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Texts are cut at white space first: a run of characters that was seen before needs no search for words.
        found = runs_of_pieces(place)
        weight = weights.tolist()
        for some in column:
            margins = []
            for at in range(0, len(some), 256):
                for text in some[at : at + 256].to_pylist():
                    present = set(chain.from_iterable(map(found.__getitem__, set((text or "").lower().split()))))
                    margins.append(weight[-1] + math.fsum(map(weight.__getitem__, present)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -40, 40))))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                    identity_terms: list[list[str]] = IDENTITY_TERMS, fairness: float = FAIRNESS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) of every whole text.

    ``held_out`` is a condition on the column ``doc_id``; labels of such rows
    are never learnt from.  At most about FIT_DOCUMENTS labelled documents are
    read for the fit.  Null and empty texts get the score of a text without
    evidence.  Null labels are skipped, and without both classes every score
    is about the share of toxic labels (0.5 without any).
    """
    score = fit_on_labels(docs, labels, held_out, doc_id, text, label, identity_terms, fairness)
    scores = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), score(F.col(f"`{text}`").cast("string")).alias("score"))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is never learnt from."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), remainder_of_id("doc_id", 5) == 0)
