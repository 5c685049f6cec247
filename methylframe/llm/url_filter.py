"""URL verdicts from rules and, where none fits, from the words of the URL.

Host names run words together.  A unigram model, counted over the pages'
own text, splits them with the Viterbi algorithm into their likeliest words.
A multinomial naive Bayes model then scores the words of host and path.  It
learns from the URLs at hand: hosts that hold one of the known unwanted words
are examples of one class, all others of the other, so that words which keep
such company count as well.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.bpe import Remembered
from methylframe.llm.common import stored, table

BLOCK, ALLOW = "block", "allow"
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]
UNWANTED_WORDS = """
    ads adult bet bets betting casino cheap cialis clickbait escort hentai lottery malware payday phishing pills poker
    porn scam sex slots spam torrent track tracker viagra warez xxx
""".split()
DICTIONARY_WORDS = 50_000
LONGEST_WORD = 24
SLOTS = 1 << 18
TOKEN = re.compile(r"[^\W\d_]+|\d+")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule ``(host, path, verdict)`` that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(texts: DataFrame, most: int = DICTIONARY_WORDS) -> dict[str, int]:
    """At most ``most`` of the commonest words (lower case, letters a-z) of a one-column table of HTML."""
    plain = F.regexp_replace(F.lower(F.col(texts.columns[0])), "<[^>]*>", " ")
    words = texts.select(F.explode(F.split(plain, "[^a-z]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    counts = stored(words.groupBy("word").count())
    # The least count that leaves no more than ``most`` words, so that no task sends the driver words in vain.
    least, held = 1, 0
    for count, number in sorted(counts.groupBy("count").agg(F.count("*")).collect(), reverse=True):
        held += number
        if held > most:
            least = count + 1
            break
    return {r["word"]: r["count"] for r in counts.where(F.col("count") >= least).collect()}


class Segmenter:
    """Splits run-together names into their likeliest words under a unigram model."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.cost = {word: math.log(total / count) for word, count in counts.items()}
        self.unknown = math.log(total) + 2.5

    def __call__(self, name: str) -> tuple[str, ...]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = ((best[start] + self.cost.get(name[start:end], self.unknown + 2.5 * (end - start)), start) for start in range(max(0, end - LONGEST_WORD), end))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return tuple(reversed(words))


def judged_urls(pages: DataFrame, counts: dict[str, int], page_id: str = "page_id", url: str = "url",
                rules: list[tuple[str, str, str]] = RULES, unwanted: list[str] = UNWANTED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``score`` of every row.

    ``verdict`` is the longest fitting rule's, else "block" if the log odds
    ``score`` are above 0 and "allow" otherwise.  Null urls and those without
    ``://`` have an empty host and path, and are allowed.  ``counts`` are the
    dictionary's words.  Repeated rows are judged alike.
    """
    parts = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"))
    parts = parts.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    least = max(counts.values(), default=1) // 1000 + 1  # a known unwanted word is a word, however rare it is here
    known = reduce(lambda c, w: c | {w: max(c.get(w, 0), least)}, unwanted, dict(counts))
    listed = frozenset(unwanted)

    def read(batch: pa.RecordBatch, split: Remembered) -> list[list[str]]:
        rows = []
        for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
            named = [w for part in re.split(r"[.\-_]+", host) if part for w in split[part]]
            rows.append([*named, *("/" + ("#" if t[0].isdigit() else t) for t in TOKEN.findall(path.lower()))])
        return rows

    def slots(words: list[str]) -> list[int]:
        return [zlib.crc32(w.encode()) % SLOTS for w in words]

    def counted(batches):
        split, sums = Remembered(Segmenter(known)), np.zeros((2, SLOTS + 1), np.int64)
        for batch in batches:
            for words in read(batch, split):
                kind = int(not listed.isdisjoint(words))
                np.add.at(sums[kind], slots(words), 1)
                sums[kind, SLOTS] += 1
        at = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], names=["slot", "good", "bad"])

    sums = np.zeros((2, SLOTS + 1))
    for r in parts.select("host", "path").mapInArrow(counted, "slot long, good long, bad long").groupBy("slot").agg(F.sum("good"), F.sum("bad")).collect():
        sums[:, r[0]] = r[1], r[2]
    seen = (sums[:, :SLOTS] > 0).any(axis=0).sum() + 1
    rate = np.log((sums[:, :SLOTS] + 1) / (sums[:, :SLOTS].sum(axis=1, keepdims=True) + seen))
    odds, prior = rate[1] - rate[0], math.log((sums[1, SLOTS] + 1) / (sums[0, SLOTS] + 1))
    odds = np.where(sums[:, :SLOTS].any(axis=0), odds, 0.0).astype(np.float32)

    def scored(batches):
        split = Remembered(Segmenter(known))
        for batch in batches:
            rows = read(batch, split)
            scores = [prior + float(odds[slots(w)].sum()) if w else min(prior, 0.0) for w in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([" ".join(w) for w in rows]), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "words", "score"])

    kind = parts.schema["page_id"].dataType.simpleString()
    judged = parts.mapInArrow(scored, f"page_id {kind}, host string, path string, words string, score double")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    return (judged.withColumn("_found", found)
            .select("page_id", "host", "path", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", own).alias("verdict"), "words", "score"))


def judged_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    pages = table(spark, tables_dir, "pages")
    return judged_urls(pages, word_counts(pages.select("html")))
