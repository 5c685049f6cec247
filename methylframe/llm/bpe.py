"""BPE encoding and decoding with forced boundaries.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
end up within one token.  A cut between such bytes is certain, so a word is
split there, the fragments are encoded independently, and their ids are
concatenated.  Fragments repeat far more often than words, which is what makes
a bounded per-task cache effective.

``BpeCodec`` reads a ``tokenizers`` JSON file of the kind with word ends: NFC,
white space folded, lower case, words split by a pattern.  ``encode_documents``
adds ids and decoded text to any table of texts, in one pass without shuffles.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.llm.common import table, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
CACHE_WORDS = 400_000
# Longer fragments are merged with a heap.
LONG_FRAGMENT = 100


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b) if b in shown else chr(next(hidden)) for b in range(256)}


class Remembered(dict):
    """A dict that computes missing values, and starts afresh when it is full."""

    def __init__(self, compute, most: int = CACHE_WORDS):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class BpeCodec:
    """Encoder and decoder for one tokenizer file's contents (``model``: its parsed JSON)."""

    def __init__(self, model: dict):
        bpe = model["model"]
        self.letters = byte_letters()
        self.end = bpe["end_of_word_suffix"] or ""
        self.vocab = bpe["vocab"]
        self.codes = {t: i.to_bytes(4, "little") for t, i in self.vocab.items()}
        self.names = {i: t for t, i in self.vocab.items()}
        self.rank = {tuple(m): r for r, m in enumerate(bpe["merges"])}
        self.joined = ["".join(m) for m in bpe["merges"]]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        steps = model["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.find = regex.compile(pattern).findall
        self.find_ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inside = {pair for t in self.vocab for pair in zip(t.removesuffix(self.end), t.removesuffix(self.end)[1:])}
        self.words = Remembered(self._encode_word)
        self.fragments = Remembered(self._merge)

    def _merge(self, fragment: str) -> bytes:
        """Ids of one fragment: join the leftmost pair of lowest rank until none is left."""
        closed = fragment.endswith("\n")  # the mark of a fragment that ends its word
        parts = list(fragment[:-1] if closed else fragment)
        if closed:
            parts[-1] += self.end
        if len(parts) > LONG_FRAGMENT:
            return b"".join(map(self.codes.__getitem__, self._merge_long(parts)))
        get, never = self.rank.get, len(self.rank)
        ranks = [get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != never:
            i = ranks.index(best)
            parts[i : i + 2] = (new := self.joined[best],)
            if i:
                ranks[i - 1] = get((parts[i - 1], new), never)
            if i + 1 < len(parts):
                ranks[i : i + 2] = (get((new, parts[i + 1]), never),)
            else:
                del ranks[i]
        return b"".join(map(self.codes.__getitem__, parts))

    def _merge_long(self, parts: list[str | None]) -> Iterator[str]:
        """The same for a long fragment: pairs wait in a heap, and parts are linked, so that no merge searches the fragment."""
        count, get = len(parts), self.rank.get
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        waiting = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] is None or j == count or get((parts[i], parts[j])) != rank:
                continue  # a merge has changed this pair since
            parts[i], parts[j], after[i] = self.joined[rank], None, after[j]
            if after[i] < count:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < count and (rank := get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(waiting, (rank, left))
        return (part for part in parts if part is not None)

    def fragments_of(self, word: str) -> list[str]:
        """The word's byte letters, cut wherever no token can span; the last piece ends in a newline."""
        shown = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        if self.inside.issuperset(zip(shown, shown[1:])):
            return [shown + "\n"]
        cuts = [0, *(i + 1 for i, p in enumerate(zip(shown, shown[1:])) if p not in self.inside), len(shown)]
        pieces = [shown[a:b] for a, b in zip(cuts, cuts[1:])]
        pieces[-1] += "\n"
        return pieces

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.fragments.__getitem__, self.fragments_of(word)))

    @staticmethod
    def normalise(text: str) -> str:
        """NFC and lower case, character by character (a final sigma is not special)."""
        text = unicodedata.normalize("NFC", text)
        return "σ".join(part.lower() for part in text.split("Σ"))

    def split(self, text: str) -> list[str]:
        """The normalised text's words; plain ASCII takes the faster of two equal patterns."""
        return self.find_ascii(text.lower()) if text.isascii() else self.find(self.normalise(text))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.cut_special is None or not self.cut_special.search(text):
            return b"".join(map(self.words.__getitem__, self.split(text)))
        out = []
        for part in self.cut_special.split(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(self.words.__getitem__, self.split(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by spaces as a tokenizer file without a decoder does."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_codec(path: str) -> dict:
    """The parsed tokenizer file (a few MB of fixed size, sent to the tasks)."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None,
                     ids: bool = True, decoded: bool = False, digests: bool = False) -> DataFrame:
    """``keep`` columns (default all but the text) and each whole text's encoding.

    Adds ``n_tokens``; with ``ids`` the array ``token_ids``; with ``decoded``
    the string ``decoded_text``; with ``digests`` the SHA-256 of the ids (as
    little-endian unsigned 32-bit integers) and of the decoded text.  A null
    or empty text has no tokens.  Repeated rows give repeated results.  Input
    columns with the names of added ones are replaced.
    """
    added = {"n_tokens": "long"}
    added |= {"token_ids": "array<int>"} if ids else {}
    added |= {"decoded_text": "string"} if decoded else {}
    added |= {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {}
    kept = [c for c in (keep if keep is not None else docs.columns) if c not in added and (keep is not None or c != text)]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1]),
                        *(f"{n} {t}" for n, t in added.items())])
    model = docs.sparkSession.sparkContext.broadcast(load_codec(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                codes = [codec.encode(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
                new = [pa.array([len(c) // 4 for c in codes], pa.int64())]
                if ids:
                    ends = np.cumsum([0, *(len(c) // 4 for c in codes)]).astype(np.int32)
                    new.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), "<i4"))))
                if decoded or digests:
                    texts = [codec.decode(c) for c in codes]
                if decoded:
                    new.append(pa.array(texts, pa.string()))
                if digests:
                    new.append(pa.array([hashlib.sha256(c).hexdigest() for c in codes]))
                    new.append(pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*kept, *added])

    return source.mapInArrow(run, schema)


def encoded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encode_documents(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER),
                            keep=["doc_id"], ids=False, digests=True)
