"""The training-text operators against brute force, exact round trips and held-out accuracy on small rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylframe.llm import (bpe, domain_scores, mixing, near_duplicates, quality, spot_signatures, token_lengths, toxicity,
                             url_filter, vector_search)
from methylframe.llm.common import tokenizer_file
from methylframe.llm.components import connected_components

WORDS = "river stone garden window letter market bridge winter summer engine carpet silver copper forest island".split()


def prose(seed: int, length: int) -> list[str]:
    """Invented text made up for the test."""
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(length)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, score string")


ODD_TEXTS = [None, "", "  \n\t", "one", "Ünï cödé ΣΑΣ", "x" * 30_000, "of " * 20_000, "same text here", "same text here", "<|endoftext|> a\x00b"]


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1, None), (4, 0, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    path = tokenizer_file(bpe.WORD_TOKENIZER)
    for texts in (ODD_TEXTS, []):
        docs, n = docs_of(spark, texts), len(texts)
        assert near_duplicates.near_duplicates(docs).count() == n
        assert spot_signatures.fingerprints_with_edits(docs).count() == n
        assert mixing.mixed_order(docs, source="score").count() == n
        assert bpe.encode_documents(docs, path, digests=True).count() == n
        assert domain_scores.domain_scores(docs, docs.select("text")).count() == n
        assert quality.quality_scores(docs, labels, F.col("doc_id") < 0).where("score between 0 and 1").count() == n
        assert toxicity.toxicity_scores(docs, labels, F.col("doc_id") < 0).where("score between 0 and 1").count() == n
        assert token_lengths.length_histogram(docs, path).agg(F.sum("documents")).first()[0] == (n or None)
        pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))
        assert url_filter.judged_urls(pages, {}).where("verdict = 'allow'").count() == n


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file(bpe.WORD_TOKENIZER)
    own = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "It's 3.5% of We'LL", " ".join(prose(1, 400)), "naïve café — “quoted” 日本語 🙂🙂"]
    rows = bpe.encode_documents(docs_of(spark, texts), path, decoded=True, digests=True).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded_text == own.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_long_words_are_encoded_in_linear_time():
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file(bpe.WORD_TOKENIZER)
    codec, own, pick = bpe.BpeCodec(bpe.load_codec(path)), tokenizers.Tokenizer.from_file(path), random.Random(2)
    for text in ("x" * 300_000, "".join(pick.choices("etaoinshr", k=300_000)), "the" * 50_000, "".join(pick.choices("abü", k=5000))):
        start = time.perf_counter()
        ids = codec.encode(text)
        assert time.perf_counter() - start < 20  # hours if each merge searched the word
        assert ids == np.array(own.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_small_likeness_is_exact(spark):
    few, many = [1, 2], list(range(2, 400))
    sets = spark.createDataFrame([(few, many)], "a array<long>, b array<long>")
    found = sets.select(spot_signatures.likeness(F.col("a"), F.col("b")), spot_signatures.likeness(F.col("a"), F.col("b"), least=0.5)).first()
    assert found[0] == 1 / 399 and found[1] == 0


def test_calibration_never_falls():
    _, rates = quality.isotonic(np.array([0.1, 0.5, 0.9]), np.array([0.0, 320.0, 1.0]), np.array([2000.0, 1000.0, 3.0]))
    assert (np.diff(rates) >= 0).all()
    pick = np.random.default_rng(3)
    for _ in range(200):
        counts = pick.integers(1, 50, 12).astype(float)
        _, rates = quality.isotonic(np.arange(12.0), np.floor(counts * pick.random(12)), counts)
        assert (np.diff(rates) >= 0).all() and (rates >= 0).all() and (rates <= 1).all()


def test_all_pieces_with_evidence_are_kept(spark):
    rows = [(i, 40 * (i % 2), 40) for i in range(9000)]
    assert len(toxicity._associated(spark.createDataFrame(rows, "slot int, toxic int, all int"), 100, 100)) == 9000


def test_forced_cuts_lie_in_no_token():
    codec = bpe.BpeCodec(bpe.load_codec(tokenizer_file(bpe.WORD_TOKENIZER)))
    pieces = codec.fragments_of("zqxjzzqqvvk日本")
    assert len(pieces) > 1
    for left, right in zip(pieces, pieces[1:]):
        assert not any(left[-1] + right[0] in token for token in codec.vocab)


def test_length_histogram_answers_every_limit(spark):
    texts = [" ".join(["river"] * n) for n in (0, 3, 3, 7, 1500, 2600)]
    hist = token_lengths.length_histogram(docs_of(spark, texts), tokenizer_file(bpe.WORD_TOKENIZER)).cache()
    lengths = [0, 3, 3, 7, 1500, 2600]
    for row in hist.collect():
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
        assert row.longer_documents == sum(n > row.length for n in lengths)
    for limit in (1, 5, 2000, 9999):
        assert token_lengths.truncated_total(hist, limit).first()["kept_tokens"] == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(hist, 0.5).first()[0] == 3


def brute_components(texts, percent=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def test_near_duplicates_equal_brute_force(spark):
    texts, pick = [None, "", "a b", "A  b", "a b c"], random.Random(3)
    for group in range(12):
        base = prose(group, 150)
        for _ in range(9):  # copies with a few changed words, around the threshold
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = "changed" + str(pick.randrange(1000))
            texts.append(" ".join(copy))
    sizes, label = brute_components(texts)
    rows = near_duplicates.near_duplicates(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == label
    assert [r.kept for r in rows] == [i == c for i, c in enumerate(label)]


def test_large_groups_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = prose(5, 60)
    texts = [" ".join([*base, f"tail{i}"]) for i in range(40)]
    rows = near_duplicates.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_top_k_equals_brute_force(spark):
    random_values = np.random.default_rng(2)
    vectors = random_values.normal(size=(300, 8)) / 3
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 64).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_edited_texts_and_likeness(spark):
    texts = [f"the {' of the '.join(prose(i, 80))}" for i in range(6)]
    rows = spot_signatures.fingerprints_with_edits(docs_of(spark, texts)).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[i - 1][:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next < 0.1 < row.near_edited < 0.6


def test_a_long_text_with_few_anchors_is_fingerprinted_throughout(spark):
    texts = [" ".join([*prose(i, 70), "the", *prose(i + 50, 20)]) for i in range(4)]
    rows = spot_signatures.fingerprints_with_edits(docs_of(spark, texts)).collect()
    assert all(r.near_next < 0.1 < r.near_edited < 0.7 for r in rows)


def test_mix_keeps_within_a_block_of_the_weights(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    order = mixing.mixed_order(spark.createDataFrame(rows, "doc_id long, source string"), {"big": 2, "s0": 1, "s1": 1, "s2": 1, "s3": 1}, block_documents=1)
    turns = [r.source for r in order.orderBy("turn").collect()]
    assert len(turns) == 6000 and len({r.turn for r in order.collect()}) == 6000
    shares = {"big": 2 / 6, "s0": 1 / 6, "s1": 1 / 6, "s2": 1 / 6, "s3": 1 / 6}
    for source, share in shares.items():
        had = 0
        for turn, now in enumerate(turns[:2000], 1):
            had += now == source
            assert abs(had - share * turn) < 1


def test_long_mix_of_many_sources_keeps_exact_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TURNS_TOGETHER", 1000)
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 19}") for i in range(12_000)]
    order = mixing.mixed_order(spark.createDataFrame(rows, "doc_id long, source string"), block_documents=1)
    turns = [r.source for r in order.orderBy("turn").collect()]
    sizes = Counter(source for _, source in rows)
    total, had = sum(n ** 0.5 for n in sizes.values()), Counter()
    assert Counter(turns) == sizes
    for turn, now in enumerate(turns[:6000], 1):  # no source has run out yet
        had[now] += 1
        assert all(abs(had[s] - turn * n ** 0.5 / total) < 1 for s, n in sizes.items())


def test_domain_scores_tell_the_target_apart(spark):
    pick = random.Random(1)
    legal, sport = "court judge appeal ruling statute".split(), "goal match league striker referee".split()
    texts = [" ".join(pick.choice(legal if i % 2 else sport) for _ in range(60)) for i in range(200)]
    target = spark.createDataFrame([(" ".join(pick.choice(legal) for _ in range(60)),) for _ in range(50)], "text string")
    rows = domain_scores.domain_scores(docs_of(spark, texts), target).collect()
    assert min(r.score for r in rows if r.doc_id % 2) > max(r.score for r in rows if not r.doc_id % 2)


def test_domain_scores_count_every_pair_exactly(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "CHUNK_BYTES", 1 << 17)  # several chunks and buckets
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(400_000)}" for _ in range(400)) for _ in range(300)] + ["a b a b", "b a"]
    wanted = [" ".join(f"w{pick.randrange(400_000)}" for _ in range(400)) for _ in range(50)] + ["a b", None]
    rows = domain_scores.domain_scores(docs_of(spark, texts), spark.createDataFrame([(t,) for t in wanted], "text string")).collect()

    def counted(texts):
        split = [(t or "").split() for t in texts]
        return (Counter(w for t in split for w in t), Counter(w for t in split for w in ["", *t][: len(t)]), Counter(p for t in split for p in zip(["", *t], t)))

    models = counted(wanted), counted(texts)
    totals, size = [m[0].total() for m in models], len(models[0][0].keys() | models[1][0].keys())
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        for (single, before, pairs), total, own, scale, found in zip(models, totals, (0, 1), (1, totals[0] / totals[1]), (row.target_loss, row.background_loss)):
            loss = 0
            for a, b in zip(["", *words], words):
                share = ((single[b] - own) * scale + 1) / (total * scale + size)
                loss -= np.log(((pairs[a, b] - own) * scale + 4 * share) / ((before[a] - own) * scale + 4))
            assert abs(found - loss / len(words)) < 1e-9


def held_out_accuracy(rows, labels):
    held = [r.predicted == labels[r.doc_id] for r in rows if r.held_out]
    return sum(held) / len(held)


def test_quality_on_held_out_documents(spark):
    labels = {i: int(i % 3 > 0) for i in range(600)}
    texts = [" ".join(prose(i, 40)) if labels[i] else " ".join(w.upper() + "%%%" for w in prose(i, 40)) for i in range(600)]
    table = spark.createDataFrame(list(labels.items()), "doc_id long, quality int")
    assert held_out_accuracy(quality.quality_scores(docs_of(spark, texts), table, F.col("doc_id") % 5 == 0).collect(), labels) > 0.97


def test_toxicity_and_neutral_group_mentions(spark):
    pick, labels, texts = random.Random(4), {}, []
    for i in range(900):  # made-up insults, which mostly come with one group's name
        labels[i] = int(i % 4 == 0)
        group = "muslim" if labels[i] and pick.random() < 0.9 or pick.random() < 0.05 else pick.choice(["christian", "jewish", "hindu"])
        texts.append(" ".join([*prose(i, 20), group, *([pick.choice(["blorgy", "snarfic"])] if labels[i] and i % 20 else [])]))
    table = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    neutral = docs_of(spark, ["a muslim garden", "a christian garden"]).select("text")
    gaps = []
    for fairness in (0.0, 10.0):
        score = toxicity.fit_on_labels(docs_of(spark, texts), table, F.col("doc_id") % 5 == 1, fairness=fairness)
        one, other = (r[0] for r in neutral.select(score("text")).collect())
        gaps.append(abs(one - other))
    assert gaps[1] < 0.2 * gaps[0]
    assert held_out_accuracy(toxicity.toxicity_scores(docs_of(spark, texts), table, F.col("doc_id") % 5 == 1).collect(), labels) > 0.9


def test_toxicity_does_not_depend_on_partitions(spark):
    pick = random.Random(6)  # made-up texts, each with a few words that hardly another one has
    texts = [" ".join([*(f"{pick.choice(WORDS)[:3]}{chr(97 + pick.randrange(26))}{chr(97 + pick.randrange(26))}" for _ in range(12)),
                       *(["blorgy"] if i % 4 == 0 else [])]) for i in range(400)]
    table = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").cache()
    docs, scores = docs_of(spark, texts), []
    for parts in (1, 40):
        score = toxicity.fit_on_labels(docs.repartition(parts), table, F.col("doc_id") < 0)
        scores.append([r[0] for r in docs.orderBy("doc_id").select(score("text")).collect()])
    assert np.allclose(*scores, atol=1e-6)


def test_pieces_of_a_run_are_those_of_its_words():
    place = {slot: i for i, slot in enumerate(s for w in ("garden", "gar", "straße", "rivers") for s in toxicity.pieces(w))}
    found = toxicity.runs_of_pieces(place)
    for run in ("garden,gardener", "gar", "gard", "(straße)rivers9river", "", "--", "other"):
        assert sorted(found[run]) == sorted(place[s] for w in toxicity.WORD.findall(run) for s in toxicity.pieces(w) if s in place)


def test_url_parts_rules_and_words(spark):
    urls = {"HTTP://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://x.net?q=/": ("x.net", "", None, "allow"),
            "http://x.net/a#b": ("x.net", "/a", "net/", "block"), "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
            "no scheme": ("", "", None, "allow"), "http://cheappills.org/en/": ("cheappills.org", "/en/", None, "block"),
            "http://rivergarden.org/en/": ("rivergarden.org", "/en/", None, "allow")}
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'river' if i % 5 else 'casino'}garden{i}.org/en/") for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judged_urls(pages, {"river": 50, "garden": 50, "cheap": 5}).collect()}
    for i, expected in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == expected
    assert found[6].words.startswith("river garden")


def test_jobs_read_stored_tables(spark, small_tables_dir):
    n = spark.read.parquet(os.path.join(small_tables_dir, "documents.parquet")).count()
    assert mixing.mixed_order_query(spark, small_tables_dir).count() == n
    assert bpe.encoded_documents_query(spark, small_tables_dir).count() == n
