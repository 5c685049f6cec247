"""The shingle join, conversation repair and importance resampling against brute force on small rows."""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from methylframe.llm import conversation_repair, ngram_join, target_resampling
from methylframe.llm.conversation_repair import Repair, Turn

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n\t", "one", "One", "a b c", "Ünï cödé ΣΑΣ", "x" * 30_000, "of " * 20_000, "same text here", "same text here", "a\x00b 9.5"]


def docs_of(spark, texts):
    """Documents with an extra column named like a result."""
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, signature string")


def prose(seed: int, length: int) -> list[str]:
    """Invented text made up for the test."""
    pick = random.Random(seed)
    return [f"word{pick.randrange(400)}" for _ in range(length)]


def brute_components(texts, percent=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def test_join_equals_brute_force(spark, monkeypatch):
    texts, pick = [*ODD_TEXTS], random.Random(3)
    for group in range(10):
        base = prose(group, 30 + 25 * group)
        for _ in range(12):  # copies with a few changed words, around the threshold
            copy = list(base)
            for _ in range(pick.randrange(2 + group)):
                copy[pick.randrange(len(copy))] = f"changed{pick.randrange(1000)}"
            texts.append(" ".join(copy))
    expected = brute_components(texts)
    assert sorted(map(tuple, ngram_join.similar_documents(docs_of(spark, texts)).collect())) == expected
    # Many frequent tokens, long lists in blocks, and components in several parts.
    monkeypatch.setattr(ngram_join, "LEAST_FREQUENT", 3)
    monkeypatch.setattr(ngram_join, "LIST_MEMBERS", 5)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 500)
    assert sorted(map(tuple, ngram_join.similar_documents(docs_of(spark, texts)).collect())) == expected
    assert ngram_join.similar_documents(docs_of(spark, [])).count() == 0


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(1)
    for size in [*range(2, 60), 400, 1100]:
        for frequent_share in (0, 0.7, 1):
            tokens = np.unique(pick.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            frequent = np.sort(tokens[pick.random(len(tokens)) < frequent_share])
            lost = len(tokens) * 15 // 100
            if lost:
                other = np.sort(np.delete(tokens, pick.choice(len(tokens), lost, replace=False)))
                both = [ngram_join.signatures(s, frequent, 85) for s in (tokens, other)]
                assert np.intersect1d(*both).size, (size, frequent_share)


def test_parts_of_a_component_are_joined_without_their_first_document(spark, monkeypatch):
    # A chain: neighbours are alike, but most are unlike the first document, which every part holds.
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 400)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words[5 * i : 5 * i + 103]) for i in range(30)]
    rows = ngram_join.similar_documents(docs_of(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest edits by a search through all edits in order of their cost."""
    allowed = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    heap, found, limit = [(0, "", 0, 0)], [], None
    while heap:
        cost, edits, at, state = heapq.heappop(heap)
        if limit is not None and cost > limit:
            break
        if at == len(turns) and state in (0, 3):
            limit = cost
            found.append(edits)
        steps = [(2, "I", at, allowed[state][r]) for r in "ua" if r in allowed[state]]
        if at < len(turns):
            role, _, fault = turns[at]
            steps.append((3, "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [(2 + extra, "R", at + 1, allowed[state][r]) for r in "ua" if r in allowed[state]]
                steps += [(extra, "K", at + 1, allowed[state][role[:1]])] if role[:1] in allowed[state] else []
        for price, edit, after, next_state in steps:
            heapq.heappush(heap, (cost + price, edits + edit, after, next_state))
    return limit, min(found)


def made_up_turns(pick: random.Random, count: int) -> list[Turn]:
    roles, faults = ["system", "user", "assistant", "user", "assistant", "tool", ""], [None, None, None, "blank", "duplicate", "truncated"]
    return [Turn(pick.choice(roles), str(i), pick.choice(faults)) for i in range(count)]


def test_repairs_are_the_cheapest_and_least():
    pick = random.Random(5)
    for _ in range(1500):
        turns, repair = made_up_turns(pick, pick.randrange(8)), Repair()
        done = [edit for turn in turns for edit in repair.add(turn)] + repair.finish()
        assert (repair.cost, "".join(edit for edit, _, _ in done)) == cheapest_edits(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for edit, role, _ in done if edit != "D"))


def test_a_long_conversation_holds_few_turns():
    repair, most = Repair(), 0
    for turn in made_up_turns(random.Random(1), 20_000):
        repair.add(turn)
        most = max(most, len(repair.unsettled))
    assert most < 60


def test_reports_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"), (1, 4, "assistant", "Because"),
            (2, None, "assistant", "Yes."), (2, 3, "user", " "), (3, 1, None, None), (None, 1, "user", "Hi.")]  # invented chat turns
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit(9))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_reports(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {1: (2, 0, 1, 1, 1, 4, "KKKD", digest("system:Be brief.\nuser:Why?\nassistant:Because")),
                     2: (0, 1, 0, 0, 0, 5, "IKD", digest("user:\nassistant:Yes.")), 3: (0, 1, 0, 0, 0, 3, "D", digest("")),
                     None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Hi.\nassistant:"))}
    texts = conversation_repair.repaired_turns(turns).where("conv_id = 1").orderBy("turn").collect()
    assert [(r.turn, r.role, r.edit) for r in texts] == [(0, "system", "K"), (1, "user", "K"), (2, "assistant", "K")]
    assert conversation_repair.repair_reports(turns.limit(0)).count() == 0


def brute_resampled(texts, target):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    held = [features(t) for t in texts]
    s, t = Counter(b for _, f in held for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for i, (words, found) in enumerate(held):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: 5 * len(fit) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_resampling_equals_brute_force(spark, monkeypatch):
    texts = [*ODD_TEXTS, *(" ".join(prose(i, 15 + i % 40)) + "! Öl, 3.5%" for i in range(300))]
    target = [" ".join(prose(1000 + i, 60)) for i in range(5)] + [None]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(target_resampling, "WORDS_AT_ONCE", 1000)  # long texts span several stretches
    found = target_resampling.resampled(docs_of(spark, texts).repartition(5), goal).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == brute_resampled(texts, target)
    assert target_resampling.resampled(docs_of(spark, []), goal).count() == 0
    nobody = spark.createDataFrame([(None, "word " * 30), (7, "word " * 30), (7, "word " * 30)], "doc_id long, text string")
    assert target_resampling.resampled(nobody, goal.limit(0), percent=100).agg(F.max("rank"), F.count("*")).first() == (3, 3)


def test_crcs_of_slices():
    data = np.frombuffer(random.Random(2).randbytes(5000), np.uint8)
    starts, lengths = np.arange(0, 4000, 7), np.arange(0, 4000, 7) % 130
    assert target_resampling.crc32_of_slices(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(starts, lengths)]
