"""Alignment with gaps against a plain dynamic programme, and placement of reads that lack or gain bases."""

import random

import pytest

from methylframe.operators import mapping
from methylframe.operators.gapped import BAND, GAP_COST, align
from methylframe.operators.genome import bisulfite_seeds

TURN = str.maketrans("ACGT", "TGCA")


def differs(base: str, genome: str, c2t: bool) -> bool:
    return base != genome and (genome, base) != (("C", "T") if c2t else ("G", "A"))


def least_cost(read: str, window: str, c2t: bool) -> int:
    """Cheapest alignment of the whole read to any stretch of the window, without a band."""
    last = [0] * (len(window) + 1)
    for i, base in enumerate(read, 1):
        row = [i * GAP_COST]
        for j, genome in enumerate(window, 1):
            row.append(min(last[j - 1] + differs(base, genome, c2t), last[j] + GAP_COST, row[j - 1] + GAP_COST))
        last = row
    return min(last)


def test_costs_equal_a_plain_programme():
    pick, reads, windows, kinds = random.Random(3), [], [], []
    for i in range(120):
        window = "".join(pick.choices("ACGT", k=pick.choice([20, 31]) + 2 * BAND))
        read = list(window[BAND : len(window) - BAND])
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(read))
            read[at : at + 1] = pick.choice([[], [read[at], pick.choice("ACGT")], [pick.choice("ACGT")]])
        c2t = i % 2 == 0
        read = "".join(("T" if c2t else "A") if b == ("C" if c2t else "G") and pick.random() < 0.5 else b for b in read)
        reads.append(read)
        windows.append(window + "A" * max(0, len(read) + 2 * BAND - len(window)))
        kinds.append(c2t)
    found = list(align([r.encode() for r in reads], [w.encode() for w in windows], [0] * len(reads), kinds, 1.0))
    assert sorted(f[0] for f in found) == list(range(len(reads)))
    for i, start, edits, mismatches in found:
        at, place, cost = 0, start, 0  # what the edits say
        for edit in edits:
            cost += GAP_COST if edit != "M" else differs(reads[i][at], windows[i][place], kinds[i])
            at, place = at + (edit != "D"), place + (edit != "I")
        gaps = len(edits) - edits.count("M")
        assert at == len(reads[i]) and mismatches == cost - (GAP_COST - 1) * gaps
        assert cost == least_cost(reads[i], windows[i][: len(reads[i]) + 2 * BAND], kinds[i])


@pytest.mark.parametrize("conversion", ["C2T", "G2A"])
def test_reads_with_gaps_are_placed(spark, conversion):
    pick = random.Random(6)
    genome = "".join(pick.choices("ACGT", k=9000))
    shown = genome.replace("C", "T") if conversion == "C2T" else genome.replace("G", "A")
    rows, expected = [], {}
    for i in range(40):
        start = 30 + 220 * i if i else 0
        read, gap = shown[start : start + 100], i % 3
        read = [read, read[:49] + read[50:], read[:50] + read[49].translate(TURN) + read[50:]][gap]
        rows.append(("s", "d", f"r{i}", read, None) if conversion == "C2T" else ("s", "d", f"r{i}", None, read))
        expected[f"r{i}"] = (start + 1, ("", "D", "I")[gap], gap and 1)
    pairs = mapping.with_read_id(spark.createDataFrame(rows, "barcode string, dataset string, qname string, seq1 string, seq2 string")
                                 .selectExpr("*", "seq1 as qual1", "seq2 as qual2"))
    tiles = spark.createDataFrame([("c", i, genome[i : i + 4096]) for i in range(0, 9000, 4096)], "chrom string, tile_start long, seq string")
    found = mapping.pair_mates(pairs, mapping.align_reads(pairs, bisulfite_seeds(tiles), tiles)).collect()
    assert {r.qname: (r.pos, "".join(c for c in r.cigar if c in "ID"), int(r.tags.split("\t")[0][5:])) for r in found} == expected
    for r in found:
        assert "D" not in r.cigar or (r.cigar.count("M") == 2 and "1D" in r.cigar)


def test_a_repeat_costs_no_more_than_its_placements(spark):
    rows = [("s", 1, mate, "C2T", "c", 5000 * i + 200 * (mate - 1), 5000 * i + 200 * (mate - 1) + 100, "100M", i % 7) for i in range(100) for mate in (1, 2)]
    placements = spark.createDataFrame(rows, "barcode string, read_id long, mate int, conversion string, chrom string, start_pos long, end_pos long, cigar string, mismatches int")
    couples = mapping._couples(placements, 1000)
    assert couples.count() == 100
