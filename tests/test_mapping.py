"""Read mapping on a small random genome: every read's origin is known. All reads are made up for the test."""

import random

import pytest

from methylframe.operators import mapping
from methylframe.operators.genome import bisulfite_seeds

TURN = str.maketrans("ACGT", "TGCA")


def turned(seq: str) -> str:
    return seq.translate(TURN)[::-1]


@pytest.fixture(scope="module")
def mapped(spark):
    pick = random.Random(5)
    genome = "".join(pick.choice("ACGT") for _ in range(9000))
    genome = genome[:8000] + genome[1000:1400] + genome[8400:]  # a repeat of 400 bases
    tiles = spark.createDataFrame([("c", i, genome[i : i + 4096]) for i in range(0, 9000, 4096)], "chrom string, tile_start long, seq string")

    def fragment(start, size=300):
        return genome[start : start + size]

    top, bottom = fragment(4000).replace("C", "T"), fragment(5003).replace("G", "A")
    noisy = list(fragment(2001))
    for at in (30, 60, 250):
        noisy[at] = noisy[at].translate(TURN)
    noisy = "".join(noisy)
    pairs = {
        "top": (top[:100], turned(top[-100:])), "bottom": (turned(bottom[-100:]), bottom[:100]), "noisy": (noisy[:100], turned(noisy[-100:])),
        "edge": (genome[:100], turned(genome[200:300])), "end": (genome[8700:8800], turned(genome[8900:])),
        "repeat": (genome[1010:1110], turned(genome[1210:1310])), "lost": ("ACGGT" * 20, turned(genome[600:700])),
        "alone": (genome[3000:3100], None), "junk": ("A" * 100, "G" * 7), "far": (genome[100:200], turned(genome[7000:7100])),
    }
    rows = [("s", "d", name, a, "I" * len(a), b, b and "#" + "I" * (len(b) - 1)) for name, (a, b) in pairs.items()]
    table = mapping.with_read_id(spark.createDataFrame(rows, "barcode string, dataset string, qname string, seq1 string, qual1 string, seq2 string, qual2 string"))
    found = mapping.pair_mates(table, mapping.align_reads(table, bisulfite_seeds(tiles), tiles)).collect()
    assert len(found) == 19
    return {(r.qname, 2 if r.flag & 128 else 1): r for r in found}


def test_pairs_stand_where_they_came_from(mapped):
    for name, one, two, flags in (("top", 4000, 4200, (99, 147)), ("bottom", 5203, 5003, (83, 163)), ("noisy", 2001, 2201, (99, 147)),
                                  ("edge", 0, 200, (99, 147)), ("end", 8700, 8900, (99, 147))):
        first, second = mapped[name, 1], mapped[name, 2]
        assert (first.pos - 1, second.pos - 1, first.flag, second.flag) == (one, two, *flags)
        assert (first.pnext, second.pnext, first.rnext, first.cigar, first.mapq) == (second.pos, first.pos, "=", "100M", 40)
        assert first.tlen == -second.tlen and abs(first.tlen) == 300 and (first.tlen > 0) == (one < two)
    assert mapped["noisy", 1].tags == "NM:i:2\tXB:A:C" and mapped["bottom", 1].tags == "NM:i:0\tXB:A:G"


def test_backward_reads_are_turned_with_their_qualities(mapped):
    assert mapped["edge", 2].qual == "I" * 99 + "#" and mapped["bottom", 2].qual == "#" + "I" * 99


def test_repeats_lost_mates_and_single_reads(mapped):
    assert mapped["repeat", 1].mapq == 0
    lost, mate = mapped["lost", 1], mapped["lost", 2]
    assert lost.flag & 4 and not lost.flag & 2 and (lost.rname, lost.pos, lost.cigar, lost.tags) == ("c", mate.pos, "*", "")
    assert mate.flag & 8 and not mate.flag & 4 and mate.pos == 601
    assert (mapped["alone", 1].flag, mapped["alone", 1].pos, mapped["alone", 1].rnext) == (0, 3001, "*")
    assert [mapped["junk", m].flag for m in (1, 2)] == [77, 141] and mapped["junk", 1].rname == "*"
    assert not mapped["far", 1].flag & 2 and mapped["far", 1].pos == 101 and mapped["far", 2].pos == 7001


def test_errors_in_every_first_seed_do_not_lose_a_read(spark):
    pick = random.Random(9)
    genome = "".join(pick.choice("ACGT") for _ in range(4000))
    read = list(genome[1000:1250])
    for at in (11, 87, 162, 238):  # within the stretches that are looked up first
        read[at] = read[at].translate(TURN)
    table = mapping.with_read_id(spark.createDataFrame([("s", "d", "r", "".join(read), None)], "barcode string, dataset string, qname string, seq1 string, seq2 string"))
    tiles = spark.createDataFrame([("c", 0, genome)], "chrom string, tile_start long, seq string")
    found = mapping.align_reads(table, bisulfite_seeds(tiles), tiles).collect()
    assert {(r.start_pos, r.mismatches) for r in found if r.conversion == "C2T"} == {(1000, 4)}
