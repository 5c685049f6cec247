"""Cohort methylomes, variants, fragments and depth against plain walks over small made-up rows."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from methylframe.operators import fragments, variants

SITES = "barcode string, context string, chrom string, start_pos long, end_pos long, strand string, coverage long, methylation_pct double"


def close(a, b) -> bool:
    return a == b or (isinstance(a, float) and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def assert_rows(found, expected):
    found, expected = sorted(found, key=str), sorted(expected, key=str)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module")
def site_rows():
    pick, rows = random.Random(4), []
    for barcode in ("S1", "S2", "S3", "S4", "S5"):
        for chrom in ("chr1", "chr2"):
            at = 0
            while at < 20_000:
                at += pick.choice([2, 7, 40, 300, 600])
                low = (at // 1500) % 2
                for strand in pick.choice(["+", "-", "+-", "++", "?"]):
                    share = pick.random() * (0.55 if low else 1)
                    rows.append((barcode, pick.choice(["CG"] * 9 + ["CHG"]), chrom, at + (strand == "-"), at + 1 + (strand == "-"), strand,
                                 pick.randrange(0, 25), round(100 * share, 2)))
    return rows


@pytest.fixture(scope="module")
def sites(spark, site_rows):
    return spark.createDataFrame(site_rows, SITES).repartition(4)


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [("S1", "E1_1"), ("S2", "E1_2"), ("S2", "E1_2"), ("S3", "E2_1"), ("S4", "E3_1"), ("S1", "E3_2")]
    return spark.createDataFrame(rows, "barcode string, dataset string")


EXPERIMENTS = {"E1": {"S1", "S2"}, "E2": {"S3"}, "E3": {"S4", "S1"}}


def united(rows, least=10):
    sums = defaultdict(lambda: [0, 0.0])
    for barcode, context, chrom, start, _, strand, coverage, pct in rows:
        if context == "CG" and strand in "+-":
            held = sums[barcode, chrom, start - (strand == "-")]
            held[0] += coverage
            held[1] += coverage * pct
    return {key: weighted / coverage / 100 for key, (coverage, weighted) in sums.items() if coverage >= least}


def brute_q_values(p):
    order, q, least = sorted(range(len(p)), key=lambda i: p[i]), [0.0] * len(p), 1.0
    for rank in range(len(p), 0, -1):
        least = min(least, p[order[rank - 1]] * len(p) / rank)
        q[order[rank - 1]] = least
    return q


def test_variants_count_samples_once(spark):
    rows = [("S1", "chr1", 5, "C", "T", "PASS", "CT"), ("S1", "chr1", 5, "C", "T", "PASS", "CT"), ("S2", "chr1", 5, "C", "T", "PASS", "TT"),
            ("S3", "chr1", 5, "C", ".", "PASS", "CC"), ("S4", "chr1", 5, "C", "T", "q20", "TT"), ("S5", "chr1", 5, "C", "A", "PASS", "AC"),
            ("S6", "chr1", 5, "C", "A,T", "PASS", "AT"), ("S7", "chr1", 5, "C", "T", "PASS", None), ("S1", "chr2", 5, "A", ".", "PASS", "AA")]
    calls = spark.createDataFrame(rows, "barcode string, chrom string, start_pos long, ref string, alt string, filter string, genotype string")
    found = variants.cohort_variant_table(calls).collect()
    assert_rows(found, [("chr1", 5, "C", "T", 3, 1, 5, 0.6, True), ("chr1", 5, "C", "A", 2, 0, 5, 0.4, False)])


# ------------------------------------------------------------------ reads

GENOME = "".join(random.Random(8).choices("CGCGAT", k=600))
COMPLEMENT = {"C2T": ("C", "T"), "G2A": ("G", "A")}


@pytest.fixture(scope="module")
def tiles(spark):
    """Tiles of 64 bases, so that many reads and CpGs cross an edge."""
    return spark.createDataFrame([("chr1", 0, i, GENOME[i : i + 64]) for i in range(0, len(GENOME), 64)], "chrom string, contig_rank int, tile_start long, seq string")


@pytest.fixture(scope="module")
def read_rows():
    """Made-up read pairs whose mates overlap, with gaps, errors and poor bases."""
    pick, rows = random.Random(9), []
    for i in range(300):
        tag = pick.choice("CG")
        start = pick.randrange(0, 480)
        for mate in (1, 2) if i % 7 else (1,):
            pos = start + (mate - 1) * pick.choice([0, 10, 30, 55])
            cigar = pick.choice(["40M", "3S37M", "20M2D20M", "18M3I19M", "10M5N30M"])
            seq, at = [], pos
            for n, op in ((int(n), op) for n, op in re.findall(r"(\d+)([MSDIN])", cigar)):
                if op == "M":
                    for base in GENOME[at : at + n]:
                        base = {"C": "T"}.get(base, base) if tag == "C" and pick.random() < 0.5 else {"G": "A"}.get(base, base) if tag == "G" and pick.random() < 0.5 else base
                        seq.append(base if pick.random() > 0.03 else pick.choice("ACGT"))
                elif op in "SI":
                    seq += pick.choices("ACGT", k=n)
                at += n if op in "MDN" else 0
            qual = "".join(pick.choice("IIIII#") for _ in seq)
            flag = 3 + (64 if mate == 1 else 128) + (16 if mate == 2 else 0) if i % 5 else 0  # unpaired records of one name may disagree
            rows.append(("S1", f"r{i}", flag, "chr1", pos + 1, cigar, "".join(seq), qual, f"NM:i:0\tXB:A:{tag}"))
    return rows


@pytest.fixture(scope="module")
def records(spark, read_rows):
    return spark.createDataFrame(read_rows, "barcode string, qname string, flag int, rname string, pos long, cigar string, seq string, qual string, tags string")


def pairs_of(row):
    """(offset, reference position) of every aligned base."""
    offset, at = 0, row[4] - 1
    for n, op in re.findall(r"(\d+)([MSDIN])", row[5]):
        n = int(n)
        if op == "M":
            yield from zip(range(offset, offset + n), range(at, at + n))
        offset += n if op in "MSI" else 0
        at += n if op in "MDN" else 0


def cpg_shown(row, offset, at):
    """(cpg_start, methylated) of a base, or None."""
    base = row[6][offset]
    if row[8].endswith("C"):
        return (at, base == "C") if GENOME[at : at + 2] == "CG" and base in "CT" else None
    return (at - 1, base == "G") if at and GENOME[at - 1 : at + 1] == "CG" and base in "GA" else None


def test_bias_equals_a_plain_walk(records, tiles, read_rows):
    counts = defaultdict(lambda: [0, 0])
    for row in read_rows:
        for offset, at in pairs_of(row):
            shown = cpg_shown(row, offset, at)
            if shown:
                cycle = len(row[6]) - offset if row[2] & 16 else offset + 1
                counts["S1", 2 if row[2] & 128 else 1, cycle][not shown[1]] += 1
    assert_rows(fragments.methylation_bias(records, tiles, tile=64).collect(), [(*k, m, u, m / (m + u)) for k, (m, u) in counts.items()])


def test_depth_equals_a_plain_walk(records, read_rows):
    covered = defaultdict(set)
    for row in read_rows:
        covered[row[1]] |= {at for _, at in pairs_of(row)}
    depth = [sum(at in c for c in covered.values()) for at in range(700)]
    expected = []
    for at, n in enumerate(depth):
        if n and at and depth[at - 1] == n:
            expected[-1][3] = at + 1
        elif n:
            expected.append(["S1", "chr1", at, at + 1, n])
    assert_rows(fragments.read_depth(records).collect(), expected)
