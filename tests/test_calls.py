"""Extraction, reports and merge order of stored calls against plain Python over the same rows."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylframe.operators import calling
from methylframe.plans import alignment_jobs, calling_jobs
from methylframe.sources.fasta import contig_headers, contigs, scan_fasta
from methylframe.tables import read_table

MAIN = {f"chr{i}" for i in range(1, 23)} | {"chrX", "chrY"}
INFORMATIVE = {"CC": ("+", "c2t_c", "c2t_t"), "GG": ("-", "g2a_g", "g2a_a")}


@pytest.fixture(scope="module")
def calls(spark, small_tables_dir):
    """Distinct records as dictionaries; the text fields are taken apart here anew."""
    found = []
    for r in read_table(spark, small_tables_dir, "genotype_calls").dropDuplicates().collect():
        field = dict(zip(r.format.split(":"), r.sample.split(":")))
        letters = [r.ref, *r.alt.split(",")]
        alleles = field["GT"].replace("|", "/").split("/")
        counts = dict(zip(calling.COUNT_COLUMNS, map(int, field["MC8"].split(","))))
        found.append({"barcode": r.barcode, "chrom": r.chrom, "start": r.pos - 1, "ref": r.ref, "alt": r.alt, "cx": field["CX"], **counts,
                      "genotype": None if "." in alleles else "".join(sorted(letters[int(a)] for a in alleles)),
                      "gq": int(field["GQ"]) if field["GQ"].isdigit() else None, "dp": int(field["DP"]) if field["DP"].isdigit() else None})
    return found


@pytest.fixture(scope="module")
def cytosines(calls):
    """(barcode, chrom, start, strand, context, genotype, gq, unconverted, converted) of every site."""
    sure = [c for c in calls if c["genotype"] and c["gq"] is not None and c["gq"] >= 10]
    known = {(c["barcode"], c["chrom"], c["start"]): c["genotype"][0] for c in sorted(sure, key=lambda c: c["genotype"], reverse=True) if len(set(c["genotype"])) == 1}
    sites = []
    for c in sure:
        strand, kept, converted = INFORMATIVE.get(c["genotype"], (None, "c2t_c", "c2t_t"))
        if strand and c[kept] + c[converted]:
            step, partner = (1, "G") if strand == "+" else (-1, "C")
            near, far = (known.get((c["barcode"], c["chrom"], c["start"] + step * n), c["cx"][2 + step * n]) for n in (1, 2))
            context = None if near not in "ACGT" else "CG" if near == partner else None if far not in "ACGT" else "CHG" if far == partner else "CHH"
            if context:
                sites.append((c["barcode"], c["chrom"], c["start"], strand, context, c["genotype"], c["gq"], c[kept], c[converted]))
    return sorted(sites)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_cytosine_sites(spark, small_tables_dir, cytosines):
    assert {s[4] for s in cytosines} == {"CG", "CHG", "CHH"}
    assert rows(calling_jobs.cytosine_sites(spark, small_tables_dir)) == cytosines


def test_cpg_reports(spark, small_tables_dir, cytosines):
    single, both = [], defaultdict(lambda: [0, 0])
    for barcode, chrom, start, strand, context, _, _, kept, converted in cytosines:
        if context == "CG":
            single.append((barcode, chrom, start, strand, kept, converted, kept / (kept + converted)))
            held = both[barcode, chrom, start - (strand == "-")]
            held[0] += kept
            held[1] += converted
    assert rows(calling_jobs.cpg_report(spark, small_tables_dir)) == sorted(single)
    assert rows(calling_jobs.cpg_report(spark, small_tables_dir, strand_specific=False)) == sorted((*k, ".", a, b, a / (a + b)) for k, (a, b) in both.items())
    assert len(both) < len(single)


@pytest.mark.parametrize("least", [1, 2])
def test_non_cpg_report(spark, small_tables_dir, cytosines, least):
    expected = [(b, c, start, strand, context, kept, t, kept / (kept + t)) for b, c, start, strand, context, _, _, kept, t in cytosines if context != "CG" and kept >= least]
    assert rows(calling_jobs.non_cpg_report(spark, small_tables_dir, least)) == sorted(expected) != []


def test_bedmethyl_rows(spark, small_tables_dir, cytosines):
    found = calling_jobs.to_bedmethyl(spark, small_tables_dir)
    assert rows(found.select("barcode", "chrom", "start_pos", "strand", "context", "sample_genotype", "quality_score", "end_pos", "thick_start", "thick_end", "coverage",
                             "score", "methylation_pct")) == [(*s[:7], s[2] + 1, s[2], s[2] + 1, s[7] + s[8], min(s[7] + s[8], 1000), 100 * s[7] / (s[7] + s[8])) for s in cytosines]
    deep = spark.createDataFrame([("S", "c", 1, "+", "CG", "CC", 9, 900, 300, "C")], "barcode string, chrom string, start_pos long, strand string, context string, genotype string, gq int, "
                                 "unconverted long, converted long, ref string")
    row = calling.to_bedmethyl(deep).first()
    assert (row.score, row.coverage, row.methylation_pct, row.ref_genotype) == (1000, 1200, 75.0, "CC")


def test_calling_report(spark, small_tables_dir, calls):
    groups = defaultdict(list)
    for c in calls:
        for pool in (c["chrom"] if c["chrom"] in MAIN else "Pool", "all"):
            groups[c["barcode"], pool].append(c)
    found = {(r.barcode, r.pool): r for r in calling_jobs.calling_report(spark, small_tables_dir).collect()}
    assert found.keys() == groups.keys()
    for key, held in groups.items():
        called = [c for c in held if c["genotype"]]
        changes = ["".join(sorted(c["ref"] + c["alt"])) for c in called if c["alt"] != "." and c["alt"] in c["genotype"]]
        turned = sum(change in ("AG", "CT") for change in changes)
        row = found[key]
        assert (row.records, row.called, row.variants, row.transitions, row.transversions) == (len(held), len(called), len(changes), turned, len(changes) - turned)
        for mean, name in ((row.mean_depth, "dp"), (row.mean_gq, "gq")):
            assert mean is None if not called else math.isclose(mean, sum(c[name] for c in called) / len(called))


def test_merge_order(spark, small_tables_dir):
    rank = {r.chrom: r.contig_rank for r in contigs(read_table(spark, small_tables_dir, "genome_lines")).collect()}
    merged = defaultdict(list)
    for r in calling_jobs.merge_calls(spark, small_tables_dir).collect():
        merged[r.barcode].append((r.merge_index, r.pool, rank[r.chrom], r.pos))
    for held in merged.values():
        held.sort()
        assert [h[0] for h in held] == list(range(len(held)))
        assert [h[1:] for h in held] == sorted(h[1:] for h in held)


def test_one_fragment_of_each_place_is_kept(spark, tables_dir):
    records, fragments = alignment_jobs.filter_alignments(spark, tables_dir).collect(), defaultdict(list)
    for r in records:
        fragments[r.barcode, r.qname].append(r)
    best = {}
    for (barcode, name), held in fragments.items():
        end = max(r.pos - 1 + sum(int(n) for n, op in re.findall(r"(\d+)(\D)", r.cigar) if op in "MDN=X") for r in held)
        strand = max((tag[5:] for r in held for tag in r.tags.split("\t") if tag.startswith("XB:A:")), default="")
        place = barcode, held[0].rname, min(r.pos for r in held), end, strand
        choice = -sum(ord(c) - 33 for r in held for c in r.qual), name.encode()
        best[place] = min(best.get(place, choice), choice)
    kept = {(place[0], name.decode()) for place, (_, name) in best.items()}
    expected = sorted(tuple(r) for r in records if (r.barcode, r.qname) in kept)
    assert len(expected) < len(records)
    assert rows(alignment_jobs.drop_duplicate_fragments(spark, tables_dir)) == expected
    assert len(rows(alignment_jobs.drop_duplicate_fragments(spark, tables_dir, keep_duplicates=True))) == len(records)


def test_genotypes_share_their_logarithms(monkeypatch):
    """Ten genotypes read with few different chances, so a batch needs far fewer logarithms than genotypes times letters."""
    taken, log = [], np.log
    monkeypatch.setattr(np, "log", lambda values: taken.append(1) or log(values))
    counts = {c: np.array([i, 3, 0]) for i, c in enumerate(calling.COUNT_COLUMNS)}
    scores = calling.GenotypeModel().scores(counts, np.array(["A", "C", "N"], object), np.full(3, 0.01))
    assert scores.shape == (10, 3) and len(taken) <= 40


def test_regions_are_merged_without_moving_calls(spark, small_tables_dir):
    found = calling_jobs.scatter_gather_calling(spark, small_tables_dir)
    assert "row_number() windowspecdefinition(barcode" not in found._jdf.queryExecution().toString()
    ranks = contig_headers(read_table(spark, small_tables_dir, "genome_lines"))
    calls = found.drop("pool", "merge_index").withColumn("pos", F.col("start_pos") + 1)
    expected = calling.merge_calls(calls, ranks).drop("pos").select(found.columns)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
