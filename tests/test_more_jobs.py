"""Alignment, call, manifest and genome jobs against reference SQL; laws and brute-force checks."""

import hashlib

import duckdb
import pytest

from methylframe.plans import alignment_jobs, alignment_sql, calling_jobs, genome_jobs, sheet_jobs
from tests.oracle import assert_same

CASES = [
    ("filter_alignments", alignment_jobs.filter_alignments, alignment_sql.FILTER_ALIGNMENTS_SQL),
    ("clean_read_names", alignment_jobs.clean_read_names, alignment_sql.CLEAN_READ_NAMES_SQL),
    ("alignment_stats", alignment_jobs.alignment_stats, alignment_sql.ALIGNMENT_STATS_SQL),
    ("mapping_report", alignment_jobs.mapping_report, alignment_sql.MAPPING_REPORT_SQL),
    ("alignment_histograms", alignment_jobs.alignment_histograms, alignment_sql.ALIGNMENT_HISTOGRAMS_SQL),
    ("tag_read_groups", alignment_jobs.tag_read_groups, alignment_sql.TAG_READ_GROUPS_SQL),
    ("validate_manifest", sheet_jobs.validate_manifest, alignment_sql.VALIDATE_MANIFEST_SQL),
    ("sheet_from_mates", sheet_jobs.sheet_from_mates, alignment_sql.SHEET_FROM_MATES_SQL),
    ("conversion_rate", calling_jobs.conversion_rate, alignment_sql.CONVERSION_RATE_SQL),
    ("contig_group_beds", genome_jobs.contig_group_beds, alignment_sql.CONTIG_GROUP_BEDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables_dir, name, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _genome_by_brute_force(tables_dir):
    rows = duckdb.execute(
        f"SELECT file_name, line FROM read_parquet('{tables_dir}/genome_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    seqs, order, cur = {}, [], None
    for _, line in rows:
        if line.startswith(">"):
            cur = line[1:].split()[0] if line[1:].split() else ""
            order.append(cur)
            seqs[cur] = []
        elif cur is not None:
            seqs[cur].append("".join(line.split()))
    return order, {k: "".join(v) for k, v in seqs.items()}


def test_tiles_and_dictionary_match_brute_force(spark, tables_dir):
    order, seqs = _genome_by_brute_force(tables_dir)
    tiles = genome_jobs.scan_fasta(spark, tables_dir, tile=1000).collect()
    rebuilt = {}
    for r in sorted(tiles, key=lambda r: (r.chrom, r.tile_start)):
        assert 0 < len(r.seq) <= 1000
        rebuilt[r.chrom] = rebuilt.get(r.chrom, "") + r.seq
    assert rebuilt == {k: v.upper() for k, v in seqs.items() if v}
    dictionary = {r.chrom: r for r in genome_jobs.sequence_dictionary(spark, tables_dir).collect()}
    for rank, name in enumerate(order):
        assert dictionary[name].contig_rank == rank
        assert dictionary[name].length == len(seqs[name])
        assert dictionary[name].md5 == hashlib.md5(seqs[name].upper().encode()).hexdigest()


def test_seeds_match_brute_force(spark, tables_dir):
    _, seqs = _genome_by_brute_force(tables_dir)
    k, stride, cap = 20, 4, 100
    import collections

    found = collections.Counter()
    seeds = []
    for chrom, s in seqs.items():
        s = s.upper()
        for p in range(0, len(s) - k + 1, stride):
            kmer = s[p:p + k]
            for conv, a, b in (("C2T", "C", "T"), ("G2A", "G", "A")):
                x = kmer.replace(a, b)
                if set(x) <= set("ACGT"):
                    found[(conv, x)] += 1
                    seeds.append((conv, x, chrom, p))
    want = sorted(s for s in seeds if found[(s[0], s[1])] <= cap)
    got = sorted(tuple(r) for r in genome_jobs.bisulfite_seeds(spark, tables_dir).collect())
    assert got == want


def test_coordinate_sort_laws(spark, tables_dir):
    rows = alignment_jobs.coordinate_sort(spark, tables_dir).collect()
    ranks = {r.chrom: r.contig_rank for r in genome_jobs.add_control_contigs(spark, tables_dir).collect()}
    by_sample = {}
    for r in rows:
        by_sample.setdefault(r.barcode, []).append(r)
    for recs in by_sample.values():
        recs.sort(key=lambda r: r.sort_index)
        assert [r.sort_index for r in recs] == list(range(len(recs)))
        keys = [(r.rname == "*", ranks.get(r.rname, 1 << 30), r.pos if r.rname != "*" else 0) for r in recs]
        placed = [k for k in keys if not k[0]]
        assert placed == sorted(placed)
        assert all(k[0] for k in keys[len(placed):])


def test_merge_calls_is_a_permutation(spark, tables_dir):
    rows = calling_jobs.merge_calls(spark, tables_dir).collect()
    by_sample = {}
    for r in rows:
        by_sample.setdefault(r.barcode, []).append(r.merge_index)
    for idx in by_sample.values():
        assert sorted(idx) == list(range(len(idx)))
