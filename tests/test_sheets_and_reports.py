"""Sample sheets, run inputs, QC merges and genome tables on small hand-worked rows (accessions and reports are made up)."""

import hashlib
import json

import pytest
from pyspark.errors import PySparkException

from methylframe.operators import alignments, genome, manifests, reports

MANIFEST = ("file_accession string, experiment_accession string, download_url string, bio_rep int, tech_rep string, run_type string, paired_end int, paired_with string")
RECORD = "barcode string, qname string, flag int, rname string, pos long, cigar string, seq string"


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def barcode(name: str) -> str:
    return str(int(hashlib.md5(name.encode()).hexdigest()[:15], 16))


def test_sheet_from_replicates(spark):
    table = [("F2", "E1", "u", 1, "1_1", "p", 2, "/files/F1/"), ("F1", "E1", "u", 1, "1_1", "p", 1, "/files/F2/"), ("F3", "E1", "u", 2, "2_1", "s", None, None),
             ("F6", "E2", "u", 1, "1_1", "p", None, None), ("F5", "E2", "u", 1, "1_1", "p", 2, None),
             ("G1", "E3", "u", 1, "1_1", "p", 1, None), ("G2", "E3", "u", 1, "1_1", "p", 2, None), ("G3", "E3", "u", 1, "1_1", "p", 1, None),
             ("H1", None, "u", 1, "1_1", "p", 1, None), ("H2", "E4", "u", None, "1_1", "p", 1, None), ("H3", "E4", "u", 1, None, "p", 1, None), ("f3", "e1", "u", 2, "2_1", "s", 1, None)]
    raw = spark.createDataFrame(table, MANIFEST)
    sheet, oversized = manifests.sheet_from_replicates(raw, "/d/")
    expected = {("F1_F2", "E1_1", "/d/F1.fastq.gz", "/d/F2.fastq.gz"), ("F3", "E1_2", "/d/F3.fastq.gz", None), ("f3", "e1_2", "/d/f3.fastq.gz", None),
                ("F5_F6", "E2_1", "/d/F5.fastq.gz", "/d/F6.fastq.gz")}
    assert rows(sheet) == {(barcode(name), name, *rest) for name, *rest in expected}
    assert [(r.experiment_accession, r.files) for r in oversized.collect()] == [("E3", ["G1", "G3", "G2"])]
    assert ("F2", "E1", "/d/F2.fastq.gz", 1, "1_1", "p", 2, "F1") in rows(manifests.normalize_manifest(raw, "/d/"))


def test_legacy_sheets(spark):
    runs = [("good", ["a", "b"], [[["x/1.fq", "2.fq"], ["3.fq", "4.fq"]], [["y/5.fq", "6.fq"]]]), ("single", ["a"], [[["1.fq"]]]), ("count", ["a"], [[["1.fq"]], [["2.fq"]]]),
            ("many", ["a"], [[["1", "2", "3"]]]), ("mixed", ["a", "b"], [[["1", "2"]], [["3"]]])]
    found, rejected = manifests.legacy_sheet(spark.createDataFrame(runs, "run_id string, sample_names array<string>, fastqs array<array<array<string>>>"), "p_")
    assert rows(found) == {("good", "p_a", "a", "0", "1.fq", "2.fq"), ("good", "p_a", "a", "1", "3.fq", "4.fq"), ("good", "p_b", "b", "2", "5.fq", "6.fq"), ("single", "p_a", "a", "0", "1.fq", None)}
    assert rows(rejected) == {("count", "sample_count_mismatch"), ("many", "too_many_files"), ("mixed", "mixed_layouts")}


def test_sheet_from_file_names(spark):
    files = [(f"/d/P_{name}.fastq.gz",) for name in ("B1_R1", "B1_R2", "B2_R1", "B3_R1", "B4_R1", "b1_R1")]
    datasets = [("B1", "E_1"), ("B1", "E_1"), ("B2", "E_2"), ("B4", "E_3"), ("B4", "E_4")]
    sheet, unmatched = manifests.sheet_from_file_listing(spark.createDataFrame(files, "path string"), spark.createDataFrame(datasets, "barcode string, dataset string"))
    assert rows(sheet) == {("B1", "E_1", "/d/P_B1_R1.fastq.gz", "/d/P_B1_R2.fastq.gz"), ("B2", "E_2", "/d/P_B2_R1.fastq.gz", None)}
    assert {(r.barcode, r.reason) for r in unmatched.collect()} == {("B3", "barcode_not_in_map"), ("b1", "barcode_not_in_map"), ("B4", "barcode_in_two_datasets")}


def test_run_inputs(spark):
    def file(name, rep, end=None, mate=None, status="released", kind="fastq"):
        return (f"/{name}/", f"/h/{name}", kind, status, [rep], end, mate)

    def replicate(organism):
        return [(1, 1, ((((organism,),)),))]

    schema = ("accession string, files array<struct<`@id` string, href string, file_format string, status string, biological_replicates array<int>, paired_end string, paired_with string>>, "
              "replicates array<struct<biological_replicate_number int, technical_replicate_number int, library struct<biosample struct<organism struct<name string>>>>>")
    docs = [("A", [file("r2", 2), file("b", 1, "2", "/a/"), file("a", 1, "1", "/b/"), file("bed", 1, kind="bed"), file("old", 1, status="deleted"), file("c", 2, status="in progress")], replicate("human")),
            ("B", [file("a", 1, "1", "/b/"), file("b", 1, "2", "/a/", status="revoked")], replicate("mouse")), ("C", [file("a", 1, "1", "/gone/")], replicate("human")), ("D", [file("a", 1)], replicate("yeast"))]
    accepted, rejected = manifests.portal_run_inputs(spark.createDataFrame(docs, schema), "u:")
    assert {r.accession: (r.assembly, r.fastqs) for r in accepted.collect()} == {
        "A": ("GRCh38", [[["u:/h/r2"], ["u:/h/c"]], [["u:/h/a", "u:/h/b"]]]), "B": ("mm10", [[["u:/h/a", "u:/h/b"]]])}
    assert rows(rejected) == {("C", "mate_missing"), ("D", "unknown_organism")}


def test_report_tables(spark):
    html = ("<h1> Reads </h1><p>x</p><table><tr><th>Name</th><td>1,000 &amp; more</td></tr><tr><td> b </td></tr></table><h1>Other</h1><table><tr><td>no</td></tr></table>"
            "<h1>Pairs</h1><p>no table</p>")
    table = spark.createDataFrame([("S", html)], "barcode string, report_html string")
    assert rows(reports.harvest_report_tables(table, ["Reads", "Pairs"])) == {("S", "Reads", 0, 0, "Name"), ("S", "Reads", 0, 1, "1,000 & more"), ("S", "Reads", 1, 0, "b")}


def test_control_contig(spark):
    table = spark.createDataFrame([("x1", 0, 5, "extra"), ("x2", 1, 6, "extra"), ("m1", 2, 7, "main"), ("o", 3, 8, "other")], "chrom string, contig_rank int, length long, file_name string")
    assert rows(genome.add_control_contigs(table, "main", "extra")) == {("m1", 0, 7, "main", False), ("x1", 1, 5, "extra", True), ("x2", 2, 6, "extra", False)}
    assert {r.chrom for r in genome.add_control_contigs(table, "main", "extra", "x2 a description").collect() if r.is_control} == {"x2"}
    with pytest.raises(PySparkException):
        genome.add_control_contigs(table, "main", "extra", "m1").collect()


def test_header_tags_are_overwritten(spark):
    lines = spark.createDataFrame([(1, "c\tLN:5\tUR:x\tM5:aa\tM5:bb"), (2, "d\tLN:7"), (3, "d\tAS:new"), (4, "gone\tLN:1")], "line_no long, line string")
    header = spark.createDataFrame([("c", {"SN": "c", "LN": "4"}), ("d", {"SN": "d", "LN": "4"}), ("e", {"SN": "e"})], "chrom string, tags map<string,string>")
    found = {r.chrom: r.tags for r in genome.enrich_sequence_header(header, genome.parse_contig_metadata(lines)).collect()}
    assert found == {"c": {"SN": "c", "LN": "5", "M5": "bb"}, "d": {"SN": "d", "LN": "4", "AS": "new"}, "e": {"SN": "e"}}


def test_records_in_regions(spark):
    records = [("S", "left", 0, "c", 1, "10M", "A"), ("S", "touches", 0, "c", 11, "10M", "A"), ("S", "spliced", 0, "c", 5, "2M20N2M", "A"), ("S", "soft", 0, "c", 1, "20S9M", "A"),
               ("S", "other", 0, "d", 15, "10M", "A"), ("S", "none", 4, "c", 0, "*", "A"), ("S", "touches", 0, "c", 11, "10M", "A")]
    regions = spark.createDataFrame([("c", 15, 20), ("c", 16, 30), ("d", 0, 99)], "chrom string, start_pos long, end_pos long")
    table = spark.createDataFrame(records, RECORD)
    assert sorted(r.qname for r in alignments.restrict_to_regions(table, regions, ["c"]).collect()) == ["spliced", "touches", "touches"]
    assert sorted(r.qname for r in alignments.restrict_to_regions(table, regions).collect()) == ["other", "spliced", "touches", "touches"]
