"""Legal input that is easy to get wrong: folders as tables, empty spans, odd names, digits-only barcodes."""

import gzip
import os

from methylframe.operators import alignments, calling, genome, intervals, manifests, reports
from methylframe.sources import bedmethyl, sample_sheet


def test_an_empty_span_inside_a_region_matches(spark):
    sites = spark.createDataFrame([("c", 5, 5), ("c", 100_000, 100_000), ("c", 0, 0)], "chrom string, start_pos long, end_pos long")
    regions = spark.createDataFrame([("c", 0, 10), ("c", 99_000, 200_000)], "chrom string, region_start long, region_end long")
    found = intervals.overlap_join(sites, regions).select("start_pos", "region_start").collect()
    assert sorted(map(tuple, found)) == [(5, 0), (100_000, 99_000)]


def test_a_record_without_reference_bases_is_in_no_region(spark):
    records = spark.createDataFrame([("a", "c", 5, "100S"), ("b", "c", 5, "10M")], "qname string, rname string, pos long, cigar string")
    regions = spark.createDataFrame([("c", 0, 50)], "chrom string, start_pos long, end_pos long")
    assert [r.qname for r in alignments.restrict_to_regions(records, regions).collect()] == ["b"]


def test_sample_sheets_with_quotes_and_other_layouts(spark, scratch_dir):
    sheets = ['Barcode,Name,Dataset,File1,File2\nB1,"say ""hi"", x",E_1,a,b\n', "Dataset,Barcode,File\nE_2,B2,c\n"]
    for i, text in enumerate(sheets):
        with open(f"{scratch_dir}/{i}.csv", "w") as file:
            file.write(text)
    found = sample_sheet.read_sample_sheet_csv(spark, [f"{scratch_dir}/0.csv", f"{scratch_dir}/1.csv"]).orderBy("barcode").collect()
    assert [tuple(r) for r in found] == [("B1", 'say "hi", x', "E_1", "a", "b"), ("B2", None, "E_2", "c", None)]


def test_mixed_layouts_after_a_sample_without_replicates(spark):
    runs = spark.createDataFrame([("r", ["x", "y"], [[], [["a"], ["b", "c"]]])], "run_id string, sample_names array<string>, fastqs array<array<array<string>>>")
    assert [r.reason for r in manifests.legacy_sheet(runs)[1].collect()] == ["mixed_layouts"]


def test_methylation_is_that_of_the_called_allele(spark):
    rows = []
    for start, plus, minus in ((1, (0, 20, 0, 20), (0, 20, 0, 20)), (2, (0, 0, 0, 40), (0, 0, 0, 40))):
        rows.append(("s", "c", start, "C", *plus, *minus, 30 * sum(plus + minus)))
    schema = "barcode string, chrom string, start_pos long, ref_base string, " + ", ".join(f"{c} long" for c in calling.COUNT_COLUMNS) + ", qual_sum long"
    het, hom = calling.call_genotypes(spark.createDataFrame(rows, schema)).orderBy("start_pos").collect()
    assert het.genotype == "CT" and het.meth_plus > 0.95
    assert hom.genotype == "TT" and hom.meth_plus is None


def test_every_metadata_field_counts(spark):
    fields = "\t".join(["chr1", *(f"XX:{i}" for i in range(50)), "LN:7"])
    lines = spark.createDataFrame([(1, fields), (2, "")], "line_no long, line string")
    assert genome.parse_contig_metadata(lines).where("chrom = 'chr1'").count() == 1


def test_the_last_heading_in_the_document_wins():
    page = "<div><h1>A</h1><table><tr><td>1</td></tr></table></div><div><h1>A</h1><table><tr><td>2</td></tr></table></div><h1>A</h1>"
    assert reports.report_cells(page, ["A"]) == [("A", 0, 0, "2")]


def test_records_that_differ_only_in_untyped_fields_both_count(spark):
    columns = "barcode string, chrom string, pos long, id string, ref string, alt string, qual double, filter string, info string, format string, sample string"
    rows = [("s", "chr1", 5, i, "C", ".", 9.0, "PASS", ".", "GT:DP", "0/0:4") for i in ("x", "y")]
    report = calling.calling_report(calling.scan_vcf(spark.createDataFrame(rows, columns)))
    assert {r.pool: r.records for r in report.collect()} == {"chr1": 2, "all": 2}


def test_barcodes_come_from_the_plain_file_name(spark, scratch_dir):
    fields = ["c", "1", "2", ".", "4", "+", "1", "2", "0,0,0", "4", "50.0", "CC", "CC", "9.0"]
    with gzip.open(f"{scratch_dir}/A b%+_cpg.bed.gz", "wt") as file:
        file.write("header\n" + "\t".join(fields) + "\n")
    found = bedmethyl.scan_bedmethyl(spark, scratch_dir).first()
    assert (found.barcode, found.context, found.coverage) == ("A b%+", "CG", 4)


def test_strands_of_a_cpg_are_combined(spark):
    rows = [("s", "CG", "c", 10, 11, "+", 6, 50.0), ("s", "CG", "c", 11, 12, "-", 6, 100.0), ("s", "CG", "c", 30, 31, "+", 9, 10.0), ("s", "CHG", "c", 12, 13, "+", 50, 10.0)]
    sites = spark.createDataFrame(rows, "barcode string, context string, chrom string, start_pos long, end_pos long, strand string, coverage long, methylation_pct double")
    regions = spark.createDataFrame([("c", 11, 100)], "chrom string, region_start long, region_end long")
    assert [tuple(r)[4:] for r in intervals.strandless_region_levels(sites, regions).collect()] == [(1, 0.75, 0.75)]
