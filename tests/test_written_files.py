"""What jobs write can be read back unchanged, by this library and as plain files."""

import glob
import gzip
import os
from methylframe.operators import intervals
from methylframe.plans import alignment_jobs, calling_jobs, genome_jobs, sheet_jobs, site_jobs
from methylframe.sinks.files import write_sheet, write_sorted_text
from methylframe.sources.bedmethyl import scan_bedmethyl
from methylframe.sources.sample_sheet import read_sample_sheet_csv
from methylframe.tables import read_table


def latest(folder: str, job: str) -> str:
    return sorted(f for f in glob.glob(f"{folder}/{job}/*") if not f.endswith("_checksums"))[-1]


def lines_below(folder: str) -> list[str]:
    found = []
    for path in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with (gzip.open if path.endswith(".gz") else open)(path, "rt", newline="\n") as f:
            found += f.read().split("\n")[:-1]
    return found


def same_rows(a, b) -> bool:
    columns = b.columns
    return a.select(columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(columns)).isEmpty()


def test_text_is_written_unchanged(spark, scratch_dir):
    rows = spark.createDataFrame([("S1", " chr1 ", 5, ""), ("S1", 'chr"2', 7, None)], "barcode string, chrom string, start_pos long, note string")
    write_sorted_text(rows, f"{scratch_dir}/text", ["barcode"], ["start_pos"], ["chrom", "start_pos", "note"])
    assert lines_below(f"{scratch_dir}/text") == [" chr1 \t5\t", 'chr"2\t7\t']


def test_sheets_are_read_back_unchanged(spark, scratch_dir):
    row = ("B1", ' say "hi", x ', "EXP_1", "a b.fq ", None)  # made up to hold everything that CSV quotes
    sheet = spark.createDataFrame([row], "Barcode string, Name string, Dataset string, File1 string, File2 string")
    write_sheet(sheet, f"{scratch_dir}/sheet")
    assert [tuple(r) for r in read_sample_sheet_csv(spark, f"{scratch_dir}/sheet").collect()] == [row]


def test_sheet_jobs_write_readable_sheets(spark, small_tables_dir, scratch_dir):
    sheet = sheet_jobs.sample_sheet_from_portal_manifest(spark, small_tables_dir, out_dir=scratch_dir)
    read = read_sample_sheet_csv(spark, latest(scratch_dir, "portal_sheet") + "/sheet")
    assert same_rows(read, sheet.toDF(*read.columns))


def test_a_region_listed_twice_counts_its_rows_once(spark):
    sites = spark.createDataFrame([("S1", "CG", "chr1", 5, 6, "+", 12, 50.0)],
                                  "barcode string, context string, chrom string, start_pos long, end_pos long, strand string, coverage long, methylation_pct double")
    regions = spark.createDataFrame([("chr1", 0, 10)] * 2, "chrom string, region_start long, region_end long")
    assert intervals.region_methylation_levels(sites, regions).first().n_sites == 1


def test_sorted_alignments_are_written_in_order(spark, small_tables_dir, scratch_dir):
    found = alignment_jobs.coordinate_sort(spark, small_tables_dir, scratch_dir)
    assert found.count() == read_table(spark, small_tables_dir, "alignments").count()
    for path in glob.glob(latest(scratch_dir, "sorted_alignments") + "/*/part-*.parquet"):
        places = [r.line_index for r in spark.read.parquet(path).select("line_index").collect()]
        assert places == sorted(places)


def test_extracted_sites_are_read_back(spark, small_tables_dir, scratch_dir):
    sites = calling_jobs.methylation_extraction(spark, small_tables_dir, scratch_dir)
    found = scan_bedmethyl(spark, latest(scratch_dir, "extraction") + "/bedmethyl")
    assert found.where("context is null").isEmpty() and same_rows(found, sites)


def test_an_empty_track_has_a_file(spark, scratch_dir):
    row = ("x/S1_cpg.bed.gz", 2, "chr1", 5, 6, ".", 12, "+", 5, 6, "0,0,0", 12, 50.0, "CG", "CG", None)
    columns = ("file_path string, line_no long, chrom string, start_pos long, end_pos long, name string, score int, strand string, thick_start long, "
               "thick_end long, color string, coverage long, methylation_pct double, ref_genotype string, sample_genotype string, quality_score double")
    spark.createDataFrame([row], columns).write.parquet(f"{scratch_dir}/bedmethyl_sites.parquet")
    site_jobs.signal_tracks_job(spark, scratch_dir, scratch_dir)
    folder = latest(scratch_dir, "signal_tracks") + "/bedgraph/barcode=S1"
    assert lines_below(f"{folder}/track=cpg_pos") == ["chr1\t5\t6\t0.5"]
    for track in ("cpg_neg", "chg_pos", "chg_neg", "chh_pos", "chh_neg"):
        assert lines_below(f"{folder}/track={track}") == ["# no sites"]


def test_a_correlation_matrix_is_one_file(spark, scratch_dir):
    cells = [("E1", f"S{a:02}", f"S{b:02}", 5, 0.5) for a in range(40) for b in range(40)]
    long = spark.createDataFrame(cells, "experiment string, barcode_a string, barcode_b string, n_sites long, pearson double").repartition(8)
    site_jobs.store_matrix(spark, long, "matrix", scratch_dir)
    files = glob.glob(latest(scratch_dir, "matrix") + "/matrix/experiment=E1/part-*")
    assert len(files) == 1
    with open(files[0]) as f:
        labels = [line.split("\t")[0] for line in f]
    assert labels == ["", *(f"S{a:02}" for a in range(40))]


def test_groups_and_read_groups_are_written_by_sample(spark, small_tables_dir, scratch_dir):
    groups = genome_jobs.contig_group_beds(spark, small_tables_dir, scratch_dir)
    barcode = read_table(spark, small_tables_dir, "sample_sheet").first().barcode
    folder = latest(scratch_dir, "contig_groups") + f"/barcode={barcode}"
    assert {os.path.basename(p) for p in glob.glob(f"{folder}/*")} == {f"pool={r.pool}" for r in groups.select("pool").distinct().collect()}
    pooled = {(r.chrom, str(r.start_pos), str(r.end_pos)) for r in groups.where("pool = 'Pool'").collect()}
    assert {tuple(line.split("\t")) for line in lines_below(f"{folder}/pool=Pool")} == pooled
    alignment_jobs.tag_read_groups(spark, small_tables_dir, scratch_dir)
    header = lines_below(latest(scratch_dir, "read_groups") + f"/barcode={barcode}")
    assert len(header) == 1 and header[0].startswith("@RG\tID:") and header[0].endswith(f"\tSM:{barcode}")
