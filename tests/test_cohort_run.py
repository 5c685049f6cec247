"""A cohort run that was stopped, or lost files, is completed with the outputs of an uninterrupted one."""

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from methylframe.operators.completeness import CALLING, MAPPING, missing_outputs, stored_outputs
from methylframe.plans.cohort_run import CohortRun, missing_outputs_job
from methylframe.sources.bedmethyl import scan_bedmethyl
from methylframe.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_tables_dir):
    """Three samples, one of them without reads."""
    reads = read_table(spark, small_tables_dir, "fastq_records")
    sheet = read_table(spark, small_tables_dir, "sample_sheet")
    named = sheet.join(reads.select(F.col("file_name").alias("file1")).distinct(), "file1", "left_semi")
    some = [r.barcode for r in named.select("barcode").distinct().orderBy("barcode").limit(2).collect()]
    none = sheet.join(named, "barcode", "left_anti").first().barcode
    return sheet.where(F.col("barcode").isin(*some, none)), reads, read_table(spark, small_tables_dir, "genome_lines")


def contents(run, name):
    rows = run.read(name)
    return sorted(map(str, rows.select(sorted(rows.columns)).collect()))


def attempts(run):
    return {(r.barcode, r.stage, r.output): r.attempt for r in run.record().collect() if r.barcode}


def test_a_stopped_run_is_completed(spark, inputs, scratch_dir):
    whole = CohortRun(spark, f"{scratch_dir}/whole", *inputs, phred_threshold=0)
    whole.compute()
    assert whole.missing().isEmpty() and whole.correlations().count() > 0
    for name in ("alignments", "calls", "sites"):
        assert contents(whole, name)

    for name in ("alignments", "sites"):  # each output is one file, however many tasks its rows came from
        folders = glob.glob(f"{scratch_dir}/whole/{name}/attempt=*/barcode=*/output=*")
        assert [len(glob.glob(f"{folder}/*.parquet")) for folder in folders] == [1] * len(folders)

    parts = CohortRun(spark, f"{scratch_dir}/parts", *inputs, phred_threshold=0)
    parts.compute(stages=(MAPPING,), samples_at_once=1)
    before = attempts(parts)
    assert {stage for _, stage, _ in before} == {MAPPING} and len(before) == 6
    # What a stopped write leaves behind isn't read.
    parts.read("alignments").withColumns({"attempt": F.lit("stopped"), "output": F.lit("alignments")}).write.mode("append").partitionBy(
        "attempt", "barcode", "output").parquet(f"{scratch_dir}/parts/alignments")
    again = CohortRun(spark, f"{scratch_dir}/parts", *inputs, phred_threshold=0)
    again.compute()
    assert before.items() <= attempts(again).items()
    for name in ("alignments", "calls", "sites"):
        assert contents(again, name) == contents(whole, name)
    written = scan_bedmethyl(spark, f"{scratch_dir}/whole/bedmethyl/*")
    assert written.count() == whole.read("sites").count() and written.where("barcode is null or context is null").isEmpty()

    # One sample's calls for one contig group are lost.
    path = sorted(glob.glob(f"{scratch_dir}/whole/calls/attempt=*/barcode=*/output=chr1"))[0]
    barcode = path.split("barcode=")[1].split("/")[0]
    expected, before = contents(whole, "calls"), attempts(whole)
    shutil.rmtree(path)
    assert [tuple(r) for r in whole.missing().collect()] == [(barcode, CALLING, "chr1")]
    whole.compute()
    assert contents(whole, "calls") == expected
    assert {key for key, attempt in attempts(whole).items() if before[key] != attempt} == {(barcode, CALLING, "chr1")}


def test_missing_outputs(spark, small_tables_dir):
    missing = {tuple(r) for r in missing_outputs_job(spark, small_tables_dir).collect()}
    barcodes = {r.barcode for r in read_table(spark, small_tables_dir, "sample_sheet").collect()}
    sites = {r.file_path.rsplit("/", 1)[-1] for r in read_table(spark, small_tables_dir, "bedmethyl_sites").select("file_path").distinct().collect()}
    calls = {(r.barcode, r.chrom) for r in read_table(spark, small_tables_dir, "genotype_calls").select("barcode", "chrom").distinct().collect()}
    for barcode in barcodes:
        for code in ("cpg", "chg", "chh"):
            assert ((barcode, "extraction", code) in missing) == (f"{barcode}_{code}.bed.gz" not in sites)
        assert ((barcode, "calling", "chr1") in missing) == ((barcode, "chr1") not in calls)
    assert {m[0] for m in missing} <= barcodes


def test_outputs_are_told_by_exact_names(spark):
    empty = spark.createDataFrame([], "barcode string, chrom string")
    files = spark.createDataFrame([("a/S_1_cpg.bed.gz",), ("a/S1_chg.bed.gz.md5",)], "file_path string")
    found = stored_outputs(empty, empty, spark.createDataFrame([("S1", "chrM")], "barcode string, chrom string"), files)
    assert {tuple(r) for r in found.collect()} == {("S_1", "extraction", "cpg"), ("S1", "calling", "Pool")}
    assert missing_outputs(found, found).isEmpty()
