"""Sample-sheet jobs: sheets from manifests, documents and listings; checks; reads; report harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.operators import intake, manifests, reports
from methylframe.plans.outputs import run_folder
from methylframe.sinks.files import write_sheet
from methylframe.sources import fastq
from methylframe.tables import read_table


def _save(df: DataFrame, folder: str, name: str, fmt: str = "parquet", **opts) -> None:
    writer = df.write.mode("errorifexists")
    for k, v in opts.items():
        writer = writer.option(k, v)
    getattr(writer, fmt)(f"{folder}/{name}")


def sample_sheet_from_portal_manifest(spark: SparkSession, tables_dir: str, base_dir: str = "/data/fastq/",
                                      out_dir: str | None = None) -> DataFrame:
    """The run's sample sheet from the portal file manifest.

    Writes the normalised manifest, the sheet CSV
    (Barcode, Name, Dataset, File1, File2) and the groups of three or more files.
    """
    raw = read_table(spark, tables_dir, "portal_files")
    sheet, oversized = manifests.sheet_from_replicates(raw, base_dir)
    folder = run_folder(spark, "portal_sheet", out_dir)
    _save(manifests.normalize_manifest(raw, base_dir), folder, "manifest", "csv", sep="\t", header=True, escape='"',
          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    write_sheet(sheet.toDF("Barcode", "Name", "Dataset", "File1", "File2"), f"{folder}/sheet")
    _save(oversized, folder, "oversized_groups", "json")
    return sheet


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken sample-schema rules of every manifest row."""
    return manifests.validate_manifest(read_table(spark, tables_dir, "portal_files"))


def sheet_from_mates(spark: SparkSession, tables_dir: str, base_dir: str = "/data/fastq/") -> DataFrame:
    """Paired sheet from end-1 files and the mates they name."""
    return manifests.sheet_from_mates(read_table(spark, tables_dir, "portal_files"), base_dir)


def legacy_sheet_job(spark: SparkSession, tables_dir: str, prefix: str = "sample_", out_dir: str | None = None
                     ) -> DataFrame:
    """Sheet rows from legacy run documents; writes one CSV per run and the rejected runs when possible."""
    rows, rejected = manifests.legacy_sheet(read_table(spark, tables_dir, "legacy_runs"), prefix)
    folder = run_folder(spark, "legacy_sheets", out_dir)
    single = rows.groupBy("run_id").agg(F.max(F.col("file2").isNotNull().cast("int")).alias("paired"))
    keyed = rows.join(single, "run_id")
    paired = keyed.where("paired = 1").select("run_id", F.col("barcode").alias("Barcode"), F.col("name").alias("Name"),
                                              F.col("dataset").alias("Dataset"), F.col("file1").alias("File1"),
                                              F.col("file2").alias("File2"))
    one = keyed.where("paired = 0").select("run_id", F.col("barcode").alias("Barcode"), F.col("name").alias("Name"),
                                           F.col("dataset").alias("Dataset"), F.col("file1").alias("File"))
    write_sheet(paired.repartition("run_id").sortWithinPartitions("run_id", F.col("Dataset").cast("int")), f"{folder}/paired", ["run_id"])
    write_sheet(one.repartition("run_id").sortWithinPartitions("run_id", F.col("Dataset").cast("int")), f"{folder}/single", ["run_id"])
    _save(rejected, folder, "rejected", "json")
    return rows


def sample_sheet_from_file_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sheet from FASTQ file names and the sheet's barcode-to-dataset map."""
    files = read_table(spark, tables_dir, "fastq_records").select(F.col("file_name").alias("path")).distinct()
    bmap = read_table(spark, tables_dir, "sample_sheet").select("barcode", "dataset")
    sheet, unmatched = manifests.sheet_from_file_listing(files, bmap)
    folder = run_folder(spark, "listing_sheet", out_dir)
    write_sheet(sheet.toDF("Barcode", "Dataset", "File1", "File2"), f"{folder}/sheet")
    _save(unmatched, folder, "unmatched", "json")
    return sheet


def portal_run_inputs_job(spark: SparkSession, tables_dir: str, base_url: str = "https://portal.example.org",
                          assemblies: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Run inputs per experiment document: accession, assembly, grouped FASTQ URLs.

    With an output folder: one run-input JSON per experiment (joined to the
    supplied ``assemblies`` table of reference, extra reference, index and
    sizes files when given) and the rejected documents.
    """
    accepted, rejected = manifests.portal_run_inputs(read_table(spark, tables_dir, "portal_experiments"), base_url)
    folder = run_folder(spark, "run_inputs", out_dir)
    doc = accepted if assemblies is None else accepted.join(assemblies, "assembly", "left")
    doc.write.mode("errorifexists").partitionBy("accession").json(f"{folder}/inputs")
    _save(rejected, folder, "rejected", "json")
    return accepted


def html_report_harvest(spark: SparkSession, tables_dir: str, headings=reports.DEFAULT_HEADINGS) -> DataFrame:
    """Cells of the named tables of every sample's HTML mapping report."""
    return reports.harvest_report_tables(read_table(spark, tables_dir, "qc_reports"), headings)


def scan_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read pairs of every sample from its FASTQ records."""
    return fastq.scan_fastq(read_table(spark, tables_dir, "fastq_records"),
                            read_table(spark, tables_dir, "sample_sheet"))


def read_intake_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broken FASTQ records of the sheet's files, counted by file and rule.

    Writes the broken records with their rules, and the sound ones as input
    for mapping.
    """
    samples = read_table(spark, tables_dir, "sample_sheet")
    folder = run_folder(spark, "read_intake", out_dir)
    intake.checked_records(read_table(spark, tables_dir, "fastq_records"), samples).write.mode("errorifexists").parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    _save(checked.where(F.size("rules") > 0).drop("name", "first_no"), folder, "quarantine")
    _save(intake.sound_records(checked, samples), folder, "records")
    return intake.intake_report(checked, samples)
