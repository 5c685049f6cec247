"""Loading the cohort's stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "genome_lines",
    "sample_sheet",
    "portal_files",
    "portal_experiments",
    "legacy_runs",
    "fastq_records",
    "alignments",
    "bedmethyl_sites",
    "genotype_calls",
    "qc_reports",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
