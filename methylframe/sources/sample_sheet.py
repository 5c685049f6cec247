"""Sample sheet CSV: Barcode, optional Name, Dataset, File1 and File2 (or one File column)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Barcodes are one or more ASCII letters or digits, matching the whole value.
DEFAULT_BARCODE_PATTERN = r"[A-Za-z0-9]+"

SHEET_COLUMNS = ["barcode", "name", "dataset", "file1", "file2"]


def read_sample_sheet_csv(spark: SparkSession, paths) -> DataFrame:
    """Read headered sheet CSV by column name into the five sheet columns, all as text.

    A sheet with a single ``File`` column is single-end: it fills file1 and
    leaves file2 NULL.  A missing Name column gives NULL names.  Empty fields
    are NULL; spaces are kept.
    """
    if not isinstance(paths, str):  # sheets may differ in their columns, so each is read by its own header
        return reduce(DataFrame.unionByName, [read_sample_sheet_csv(spark, path) for path in paths])
    raw = spark.read.options(header=True, inferSchema=False, escape='"', multiLine=True).csv(paths)
    cols = set(raw.columns)

    def pick(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    file1 = pick("File1") if "File1" in cols else pick("File")
    return raw.select(
        pick("Barcode").alias("barcode"), pick("Name").alias("name"), pick("Dataset").alias("dataset"),
        file1.alias("file1"), pick("File2").alias("file2"),
    )


def barcode_ok(barcode, pattern: str = DEFAULT_BARCODE_PATTERN):
    """True when the whole barcode matches ``pattern``."""
    return F.coalesce(barcode.rlike(rf"^(?:{pattern})\z"), F.lit(False))


def split_sample_sheet(sheet: DataFrame, barcode_pattern: str = DEFAULT_BARCODE_PATTERN):
    """(accepted rows, quarantined rows with the broken rule) of a sheet."""
    ok = barcode_ok(F.col("barcode"), barcode_pattern)
    accepted = sheet.where(ok).select(*SHEET_COLUMNS)
    rejected = sheet.where(~ok).select(*SHEET_COLUMNS, F.lit("barcode_pattern").alias("rule"))
    return accepted, rejected


def scan_sample_sheet(spark: SparkSession, paths, barcode_pattern: str = DEFAULT_BARCODE_PATTERN,
                      quarantine_path: str | None = None) -> DataFrame:
    """Sample sheet rows whose barcode matches the pattern; repeated rows are kept as lanes.

    Rows breaking the pattern are written, whole, to ``quarantine_path`` when given.
    """
    accepted, rejected = split_sample_sheet(read_sample_sheet_csv(spark, paths), barcode_pattern)
    if quarantine_path:
        rejected.write.mode("errorifexists").parquet(quarantine_path)
    return accepted
