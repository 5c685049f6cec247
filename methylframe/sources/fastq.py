"""FASTQ records -> one read-pair table for the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_name(header) -> F.Column:
    """The header without '@', up to the first white space, without a final '/1' or '/2'."""
    return F.regexp_replace(F.regexp_extract(header, r"^@?(\S*)", 1), r"/[12]$", "")


def sheet_files(samples: DataFrame) -> DataFrame:
    """(barcode, dataset, file_name, mate) for every file a sheet row names."""
    return samples.select("barcode", "dataset", F.explode(F.array(
        F.struct(F.col("file1").alias("file_name"), F.lit(1).alias("mate")),
        F.struct(F.col("file2").alias("file_name"), F.lit(2).alias("mate")))).alias("f")).select(
        "barcode", "dataset", "f.file_name", "f.mate").where(F.col("file_name").isNotNull()).distinct()


def scan_fastq(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Read pairs: barcode, dataset, qname, seq1, qual1, seq2, qual2.

    Records of files the sheet names are matched to mates by read name
    within each (barcode, dataset); a missing mate leaves its pair NULL.
    """
    files = sheet_files(samples)
    named = records.select("file_name", read_name(F.col("header")).alias("qname"), "seq", "qual").join(
        files, "file_name")
    m1 = named.where(F.col("mate") == 1).select("barcode", "dataset", "qname", F.col("seq").alias("seq1"),
                                                F.col("qual").alias("qual1"))
    m2 = named.where(F.col("mate") == 2).select("barcode", "dataset", "qname", F.col("seq").alias("seq2"),
                                                F.col("qual").alias("qual2"))
    return m1.join(m2, ["barcode", "dataset", "qname"], "full").select(
        "barcode", "dataset", "qname", "seq1", "qual1", "seq2", "qual2")
