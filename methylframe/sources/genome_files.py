"""Genome files as they are delivered: FASTA, plain or compressed, and contig sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.session import stored


def read_fasta_lines(spark: SparkSession, paths) -> DataFrame:
    """The text lines of FASTA files: file_name, line_no and line, as ``fasta.scan_fasta`` takes them.

    Big plain files are read in blocks.  A line's number is its place within
    its block plus the block's first byte.  Numbers so rise through the whole
    file, with gaps, because every line takes at least one byte.
    """
    lines = stored(spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    firsts = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"))
    return lines.join(firsts, ["file_name", "block"]).select("file_name", (F.col("block") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def scan_chromsizes(spark: SparkSession, paths) -> DataFrame:
    """Whole-contig intervals from files of name, TAB and size: chrom, start_pos 0 and end_pos."""
    rows = spark.read.schema("chrom string, end_pos long").options(sep="\t", quote="", mode="FAILFAST").csv(paths)
    return rows.select("chrom", F.lit(0).cast("bigint").alias("start_pos"), "end_pos")
