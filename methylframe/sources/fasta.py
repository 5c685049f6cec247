"""Genome FASTA as line rows -> contigs, lengths and fixed-width tiles.

A genome arrives as numbered text lines per file (``file_name, line_no,
line``).  A line starting with '>' opens a contig, named by the text after
'>' up to the first white space; the following lines of the same file, with
white space removed, are its sequence.

Assigning every sequence line to its header and to its offset inside the
contig is a prefix scan over each file.  A whole human chromosome must never
sit in one task or one row, so the scan is done in two levels: lines are cut
into fixed buckets of ``LINES_PER_BUCKET`` consecutive lines, each bucket is
scanned on its own (a window over a bounded partition), and the carry-in of
each bucket comes from a scan over the small per-bucket summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_BUCKET = 1 << 16


def _line_facts(genome_lines: DataFrame) -> DataFrame:
    line = F.col("line")
    is_header = line.startswith(">")
    return genome_lines.select(
        "file_name",
        "line_no",
        is_header.alias("is_header"),
        F.when(is_header, F.regexp_extract(line, r"^>(\S*)", 1)).alias("header_name"),
        F.when(is_header, F.lit("")).otherwise(F.regexp_replace(line, r"\s", "")).alias("bases"),
        F.floor(F.col("line_no") / LINES_PER_BUCKET).alias("bucket"),
    ).withColumn("n_bases", F.length("bases").cast("bigint"))


def contig_headers(genome_lines: DataFrame) -> DataFrame:
    """One row per '>' line: file_name, line_no, chrom and 0-based contig_rank.

    Ranks follow appearance over all files, files in name order.  The header
    table is bounded by the number of contigs, so its global ordering is cheap.
    """
    headers = genome_lines.where(F.col("line").startswith(">")).select(
        "file_name", "line_no", F.regexp_extract("line", r"^>(\S*)", 1).alias("chrom"),
        F.regexp_extract("line", r"^>\S*\s*(.*)$", 1).alias("description"),
    )
    rank = F.row_number().over(Window.orderBy("file_name", "line_no")) - 1
    return headers.withColumn("contig_rank", rank.cast("int"))


def contig_lines(genome_lines: DataFrame) -> DataFrame:
    """Sequence lines placed in their contig.

    Columns: file_name, line_no, chrom, contig_rank, offset (0-based position
    of the line's first base in the contig), bases (white space removed, case
    kept), n_bases.  Lines before a file's first header are dropped.
    """
    facts = _line_facts(genome_lines)
    header_line = F.when(F.col("is_header"), F.col("line_no"))

    # Level 1: per-bucket summaries and their carry-in from earlier buckets.
    summary = facts.groupBy("file_name", "bucket").agg(
        F.max(header_line).alias("bucket_last_header"),
        F.sum("n_bases").alias("bucket_bases"),
    )
    earlier = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "file_name", "bucket",
        F.max("bucket_last_header").over(earlier).alias("carry_header"),
        F.coalesce(F.sum("bucket_bases").over(earlier), F.lit(0)).cast("bigint").alias("carry_bases"),
    )

    # Level 2: scan inside each bucket, then add the carry-in.
    within = Window.partitionBy("file_name", "bucket").orderBy("line_no")
    scanned = facts.select(
        "*",
        F.max(header_line).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("local_header"),
        F.coalesce(F.sum("n_bases").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("bigint").alias("local_bases"),
    )
    placed = scanned.join(carry, ["file_name", "bucket"]).select(
        "file_name", "line_no", "is_header", "bases", "n_bases",
        F.coalesce(F.col("local_header"), F.col("carry_header")).alias("owner_line"),
        (F.col("local_bases") + F.col("carry_bases")).alias("file_offset"),
    )
    headers = (
        placed.where("is_header")
        .select("file_name", F.col("line_no").alias("owner_line"), F.col("file_offset").alias("contig_origin"))
        .join(contig_headers(genome_lines).withColumnRenamed("line_no", "owner_line"),
              ["file_name", "owner_line"])
    )
    seq_lines = placed.where(~F.col("is_header") & F.col("owner_line").isNotNull())
    return seq_lines.join(headers, ["file_name", "owner_line"]).select(
        "file_name", "line_no", "chrom", "contig_rank",
        (F.col("file_offset") - F.col("contig_origin")).alias("offset"),
        "bases", "n_bases",
    )


def contigs(genome_lines: DataFrame) -> DataFrame:
    """One row per contig: chrom, contig_rank, length (N and lower case counted), file_name."""
    lengths = (
        contig_lines(genome_lines).groupBy("contig_rank")
        .agg(F.sum("n_bases").alias("length"))
    )
    return (
        contig_headers(genome_lines)
        .join(lengths, "contig_rank", "left")
        .select("chrom", "contig_rank", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
                "file_name", "description")
    )


def contigs_of_tiles(genome_lines: DataFrame, tiles: DataFrame) -> DataFrame:
    """The same rows as ``contigs``, with lengths added up from tiles that are at hand."""
    lengths = tiles.groupBy("contig_rank").agg(F.sum(F.length("seq")).alias("length"))
    return contig_headers(genome_lines).join(lengths, "contig_rank", "left").select(
        "chrom", "contig_rank", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"), "file_name", "description")


def scan_fasta(genome_lines: DataFrame, tile: int = 4096) -> DataFrame:
    """Upper-cased fixed-width tiles: chrom, contig_rank, tile_start, seq.

    Each line is cut at tile edges, and the pieces of one tile are put back
    together in offset order; a tile never holds more than ``tile`` bases, so
    no group grows with the contig.
    """
    lines = contig_lines(genome_lines).where(F.col("n_bases") > 0)
    first = F.floor(F.col("offset") / tile)
    last = F.floor((F.col("offset") + F.col("n_bases") - 1) / tile)
    pieces = lines.select(
        "chrom", "contig_rank", "offset", "bases", "n_bases",
        F.explode(F.sequence(first, last)).alias("tile_index"),
    ).select(
        "chrom", "contig_rank",
        (F.col("tile_index") * tile).cast("bigint").alias("tile_start"),
        F.greatest(F.col("offset"), F.col("tile_index") * tile).alias("piece_start"),
        "offset", "bases", "n_bases",
    ).select(
        "chrom", "contig_rank", "tile_start", "piece_start",
        F.expr(f"substring(bases, cast(piece_start - offset + 1 as int), "
               f"cast(least(tile_start + {tile}, offset + n_bases) - piece_start as int))").alias("piece"),
    )
    return (
        pieces.groupBy("chrom", "contig_rank", "tile_start")
        .agg(F.array_sort(F.collect_list(F.struct("piece_start", "piece"))).alias("parts"))
        .select("chrom", "contig_rank", "tile_start",
                F.upper(F.array_join(F.transform("parts", lambda p: p["piece"]), "")).alias("seq"))
    )
