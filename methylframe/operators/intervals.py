"""Interval queries: which rows overlap which genomic regions.

Spark has no interval join, so overlap is expressed as an equi-join on
(chrom, bin) plus a residual overlap test.  Both sides are spread over the
fixed-size bins they touch; a pair that overlaps shares every bin of its
overlap, so it is kept only in the bin holding the overlap's first base and
no pair is emitted twice.  Sites are single bases, so they touch one bin and
the join never multiplies the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN = 100_000


def _spread(df: DataFrame, start: str, end: str, bin_size: int) -> DataFrame:
    first = F.floor(F.col(start) / bin_size)
    last = F.greatest(first, F.floor((F.col(end) - 1) / bin_size))  # an empty span lies in one bin
    return df.withColumn("ibin", F.explode(F.sequence(first, last)))


def overlap_join(left: DataFrame, right: DataFrame, left_span=("start_pos", "end_pos"),
                 right_span=("region_start", "region_end"), chrom: str = "chrom",
                 bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Inner join of rows whose half-open spans on the same chrom share a base.

    Each overlapping pair appears exactly once; repeated rows on either side
    repeat.  The bin column is dropped from the result.
    """
    ls, le = left_span
    rs, re = right_span
    l = _spread(left, ls, le, bin_size)
    r = _spread(right, rs, re, bin_size)
    joined = l.join(r, [chrom, "ibin"])
    overlap_start = F.greatest(F.col(ls), F.col(rs))
    keep = ((F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
            & (F.floor(overlap_start / bin_size) == F.col("ibin")))
    return joined.where(keep).drop("ibin")


def tiled_regions(contigs: DataFrame, step: int = 20_000, width: int = 5_000) -> DataFrame:
    """Regions [step*i, min(step*i + width, length)) for every i with step*i below the length."""
    n = F.ceil(F.col("length") / step).cast("bigint")
    return contigs.where(F.col("length") > 0).select(
        "chrom", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("i"),
    ).select(
        "chrom",
        (F.col("i") * step).cast("bigint").alias("region_start"),
        F.least(F.col("i") * step + width, F.col("length")).cast("bigint").alias("region_end"),
    )


def query_regions(sites: DataFrame, regions: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Every site row with each region (chrom, region_start, region_end) it overlaps."""
    picked = sites.select("barcode", "context", "chrom", "start_pos", "end_pos", "strand", "coverage",
                          "methylation_pct")
    return overlap_join(picked, regions.select("chrom", "region_start", "region_end"), bin_size=bin_size).select(
        "barcode", "context", "chrom", "start_pos", "end_pos", "strand", "coverage", "methylation_pct",
        "region_start", "region_end")


def _levels_by_region(cpg: DataFrame, regions: DataFrame, bin_size: int) -> DataFrame:
    pct, cov = F.col("methylation_pct"), F.col("coverage")
    return query_regions(cpg, regions.distinct(), bin_size).groupBy("barcode", "chrom", "region_start", "region_end").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg(pct / 100.0).alias("mean_level"),
        F.try_divide(F.sum(pct * cov), F.sum(cov) * 100.0).alias("weighted_level"),
    )


def region_methylation_levels(sites: DataFrame, regions: DataFrame, min_coverage: int = 10,
                              bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Mean and coverage-weighted CpG methylation per sample and region."""
    cpg = sites.where((F.col("context") == "CG") & F.col("strand").isin("+", "-")
                      & (F.col("coverage") >= min_coverage))
    return _levels_by_region(cpg, regions, bin_size)


def strandless_region_levels(sites: DataFrame, regions: DataFrame, min_coverage: int = 10,
                             bin_size: int = DEFAULT_BIN) -> DataFrame:
    """The same levels with all reads of a CpG taken together first, whichever strand and row they are in.

    ``min_coverage`` applies to the CpG's summed coverage.
    """
    start = F.when(F.col("strand") == "+", F.col("start_pos")).otherwise(F.col("start_pos") - 1)
    cpg = (sites.where((F.col("context") == "CG") & F.col("strand").isin("+", "-"))
           .groupBy("barcode", "context", "chrom", start.alias("start_pos"))
           .agg(F.sum(F.col("methylation_pct") * F.col("coverage")).alias("weighted"), F.sum("coverage").alias("coverage"))
           .where(F.col("coverage") >= min_coverage)
           .withColumns({"end_pos": F.col("start_pos") + 2, "strand": F.lit("."), "methylation_pct": F.try_divide("weighted", "coverage")}))
    return _levels_by_region(cpg, regions, bin_size)


def max_span(df: DataFrame, start: str, end: str) -> int:
    """The longest span in ``df`` (one aggregated number), a proven bound for the semi join below."""
    found = df.agg(F.max(F.col(end) - F.col(start)).alias("m")).first()
    return int(found["m"] or 0)


def overlap_semi_join(left: DataFrame, right: DataFrame, left_span, right_span, left_chrom: str,
                      right_chrom: str = "chrom", bin_size: int = DEFAULT_BIN,
                      longest_left: int | None = None) -> DataFrame:
    """Rows of ``left`` whose span shares a base with any ``right`` span on the same chrom.

    Each left row is kept once, however many spans it meets, and repeated
    left rows repeat.  A left row is looked up only in the bin of its start;
    right spans are spread over their bins widened on the left by the
    longest left span, so every overlapping pair meets in that bin.
    """
    ls, le = left_span
    rs, re = right_span
    if longest_left is None:
        longest_left = max_span(left.where(F.col(le) > F.col(ls)), ls, le)
    lbin = F.floor(F.col(ls) / bin_size)
    first = F.floor(F.greatest(F.col(rs) - longest_left, F.lit(0)) / bin_size)
    last = F.floor((F.col(re) - 1) / bin_size)
    r = right.where(F.col(re) > F.col(rs)).select(
        F.col(right_chrom).alias("_r_chrom"), F.col(rs).alias("_r_start"), F.col(re).alias("_r_end"),
        F.explode(F.sequence(first, last)).alias("_r_bin"))
    l = left.withColumn("_l_bin", lbin)
    cond = ((F.col(left_chrom) == F.col("_r_chrom")) & (F.col("_l_bin") == F.col("_r_bin"))
            & (F.col(ls) < F.col("_r_end")) & (F.col("_r_start") < F.col(le)))
    return l.join(r, cond, "left_semi").drop("_l_bin")
