"""Variants over the whole cohort, from typed calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_variant_table(calls: DataFrame) -> DataFrame:
    """One row per variant with the number of samples that carry it, of those called at its position.

    Only passed calls with a genotype count, and repeated ones count once.  A C
    read as T, or a G as A, may be bisulfite conversion: such variants are flagged.
    """
    place = ["chrom", "start_pos"]
    counting = calls.where((F.col("filter") == "PASS") & F.col("genotype").isNotNull()).withColumn("alt", F.explode(F.split("alt", ",")))
    by_sample = counting.groupBy(*place, "barcode", "ref", "alt").agg(F.max(F.col("genotype").contains(F.col("alt"))).alias("carries"),
                                                                     F.max(F.col("genotype") == F.repeat("alt", F.lit(2))).alias("twice"))
    called = by_sample.select(*place, "barcode").distinct().groupBy(*place).agg(F.count("*").alias("called"))
    variants = by_sample.where(F.col("carries") & (F.col("alt") != ".")).groupBy(*place, "ref", "alt").agg(
        F.count("*").alias("carriers"), F.count_if("twice").alias("homozygous"))
    mimics = ((F.col("ref") == "C") & (F.col("alt") == "T")) | ((F.col("ref") == "G") & (F.col("alt") == "A"))
    return variants.join(called, place).select(*place, "ref", "alt", "carriers", "homozygous", "called",
                                               (F.col("carriers") / F.col("called")).alias("carrier_share"), mimics.alias("mimics_conversion"))
