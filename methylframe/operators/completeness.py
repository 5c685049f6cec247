"""Which outputs a cohort run owes for each sample of the sheet, and which of them are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylframe.functions.paths import CONTEXT_ENDINGS, basename
from methylframe.operators.calling import pool_of

MAPPING, CALLING, EXTRACTION = "mapping", "calling", "extraction"
OUTPUT_KEY = ["barcode", "stage", "output"]


def expected_outputs(samples: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every output of every distinct barcode: alignments and report, calls for each contig group, and three site files."""
    fixed = [(MAPPING, "alignments"), (MAPPING, "report"), *((EXTRACTION, code) for _, _, code in CONTEXT_ENDINGS)]
    groups = contigs.select(pool_of(F.col("chrom")).alias("pool")).agg(F.collect_set("pool").alias("pools"))  # 25 names at most
    outputs = F.concat(F.array(*(F.struct(F.lit(s).alias("stage"), F.lit(o).alias("output")) for s, o in fixed)),
                       F.transform("pools", lambda pool: F.struct(F.lit(CALLING).alias("stage"), pool.alias("output"))))
    one = groups.select(outputs.alias("outputs"), F.lit(1).alias("_one"))
    barcodes = samples.select("barcode").distinct().withColumn("_one", F.lit(1))
    return barcodes.join(one, "_one").select("barcode", F.explode("outputs").alias("o")).select("barcode", "o.*")


def stored_outputs(alignments: DataFrame, reports: DataFrame, calls: DataFrame, site_files: DataFrame) -> DataFrame:
    """The outputs that stored tables hold at least one row of.

    ``site_files`` has the bedMethyl rows' ``file_path``; a file counts for the
    barcode before its ``_cpg.bed.gz``, ``_chg.bed.gz`` or ``_chh.bed.gz``.
    """
    name = basename(F.col("file_path"))
    sites = site_files.select("file_path").distinct().select(F.explode(F.array(*(
        F.when(name.endswith(ending), F.struct(F.substring(name, F.lit(1), F.length(name) - len(ending)).alias("barcode"),
                                               F.lit(EXTRACTION).alias("stage"), F.lit(code).alias("output")))
        for ending, _, code in CONTEXT_ENDINGS))).alias("o")).where("o is not null").select("o.*")
    return (alignments.select("barcode", F.lit(MAPPING).alias("stage"), F.lit("alignments").alias("output"))
            .unionByName(reports.select("barcode", F.lit(MAPPING).alias("stage"), F.lit("report").alias("output")))
            .unionByName(calls.select("barcode", F.lit(CALLING).alias("stage"), pool_of(F.col("chrom")).alias("output")))
            .distinct().unionByName(sites))


def missing_outputs(expected: DataFrame, finished: DataFrame) -> DataFrame:
    """Expected outputs that aren't finished."""
    return expected.join(finished, OUTPUT_KEY, "left_anti").select(*OUTPUT_KEY)
