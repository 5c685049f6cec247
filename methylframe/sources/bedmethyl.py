"""bedMethyl sites: the central per-cytosine record of a methylation run.

Each sample has three tab-separated, gzip-compressed files named
``<barcode>_{cpg,chg,chh}.bed.gz``; the first line of every file is a header
and is skipped.  The scan reads all samples' files into one typed table and
derives the sample, the context and the methylation fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from methylframe.functions.paths import barcode_from_path, context_from_path
from methylframe.sources.text_lines import file_path

# The fourteen bedMethyl fields, in file order.
BEDMETHYL_SCHEMA = T.StructType([
    T.StructField("chrom", T.StringType()),
    T.StructField("start_pos", T.LongType()),
    T.StructField("end_pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("strand", T.StringType()),
    T.StructField("thick_start", T.LongType()),
    T.StructField("thick_end", T.LongType()),
    T.StructField("color", T.StringType()),
    T.StructField("coverage", T.LongType()),
    T.StructField("methylation_pct", T.DoubleType()),
    T.StructField("ref_genotype", T.StringType()),
    T.StructField("sample_genotype", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
])

BEDMETHYL_COLUMNS = [f.name for f in BEDMETHYL_SCHEMA.fields]

SITE_COLUMNS = ["barcode", "context"] + BEDMETHYL_COLUMNS + ["methylation_level"]


def with_site_keys(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add barcode, context and methylation_level to bedMethyl rows that carry their file path."""
    path = F.col(path_col)
    return df.withColumns({
        "barcode": barcode_from_path(path),
        "context": context_from_path(path),
        "methylation_level": F.col("methylation_pct") / 100.0,
    })


def sites_from_lines(lines: DataFrame) -> DataFrame:
    """Typed cohort sites from bedMethyl rows stored with their file path.

    Rows of files that are not one of the three context files are ignored.
    """
    keyed = with_site_keys(lines)
    return keyed.where(F.col("context").isNotNull()).select(*SITE_COLUMNS)


def scan_bedmethyl(spark: SparkSession, paths, header: bool = True) -> DataFrame:
    """Read bedMethyl files (plain or gzip) of the whole cohort into one sites table.

    The first line of every file is skipped (``header=True``), fields are
    typed by ``BEDMETHYL_SCHEMA`` and a line that does not parse fails the
    read.  Quotes are data, never delimiters.  Barcode and context come from
    each file's name.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.schema(BEDMETHYL_SCHEMA)
        .option("sep", "\t")
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("quote", "")
        .option("nullValue", "")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{bed,csv,gz}")  # checksum files may lie beside the data
        .csv(list(paths))
        # A large file may be a folder of parts: .../file=<barcode>_cpg.bed.gz/part-00000-...
        .withColumn("file_path", F.regexp_replace(file_path(), r"/file=([^/]*)/part-[^/]*$", "/$1"))
    )
    keyed = with_site_keys(raw)
    return keyed.select(*SITE_COLUMNS)
