"""Incremental ingest of bedMethyl lines into the cohort sites table, exactly once.

New files of bedMethyl rows (Parquet, with their source ``file_path``) are
picked up as they arrive; each micro-batch is typed and appended to a sites
table partitioned by barcode and context.  The file sink and the query's
checkpoint together record which files and batches are committed, so a
restart resumes where it stopped without losing or repeating rows, and
late or out-of-order files are simply later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from methylframe.sources.bedmethyl import with_site_keys

INGEST_COLUMNS = ["barcode", "context", "chrom", "start_pos", "end_pos", "strand", "coverage", "methylation_pct",
                  "methylation_level"]


def typed_sites(lines: DataFrame) -> DataFrame:
    """Sites rows of the three context files, with barcode, context and fraction."""
    keyed = with_site_keys(lines)
    return keyed.where(F.col("context").isNotNull()).select(*INGEST_COLUMNS)


def start_sites_ingest(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                       glob: str = "*.parquet", available_now: bool = True):
    """Start the ingest stream from ``source_dir`` into ``table_dir``; returns the StreamingQuery."""
    lines = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", 64).parquet(source_dir))
    writer = (typed_sites(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .partitionBy("barcode", "context").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)


def read_sites_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested sites table (only committed batches are visible)."""
    stored = spark.read.parquet(table_dir).schema
    stored["barcode"].dataType = StringType()  # folder names of digits only would be read as numbers
    return spark.read.schema(stored).parquet(table_dir).select(*INGEST_COLUMNS)
