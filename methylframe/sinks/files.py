"""Sorted per-sample text files (BED, bedGraph, methylC, bedMethyl, TSV, JSON).

Files are written by the executors, never through the driver.  Sorted
output uses a range partitioning on (sample, sort keys): a sample that holds
a large share of the rows is spread over many tasks, and its part files,
read in name order, form one sorted file.
"""

from __future__ import annotations

import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylframe.operators.intervals import overlap_join
from methylframe.sources.checksums import opened_path
from methylframe.sources.text_lines import decoded_path


def write_sorted_text(df: DataFrame, path: str, partition_by, order_by, columns, header: bool = False,
                      compression: str | None = "gzip", sep: str = "\t") -> None:
    """Write ``columns`` as delimited text, one folder per ``partition_by`` value, sorted by ``order_by``.

    With ``header`` every part starts with one header line of column names,
    as readers that always skip a first line expect.
    """
    partition_by = list(partition_by)
    order_by = list(order_by)
    ranged = df.select(*partition_by, *columns).repartitionByRange(*[F.col(c) for c in partition_by + order_by])
    ordered = ranged.sortWithinPartitions(*partition_by, *order_by)
    writer = ordered.write.mode("errorifexists").partitionBy(*partition_by).options(
        sep=sep, header=header, quote="", nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_position_index(spark, path: str, schema, partition_cols=("barcode",)) -> DataFrame:
    """Index written interval files by position: per file and chrom, the first start and last end.

    The index lets a region query open only the parts that can hold it, the
    role tabix and CSI indexes play for single files.  Returns the index.
    """
    written = read_interval_text(spark, path, schema, partition_cols)
    index = written.groupBy(F.col("_metadata.file_path").alias("file_path"), *partition_cols, "chrom").agg(
        F.min("start_pos").alias("first_start"), F.max("end_pos").alias("last_end"),
        F.count(F.lit(1)).alias("n_rows"))
    index.write.mode("errorifexists").parquet(path.rstrip("/") + "_index")
    return spark.read.parquet(path.rstrip("/") + "_index")


def read_interval_text(spark, path: str, schema: str, partition_cols=("barcode",), files=None) -> DataFrame:
    """What ``write_sorted_text`` wrote to ``path``, or only some of its ``files``."""
    names = ", ".join(f"{c} string" for c in partition_cols)
    return spark.read.schema(f"{schema}, {names}").options(sep="\t", quote="", basePath=path).csv(files or path)


def read_regions(spark, path: str, schema: str, regions: DataFrame, partition_cols=("barcode",)) -> DataFrame:
    """Rows of indexed interval files beside each region (chrom, region_start, region_end) that they overlap.

    Only files that can hold a region are opened.  Their names come to Spark's
    driver, so regions should be few; many regions are better joined with the
    whole table.
    """
    regions = regions.distinct()
    spans = spark.read.parquet(path.rstrip("/") + "_index")
    near = (F.col("first_start") < F.col("region_end")) & (F.col("region_start") < F.col("last_end"))
    found = spans.join(F.broadcast(regions), "chrom").where(near).select(decoded_path("file_path").alias("file_path")).distinct()
    files = [row.file_path for row in found.collect()]
    rows = read_interval_text(spark, path, schema, partition_cols, files) if files else spark.createDataFrame([], f"{schema}, {', '.join(f'{c} string' for c in partition_cols)}")
    return overlap_join(rows, regions)


def _folder_name(column: str, value: str | None) -> str:
    """The folder of a value, named as Spark names partitions."""
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", value or "")
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _written_folders(batches, path: str):
    """Write sorted lines, one file for each folder; opening and committing so many with Spark's writer takes far longer."""
    rows = ((tuple(map(_folder_name, batch.schema.names, row[:-1])), row[-1]) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for names, lines in itertools.groupby(rows, lambda row: row[0]):
        folder = "/".join([path, *names])
        system, inner = opened_path(folder)
        system.create_dir(inner, recursive=True)
        with system.open_output_stream(f"{inner}/part-00000.txt", compression=None) as out:
            out.write("".join(f"{line or ''}\n" for _, line in lines).encode())
        yield pa.RecordBatch.from_arrays([pa.array([folder])], names=["folder"])


def write_lines(df: DataFrame, path: str, partition_by, order_by, line_col: str = "line", one_file: bool = False) -> None:
    """Write one text line per row, one folder per ``partition_by`` value, in ``order_by`` order.

    A folder may hold several parts, which follow each other in name order.
    With ``one_file`` each folder holds one; that is for small outputs, of which
    there may be very many.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    rows = df.select(*partition_by, *order_by, line_col)
    dealt = rows.repartition(*partition_by) if one_file else rows.repartitionByRange(*partition_by, *order_by)
    ordered = dealt.sortWithinPartitions(*partition_by, *order_by).select(*partition_by, line_col)
    if one_file:
        ordered.mapInArrow(lambda batches: _written_folders(batches, path), "folder string").count()
        return
    ordered.write.mode("errorifexists").partitionBy(*partition_by).text(path)


def write_sheet(sheet: DataFrame, path: str, partition_by=()) -> None:
    """Write a sample sheet as CSV that ``read_sample_sheet_csv`` reads back unchanged."""
    sheet.write.mode("errorifexists").partitionBy(*partition_by).options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
