"""Jobs over the cohort's alignment records: cleaning, sorting, filtering, pileup, QC and SAM output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.operators import alignments as aln
from methylframe.operators import pileup as pile
from methylframe.operators import qc
from methylframe.plans.outputs import run_folder
from methylframe.sinks.files import write_lines
from methylframe.sources.record_files import SAM_HEADER, data_lines
from methylframe.sources.fasta import contig_headers, contigs, scan_fasta
from methylframe.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alignments")


def _genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genome_lines")


def scan_sam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed alignment columns with 0-based coordinates, tag map, NM and bisulfite strand."""
    return aln.scan_sam(_records(spark, tables_dir))


def clean_read_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's read name beside its cleaned form."""
    recs = _records(spark, tables_dir).select("barcode", "flag", "qname")
    return aln.clean_read_names(recs.withColumn("clean_qname", F.col("qname")), "clean_qname")


def tag_read_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records with their sample's read group attached; writes one @RG header line for each sample."""
    recs = _records(spark, tables_dir).select("barcode", "qname", "flag", "tags")
    samples = read_table(spark, tables_dir, "sample_sheet")
    write_lines(aln.read_group_header(samples), run_folder(spark, "read_groups", out_dir), ["barcode"], [], one_file=True)
    tagged = aln.tag_read_groups(recs, samples)
    return tagged.select("barcode", "qname", "flag", "rg_id", "rg_pu", "rg_bc", "rg_sm", "tags")


def coordinate_sort(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each sample's records in coordinate order; returns their places in it."""
    written = write_sorted_records(_records(spark, tables_dir), _genome(spark, tables_dir), run_folder(spark, "sorted_alignments", out_dir))
    return written.select("barcode", "qname", "flag", "rname", "pos", F.col("line_index").alias("sort_index"))


def filter_alignments(spark: SparkSession, tables_dir: str, mapq_threshold: int = 10,
                      keep_improper_pairs: bool = False) -> DataFrame:
    """Records usable for calling."""
    return aln.filter_alignments(_records(spark, tables_dir), mapq_threshold, keep_improper_pairs).select(
        *aln.SAM_COLUMNS)


def restrict_to_regions(spark: SparkSession, tables_dir: str, include=None, regions: DataFrame | None = None
                        ) -> DataFrame:
    """Records overlapping the listed regions (by default the first half of every contig)."""
    if regions is None:
        regions = aln.half_contig_regions(contigs(_genome(spark, tables_dir)))
    return aln.restrict_to_regions(_records(spark, tables_dir), regions, include).select(*aln.SAM_COLUMNS)


def usable_records(spark: SparkSession, tables_dir: str, keep_duplicates: bool = False) -> DataFrame:
    """Filtered records with PCR duplicates removed: the input of base counting."""
    kept = aln.filter_alignments(_records(spark, tables_dir))
    return aln.drop_duplicate_fragments(kept, keep_duplicates)


def drop_duplicate_fragments(spark: SparkSession, tables_dir: str, keep_duplicates: bool = False) -> DataFrame:
    """Usable records, one fragment per position and bisulfite strand."""
    return usable_records(spark, tables_dir, keep_duplicates).select(*aln.SAM_COLUMNS)


def aligned_bases(spark: SparkSession, tables_dir: str, left_trim: int = 5, right_trim: int = 0,
                  qual_threshold: int = 13) -> DataFrame:
    """One row per aligned base of the usable records."""
    return pile.aligned_bases(usable_records(spark, tables_dir), left_trim, right_trim, qual_threshold)


def pileup(spark: SparkSession, tables_dir: str, tile: int = 4096) -> DataFrame:
    """Per-position base counts by bisulfite strand with the reference base."""
    return pile.reads_pileup(usable_records(spark, tables_dir), scan_fasta(_genome(spark, tables_dir), tile))


def alignment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample alignment summary."""
    return qc.alignment_stats(_records(spark, tables_dir))


def mapping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping classes per sample, per dataset and overall."""
    return qc.mapping_report(_records(spark, tables_dir), read_table(spark, tables_dir, "sample_sheet"))


def alignment_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample distributions behind the mapping report's plots."""
    return qc.alignment_histograms(_records(spark, tables_dir))


def mapping_qc(records: DataFrame, genome_contigs: DataFrame, reports: DataFrame) -> DataFrame:
    """Mapped reads, average length and coverage per sample, merged into its QC report."""
    summary = qc.average_coverage(qc.read_length_summary(records), genome_contigs)
    sections = F.to_json(F.struct(
        F.struct(F.col("reads_mapped").alias("reads mapped"),
                 F.col("average_length").alias("average length")).alias("samtools_stats"),
        F.struct(F.col("average_coverage").alias("average_coverage")).alias("average_coverage"),
    ))
    merged = qc.merge_qc(reports, summary.withColumn("sections", sections))
    return merged.select("barcode", "reads_mapped", "average_length", "genome_size", "average_coverage", "report")


def mapping_qc_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mapping QC per sample; writes each sample's merged QC JSON."""
    result = mapping_qc(_records(spark, tables_dir), contigs(_genome(spark, tables_dir)),
                        read_table(spark, tables_dir, "qc_reports"))
    folder = run_folder(spark, "mapping_qc", out_dir)
    result.write.mode("errorifexists").parquet(f"{folder}/summary")
    stored = spark.read.parquet(f"{folder}/summary")
    write_lines(stored.where(F.col("report").isNotNull()).withColumnRenamed("report", "line"),
                f"{folder}/qc_json", ["barcode"], [])
    return stored


def sam_lines(records: DataFrame) -> DataFrame:
    """The SAM text line of every record (tags appended only when not empty)."""
    fields = [F.col(c).cast("string") for c in
              ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")]
    body = F.concat_ws("\t", *fields)
    return records.withColumn("line", F.when(F.col("tags") == "", body).otherwise(
        F.concat(body, F.lit("\t"), F.col("tags"))))


def sam_header(genome_contigs: DataFrame, samples: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Header lines per sample: @HD (coordinate order), one @SQ per contig, the sample's @RG.

    Columns: barcode, header_order, line.
    """
    hd = barcodes.select("barcode", F.lit(-1).alias("header_order"), F.lit("@HD\tVN:1.6\tSO:coordinate").alias("line"))
    sq_lines = genome_contigs.select(
        F.col("contig_rank").alias("header_order"),
        F.concat(F.lit("@SQ\tSN:"), F.col("chrom"), F.lit("\tLN:"), F.col("length").cast("string")).alias("line"),
        F.lit(1).alias("_one"))
    sq = barcodes.withColumn("_one", F.lit(1)).join(sq_lines, "_one").drop("_one")
    rg = aln.read_group_header(samples).join(barcodes, "barcode", "left_semi").select(
        "barcode", F.lit(1 << 30).alias("header_order"), "line")
    return hd.unionByName(sq).unionByName(rg)


def write_sorted_records(records: DataFrame, genome_lines: DataFrame, folder: str) -> DataFrame:
    """Write records as Parquet, partitioned by sample and in coordinate order; returns them with their ``line_index``."""
    rows = aln.coordinate_sort(records, contig_headers(genome_lines)).withColumnRenamed("sort_index", "line_index").select(
        *aln.SAM_COLUMNS, "line_index")
    rows.repartitionByRange("barcode", "line_index").sortWithinPartitions(
        "barcode", "line_index").write.mode("errorifexists").partitionBy("barcode").parquet(folder)
    return records.sparkSession.read.schema(rows.schema).parquet(folder)


def write_alignment_files(records: DataFrame, genome_lines: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Write coordinate-sorted records per sample as Parquet and as SAM text with header; returns the sorted records."""
    stored = write_sorted_records(records, genome_lines, f"{folder}/parquet")
    header = sam_header(contigs(genome_lines), samples, stored.select("barcode").distinct())
    text = header.select("barcode", F.lit(0).alias("kind"), F.col("header_order").cast("bigint").alias("idx"), "line") \
        .unionByName(sam_lines(stored).select("barcode", F.lit(1).alias("kind"), F.col("line_index").alias("idx"),
                                               "line"))
    write_lines(text, f"{folder}/sam", ["barcode"], ["kind", "idx"])
    return stored


def write_alignments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinate-sorted alignments per sample as SAM text (with header) and as Parquet.

    Returns the text files' data lines: barcode, line and line_index (the
    line's place among its sample's data lines).
    """
    folder = run_folder(spark, "alignments", out_dir)
    write_alignment_files(_records(spark, tables_dir), _genome(spark, tables_dir), read_table(spark, tables_dir, "sample_sheet"), folder)
    return data_lines(spark, f"{folder}/sam", SAM_HEADER)
