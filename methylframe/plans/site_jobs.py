"""Jobs over the cohort's bedMethyl sites: tracks, methylC tables, region queries and replicate QC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.operators import correlation, intervals, qc, samples as sample_ops, tracks
from methylframe.plans.outputs import run_folder
from methylframe.sinks.files import read_regions, write_lines, write_position_index, write_sorted_text
from methylframe.sources.bedmethyl import sites_from_lines
from methylframe.sources.fasta import contigs
from methylframe.tables import read_table

TRACK_SCHEMA = "chrom string, start_pos bigint, end_pos bigint, value double"
METHYLC_SCHEMA = ("chrom string, start_pos bigint, end_pos bigint, context string, "
                  "methylation_level double, strand string, coverage bigint")


def load_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's sites table (bedMethyl rows with barcode, context and fraction)."""
    return sites_from_lines(read_table(spark, tables_dir, "bedmethyl_sites"))


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sample_sheet")


def experiment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiments of the sample sheet with the barcodes of their replicates."""
    return sample_ops.experiment_groups(_sheet(spark, tables_dir))


def pair_correlation(spark: SparkSession, tables_dir: str, barcode_a: str | None = None,
                     barcode_b: str | None = None, min_coverage: int = 10) -> DataFrame:
    """CpG methylation correlation of two samples (by default the two smallest barcodes)."""
    return correlation.pair_correlation(load_sites(spark, tables_dir), barcode_a, barcode_b, min_coverage)


def correlation_matrix_lines(long: DataFrame) -> DataFrame:
    """Text lines of one labelled, tab-separated matrix per experiment.

    Line 0 is the header (an empty corner cell, then the barcodes); each
    further line is a barcode followed by its row of r values (empty when
    undefined).  Columns: experiment, line_order, row_label, line.
    """
    cells = long.groupBy("experiment", "barcode_a").agg(
        F.array_sort(F.collect_list(F.struct("barcode_b", "pearson"))).alias("cells"))
    rows = cells.select(
        "experiment", F.lit(1).alias("line_order"), F.col("barcode_a").alias("row_label"),
        F.concat_ws("\t", F.col("barcode_a"),
                    F.concat_ws("\t", F.transform("cells", lambda c: F.coalesce(
                        c["pearson"].cast("string"), F.lit(""))))).alias("line"))
    header = long.groupBy("experiment").agg(F.array_sort(F.collect_set("barcode_b")).alias("labels")).select(
        "experiment", F.lit(0).alias("line_order"), F.lit("").alias("row_label"),
        F.concat_ws("\t", F.lit(""), F.concat_ws("\t", "labels")).alias("line"))
    return header.unionByName(rows)


def replicate_correlation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              min_coverage: int = 10) -> DataFrame:
    """Replicate correlation matrix of every experiment, in long form.

    Writes one tab-separated matrix per experiment, labelled by barcode, when
    an output folder is known; the returned rows are read back from the
    stored long table, so the work is done once.
    """
    long = correlation.replicate_correlation(load_sites(spark, tables_dir), _sheet(spark, tables_dir),
                                             min_coverage)
    return store_matrix(spark, long, "replicate_correlation", out_dir)


def store_matrix(spark: SparkSession, long: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    folder = run_folder(spark, job, out_dir)
    long.write.mode("errorifexists").parquet(f"{folder}/long")
    stored = spark.read.parquet(f"{folder}/long")
    write_lines(correlation_matrix_lines(stored), f"{folder}/matrix", ["experiment"], ["line_order", "row_label"], one_file=True)
    return stored


def run_replicate_correlation(spark: SparkSession, bedmethyl_paths, sheet_path: str, out_dir: str,
                              min_coverage: int = 10) -> DataFrame:
    """The same job started from bedMethyl files and a sample sheet CSV."""
    from methylframe.sources.bedmethyl import scan_bedmethyl
    from methylframe.sources.sample_sheet import scan_sample_sheet

    sites = scan_bedmethyl(spark, bedmethyl_paths)
    sheet = scan_sample_sheet(spark, sheet_path)
    long = correlation.replicate_correlation(sites, sheet, min_coverage)
    return store_matrix(spark, long, "replicate_correlation", out_dir)


def legacy_pair_correlation_qc(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named QC record of the replicate correlation of each two-replicate experiment.

    Writes one QC JSON file per experiment.
    """
    result = correlation.legacy_pair_correlation_qc(load_sites(spark, tables_dir), _sheet(spark, tables_dir))
    folder = run_folder(spark, "pair_correlation_qc", out_dir)
    result.write.mode("errorifexists").parquet(f"{folder}/records")
    stored = spark.read.parquet(f"{folder}/records")
    write_lines(stored.where(F.col("qc_json").isNotNull()).withColumnRenamed("qc_json", "line"),
                f"{folder}/json", ["experiment"], ["barcode_a"])
    return stored


def cohort_wide_correlation(spark: SparkSession, tables_dir: str, min_coverage: int = 10) -> DataFrame:
    """Correlation of every pair of samples in the cohort, across experiments."""
    return correlation.cohort_wide_correlation(load_sites(spark, tables_dir), min_coverage)


def methylc_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven-column methylC table of every sample, also written as one BED per sample."""
    return write_methylc(spark, tracks.methylc_table(load_sites(spark, tables_dir)), run_folder(spark, "methylc", out_dir))


def write_methylc(spark: SparkSession, methylc: DataFrame, folder: str) -> DataFrame:
    """Per-sample methylC BED, sorted by chrom as text then start, gzip-compressed, with a position index.

    Returns the rows from a stored copy, so that what follows doesn't start from the sites again.
    """
    methylc.write.mode("errorifexists").parquet(f"{folder}/table")
    stored = spark.read.schema(methylc.schema).parquet(f"{folder}/table")
    cols = ["chrom", "start_pos", "end_pos", "context", "methylation_level", "strand", "coverage"]
    write_sorted_text(stored, f"{folder}/methylc", ["barcode"], ["chrom", "start_pos", "end_pos", "strand", "context"],
                      cols)
    write_position_index(spark, f"{folder}/methylc", METHYLC_SCHEMA)
    return stored


def methylc_region_lookup(spark: SparkSession, tables_dir: str, regions: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows of all samples' methylC files that overlap a few regions, found through the files' position index."""
    if regions is None:
        regions = spark.createDataFrame([("chr7", 50_000, 150_000), ("chrX", 50_000, 150_000)], "chrom string, region_start bigint, region_end bigint")
    folder = run_folder(spark, "methylc_lookup", out_dir)
    write_methylc(spark, tracks.methylc_table(load_sites(spark, tables_dir)), folder)
    return read_regions(spark, f"{folder}/methylc", METHYLC_SCHEMA, regions).select(*tracks.METHYLC_COLUMNS, "region_start", "region_end")


def write_tracks(track_rows: DataFrame, folder: str) -> None:
    """One gzip bedGraph per sample and track, sorted by chrom as text then start."""
    write_sorted_text(track_rows, folder, ["barcode", "track"], ["chrom", "start_pos", "end_pos"],
                      ["chrom", "start_pos", "end_pos", "value"])


def methylc_coverage_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """methylC table per sample plus per-strand coverage tracks over all contexts.

    Returns the coverage track rows; writes the methylC files (with index) and
    the coverage_pos / coverage_neg bedGraphs.
    """
    folder = run_folder(spark, "methylc_coverage", out_dir)
    methylc = write_methylc(spark, tracks.methylc_table(load_sites(spark, tables_dir)), folder)
    coverage = tracks.coverage_tracks(methylc, by_strand=True)
    write_tracks(coverage, f"{folder}/coverage")
    return coverage


def cpg_coverage_track(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read coverage at every CpG site of each sample, both strands in one track."""
    methylc = tracks.methylc_table(load_sites(spark, tables_dir))
    coverage = tracks.coverage_tracks(methylc, contexts=["CG"], by_strand=False)
    folder = run_folder(spark, "cpg_coverage", out_dir)
    write_tracks(coverage, folder)
    return coverage


def signal_tracks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six strand- and context-specific methylation tracks per sample.

    Writes one sorted bedGraph per sample and track, and the tracks as a sorted
    Parquet table (the binary, indexed form: row groups carry min/max
    statistics for position lookups) with its zoom summaries.  An empty track
    has a file with a comment line only.
    """
    sites = load_sites(spark, tables_dir)
    signal = tracks.context_signal_tracks(sites)
    folder = run_folder(spark, "signal_tracks", out_dir)
    place = ["barcode", "track", "chrom", "start_pos"]
    signal.repartitionByRange(*place).sortWithinPartitions(*place).write.mode("errorifexists").partitionBy("barcode", "track").parquet(f"{folder}/binary")
    result = spark.read.schema(signal.schema).parquet(f"{folder}/binary").select(*signal.columns)
    write_tracks(result, f"{folder}/bedgraph")
    tracks.track_summaries(result).write.mode("errorifexists").parquet(f"{folder}/zoom")
    six = F.array(*[F.lit(f"{c}_{s}") for c in ("cpg", "chg", "chh") for s in ("pos", "neg")])
    expected = sites.select("barcode").distinct().select("barcode", F.explode(six).alias("track"))
    counts = result.groupBy("barcode", "track").count()
    expected.join(counts, ["barcode", "track"], "left").select(
        "barcode", "track", F.coalesce("count", F.lit(0)).alias("n_rows")
    ).write.mode("errorifexists").parquet(f"{folder}/manifest")
    empty = spark.read.schema("barcode string, track string, n_rows bigint").parquet(f"{folder}/manifest").where("n_rows = 0")
    empty.select("barcode", "track", F.lit("# no sites").alias("line")).write.mode("append").partitionBy("barcode", "track").option(
        "compression", "gzip").text(f"{folder}/bedgraph")
    return result


def strand_methylation_tracks(spark: SparkSession, tables_dir: str, strand_specific: bool = True) -> DataFrame:
    """Methylation over all contexts as pos/neg tracks per sample (or one track)."""
    return tracks.strand_methylation_tracks(load_sites(spark, tables_dir), strand_specific)


def coverage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile coverage per sample and context."""
    return qc.coverage_quantiles(load_sites(spark, tables_dir))


def default_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions [20000 i, 20000 i + 5000) clipped to each contig of the genome."""
    return intervals.tiled_regions(contigs(read_table(spark, tables_dir, "genome_lines")))


def query_regions(spark: SparkSession, tables_dir: str, regions: DataFrame | None = None) -> DataFrame:
    """Site rows with every region they overlap."""
    regions = regions if regions is not None else default_regions(spark, tables_dir)
    return intervals.query_regions(load_sites(spark, tables_dir), regions)


def region_methylation_levels(spark: SparkSession, tables_dir: str, regions: DataFrame | None = None,
                              min_coverage: int = 10) -> DataFrame:
    """Mean and coverage-weighted CpG methylation per sample and region."""
    regions = regions if regions is not None else default_regions(spark, tables_dir)
    return intervals.region_methylation_levels(load_sites(spark, tables_dir), regions, min_coverage)


def region_methylation_levels_strandless(spark: SparkSession, tables_dir: str, regions: DataFrame | None = None,
                                         min_coverage: int = 10) -> DataFrame:
    """CpG methylation per sample and region, with both strands of each CpG combined first."""
    regions = regions if regions is not None else default_regions(spark, tables_dir)
    return intervals.strandless_region_levels(load_sites(spark, tables_dir), regions, min_coverage)


def validate_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal-track rows breaking a track converter's rules, with the rule."""
    signal = tracks.context_signal_tracks(load_sites(spark, tables_dir))
    return tracks.validate_tracks(signal, contigs(read_table(spark, tables_dir, "genome_lines")))


def track_summaries(spark: SparkSession, tables_dir: str, bin_sizes=(1000, 10000)) -> DataFrame:
    """Zoom-level bin summaries of the signal tracks."""
    return tracks.track_summaries(tracks.context_signal_tracks(load_sites(spark, tables_dir)), bin_sizes)
