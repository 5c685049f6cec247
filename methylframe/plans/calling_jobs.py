"""Jobs over genotype calls: typing stored calls, extraction, reports, merging and VCF output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.functions.ordinal import ordinal_within
from methylframe.operators import calling
from methylframe.operators import pileup as pile
from methylframe.plans.alignment_jobs import usable_records
from methylframe.plans.outputs import run_folder
from methylframe.sinks.files import write_lines, write_sorted_text
from methylframe.sources.checksums import write_md5_sidecars
from methylframe.sources.record_files import VCF_HEADER, data_lines
from methylframe.sources.fasta import contig_headers, contigs, scan_fasta
from methylframe.tables import read_table


def _raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genotype_calls")


def typed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored calls as typed columns."""
    return calling.scan_vcf(_raw_calls(spark, tables_dir))


def scan_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed calls from stored VCF fields."""
    return typed_calls(spark, tables_dir)


def _distinct_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Identical records count once; deduplicate on the raw fields, then type them.
    return calling.scan_vcf(_raw_calls(spark, tables_dir).dropDuplicates())


def cytosine_sites(spark: SparkSession, tables_dir: str, phred_threshold: int = 10) -> DataFrame:
    """Confident cytosines with context and read counts."""
    return calling.cytosine_sites(_distinct_typed(spark, tables_dir), phred_threshold)


def cpg_report(spark: SparkSession, tables_dir: str, strand_specific: bool = True) -> DataFrame:
    """CpG methylation counts per sample."""
    return calling.cpg_report(cytosine_sites(spark, tables_dir), strand_specific)


def non_cpg_report(spark: SparkSession, tables_dir: str, min_unconverted: int = 1) -> DataFrame:
    """CHG and CHH methylation counts per sample."""
    return calling.non_cpg_report(cytosine_sites(spark, tables_dir), min_unconverted)


def to_bedmethyl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bedMethyl rows of every cytosine site."""
    return calling.to_bedmethyl(calling.cytosine_calls(_distinct_typed(spark, tables_dir)))


EXTRACTION_COLUMNS = ["barcode", "context", "chrom", "start_pos", "end_pos", "strand", "coverage", "methylation_pct",
                      "sample_genotype", "quality_score"]

BEDMETHYL_FILE_COLUMNS = ["chrom", "start_pos", "end_pos", "name", "score", "strand", "thick_start", "thick_end",
                          "color", "coverage", "methylation_pct", "ref_genotype", "sample_genotype", "quality_score"]


def extract_methylation(spark: SparkSession, calls: DataFrame, out_dir: str | None = None,
                        phred_threshold: int = 10) -> DataFrame:
    """Reports, bedMethyl files and strand tracks from typed calls (stored or freshly called).

    Writes CpG and non-CpG reports, three bedMethyl files per sample (each part
    starting with a header line, as ``scan_bedmethyl`` reads them), pos / neg
    tracks and an MD5 sidecar manifest of every written file.  Returns the
    bedMethyl rows.
    """
    cyt = calling.cytosine_calls(calls, phred_threshold)
    folder = run_folder(spark, "extraction", out_dir)
    cyt.write.mode("errorifexists").parquet(f"{folder}/cytosines")
    stored = spark.read.parquet(f"{folder}/cytosines")
    beds = calling.to_bedmethyl(stored)
    write_sorted_text(calling.cpg_report(stored), f"{folder}/cpg_report", ["barcode"], ["chrom", "start_pos", "strand"],
                      ["chrom", "start_pos", "strand", "unconverted", "converted", "methylation_level"], header=True)
    write_sorted_text(calling.non_cpg_report(stored), f"{folder}/non_cpg_report", ["barcode"],
                      ["chrom", "start_pos", "strand"],
                      ["chrom", "start_pos", "strand", "context", "unconverted", "converted", "methylation_level"],
                      header=True)
    code = F.when(F.col("context") == "CG", F.lit("cpg")).otherwise(F.lower("context"))
    named = beds.withColumn("file", F.concat("barcode", F.lit("_"), code, F.lit(".bed.gz")))
    write_sorted_text(named, f"{folder}/bedmethyl", ["file"], ["chrom", "start_pos", "strand"],
                      BEDMETHYL_FILE_COLUMNS, header=True)
    write_sorted_text(calling.strand_tracks_from_bedmethyl(beds), f"{folder}/tracks", ["barcode", "track"],
                      ["chrom", "start_pos", "end_pos"], ["chrom", "start_pos", "end_pos", "value"])
    write_md5_sidecars(spark, folder)
    return beds.select(*EXTRACTION_COLUMNS)


def methylation_extraction(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           phred_threshold: int = 10) -> DataFrame:
    """Extraction from the stored calls."""
    return extract_methylation(spark, _distinct_typed(spark, tables_dir), out_dir, phred_threshold)


def conversion_rate(spark: SparkSession, tables_dir: str, control: str = "ctl_phage") -> DataFrame:
    """Bisulfite conversion efficiency per sample on the unmethylated control contig."""
    return calling.conversion_rate(_distinct_typed(spark, tables_dir), control)


def calling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, variants and means per sample and contig group."""
    return calling.calling_report(_distinct_typed(spark, tables_dir))


def merge_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's calls in merged order (group name, then contig rank and position)."""
    merged = calling.merge_calls(_raw_calls(spark, tables_dir),
                                 contig_headers(read_table(spark, tables_dir, "genome_lines")))
    return merged.select("barcode", "pool", "chrom", "pos", "sample", "merge_index")


def _qual_text(q) -> F.Column:
    text = q.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    return F.when(q.isNull(), F.lit(".")).when(text.contains("E"), text).otherwise(plain)


def vcf_lines(records: DataFrame) -> DataFrame:
    """The VCF data line of every stored call."""
    return records.withColumn("line", F.concat_ws(
        "\t", "chrom", F.col("pos").cast("string"), "id", "ref", "alt", _qual_text(F.col("qual")), "filter", "info",
        "format", "sample"))


def write_calls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sample's calls as a sorted VCF (with header) and as Parquet partitioned by sample.

    Returns the text files' data lines: barcode, line and line_index (the
    line's place among its sample's data lines).
    """
    genome = read_table(spark, tables_dir, "genome_lines")
    raw = _raw_calls(spark, tables_dir)
    ranks = contig_headers(genome).select("chrom", "contig_rank")
    keyed = raw.join(ranks, "chrom", "left").withColumns({
        "_rank": F.coalesce(F.col("contig_rank"), F.lit(1 << 30)), "_bin": F.floor(F.col("pos") / (1 << 20))})
    numbered = ordinal_within(keyed, ["barcode"], ["_rank", "chrom", "_bin"], "pos", "line_index").drop(
        "_rank", "_bin", "contig_rank")
    folder = run_folder(spark, "calls", out_dir)
    numbered.repartitionByRange("barcode", "line_index").sortWithinPartitions("barcode", "line_index") \
        .write.mode("errorifexists").partitionBy("barcode").parquet(f"{folder}/parquet")
    stored = spark.read.schema(numbered.schema).parquet(f"{folder}/parquet")
    header = vcf_header(stored, contigs(genome))
    text = header.select("barcode", F.lit(0).alias("kind"), F.col("idx").cast("bigint").alias("idx"), "line") \
        .unionByName(vcf_lines(stored).select("barcode", F.lit(1).alias("kind"), F.col("line_index").alias("idx"),
                                              "line"))
    write_lines(text, f"{folder}/vcf", ["barcode"], ["kind", "idx"])
    return data_lines(spark, f"{folder}/vcf", VCF_HEADER)


def vcf_header(calls: DataFrame, genome_contigs: DataFrame) -> DataFrame:
    """Header lines per sample: file format, FORMAT keys used, contigs with lengths, column line.

    Columns: barcode, idx, line.
    """
    keys = calls.select("barcode", F.explode(F.split("format", ":")).alias("key")).distinct()
    fmt = keys.select("barcode", F.lit(1).alias("idx0"), F.col("key").alias("sub"),
                      F.concat(F.lit("##FORMAT=<ID="), "key", F.lit(',Number=.,Type=String,Description="'),
                               "key", F.lit('">')).alias("line"))
    barcodes = calls.select("barcode").distinct()
    contig_lines = genome_contigs.select(
        F.lit(1).alias("_one"), F.col("contig_rank").alias("rank"),
        F.concat(F.lit("##contig=<ID="), "chrom", F.lit(",length="), F.col("length").cast("string"), F.lit(">"))
        .alias("line"))
    ctg = barcodes.withColumn("_one", F.lit(1)).join(contig_lines, "_one").select(
        "barcode", F.lit(2).alias("idx0"), F.lpad(F.col("rank").cast("string"), 10, "0").alias("sub"), "line")
    first = barcodes.select("barcode", F.lit(0).alias("idx0"), F.lit("").alias("sub"),
                            F.lit("##fileformat=VCFv4.2").alias("line"))
    last = barcodes.select("barcode", F.lit(3).alias("idx0"), F.lit("").alias("sub"), F.concat_ws(
        "\t", F.lit("#CHROM"), F.lit("POS"), F.lit("ID"), F.lit("REF"), F.lit("ALT"), F.lit("QUAL"), F.lit("FILTER"),
        F.lit("INFO"), F.lit("FORMAT"), F.col("barcode")).alias("line"))
    allh = first.unionByName(fmt).unionByName(ctg).unionByName(last)
    from pyspark.sql import Window

    return allh.select("barcode", "line", F.row_number().over(
        Window.partitionBy("barcode").orderBy("idx0", "sub")).alias("idx"))


def call_genotypes(spark: SparkSession, tables_dir: str, conversion=(0.01, 0.05), reference_bias: float = 2.0,
                   haploid: bool = False) -> DataFrame:
    """Genotype and methylation calls from the usable alignments' base counts."""
    tiles = scan_fasta(read_table(spark, tables_dir, "genome_lines"))
    return calling.call_reads(usable_records(spark, tables_dir), tiles, conversion, reference_bias, haploid)


def scatter_gather_calling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls for every sample and contig group in one plan, then each sample's groups in merged order.

    Spark calls the regions of all samples in parallel and stores them; the
    gather is the merge order, with ``pool`` and ``merge_index`` added.
    """
    place = f"{run_folder(spark, 'called')}/calls"
    call_genotypes(spark, tables_dir).withColumn("_at", F.monotonically_increasing_id()).write.parquet(place)
    ranks = contig_headers(read_table(spark, tables_dir, "genome_lines"))
    return calling.merge_regions(spark.read.parquet(place), ranks, pile.region_of(F.col("start_pos")))
