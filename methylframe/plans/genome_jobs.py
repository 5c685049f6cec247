"""Genome jobs: tiles, contig groups, control contigs, the index build, seeds and header tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.operators import genome as gen
from methylframe.plans.outputs import run_folder
from methylframe.session import stored
from methylframe.sinks.files import write_lines
from methylframe.sources.fasta import contigs, contigs_of_tiles, scan_fasta as fasta_tiles
from methylframe.tables import read_table

# The assembly and spike-in files of a run, and the tags the dictionary carries by default.
MAIN_GENOME = "ref/asm_synthetic_v2.fa.gz"
EXTRA_GENOME = "ref/ctl_phage_spikein.fa"


def _genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genome_lines")


def scan_fasta(spark: SparkSession, tables_dir: str, tile: int = 4096) -> DataFrame:
    """Upper-cased genome tiles with contig ranks."""
    return fasta_tiles(_genome(spark, tables_dir), tile)


def contig_group_beds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calling groups as whole-contig intervals; writes one BED3 per sample and group, contigs in genome order."""
    cg = contigs(_genome(spark, tables_dir))
    groups = gen.contig_groups(cg)
    folder = run_folder(spark, "contig_groups", out_dir)
    samples = read_table(spark, tables_dir, "sample_sheet").groupBy("barcode").agg(F.lit(1).alias("_one"))
    line = F.concat_ws("\t", "chrom", "start_pos", "end_pos")
    ranked = groups.join(cg.select("chrom", "contig_rank"), "chrom").select("pool", "contig_rank", line.alias("line"), F.lit(1).alias("_one"))
    write_lines(samples.join(ranked, "_one"), folder, ["barcode", "pool"], ["contig_rank"], one_file=True)
    return groups


def add_control_contigs(spark: SparkSession, tables_dir: str, main: str = MAIN_GENOME, extra: str = EXTRA_GENOME,
                        control: str | None = None) -> DataFrame:
    """Assembly plus spike-in contigs with the unmethylated control flagged."""
    return gen.add_control_contigs(contigs(_genome(spark, tables_dir)), main, extra, control)


def sequence_dictionary(spark: SparkSession, tables_dir: str, assembly: str | None = "GRCh38",
                        species: str | None = "Homo_sapiens") -> DataFrame:
    genome = _genome(spark, tables_dir)
    tiles = stored(fasta_tiles(genome))
    return gen.sequence_dictionary(contigs_of_tiles(genome, tiles), tiles, assembly, species)


def genome_index_build(spark: SparkSession, tables_dir: str, assembly: str | None = "GRCh38",
                       species: str | None = "Homo_sapiens", out_dir: str | None = None) -> DataFrame:
    """Index the genome once: sizes, sequence dictionary, stored tiles and bisulfite seeds.

    Returns the dictionary rows.  Also writes the
    two-column sizes file, the dictionary as SAM header lines, the tiles and
    the seed table as Parquet.
    """
    genome = _genome(spark, tables_dir)
    folder = run_folder(spark, "genome_index", out_dir)
    fasta_tiles(genome).write.mode("errorifexists").parquet(f"{folder}/tiles")
    tiles = spark.read.parquet(f"{folder}/tiles")
    contigs_of_tiles(genome, tiles).write.mode("errorifexists").parquet(f"{folder}/contigs")
    cg = spark.read.parquet(f"{folder}/contigs")
    dictionary = gen.sequence_dictionary(cg, tiles, assembly, species)
    dictionary.write.mode("errorifexists").parquet(f"{folder}/dictionary")
    written = spark.read.parquet(f"{folder}/dictionary")
    sizes = written.select(F.lit("genome").alias("g"), "contig_rank",
                          F.concat_ws("\t", "chrom", F.col("length").cast("string")).alias("line"))
    write_lines(sizes, f"{folder}/sizes", ["g"], ["contig_rank"])
    sq = written.select(F.lit("genome").alias("g"), "contig_rank", F.concat_ws(
        "\t", F.lit("@SQ"), F.concat(F.lit("SN:"), "chrom"), F.concat(F.lit("LN:"), F.col("length").cast("string")),
        F.concat(F.lit("M5:"), "md5"), F.concat(F.lit("UR:file:"), "uri"),
        F.concat(F.lit("AS:"), "assembly"), F.concat(F.lit("SP:"), "species")).alias("line"))
    write_lines(sq, f"{folder}/dict", ["g"], ["contig_rank"])
    gen.bisulfite_seeds(tiles).write.mode("errorifexists").partitionBy("conversion").parquet(f"{folder}/seeds")
    return written


def bisulfite_seeds(spark: SparkSession, tables_dir: str, k: int = 20, stride: int = 4, max_count: int = 100
                    ) -> DataFrame:
    """The bisulfite seed table of the genome."""
    return gen.bisulfite_seeds(stored(fasta_tiles(_genome(spark, tables_dir))), k, stride, max_count)


def metadata_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig metadata lines built from the genome: name, LN, M5, UR, AS, SP; then a contig not in the genome."""
    dictionary = sequence_dictionary(spark, tables_dir)
    lines = dictionary.select(
        F.col("contig_rank").cast("bigint").alias("line_no"),
        F.concat_ws("\t", "chrom", F.concat(F.lit("LN:"), F.col("length").cast("string")),
                    F.concat(F.lit("M5:"), "md5"), F.concat(F.lit("UR:file:"), "uri"), F.lit("AS:GRCh38"),
                    F.lit("SP:Homo_sapiens")).alias("line"))
    extra = spark.range(1).select(F.lit(1 << 40).cast("bigint").alias("line_no"),
                                  F.lit("chrZZ\tLN:5").alias("line"))
    return lines.unionByName(extra)


def enrich_sequence_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header @SQ tags of every contig overwritten from the contig metadata lines."""
    cg = contigs(_genome(spark, tables_dir))
    header = cg.select("chrom", F.create_map(F.lit("SN"), F.col("chrom"), F.lit("LN"),
                                             F.col("length").cast("string")).alias("tags"))
    return gen.enrich_sequence_header(header, gen.parse_contig_metadata(metadata_lines(spark, tables_dir)))
