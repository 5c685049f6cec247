"""Jobs from reads to alignments: placements, paired records and the whole mapping run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylframe.operators import alignments as aln
from methylframe.operators import mapping, qc
from methylframe.operators.genome import bisulfite_seeds
from methylframe.plans.alignment_jobs import write_alignment_files
from methylframe.plans.outputs import run_folder
from methylframe.session import stored
from methylframe.sources.checksums import write_md5_sidecars
from methylframe.sources.fasta import scan_fasta
from methylframe.sources.fastq import scan_fastq
from methylframe.tables import read_table


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's read pairs with their ids, stored because mapping reads them several times."""
    pairs = scan_fastq(read_table(spark, tables_dir, "fastq_records"), read_table(spark, tables_dir, "sample_sheet"))
    return stored(mapping.with_read_id(pairs))


def placements(pairs: DataFrame, genome_lines: DataFrame) -> DataFrame:
    """All acceptable placements of read pairs on a genome given as FASTA lines."""
    tiles = stored(scan_fasta(genome_lines))
    return mapping.align_reads(pairs, bisulfite_seeds(tiles), tiles)


def align_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every acceptable placement of every read of the cohort."""
    pairs = read_pairs(spark, tables_dir)
    found = placements(pairs, read_table(spark, tables_dir, "genome_lines"))
    names = pairs.select(*mapping.READ_KEY, "dataset", "qname").distinct()
    return found.join(names, mapping.READ_KEY).select(
        "barcode", "dataset", "qname", "mate", "conversion", "chrom", "start_pos", "end_pos", "mismatches")


def pair_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alignment record for every read of the cohort; unplaced reads are kept as unmapped."""
    pairs = read_pairs(spark, tables_dir)
    return mapping.pair_mates(pairs, placements(pairs, read_table(spark, tables_dir, "genome_lines")))


def read_mapping_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map all samples and write their alignments, checksums and mapping report; returns the report.

    Read names are cleaned and read groups attached.  Alignments are written
    in coordinate order as Parquet and as SAM text, each text file with an
    ``.md5`` file beside it.
    """
    samples = read_table(spark, tables_dir, "sample_sheet")
    records = aln.clean_read_names(pair_mates(spark, tables_dir))
    tagged = aln.tag_read_groups(records, samples).select(*aln.SAM_COLUMNS)
    folder = run_folder(spark, "mapping", out_dir)
    written = write_alignment_files(stored(tagged), read_table(spark, tables_dir, "genome_lines"), samples, folder)
    write_md5_sidecars(spark, f"{folder}/sam", f"{folder}/checksums")
    qc.mapping_report(written, samples).write.mode("errorifexists").parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")
