"""The whole cohort run, from reads and genome to correlation matrices, and its restart.

Each stage covers many samples in one plan.  A write goes to a folder of its
own, and only when it has ended are its outputs entered in the run's record,
by sample and contig group.  Later stages read recorded outputs only.  So a run
may be stopped anywhere: what a stopped write left behind is never read, and a
restart computes the outputs that the record lacks or whose files are gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylframe.operators import alignments as aln
from methylframe.operators import calling, correlation, mapping, qc, tracks
from methylframe.operators.completeness import CALLING, EXTRACTION, MAPPING, OUTPUT_KEY, expected_outputs, missing_outputs, stored_outputs
from methylframe.operators.genome import bisulfite_seeds
from methylframe.plans.outputs import run_folder
from methylframe.plans.site_jobs import store_matrix, write_tracks
from methylframe.session import stored
from methylframe.sinks.files import write_sorted_text
from methylframe.sources.bedmethyl import BEDMETHYL_COLUMNS, BEDMETHYL_SCHEMA
from methylframe.sources.checksums import list_files
from methylframe.sources.fasta import contigs, scan_fasta
from methylframe.sources.fastq import scan_fastq
from methylframe.tables import read_table

STAGES = (MAPPING, CALLING, EXTRACTION)
RECORD_SCHEMA = "barcode string, stage string, output string, attempt string, n_rows bigint"
COUNTS = ", ".join(f"{c} bigint" for c in calling.COUNT_COLUMNS)
SITES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BEDMETHYL_SCHEMA)
# Columns of the tables that later stages read, beside those that folder names hold.
TABLES = {
    "alignments": "qname string, flag int, rname string, pos bigint, mapq int, cigar string, rnext string, pnext bigint, tlen bigint, seq string, qual string, tags string",
    "calls": f"chrom string, start_pos bigint, ref string, genotype string, gq int, {COUNTS}, meth_plus double, meth_minus double",
    "sites": f"context string, {SITES}",
}
PLACE = ["attempt", "barcode", "output"]


class CohortRun:
    """One run in ``folder``; an unfinished run that is there already is taken up where it stopped."""

    def __init__(self, spark: SparkSession, folder: str, samples: DataFrame, reads: DataFrame, genome_lines: DataFrame, phred_threshold: int = 10):
        self.spark, self.folder, self.samples, self.reads, self.genome_lines = spark, folder.rstrip("/"), samples, reads, genome_lines
        self.phred_threshold = phred_threshold
        # A new run begins with an empty record; one that is there stays as it is.
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(f"{self.folder}/record")

    def record(self) -> DataFrame:
        """Finished outputs whose files are still there."""
        entries = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.folder}/record")
        path = F.replace("path", F.lit("+"), F.lit("%2B"))
        files = list_files(self.spark, self.folder, "part-*").select(*(F.url_decode(F.regexp_extract(path, f"/{key}=([^/]*)/", 1)).alias(key) for key in PLACE))
        return entries.where("n_rows = 0").unionByName(entries.where("n_rows > 0").join(files.distinct(), PLACE, "left_semi"))

    def missing(self) -> DataFrame:
        """Outputs that are still to be computed: barcode, stage and output."""
        return missing_outputs(expected_outputs(self.samples, contigs(self.genome_lines)), self.record())

    def read(self, name: str) -> DataFrame:
        """All recorded rows of one of the ``TABLES``."""
        rows = self.spark.read.schema(f"{TABLES[name]}, attempt string, barcode string, output string").parquet(f"{self.folder}/{name}")
        return rows.join(F.broadcast(self.record().select(*PLACE)), PLACE, "left_semi").drop("attempt", "output")

    def _enter(self, outputs: DataFrame, attempt: str) -> None:
        """Enter finished outputs (OUTPUT_KEY and n_rows) in the record, which makes them count."""
        outputs.select(*OUTPUT_KEY, F.lit(attempt).alias("attempt"), F.col("n_rows").cast("bigint")).coalesce(1).write.mode("append").parquet(f"{self.folder}/record")

    def _write(self, name: str, wanted: DataFrame, rows: DataFrame) -> None:
        """Write the ``wanted`` outputs' rows of a table, then enter them; an output without rows is finished as well.

        Every task writes a file for each output that it has rows of, so an
        output's rows are brought together.  Calls are so already: the pileup
        leaves a region of a sample in one task.
        """
        if name != "calls":
            rows = rows.hint("rebalance", "barcode", "output")
        attempt = uuid.uuid4().hex
        place = f"{self.folder}/{name}/attempt={attempt}"
        rows.join(F.broadcast(wanted.select("barcode", "output")), ["barcode", "output"], "left_semi").write.mode("errorifexists").partitionBy("barcode", "output").parquet(place)
        written = self.spark.read.schema(rows.schema).parquet(place)
        if name == "sites":
            write_tracks(tracks.context_signal_tracks(written), f"{self.folder}/tracks/attempt={attempt}")
            named = written.withColumn("file", F.concat("barcode", F.lit("_"), "output", F.lit(".bed.gz")))
            write_sorted_text(named, f"{self.folder}/bedmethyl/attempt={attempt}", ["file"], ["chrom", "start_pos", "strand"], BEDMETHYL_COLUMNS, header=True)
        counts = written.groupBy("barcode", "output").agg(F.count("*").alias("n_rows"))
        self._enter(wanted.join(counts, ["barcode", "output"], "left").fillna(0, ["n_rows"]), attempt)

    def genome_index(self) -> tuple[DataFrame, DataFrame]:
        """The genome's tiles and seeds, built by the first call of a run."""
        known = self.record().where("stage = 'genome'").first()
        attempt = known.attempt if known else uuid.uuid4().hex
        place = f"{self.folder}/genome/attempt={attempt}"
        if not known:
            scan_fasta(self.genome_lines).write.parquet(f"{place}/tiles")
            bisulfite_seeds(self.spark.read.parquet(f"{place}/tiles")).write.parquet(f"{place}/seeds")
            self._enter(self.spark.range(1).select(F.lit("").alias("barcode"), F.lit("genome").alias("stage"), F.lit("index").alias("output"), F.lit(0).alias("n_rows")), attempt)
        return self.spark.read.parquet(f"{place}/tiles"), self.spark.read.parquet(f"{place}/seeds")

    def _alignments(self, wanted: DataFrame) -> DataFrame:
        tiles, seeds = self.genome_index()
        samples = self.samples.join(wanted, "barcode", "left_semi")
        pairs = stored(mapping.with_read_id(scan_fastq(self.reads, samples)))
        records = aln.clean_read_names(mapping.pair_mates(pairs, mapping.align_reads(pairs, seeds, tiles)))
        return aln.tag_read_groups(records, samples).select(*aln.SAM_COLUMNS, F.lit("alignments").alias("output"))

    def _reports(self, wanted: DataFrame) -> DataFrame:
        return qc.alignment_stats(self.read("alignments").join(wanted, "barcode", "left_semi")).withColumn("output", F.lit("report"))

    def _calls(self, wanted: DataFrame) -> DataFrame:
        groups = F.broadcast(wanted.select("barcode", F.col("output").alias("_pool")))
        records = self.read("alignments").withColumn("_pool", calling.pool_of(F.col("rname"))).join(groups, ["barcode", "_pool"], "left_semi").drop("_pool")
        usable = aln.drop_duplicate_fragments(aln.filter_alignments(records))
        return calling.call_reads(usable, self.genome_index()[0]).withColumn("output", calling.pool_of(F.col("chrom")))

    def _sites(self, wanted: DataFrame) -> DataFrame:
        calls = self.read("calls").join(wanted, "barcode", "left_semi")
        sites = calling.to_bedmethyl(calling.cytosine_calls(calling.calls_for_extraction(calls), self.phred_threshold))
        code = F.when(F.col("context") == "CG", "cpg").otherwise(F.lower("context"))
        return sites.select("barcode", "context", *BEDMETHYL_COLUMNS, code.alias("output"))

    def compute(self, stages=STAGES, samples_at_once: int = 500) -> None:
        """Compute the missing outputs of ``stages``; a stop loses the work on ``samples_at_once`` samples at most."""
        steps = [(MAPPING, "output = 'alignments'", "alignments", self._alignments), (MAPPING, "output = 'report'", "reports", self._reports),
                 (CALLING, "true", "calls", self._calls), (EXTRACTION, "true", "sites", self._sites)]
        for stage, outputs, name, work in steps:
            if stage not in stages:
                continue
            missing = stored(self.missing().where(F.col("stage") == stage).where(outputs))
            parts = -(-missing.select("barcode").distinct().count() // samples_at_once)
            for part in range(parts):
                wanted = missing.where(F.pmod(F.xxhash64("barcode"), F.lit(parts)) == part)
                self._write(name, wanted, work(wanted))

    def correlations(self) -> DataFrame:
        """The replicate correlation matrix of every experiment, written to the run's folder as well."""
        return store_matrix(self.spark, correlation.replicate_correlation(self.read("sites"), self.samples), "correlation", self.folder)


def _run(spark: SparkSession, tables_dir: str, folder: str) -> CohortRun:
    return CohortRun(spark, folder, *(read_table(spark, tables_dir, name) for name in ("sample_sheet", "fastq_records", "genome_lines")))


def cohort_methylation_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alignments, reports, calls, sites, tracks and replicate correlations of all samples; returns the correlations."""
    return resume_cohort_run(spark, tables_dir, run_folder(spark, "cohort_run", out_dir))


def resume_cohort_run(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Complete the run in ``folder``, computing only what it lacks; returns the same as an uninterrupted run."""
    run = _run(spark, tables_dir, folder)
    run.compute()
    return run.correlations()


def missing_outputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outputs that the stored tables lack for samples of the sheet: barcode, stage and output."""
    finished = stored_outputs(*(read_table(spark, tables_dir, name) for name in ("alignments", "qc_reports", "genotype_calls", "bedmethyl_sites")))
    expected = expected_outputs(read_table(spark, tables_dir, "sample_sheet"), contigs(read_table(spark, tables_dir, "genome_lines")))
    return missing_outputs(expected, finished)
