"""Sample sheets built from portal manifests, experiment documents, legacy run documents and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylframe.functions.hashing import md5_barcode
from methylframe.functions.paths import basename

# Accession patterns of the sample schema: prefix and six letters or digits.
FILE_ACCESSION = r"^ENCFF[A-Z0-9]{6}\z"
EXPERIMENT_ACCESSION = r"^ENCSR[A-Z0-9]{6}\z"
FASTQ_PATH = r"(\.fastq|\.fq|\.fastq\.gz|\.fq\.gz)\z"
URL = r"^https?://"
TECH_REP = r"^[0-9]+_[0-9]+\z"
RUN_TYPES = ("paired-ended", "single-ended")
REQUIRED = ("file_accession", "experiment_accession", "download_url", "bio_rep", "tech_rep", "run_type", "paired_end")


def mate_accession(paired_with) -> F.Column:
    """The second-to-last '/'-separated piece: '/files/X/' gives X."""
    return F.try_element_at(F.split(paired_with, "/"), F.lit(-2))


def normalize_manifest(raw: DataFrame, base_dir: str = "/data/fastq/") -> DataFrame:
    """Manifest with file paths built from accessions and mates reduced to accessions (eight columns)."""
    return raw.select(
        "file_accession", "experiment_accession",
        F.concat(F.lit(base_dir), F.col("file_accession"), F.lit(".fastq.gz")).alias("file_path"),
        "bio_rep", "tech_rep", "run_type", "paired_end", mate_accession(F.col("paired_with")).alias("paired_with"))


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """One row per manifest row and broken sample-schema rule."""
    c = F.col
    checks = [F.when(c(col).isNull(), F.lit(f"required_{col}")) for col in REQUIRED]
    checks += [
        F.when(c("file_accession").isNotNull() & ~c("file_accession").rlike(FILE_ACCESSION),
               F.lit("file_accession_pattern")),
        F.when(c("experiment_accession").isNotNull() & ~c("experiment_accession").rlike(EXPERIMENT_ACCESSION),
               F.lit("experiment_accession_pattern")),
        F.when(c("paired_with").isNotNull()
               & ~F.coalesce(mate_accession(c("paired_with")).rlike(FILE_ACCESSION), F.lit(False)),
               F.lit("paired_with_pattern")),
        F.when(c("download_url").isNotNull() & ~(c("download_url").rlike(FASTQ_PATH) | c("download_url").rlike(URL)),
               F.lit("file_path_format")),
        F.when(c("bio_rep").isNotNull() & ~c("bio_rep").between(1, 20), F.lit("bio_rep_range")),
        F.when(c("tech_rep").isNotNull() & ~c("tech_rep").rlike(TECH_REP), F.lit("tech_rep_pattern")),
        F.when(c("run_type").isNotNull() & ~c("run_type").isin(*RUN_TYPES), F.lit("run_type_enum")),
        F.when(c("paired_end").isNotNull() & ~c("paired_end").isin(1, 2), F.lit("paired_end_enum")),
    ]
    return manifest.select("file_accession", "experiment_accession",
                           F.explode(F.array_compact(F.array(*checks))).alias("rule"))


def sheet_from_replicates(manifest: DataFrame, base_dir: str = "/data/fastq/"):
    """Sample sheet with one sample per (experiment, biological, technical replicate).

    Returns (sheet, oversized groups).  Files are ordered by paired_end
    (NULL last), then accession; one file is single-end, two are a pair,
    larger groups are reported instead.  Barcodes hash the joined names.
    """
    rows = manifest.where(F.col("experiment_accession").isNotNull() & F.col("bio_rep").isNotNull()
                          & F.col("tech_rep").isNotNull())
    path = F.concat(F.lit(base_dir), F.col("file_accession"), F.lit(".fastq.gz"))
    item = F.struct(F.col("paired_end").isNull().alias("pe_null"), F.col("paired_end").alias("pe"),
                    F.col("file_accession").alias("acc"), path.alias("path"))
    groups = rows.groupBy("experiment_accession", "bio_rep", "tech_rep").agg(
        F.array_sort(F.collect_list(item)).alias("files"))
    ok = groups.where(F.size("files") <= 2)
    name = F.array_join(F.transform("files", lambda f: f["acc"]), "_")
    sheet = ok.select(
        md5_barcode(name).alias("barcode"), name.alias("name"),
        F.concat(F.col("experiment_accession"), F.lit("_"), F.col("bio_rep").cast("string")).alias("dataset"),
        F.col("files")[0]["path"].alias("file1"), F.get(F.col("files"), 1)["path"].alias("file2"))
    oversized = groups.where(F.size("files") > 2).select(
        "experiment_accession", "bio_rep", "tech_rep", F.transform("files", lambda f: f["acc"]).alias("files"))
    return sheet, oversized


def sheet_from_mates(manifest: DataFrame, base_dir: str = "/data/fastq/") -> DataFrame:
    """Each end-1 file joined to the end-2 file it names as its mate (file2 NULL without one)."""
    path = F.concat(F.lit(base_dir), F.col("file_accession"), F.lit(".fastq.gz"))
    left = manifest.where(F.col("paired_end") == 1).select(
        F.col("file_accession").alias("l_acc"), F.col("experiment_accession").alias("l_exp"), path.alias("file1"),
        mate_accession(F.col("paired_with")).alias("mate"))
    right = manifest.where(F.col("paired_end") == 2).select(F.col("file_accession").alias("mate"),
                                                             path.alias("file2"))
    joined = left.join(right, "mate", "left")
    return joined.select(md5_barcode(F.col("l_acc")).alias("barcode"), F.col("l_acc").alias("name"),
                         F.col("l_exp").alias("dataset"), "file1", "file2")


def legacy_sheet(runs: DataFrame, prefix: str = "sample_"):
    """Sheet rows from legacy run documents, and the rejected runs with their reason.

    Returns (rows, rejected).  Rows: run_id, barcode, name, dataset (a
    0-based counter over the run's rows), file1, file2 (basenames).
    """
    first_n = F.size(F.get(F.flatten("fastqs"), 0))
    uneven = F.exists("fastqs", lambda s: F.exists(s, lambda r: F.size(r) != first_n))
    reason = (F.when(F.size("sample_names") != F.size("fastqs"), F.lit("sample_count_mismatch"))
              .when(first_n > 2, F.lit("too_many_files"))
              .when(uneven, F.lit("mixed_layouts")))
    checked = runs.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("run_id", "reason")
    good = checked.where(F.col("reason").isNull())
    samples = good.select("run_id", "sample_names", F.posexplode("fastqs").alias("i", "reps"))
    reps = samples.select("run_id", F.get(F.col("sample_names"), F.col("i")).alias("name"), "i",
                          F.posexplode("reps").alias("j", "files"))
    counter = F.row_number().over(Window.partitionBy("run_id").orderBy("i", "j")) - 1
    rows = reps.select(
        "run_id", F.concat(F.lit(prefix), F.col("name")).alias("barcode"), "name",
        counter.cast("string").alias("dataset"),
        F.substring_index(F.get(F.col("files"), 0), "/", -1).alias("file1"),
        F.substring_index(F.get(F.col("files"), 1), "/", -1).alias("file2"))
    return rows, rejected


def sheet_from_file_listing(files: DataFrame, barcode_map: DataFrame):
    """Sheet from ``Project_Barcode_Rn.fastq.gz`` paths and a barcode-to-dataset map.

    Returns (sheet, unmatched files).  A barcode absent from the map, or
    mapped to two datasets, is reported with its files instead of returned.
    """
    parts = F.split(basename(F.col("path")), "_")
    parsed = files.select("path", F.get(parts, 0).alias("project"), F.get(parts, 1).alias("barcode"),
                          F.substring_index(F.get(parts, 2), ".", 1).alias("read"))
    mapping = barcode_map.distinct().groupBy("barcode").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.max("dataset").alias("dataset"))
    joined = parsed.join(mapping, "barcode", "left")
    good = joined.where(F.col("n_datasets") == 1)
    bad = joined.where(F.col("n_datasets").isNull() | (F.col("n_datasets") != 1)).select(
        "path", "barcode", F.when(F.col("n_datasets").isNull(), F.lit("barcode_not_in_map"))
        .otherwise(F.lit("barcode_in_two_datasets")).alias("reason"))
    sheet = good.groupBy("barcode", "project").agg(
        F.max("dataset").alias("dataset"),
        F.max(F.when(F.col("read") == "R1", F.col("path"))).alias("file1"),
        F.max(F.when(F.col("read") == "R2", F.col("path"))).alias("file2"),
    ).select("barcode", "dataset", "file1", "file2")
    return sheet, bad


# Organisms the portal documents name, and the assembly each maps to.
ASSEMBLIES = {"human": "GRCh38", "mouse": "mm10"}


def portal_run_inputs(docs: DataFrame, base_url: str = "https://portal.example.org"):
    """Run inputs from saved experiment documents: (accepted, rejected).

    Works inside each document's own arrays (no shuffle): kept FASTQs are
    paired with their mates and grouped by first biological replicate, in
    order of first appearance.
    """
    files = F.col("files")
    kept = F.filter(files, lambda f: (f["file_format"] == "fastq") & f["status"].isin("released", "in progress"))
    leaders = F.filter(kept, lambda f: ~(f["paired_with"].isNotNull() & (f["paired_end"].eqNullSafe("2"))))

    def mate_href(f):
        return F.get(F.filter(files, lambda g: g["@id"] == f["paired_with"]), 0)["href"]

    entries = F.transform(leaders, lambda f: F.struct(
        F.get(f["biological_replicates"], 0).alias("rep"),
        F.when(f["paired_with"].isNull(), F.array(F.concat(F.lit(base_url), f["href"])))
        .otherwise(F.array(F.concat(F.lit(base_url), f["href"]), F.concat(F.lit(base_url), mate_href(f))))
        .alias("urls"),
        (f["paired_with"].isNotNull() & mate_href(f).isNull()).alias("missing_mate")))
    with_entries = docs.withColumn("_entries", entries)
    e = F.col("_entries")
    reps = F.array_distinct(F.transform(e, lambda x: x["rep"]))
    grouped = F.transform(reps, lambda r: F.transform(F.filter(e, lambda x: x["rep"].eqNullSafe(r)),
                                                      lambda x: x["urls"]))
    organism = F.get(F.col("replicates"), 0)["library"]["biosample"]["organism"]["name"]
    lookup = F.create_map(*[F.lit(v) for kv in ASSEMBLIES.items() for v in kv])
    assembly = F.when(organism.isNotNull(), F.try_element_at(lookup, organism))
    missing = F.exists(e, lambda x: x["missing_mate"])
    reason = F.when(missing, F.lit("mate_missing")).when(assembly.isNull(), F.lit("unknown_organism"))
    labelled = with_entries.select("accession", assembly.alias("assembly"), grouped.alias("fastqs"),
                                   reason.alias("reason"))
    accepted = labelled.where(F.col("reason").isNull()).drop("reason")
    rejected = labelled.where(F.col("reason").isNotNull()).select("accession", "reason")
    return accepted, rejected
