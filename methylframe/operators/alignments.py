"""Alignment records: cleaning, read groups, sorting, filtering and duplicate removal.

Input is the mapper's SAM records as a table (``barcode, qname, flag, rname,
pos, mapq, cigar, rnext, pnext, tlen, seq, qual, tags``), 1-based positions
as in SAM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylframe.functions import sam
from methylframe.functions.ordinal import ordinal_within
from methylframe.operators.intervals import overlap_semi_join
from methylframe.operators.samples import sample_datasets

SAM_COLUMNS = ["barcode", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq",
               "qual", "tags"]

# Characters allowed in a cleaned read name: printable ASCII except '@'.
UNSAFE_NAME_CHARS = r"[^!-?A-~]"


def scan_sam(records: DataFrame) -> DataFrame:
    """Typed alignment columns with 0-based coordinates, reference end, tag map, NM and bisulfite strand."""
    start = F.when(F.col("pos") > 0, F.col("pos") - 1)
    end = F.when((F.col("cigar") != "*") & start.isNotNull(), start + sam.cigar_reference_length(F.col("cigar")))
    return records.select(
        "barcode", "qname", "flag",
        F.when(F.col("rname") != "*", F.col("rname")).alias("chrom"),
        start.cast("bigint").alias("start_pos"),
        end.cast("bigint").alias("end_pos"),
        "mapq", "cigar",
        F.when(F.col("rnext") == "=", F.col("rname")).when(F.col("rnext") == "*", F.lit(None))
        .otherwise(F.col("rnext")).alias("mate_chrom"),
        F.when(F.col("pnext") > 0, F.col("pnext") - 1).cast("bigint").alias("mate_start"),
        "tlen", "seq", "qual",
        sam.nm_value(F.col("tags")).alias("nm"),
        sam.bs_strand(F.col("tags")).alias("bs_strand"),
        sam.tag_map(F.col("tags")).alias("tags"),
    )


def clean_read_names(records: DataFrame, column: str = "qname") -> DataFrame:
    """Replace '@' and every character outside ASCII 33..126 in read names by '_'; drop nothing."""
    return records.withColumn(column, F.regexp_replace(F.col(column), UNSAFE_NAME_CHARS, "_"))


def tag_read_groups(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Attach each sample's read group: ID and PU from its dataset, BC and SM from its barcode.

    The RG tag is appended to the record's tags.  A barcode without a sheet
    row keeps its tags and gets NULL read-group columns.
    """
    ds = sample_datasets(samples)
    joined = records.join(ds, "barcode", "left")
    rg = F.concat(F.lit("RG:Z:"), F.col("dataset"))
    has = F.col("dataset").isNotNull()
    return joined.select(
        *[c for c in records.columns if c != "tags"],
        F.when(has, F.col("dataset")).alias("rg_id"),
        F.when(has, F.col("dataset")).alias("rg_pu"),
        F.when(has, F.col("barcode")).alias("rg_bc"),
        F.when(has, F.col("barcode")).alias("rg_sm"),
        F.when(~has, F.col("tags")).when(F.col("tags") == "", rg)
        .otherwise(F.concat(F.col("tags"), F.lit("\t"), rg)).alias("tags"),
    )


def read_group_header(samples: DataFrame) -> DataFrame:
    """One ``@RG`` header line per sample: barcode, line."""
    ds = sample_datasets(samples)
    return ds.select("barcode", F.concat_ws("\t", F.lit("@RG"), F.concat(F.lit("ID:"), "dataset"),
                                            F.concat(F.lit("PU:"), "dataset"), F.concat(F.lit("BC:"), "barcode"),
                                            F.concat(F.lit("SM:"), "barcode")).alias("line"))


SORT_BIN = 1 << 20
UNPLACED_BINS = 64


def with_sort_keys(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add the coordinate-order keys: placed flag, contig rank and a position bin.

    Unplaced records ('*') sort last; they are spread over a fixed number of
    hash bins so a sample's unmapped reads are never numbered by one task.
    """
    ranks = contigs.select(F.col("chrom").alias("rname"), "contig_rank")
    keyed = records.join(ranks, "rname", "left")
    unplaced = F.col("rname") == "*"
    return keyed.withColumns({
        "_unplaced": unplaced.cast("int"),
        "_rank": F.coalesce(F.col("contig_rank"), F.lit(1 << 30)),
        "_bin": F.when(unplaced, F.pmod(F.xxhash64("qname", "flag", "seq"), F.lit(UNPLACED_BINS)))
        .otherwise(F.floor(F.col("pos") / SORT_BIN)),
    })


def coordinate_sort(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Each record with ``sort_index``, its 0-based place in its sample's coordinate order.

    Order: contig rank of rname, then pos; records on unknown contigs follow
    known ones, and unplaced records ('*') come last.
    """
    keyed = with_sort_keys(records, contigs)
    numbered = ordinal_within(keyed, ["barcode"], ["_unplaced", "_rank", "rname", "_bin"], "pos",
                              name="sort_index")
    return numbered.drop("_unplaced", "_rank", "_bin", "contig_rank")


def filter_alignments(records: DataFrame, mapq_threshold: int = 10, keep_improper_pairs: bool = False) -> DataFrame:
    """Mapped, primary, QC-passing records at or above the MAPQ threshold; pairs must be proper."""
    flag = F.col("flag")
    cond = sam.lacks_bits(flag, sam.UNMAPPED | sam.SECONDARY | sam.QC_FAIL | sam.SUPPLEMENTARY) & (
        F.col("mapq") >= mapq_threshold)
    if not keep_improper_pairs:
        cond = cond & (sam.lacks_bits(flag, sam.PAIRED) | sam.has_bits(flag, sam.PROPER_PAIR))
    return records.where(cond)


def half_contig_regions(contigs: DataFrame) -> DataFrame:
    """Per contig the region [0, floor(length / 2))."""
    return contigs.select("chrom", F.lit(0).cast("bigint").alias("start_pos"),
                          F.floor(F.col("length") / 2).cast("bigint").alias("end_pos"))


def restrict_to_regions(records: DataFrame, regions: DataFrame, include=None) -> DataFrame:
    """Records on included contigs whose reference span shares a base with a listed region.

    Each record is kept once however many regions it meets; the span is
    [pos - 1, pos - 1 + reference length of the CIGAR).
    """
    rows = records.where((F.col("pos") > 0) & (F.col("cigar") != "*"))
    if include is not None:
        rows = rows.where(F.col("rname").isin(list(include)))
    spanned = rows.withColumns({
        "_start": F.col("pos") - 1,
        "_end": F.col("pos") - 1 + sam.cigar_reference_length(F.col("cigar")),
    })
    kept = overlap_semi_join(spanned.where("_end > _start"), regions, ("_start", "_end"), ("start_pos", "end_pos"), "rname")
    return kept.select(*records.columns)


def fragments(records: DataFrame) -> DataFrame:
    """One row per (barcode, qname): chrom, start, end, bisulfite strand and quality sum of its records."""
    start = F.col("pos") - 1
    end = start + sam.cigar_reference_length(F.col("cigar"))
    return records.groupBy("barcode", "qname").agg(
        F.min("rname").alias("chrom"),
        F.min(start).alias("frag_start"),
        F.max(end).alias("frag_end"),
        F.max(sam.bs_strand(F.col("tags"))).alias("bs_strand"),
        F.sum(sam.phred_sum(F.col("qual"))).alias("qual_sum"),
    )


def drop_duplicate_fragments(records: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Keep one fragment per (barcode, chrom, start, end, bisulfite strand), mates together.

    The kept fragment has the highest quality sum, then the lowest read name.
    The choice is an aggregate (a minimum over (-quality, name)), so a
    position stacked with duplicates is reduced map-side and never gathered.
    """
    if keep_duplicates:
        return records
    frags = fragments(records)
    best = frags.groupBy("barcode", "chrom", "frag_start", "frag_end", "bs_strand").agg(
        F.min(F.struct((-F.col("qual_sum")).alias("neg_q"), F.col("qname").alias("qname"))).alias("best"))
    winners = best.select("barcode", F.col("best.qname").alias("qname"))
    return records.join(winners, ["barcode", "qname"], "left_semi")
