"""Signal and coverage tracks, the methylC table, and checks and summaries of tracks.

A track is the long table ``barcode, track, chrom, start_pos, end_pos,
value``: one signal per sample and track name, the shape of a bedGraph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACK_COLUMNS = ["barcode", "track", "chrom", "start_pos", "end_pos", "value"]

METHYLC_COLUMNS = ["barcode", "chrom", "start_pos", "end_pos", "context", "methylation_level", "strand", "coverage"]

# Context labels of the sites table and the short codes used in track names.
CONTEXT_CODES = {"CG": "cpg", "CHG": "chg", "CHH": "chh"}


def _strand_suffix() -> F.Column:
    return F.when(F.col("strand") == "+", F.lit("pos")).when(F.col("strand") == "-", F.lit("neg"))


def methylc_table(sites: DataFrame) -> DataFrame:
    """Seven-column methylC rows per sample (plus barcode), all contexts together.

    Every site row is kept: repeated lines, coverage 0 and strand '?'.
    """
    return sites.select(*METHYLC_COLUMNS)


def context_signal_tracks(sites: DataFrame) -> DataFrame:
    """Six tracks per sample, ``{cpg,chg,chh}_{pos,neg}``, valued at the methylation fraction.

    Rows on strand '?' are dropped; no coverage filter applies.
    """
    code = F.element_at(F.create_map(*[F.lit(x) for kv in CONTEXT_CODES.items() for x in kv]), F.col("context"))
    return sites.where(F.col("strand").isin("+", "-")).select(
        "barcode",
        F.concat(code, F.lit("_"), _strand_suffix()).alias("track"),
        "chrom", "start_pos", "end_pos",
        (F.col("methylation_pct") / 100.0).alias("value"),
    )


def strand_methylation_tracks(sites: DataFrame, strand_specific: bool = True) -> DataFrame:
    """Methylation over all contexts: 'pos' and 'neg' tracks, or one 'all' track."""
    value = (F.col("methylation_pct") / 100.0).alias("value")
    if strand_specific:
        return sites.where(F.col("strand").isin("+", "-")).select(
            "barcode", _strand_suffix().alias("track"), "chrom", "start_pos", "end_pos", value)
    return sites.select("barcode", F.lit("all").alias("track"), "chrom", "start_pos", "end_pos", value)


def coverage_tracks(methylc: DataFrame, contexts=None, by_strand: bool = True, name: str = "coverage") -> DataFrame:
    """Read coverage per site as a track.

    ``by_strand`` gives ``<name>_pos`` and ``<name>_neg`` ('?' rows dropped);
    otherwise all strands form one track ``<name>_<context code>`` for a single
    context, or ``<name>_all``.  ``contexts`` limits the sites used.
    """
    rows = methylc if contexts is None else methylc.where(F.col("context").isin(list(contexts)))
    value = F.col("coverage").cast("double").alias("value")
    if by_strand:
        return rows.where(F.col("strand").isin("+", "-")).select(
            "barcode", F.concat(F.lit(name + "_"), _strand_suffix()).alias("track"),
            "chrom", "start_pos", "end_pos", value)
    if contexts is not None and len(list(contexts)) == 1:
        label = f"{name}_{CONTEXT_CODES.get(list(contexts)[0], list(contexts)[0].lower())}"
    else:
        label = f"{name}_all"
    return rows.select("barcode", F.lit(label).alias("track"), "chrom", "start_pos", "end_pos", value)


def validate_tracks(tracks: DataFrame, contigs: DataFrame, bin_size: int = 1 << 20) -> DataFrame:
    """Rows a track converter would reject, one per row and broken rule.

    Rules: 'unknown_contig', 'out_of_bounds' (start < 0, end <= start or end
    past the contig) and 'overlap' (the row starts before the greatest end of
    the rows before it in its barcode, track and chrom, ordered by start then
    end).

    The running greatest end is a prefix scan.  It is computed in two levels
    so that no task holds a whole chromosome: rows are bucketed by start
    position, each bucket scans its own rows, and the carry-in of a bucket is
    the greatest end over all earlier buckets, taken from a small summary.
    """
    keys = ["barcode", "track", "chrom"]
    sized = tracks.join(contigs.select("chrom", "length"), "chrom", "left")
    bounds = sized.select(
        *TRACK_COLUMNS,
        F.when(F.col("length").isNull(), F.lit("unknown_contig")).alias("r1"),
        F.when((F.col("start_pos") < 0) | (F.col("end_pos") <= F.col("start_pos"))
               | (F.col("end_pos") > F.col("length")), F.lit("out_of_bounds")).alias("r2"),
    )

    bucketed = tracks.withColumn("bucket", F.floor(F.col("start_pos") / bin_size))
    summary = bucketed.groupBy(*keys, "bucket").agg(F.max("end_pos").alias("bucket_end"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "bucket", F.max("bucket_end").over(earlier).alias("carry_end"))
    within = (Window.partitionBy(*keys, "bucket").orderBy("start_pos", "end_pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = bucketed.withColumn("local_end", F.max("end_pos").over(within)).join(carry, [*keys, "bucket"])
    prior_end = F.greatest(F.col("local_end"), F.col("carry_end"))
    overlaps = scanned.where(F.col("start_pos") < prior_end).select(
        *TRACK_COLUMNS, F.lit("overlap").alias("rule"))

    rules = bounds.select(*TRACK_COLUMNS, F.explode(F.array_compact(F.array("r1", "r2"))).alias("rule"))
    return rules.unionByName(overlaps).select("barcode", "track", "chrom", "start_pos", "end_pos", "rule")


def track_summaries(tracks: DataFrame, bin_sizes=(1000, 10000)) -> DataFrame:
    """Zoom-level summaries per fixed-size bin, weighted by overlap.

    Each row is spread over the bins it touches; the aggregation is
    partial-then-final, so a dense bin never gathers its rows in one place.
    """
    parts = []
    for b in bin_sizes:
        first = F.floor(F.col("start_pos") / b)
        last = F.floor((F.col("end_pos") - 1) / b)
        spread = tracks.where(F.col("end_pos") > F.col("start_pos")).select(
            "barcode", "track", "chrom", "start_pos", "end_pos", "value",
            F.lit(b).alias("bin_size"),
            F.explode(F.sequence(first, last)).alias("bin_index"),
        )
        parts.append(spread)
    spread = parts[0]
    for p in parts[1:]:
        spread = spread.unionByName(p)
    bin_start = (F.col("bin_index") * F.col("bin_size")).cast("bigint")
    overlap = (F.least(F.col("end_pos"), bin_start + F.col("bin_size"))
               - F.greatest(F.col("start_pos"), bin_start)).cast("bigint")
    weighted = spread.select(
        "barcode", "track", "chrom", F.col("bin_size").cast("int").alias("bin_size"),
        bin_start.alias("bin_start"), overlap.alias("overlap"), "value",
    ).where(F.col("overlap") > 0)
    return weighted.groupBy("barcode", "track", "chrom", "bin_size", "bin_start").agg(
        F.sum("overlap").cast("bigint").alias("covered_bases"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.col("value") * F.col("overlap")).alias("sum_value"),
        F.sum(F.col("value") * F.col("value") * F.col("overlap")).alias("sum_squares"),
    )
