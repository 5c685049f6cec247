"""Placing bisulfite read pairs on the genome with a seed join.

Bisulfite treatment turns unmethylated C into T on the strand that was
sequenced.  Read in genome direction, a pair therefore shows either C->T or
G->A changes.  Each pair is tried both ways: its reads are converted fully and
their k-mers are joined with the converted genome's seeds.  Every start that a
seed proposes is then compared with the genome base by base, without charging
conversions.  Reads that fit nowhere in this way are aligned with gaps around
the proposed starts (``gapped``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from methylframe.functions import sam
from methylframe.operators.gapped import BAND, placed_with_gaps
from methylframe.session import stored

READ_KEY = ["barcode", "read_id"]
MAX_MAPQ = 40


def reverse_complement(seq: Column) -> Column:
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def with_read_id(pairs: DataFrame) -> DataFrame:
    """Add ``read_id``, a hash that tells a sample's read pairs apart."""
    return pairs.withColumn("read_id", F.xxhash64("dataset", "qname", "seq1", "seq2"))


def oriented_reads(pairs: DataFrame) -> DataFrame:
    """Every read in genome direction, once for each conversion it may show: READ_KEY, mate, conversion, seq."""
    options = [(1, "C2T", F.col("seq1")), (2, "C2T", reverse_complement(F.col("seq2"))),
               (1, "G2A", reverse_complement(F.col("seq1"))), (2, "G2A", F.col("seq2"))]
    structs = [F.struct(F.lit(mate).alias("mate"), F.lit(conversion).alias("conversion"), seq.alias("seq"))
               for mate, conversion, seq in options]
    reads = pairs.select(*READ_KEY, F.explode(F.array(*structs)).alias("r")).select(*READ_KEY, "r.*")
    return reads.where(F.col("seq").isNotNull()).distinct()


def read_seeds(reads: DataFrame, k: int, stride: int, groups: int | None = 4) -> DataFrame:
    """k-mers of every read: READ_KEY, mate, conversion, kmer, offset.

    The genome is sampled at every ``stride``-th position, so ``stride``
    neighbouring offsets hold one that meets a sampled position.  ``groups``
    such runs are spread over the read; one free of errors is enough.  Without
    ``groups`` the k-mers of all offsets are taken.
    """
    converted = F.when(F.col("conversion") == "C2T", F.translate("seq", "C", "T")).otherwise(F.translate("seq", "G", "A"))
    if groups is None:
        offsets = F.sequence(F.lit(0), F.greatest(F.length("seq") - k, F.lit(0)))
    else:
        room = F.length("seq") - (k + stride - 1)
        offsets = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(groups * stride - 1)), lambda i: (
            F.floor(F.floor(i / stride) * F.greatest(room, F.lit(0)) / max(1, groups - 1)) + i % stride).cast("int")))
    seeds = F.transform(offsets, lambda o: F.struct(o.alias("offset"), F.substring(F.col("converted"), o + 1, F.lit(k)).alias("kmer")))
    return (reads.withColumn("converted", converted).select(*READ_KEY, "mate", "conversion", F.explode(seeds).alias("s"))
            .select(*READ_KEY, "mate", "conversion", "s.*").where(F.length("kmer") == k))


@F.arrow_udf(T.IntegerType())
def mismatches(read: pa.Array, reference: pa.Array, conversion: pa.Array) -> pa.Array:
    """Differing bases of two byte strings of equal length; a converted base is no difference."""
    def joined(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8)

    a, b = joined(read), joined(reference)
    lengths = np.array([len(x) for x in read.to_pylist()], np.int64)
    c2t = np.repeat(np.array([c == "C2T" for c in conversion.to_pylist()], bool), lengths)
    converted = np.where(c2t, (b == ord("C")) & (a == ord("T")), (b == ord("G")) & (a == ord("A")))
    total = np.concatenate([[0], np.cumsum((a != b) & ~converted)])
    ends = np.cumsum(lengths)
    return pa.array((total[ends] - total[ends - lengths]).astype(np.int32))


def align_reads(pairs: DataFrame, seeds: DataFrame, tiles: DataFrame, k: int = 20, stride: int = 4, tile: int = 4096,
                max_mismatch_share: float = 0.1) -> DataFrame:
    """Every acceptable placement of every read.

    ``pairs`` come from ``with_read_id``; ``seeds`` and ``tiles`` hold the
    genome, made with the same ``k``, ``stride`` and ``tile``.  Returns
    READ_KEY, mate, conversion, chrom, start_pos, end_pos, cigar and mismatches,
    which count inserted and deleted bases as well.  Reads shorter than ``k`` and
    reads without a seed in common with the genome have no row.  Seeds come from
    a few places of a read at first, and from the whole read if these place it
    nowhere.  Only reads that then still have no placement are aligned with gaps.
    """
    reads, key = oriented_reads(pairs), [*READ_KEY, "mate"]
    placed = stored(_placed(reads, _proposed(read_seeds(reads, k, stride), seeds), tiles, tile, max_mismatch_share))
    left = reads.join(placed.select(*key).distinct(), key, "left_anti")
    proposed = stored(_proposed(read_seeds(left, k, stride, None), seeds))
    more = stored(_placed(left, proposed, tiles, tile, max_mismatch_share))
    still = proposed.join(more.select(*key).distinct(), key, "left_anti")
    gapped = placed_with_gaps(_with_reference(still, reads, tiles, tile), [*key, "conversion"], max_mismatch_share)
    return placed.unionByName(more).withColumn("cigar", F.concat(F.col("end_pos") - F.col("start_pos"), F.lit("M"))).unionByName(gapped)


def _proposed(own_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    """Starts at which a read would share a seed with the genome."""
    return (own_seeds.join(seeds, ["conversion", "kmer"])
            .select(*READ_KEY, "mate", "conversion", "chrom", (F.col("pos") - F.col("offset")).alias("start_pos")).where("start_pos >= 0").distinct())


def _with_reference(proposed: DataFrame, reads: DataFrame, tiles: DataFrame, tile: int) -> DataFrame:
    """Proposed placements with the read's bases and those of the genome around it: window_start, seq, reference."""
    read = [*READ_KEY, "mate", "conversion"]
    spans = proposed.join(reads, read).withColumns({"_from": F.greatest(F.col("start_pos") - BAND, F.lit(0)),
                                                   "_to": F.col("start_pos") + F.length("seq") + BAND})
    met = F.sequence(F.floor(F.col("_from") / tile), F.floor((F.col("_to") - 1) / tile))
    cut = spans.withColumn("tile_start", F.explode(F.transform(met, lambda i: i * tile))).join(
        tiles.select("chrom", "tile_start", F.col("seq").cast("binary").alias("_tile")), ["chrom", "tile_start"])
    first = F.greatest("_from", "tile_start")
    size = F.greatest(F.least(F.col("_to"), F.col("tile_start") + F.length("_tile")) - first, F.lit(0))
    piece = F.substring("_tile", (first - F.col("tile_start") + 1).cast("int"), size.cast("int")).cast("string")
    return cut.groupBy(*read, "chrom", "start_pos", "seq", F.col("_from").alias("window_start")).agg(
        F.array_sort(F.collect_list(F.struct("tile_start", piece.alias("piece")))).alias("p")).select(
        *read, "chrom", "start_pos", "window_start", "seq", F.array_join(F.col("p.piece"), "").alias("reference"))


def _placed(reads: DataFrame, proposed: DataFrame, tiles: DataFrame, tile: int, max_mismatch_share: float) -> DataFrame:
    """The acceptable ones of ``proposed`` placements, without gaps; a read that crosses tiles is compared tile by tile."""
    read = [*READ_KEY, "mate", "conversion"]
    spans = proposed.join(reads, read).withColumn("end_pos", F.col("start_pos") + F.length("seq"))
    met = F.sequence(F.floor(F.col("start_pos") / tile), F.floor((F.col("end_pos") - 1) / tile))
    cut = spans.withColumn("tile_start", F.explode(F.transform(met, lambda i: i * tile)))
    stretches = cut.join(tiles.select("chrom", "tile_start", F.col("seq").cast("binary").alias("reference")), ["chrom", "tile_start"])
    first = F.greatest("start_pos", "tile_start")
    size = (F.least(F.col("end_pos"), F.col("tile_start") + F.length("reference")) - first).cast("int")
    parts = stretches.select(*read, "chrom", "start_pos", "end_pos",
                             F.substring(F.col("seq").cast("binary"), (first - F.col("start_pos") + 1).cast("int"), size).alias("own"),
                             F.substring("reference", (first - F.col("tile_start") + 1).cast("int"), size).alias("reference")).where(F.length("own") > 0)
    compared = parts.select(*read, "chrom", "start_pos", "end_pos", F.length("own").alias("n"), mismatches("own", "reference", "conversion").alias("m"))
    sums = compared.groupBy(*read, "chrom", "start_pos", "end_pos").agg(F.sum("n").alias("n"), F.sum("m").cast("int").alias("mismatches"))
    inside = F.col("n") == F.col("end_pos") - F.col("start_pos")
    return sums.where(inside & (F.col("mismatches") <= F.col("n") * max_mismatch_share)).drop("n")


def _couples(placements: DataFrame, max_insert: int) -> DataFrame:
    """Placements of both mates that face inward within ``max_insert`` bases: READ_KEY, one, two.

    Mates meet by contig and bin, so a read from a repeat is compared with
    neighbouring placements of its mate only, not with all.
    """
    place = F.struct("mismatches", "conversion", "chrom", "start_pos", "end_pos", "mate", "cigar")
    forward = (F.col("mate") == 1) == (F.col("conversion") == "C2T")
    own_bin = F.floor(F.col("start_pos") / max_insert)
    keys = [*READ_KEY, "conversion", "chrom"]
    left = placements.where(forward).select(*keys, place.alias("left"), own_bin.alias("_bin"))
    right = placements.where(~forward).select(*keys, place.alias("right"), F.explode(F.array(own_bin - 1, own_bin)).alias("_bin"))
    inward = ((F.col("left.start_pos") <= F.col("right.start_pos")) & (F.col("left.end_pos") <= F.col("right.end_pos"))
              & (F.col("right.end_pos") - F.col("left.start_pos") <= max_insert))
    first_is_left = F.col("conversion") == "C2T"
    return left.join(right, [*keys, "_bin"]).where(inward).select(
        *READ_KEY, F.when(first_is_left, F.col("left")).otherwise(F.col("right")).alias("one"), F.when(first_is_left, F.col("right")).otherwise(F.col("left")).alias("two"))


def _best(options: DataFrame, keys, choice: Column, mismatches: Column) -> DataFrame:
    """The best ``choice`` for each of ``keys`` and its mapping quality.

    That is MAX_MAPQ for a single option, else 10 for each mismatch that the
    second best has more, and 0 for a tie.  Options of equal mismatches are
    counted first, so the numbers of mismatches alone are gathered.
    """
    levels = options.groupBy(*keys, mismatches.alias("_m")).agg(F.count("*").alias("n"), F.min(choice).alias("choice"))
    ordered = levels.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_m", "n", "choice"))).alias("o"))
    best, second = F.get("o", F.lit(0)), F.get("o", F.lit(1))
    ahead = F.when(best["n"] > 1, 0).otherwise(F.coalesce((second["_m"] - best["_m"]) * 10, F.lit(MAX_MAPQ)))
    return ordered.select(*keys, best["choice"].alias("choice"), F.least(F.lit(MAX_MAPQ), ahead).cast("int").alias("mapq"))


def pair_mates(pairs: DataFrame, placements: DataFrame, max_insert: int = 1000) -> DataFrame:
    """SAM records of all reads, placed or not, from their possible placements.

    The best couple of inward-facing placements wins (fewest mismatches, then
    conversion, contig and position).  Without one, each mate takes its own
    best placement and the pair is improper.  A read without placement is
    unmapped and stands at its mate's position, if that has one.  Reads whose
    mate is missing are unpaired.  A quality string that is not as long as its
    read becomes ``*``.
    """
    placements = stored(placements)
    couples = _best(_couples(placements, max_insert), READ_KEY, F.struct("one", "two"), F.col("one.mismatches") + F.col("two.mismatches"))
    alone = _best(placements, [*READ_KEY, "mate"], F.struct("mismatches", "conversion", "chrom", "start_pos", "end_pos", "mate", "cigar"), F.col("mismatches"))
    singles = alone.groupBy(*READ_KEY).agg(*(F.max(F.when(F.col("mate") == mate, F.struct("choice", "mapq"))).alias(f"best{mate}") for mate in (1, 2)))
    joined = singles.join(couples, READ_KEY, "left").withColumn("proper", F.col("choice").isNotNull())
    chosen = joined.select(
        *READ_KEY, "proper",
        *(F.when(F.col("proper"), F.col(f"choice.{side}")).otherwise(F.col(f"best{mate}.choice")).alias(side) for mate, side in ((1, "one"), (2, "two"))),
        *(F.when(F.col("proper"), F.col("mapq")).otherwise(F.col(f"best{mate}.mapq")).alias(f"mapq_{side}") for mate, side in ((1, "one"), (2, "two"))))

    def side(mate: int, own: str, other: str) -> Column:
        return F.struct(F.lit(mate).alias("mate"), F.col(f"seq{mate}").alias("seq"), F.col(f"qual{mate}").alias("qual"),
                        F.col(own).alias("own"), F.col(other).alias("other"), F.col(f"mapq_{own}").alias("mapq"))

    rows = pairs.join(chosen, READ_KEY, "left").select(
        "barcode", "qname", (F.col("seq1").isNotNull() & F.col("seq2").isNotNull()).alias("paired"), F.coalesce("proper", F.lit(False)).alias("proper"),
        F.explode(F.array(side(1, "one", "two"), side(2, "two", "one"))).alias("r")).select("barcode", "qname", "paired", "proper", "r.*").where("seq is not null")

    own, other, paired, first = F.col("own"), F.col("other"), F.col("paired"), F.col("mate") == 1
    placed, other_placed = own.isNotNull(), other.isNotNull()
    backward = placed & ((own["conversion"] == "C2T") != first)
    other_backward = other_placed & ((other["conversion"] == "C2T") == first)

    def bit(condition: Column, value: int) -> Column:
        return F.when(condition, value).otherwise(0)

    flag = (bit(paired, sam.PAIRED) + bit(F.col("proper"), sam.PROPER_PAIR) + bit(~placed, sam.UNMAPPED) + bit(paired & ~other_placed, sam.MATE_UNMAPPED)
            + bit(backward, sam.REVERSE) + bit(other_backward, sam.MATE_REVERSE) + bit(paired & first, sam.FIRST_IN_PAIR) + bit(paired & ~first, sam.SECOND_IN_PAIR))
    chrom, other_chrom = F.coalesce(own["chrom"], other["chrom"]), F.coalesce(other["chrom"], own["chrom"])
    span = F.greatest(own["end_pos"], other["end_pos"]) - F.least(own["start_pos"], other["start_pos"])
    leads = (own["start_pos"] < other["start_pos"]) | ((own["start_pos"] == other["start_pos"]) & first)
    quality = F.when(F.length("qual") == F.length("seq"), F.when(backward, F.reverse("qual")).otherwise(F.col("qual"))).otherwise("*")
    return rows.select(
        "barcode", "qname", flag.cast("int").alias("flag"), F.coalesce(chrom, F.lit("*")).alias("rname"),
        (F.coalesce(own["start_pos"], other["start_pos"], F.lit(-1)) + 1).cast("bigint").alias("pos"),
        F.when(placed, F.col("mapq")).otherwise(0).cast("int").alias("mapq"),
        F.when(placed, own["cigar"]).otherwise("*").alias("cigar"),
        F.when(~paired | chrom.isNull(), "*").when(chrom == other_chrom, "=").otherwise(other_chrom).alias("rnext"),
        F.when(paired, F.coalesce(other["start_pos"], own["start_pos"], F.lit(-1)) + 1).otherwise(0).cast("bigint").alias("pnext"),
        F.when(placed & other_placed & (own["chrom"] == other["chrom"]), F.when(leads, span).otherwise(-span)).otherwise(0).cast("bigint").alias("tlen"),
        F.when(backward, reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"), quality.alias("qual"),
        F.when(placed, F.concat(F.lit("NM:i:"), own["mismatches"].cast("string"), F.lit("\tXB:A:"), F.substring(own["conversion"], 1, 1))).otherwise("").alias("tags"))
