"""What single reads and fragments tell about methylation and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylframe.functions import sam
from methylframe.functions.scans import max_before, sum_until
from methylframe.operators.pileup import BaseFilter, base_at, cycle_of, spanned_reads


def cpgs_by_tile(tiles: DataFrame, tile: int = 4096) -> DataFrame:
    """Positions of the Cs of all CpGs that begin in each tile: chrom, tile_start, cpgs."""
    nxt = tiles.select("chrom", (F.col("tile_start") - tile).alias("tile_start"), F.substring("seq", 1, 1).alias("next_base"))
    bases = F.concat(F.col("seq"), F.coalesce("next_base", F.lit(""))).cast("binary")
    whole = tiles.join(nxt, ["chrom", "tile_start"], "left").select("chrom", "tile_start", bases.alias("bases"))
    places = F.filter(F.sequence(F.lit(0), F.length("bases") - 1), lambda i: F.substring(F.col("bases"), i + 1, F.lit(2)) == F.lit(b"CG"))
    return whole.select("chrom", "tile_start", F.transform(places, lambda i: F.col("tile_start") + i).alias("cpgs"))


def read_cpgs(reads: DataFrame, tiles: DataFrame, tile: int = 4096) -> DataFrame:
    """Every CpG that a read shows: the columns of ``reads`` with ``cpg_start``, ``offset`` and ``methylated``.

    ``reads`` has a ``read`` as in ``spanned_reads``.  A C2T read shows a CpG by
    its C, and a G2A read by its G.  ``offset`` is that base's place in the read.
    ``methylated`` tells an unconverted base from a converted one; other bases
    show nothing.  Reads meet lists of CpGs, so that no row is made for other bases.
    """
    read = F.col("read")
    backward = read["bs_strand"] == "G2A"
    met = F.sequence(F.floor((read["start"] - 1) / tile), F.floor((read["end"] - 1) / tile))  # the C before a read's first G may be in another tile
    dealt = reads.where(read["bs_strand"].isNotNull() & (read["end"] > read["start"])).select(
        "*", read["chrom"].alias("chrom"), F.explode(F.transform(met, lambda i: i * tile)).alias("tile_start"))
    shift = F.when(backward, 1).otherwise(0)
    covered = F.filter("cpgs", lambda c: (c + shift >= read["start"]) & (c + shift < read["end"]))

    def shown(cpg):
        place = (cpg + shift - read["start"]).cast("int")
        block = F.get(F.filter(read["blocks"], lambda b: (b["ref"] <= place) & (place < b["ref"] + b["len"])), F.lit(0))
        offset = block["read"] + place - block["ref"]
        return F.struct(cpg.alias("cpg_start"), offset.alias("offset"), base_at(read, offset).alias("base"))

    found = dealt.join(cpgs_by_tile(tiles, tile), ["chrom", "tile_start"]).select(*reads.columns, F.explode(F.transform(covered, shown)).alias("s"))
    kept, converted = F.when(backward, "G").otherwise("C"), F.when(backward, "A").otherwise("T")
    return found.where(F.col("s.base").isin(kept, converted)).select(
        *reads.columns, "s.cpg_start", "s.offset", (F.col("s.base") == kept).alias("methylated"))


def fragment_methylation_patterns(records: DataFrame, tiles: DataFrame, left_trim: int = 5, right_trim: int = 0, qual_threshold: int = 13,
                                  tile: int = 4096) -> DataFrame:
    """Each fragment's CpGs in order as letters: M (methylated) or U.

    Bases count as in ``aligned_bases``.  A CpG on which a fragment's reads
    disagree is left out, and so is a fragment without CpGs.
    """
    wanted, read = BaseFilter(left_trim, right_trim, qual_threshold), F.col("read")
    seen = read_cpgs(wanted.settled(records), tiles, tile)
    base_pos = F.col("cpg_start") + F.when(read["bs_strand"] == "G2A", 1).otherwise(0)
    fragment = ["barcode", "qname", "chrom", "bs_strand"]
    cpgs = (seen.where(wanted.counts(read, F.col("offset"), base_pos, F.col("taken")))
            .groupBy("barcode", "qname", read["chrom"].alias("chrom"), read["bs_strand"].alias("bs_strand"), "cpg_start")
            .agg(F.min("methylated").alias("least"), F.max("methylated").alias("most")).where("least = most"))
    letters = F.array_sort(F.collect_list(F.struct("cpg_start", F.when(F.col("most"), "M").otherwise("U").alias("letter"))))
    return cpgs.groupBy(*fragment).agg(F.min("cpg_start").alias("first_cpg"), F.max("cpg_start").alias("last_cpg"), F.count("*").cast("int").alias("n_cpgs"),
                                       F.count_if("most").cast("int").alias("n_methylated"), F.array_join(letters["letter"], "").alias("pattern"))


def methylation_bias(records: DataFrame, tiles: DataFrame, tile: int = 4096) -> DataFrame:
    """CpG methylation by sample, mate and sequencing cycle; levels that drift at read ends call for trimming."""
    read = F.col("read")
    mate = F.when(sam.has_bits(read["flag"], sam.SECOND_IN_PAIR), 2).otherwise(1)
    counts = read_cpgs(spanned_reads(records), tiles, tile).groupBy(
        "barcode", mate.alias("mate"), (cycle_of(read, F.col("offset")) + 1).cast("int").alias("cycle")).agg(
        F.count_if("methylated").alias("methylated"), F.count_if(~F.col("methylated")).alias("unmethylated"))
    return counts.withColumn("methylation_level", F.col("methylated") / (F.col("methylated") + F.col("unmethylated")))


def read_depth(records: DataFrame) -> DataFrame:
    """Runs of equal sequencing depth along the genome, for every sample.

    Depth is the number of fragments that cover a position with an aligned
    base; mates that overlap count once.  Only the ends of covered stretches
    are summed up, never single positions.
    """
    reads = spanned_reads(records)
    spans = F.transform(F.filter("read.blocks", lambda b: b["len"] > 0),
                        lambda b: F.struct((F.col("read.start") + b["ref"]).alias("a"), (F.col("read.start") + b["ref"] + b["len"]).alias("b")))
    whole = reads.groupBy("barcode", "qname", F.col("read.chrom").alias("chrom")).agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("spans"))
    # A stretch adds 1 where it begins, or where those before it have ended, and takes 1 off at its end.
    none = F.array().cast("array<struct<at:bigint,step:int>>")
    ends = F.aggregate("spans", F.struct(F.lit(-1).cast("bigint").alias("end"), none.alias("steps")), lambda state, s: F.when(
        s["b"] <= state["end"], state).otherwise(F.struct(s["b"].alias("end"), F.concat(state["steps"], F.array(
            F.struct(F.greatest(s["a"], state["end"]).alias("at"), F.lit(1).alias("step")), F.struct(s["b"].alias("at"), F.lit(-1).alias("step")))).alias("steps"))))
    steps = whole.select("barcode", "chrom", F.explode(ends["steps"]).alias("s")).groupBy("barcode", "chrom", F.col("s.at").alias("start_pos")).agg(
        F.sum("s.step").alias("step")).where("step <> 0")
    keys = ["barcode", "chrom"]
    placed = max_before(sum_until(steps, keys, "start_pos", F.col("step"), "after"), keys, "start_pos", F.col("start_pos"), "last")
    depth = F.col("after") - F.col("step")  # of the run that ends here
    return placed.where(depth > 0).select("barcode", "chrom", F.col("last").alias("start_pos"), F.col("start_pos").alias("end_pos"), depth.alias("depth"))
