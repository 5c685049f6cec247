"""Genotype and methylation calls: typing stored VCF records, calling from base counts, merging and reports.

Counts per position come in eight columns: bases A, C, G, T seen on C->T
converted reads (``c2t_*``) and on G->A converted reads (``g2a_*``).  Only
C->T reads inform a '+' strand cytosine and only G->A reads a '-' strand one.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylframe.functions.ordinal import ordinal_within
from methylframe.operators.pileup import reads_pileup

COUNT_COLUMNS = ["c2t_a", "c2t_c", "c2t_g", "c2t_t", "g2a_a", "g2a_c", "g2a_g", "g2a_t"]

# The main chromosomes, each its own calling group; every other contig is pooled.
MAIN_CHROMOSOMES = [f"chr{i}" for i in range(1, 23)] + ["chrX", "chrY"]

CALL_COLUMNS = ["barcode", "chrom", "start_pos", "ref", "alt", "qual", "filter", "genotype", "ft", "dp", "gq",
                *COUNT_COLUMNS, "cs", "context5"]


def pool_of(chrom) -> F.Column:
    """A contig's calling group: its own name for chr1..chr22, chrX and chrY, else 'Pool'."""
    return F.when(chrom.isin(*MAIN_CHROMOSOMES), chrom).otherwise(F.lit("Pool"))


def _genotype_letters(gt, ref, alt) -> F.Column:
    alleles = F.split(gt, r"[/|]")
    alts = F.split(alt, ",")
    letters = F.transform(alleles, lambda a: F.when(a == "0", ref).otherwise(
        F.try_element_at(alts, a.try_cast("int"))))
    known = F.forall(alleles, lambda a: a.rlike(r"^[0-9]+$"))
    return F.when(known & F.forall(letters, lambda x: x.isNotNull()),
                  F.array_join(F.array_sort(letters), ""))


def scan_vcf(records: DataFrame) -> DataFrame:
    """Typed calls from VCF fields: 0-based start, genotype letters, FORMAT values and the eight counts."""
    fields = F.map_from_arrays(F.split(F.col("format"), ":"), F.split(F.col("sample"), ":"))
    with_fields = records.withColumn("_f", fields)
    mc8 = F.split(F.col("_f")["MC8"], ",")
    counts = [F.try_element_at(mc8, F.lit(i + 1)).try_cast("bigint").alias(c) for i, c in enumerate(COUNT_COLUMNS)]
    return with_fields.select(
        "barcode", "chrom", (F.col("pos") - 1).cast("bigint").alias("start_pos"), "ref", "alt", "qual", "filter",
        _genotype_letters(F.col("_f")["GT"], F.col("ref"), F.col("alt")).alias("genotype"),
        F.col("_f")["FT"].alias("ft"),
        F.col("_f")["DP"].try_cast("int").alias("dp"),
        F.col("_f")["GQ"].try_cast("int").alias("gq"),
        *counts,
        F.when(F.col("_f")["CS"] != "NA", F.col("_f")["CS"]).alias("cs"),
        F.col("_f")["CX"].alias("context5"),
    )


def merge_calls(calls: DataFrame, contig_ranks: DataFrame, bin_size: int = 1 << 20) -> DataFrame:
    """Concatenate each sample's per-group call sets: groups by name, then contig rank and position.

    Adds ``pool`` and ``merge_index`` (0-based place in the sample's merged
    order); duplicates are kept.  The index is computed per position bin, so
    no sample's calls are numbered by one task.
    """
    ranks = contig_ranks.select("chrom", "contig_rank")
    keyed = calls.withColumn("pool", pool_of(F.col("chrom"))).join(ranks, "chrom", "left").withColumns({
        "_rank": F.coalesce(F.col("contig_rank"), F.lit(1 << 30)),
        "_bin": F.floor(F.col("pos") / bin_size),
    })
    numbered = ordinal_within(keyed, ["barcode"], ["pool", "_rank", "chrom", "_bin"], "pos", "merge_index")
    return numbered.drop("_rank", "_bin", "contig_rank")


def merge_regions(calls: DataFrame, contig_ranks: DataFrame, region) -> DataFrame:
    """The same order for calls that were stored region by region, which needs no move of any call.

    ``_at`` numbers the calls of one sample, contig and ``region`` without gaps.
    Only the number of calls in each region is added up over a sample.
    """
    keys = ["barcode", "chrom", "_region"]
    placed = calls.withColumn("_region", region)
    regions = placed.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_calls")).withColumn("pool", pool_of(F.col("chrom"))).join(
        contig_ranks.select("chrom", "contig_rank"), "chrom", "left")
    earlier = Window.partitionBy("barcode").orderBy("pool", F.col("contig_rank").asc_nulls_last(), "chrom", "_region").rowsBetween(Window.unboundedPreceding, -1)
    starts = regions.select(*keys, "pool", (F.coalesce(F.sum("_calls").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    # One short row for each sample and megabase.
    return placed.join(F.broadcast(starts), keys).withColumn("merge_index", F.col("_at") + F.col("_start")).drop("_at", "_start", "_region")


# ------------------------------------------------------------------ extraction

HOMOZYGOUS = ["AA", "CC", "GG", "TT"]


def _confident(gq, phred_threshold: int):
    return F.lit(True) if phred_threshold <= 0 else gq >= phred_threshold


def cytosine_calls(calls: DataFrame, phred_threshold: int = 10) -> DataFrame:
    """Confident CC ('+') and GG ('-') calls with informative reads, labelled with their context.

    The base at a neighbouring offset is the letter of a confident
    homozygous call of the same sample there, else the reference context
    letter (offsets -2..+2).  Neighbours are found by a positional join: each
    confident homozygous call is sent to the positions it is a neighbour of,
    so no window spans a contig.  Keeps ``ref`` and ``context5`` beside the
    site columns.
    """
    gq, gt = F.col("gq"), F.col("genotype")
    conf = _confident(gq, phred_threshold)
    plus = (gt == "CC") & conf & ((F.col("c2t_c") + F.col("c2t_t")) > 0)
    minus = (gt == "GG") & conf & ((F.col("g2a_g") + F.col("g2a_a")) > 0)
    sites = calls.where(plus | minus).withColumn("strand", F.when(plus, F.lit("+")).otherwise(F.lit("-")))

    offsets = [-2, -1, 1, 2]
    hom = calls.where(gt.isin(*HOMOZYGOUS) & conf).select(
        "barcode", "chrom", "start_pos", F.substring(gt, 1, 1).alias("letter"))
    sent = hom.select("barcode", "chrom", "letter", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("o"),
                      "start_pos").select(
        "barcode", "chrom", "letter", "o", (F.col("start_pos") - F.col("o")).alias("target"))
    neighbours = sent.groupBy("barcode", "chrom", "target").agg(
        *[F.min(F.when(F.col("o") == o, F.col("letter"))).alias(f"n{o + 2}") for o in offsets])
    joined = sites.join(neighbours.withColumnRenamed("target", "start_pos"), ["barcode", "chrom", "start_pos"], "left")

    def base(o):
        return F.coalesce(F.col(f"n{o + 2}"), F.substring(F.col("context5"), 3 + o, 1))

    acgt = ["A", "C", "G", "T"]
    is_plus = F.col("strand") == "+"
    b1 = F.when(is_plus, base(1)).otherwise(base(-1))
    b2 = F.when(is_plus, base(2)).otherwise(base(-2))
    partner = F.when(is_plus, F.lit("G")).otherwise(F.lit("C"))
    context = (F.when(~b1.isin(*acgt) | b1.isNull(), F.lit(None))
               .when(b1 == partner, F.lit("CG"))
               .when(~b2.isin(*acgt) | b2.isNull(), F.lit(None))
               .when(b2 == partner, F.lit("CHG"))
               .otherwise(F.lit("CHH")))
    return joined.select(
        "barcode", "chrom", "start_pos", "strand", context.alias("context"), "genotype", "gq",
        F.when(is_plus, F.col("c2t_c")).otherwise(F.col("g2a_g")).cast("bigint").alias("unconverted"),
        F.when(is_plus, F.col("c2t_t")).otherwise(F.col("g2a_a")).cast("bigint").alias("converted"),
        "ref", "context5",
    ).where(F.col("context").isNotNull())


CYTOSINE_COLUMNS = ["barcode", "chrom", "start_pos", "strand", "context", "genotype", "gq", "unconverted", "converted"]


def cytosine_sites(calls: DataFrame, phred_threshold: int = 10) -> DataFrame:
    """Confidently called cytosines with context and unconverted / converted read counts."""
    return cytosine_calls(calls, phred_threshold).select(*CYTOSINE_COLUMNS)


def _level(u, c):
    return F.try_divide(u.cast("double"), (u + c).cast("double"))


def cpg_report(cytosines: DataFrame, strand_specific: bool = True) -> DataFrame:
    """CpG counts per site; combined mode adds the '-' site at p + 1 to the '+' site at p."""
    cg = cytosines.where(F.col("context") == "CG")
    if strand_specific:
        return cg.select("barcode", "chrom", "start_pos", "strand", "unconverted", "converted",
                         _level(F.col("unconverted"), F.col("converted")).alias("methylation_level"))
    cpg_start = F.when(F.col("strand") == "+", F.col("start_pos")).otherwise(F.col("start_pos") - 1)
    summed = cg.groupBy("barcode", "chrom", cpg_start.alias("start_pos")).agg(
        F.sum("unconverted").cast("bigint").alias("unconverted"), F.sum("converted").cast("bigint").alias("converted"))
    return summed.select("barcode", "chrom", "start_pos", F.lit(".").alias("strand"), "unconverted", "converted",
                         _level(F.col("unconverted"), F.col("converted")).alias("methylation_level"))


def non_cpg_report(cytosines: DataFrame, min_unconverted: int = 1) -> DataFrame:
    """Per-strand CHG and CHH counts at sites with at least ``min_unconverted`` unconverted reads."""
    rows = cytosines.where(F.col("context").isin("CHG", "CHH") & (F.col("unconverted") >= min_unconverted))
    return rows.select("barcode", "chrom", "start_pos", "strand", "context", "unconverted", "converted",
                       _level(F.col("unconverted"), F.col("converted")).alias("methylation_level"))


def methylation_colour(pct) -> F.Column:
    """'r,g,b' ramp from green (unmethylated) to red (methylated) in steps of ten percent."""
    step = F.least(F.floor(pct / 10), F.lit(10)).cast("int")
    return F.concat_ws(",", (step * 25).cast("string"), (F.lit(255) - step * 25).cast("string"), F.lit("0"))


def to_bedmethyl(cytosines: DataFrame) -> DataFrame:
    """The fourteen bedMethyl columns (plus barcode and context) for every cytosine site."""
    cov = (F.col("unconverted") + F.col("converted")).cast("bigint")
    pct = F.col("unconverted") * 100.0 / cov
    ref_gt = F.when(F.col("ref").isNotNull(), F.concat(F.col("ref"), F.col("ref"))) if "ref" in cytosines.columns \
        else F.lit(None).cast("string")
    return cytosines.select(
        "barcode", "context", "chrom", "start_pos", (F.col("start_pos") + 1).alias("end_pos"),
        F.lit(".").alias("name"), F.least(cov, F.lit(1000)).cast("int").alias("score"), "strand",
        F.col("start_pos").alias("thick_start"), (F.col("start_pos") + 1).alias("thick_end"),
        methylation_colour(pct).alias("color"), cov.alias("coverage"), pct.alias("methylation_pct"),
        ref_gt.alias("ref_genotype"), F.col("genotype").alias("sample_genotype"),
        F.col("gq").cast("double").alias("quality_score"),
    )


def strand_tracks_from_bedmethyl(sites: DataFrame) -> DataFrame:
    """pos / neg methylation tracks from bedMethyl rows of all contexts."""
    return sites.where(F.col("strand").isin("+", "-")).select(
        "barcode", F.when(F.col("strand") == "+", F.lit("pos")).otherwise(F.lit("neg")).alias("track"),
        "chrom", "start_pos", "end_pos", (F.col("methylation_pct") / 100.0).alias("value"))


# ------------------------------------------------------------------ reports

def conversion_rate(calls: DataFrame, control: str = "ctl_phage") -> DataFrame:
    """Per sample, the converted share of cytosine observations on the unmethylated control contig."""
    on_c = (F.col("chrom") == control) & (F.col("ref") == "C")
    on_g = (F.col("chrom") == control) & (F.col("ref") == "G")
    agg = calls.groupBy("barcode").agg(
        (F.coalesce(F.sum(F.when(on_c, F.col("c2t_t"))), F.lit(0))
         + F.coalesce(F.sum(F.when(on_g, F.col("g2a_a"))), F.lit(0))).cast("bigint").alias("converted"),
        (F.coalesce(F.sum(F.when(on_c, F.col("c2t_c"))), F.lit(0))
         + F.coalesce(F.sum(F.when(on_g, F.col("g2a_g"))), F.lit(0))).cast("bigint").alias("unconverted"),
    )
    total = F.col("converted") + F.col("unconverted")
    return agg.select("barcode", "converted", "unconverted",
                      F.when(total > 0, F.col("converted") / total).alias("conversion_rate"))


def calling_report(calls: DataFrame) -> DataFrame:
    """Per sample and contig group, and per sample overall ('all'): counts of calls, variants and means."""
    calls = calls.withColumn("pool", pool_of(F.col("chrom")))
    called = F.col("genotype").isNotNull()
    alts = F.split(F.col("alt"), ",")
    variant = called & (F.col("alt") != ".") & F.exists(alts, lambda a: F.instr(F.col("genotype"), a) > 0)
    pair = F.array_sort(F.array(F.col("ref"), F.col("alt")))
    transition = variant & (pair.isin(F.array(F.lit("A"), F.lit("G")), F.array(F.lit("C"), F.lit("T"))))
    rolled = calls.rollup("barcode", "pool").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(called).cast("bigint").alias("called"),
        F.count_if(variant).cast("bigint").alias("variants"),
        F.count_if(transition).cast("bigint").alias("transitions"),
        F.count_if(variant & ~transition).cast("bigint").alias("transversions"),
        F.avg(F.when(called, F.col("dp"))).alias("mean_depth"),
        F.avg(F.when(called, F.col("gq"))).alias("mean_gq"),
        F.grouping_id().alias("gid"),
    )
    return rolled.where(F.col("gid") < 3).select(
        "barcode", F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("pool")).alias("pool"),
        "records", "called", "variants", "transitions", "transversions", "mean_depth", "mean_gq")


# ------------------------------------------------------------------ genotype model

GENOTYPES = ["".join(p) for p in itertools.combinations_with_replacement("ACGT", 2)]


def _read_chance(allele: str, letter: str, strand: str, unconverted: np.ndarray):
    """P(letter | allele) on reads of one bisulfite strand before sequencing error."""
    source, target = ("C", "T") if strand == "c2t" else ("G", "A")
    if allele == source:
        return unconverted if letter == source else 1 - unconverted if letter == target else 0.0
    return float(allele == letter)


class GenotypeModel:
    """Likeliest genotypes of many positions at once, from their base counts."""

    def __init__(self, conversion=(0.01, 0.05), reference_bias: float = 2.0, haploid: bool = False):
        self.under, self.over = conversion
        self.prior = np.log([1.0, (1 + reference_bias) / 2, reference_bias])
        self.genotypes = [g for g in GENOTYPES if not haploid or g[0] == g[1]]

    def methylated_share(self, kept: np.ndarray, converted: np.ndarray, share: float = 1.0) -> np.ndarray:
        """Conversion-corrected share of methylated bases, where ``share`` of the reads come from the allele in question."""
        seen = kept / np.maximum(kept + converted, 1) / share
        return np.where(kept + converted > 0, np.clip((seen - self.under) / (1 - self.under - self.over), 0, 1), 0.0)

    def scores(self, counts: dict[str, np.ndarray], reference: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Log posterior of every genotype (rows) at every position, up to a constant.

        A base that no read shows at a position says nothing there, so each
        column is scored only where it has reads.
        """
        matches = {letter: (reference == letter).astype(int) for letter in "ACGT"}
        found = np.array([self.prior[sum(matches[allele] for allele in genotype)] for genotype in self.genotypes])
        for strand, mixed in (("c2t", "CT"), ("g2a", "AG")):
            source, target = ("C", "T") if strand == "c2t" else ("G", "A")
            for letter in "ACGT":
                column = counts[f"{strand}_{letter.lower()}"]
                at = np.flatnonzero(column)
                if not len(at):
                    continue
                seen, wrong = column[at], error[at]
                kept, converted = (counts[f"{strand}_{base.lower()}"][at] for base in (source, target))

                @functools.cache
                def weight(alleles: str, share: float) -> np.ndarray:
                    """Log chance of the column's bases.  Many genotypes share it, as alleles that can't read as ``letter`` count as '-'."""
                    methylated = self.methylated_share(kept, converted, share)
                    unconverted = methylated * (1 - self.over) + (1 - methylated) * self.under
                    chance = sum(_read_chance(allele, letter, strand, unconverted) for allele in alleles) / 2
                    chance = chance * (1 - wrong) + (1 - chance) * wrong / 3
                    return seen * np.log(np.maximum(chance, 1e-300))

                readable = {letter, source} if letter == target else {letter}
                for row, genotype in zip(found, self.genotypes):
                    alleles = "".join(sorted(allele if allele in readable else "-" for allele in genotype))
                    row[at] += weight(alleles, 0.5 if genotype == mixed and source in alleles else 1.0)
        return np.round(found, 9)

    def call(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The called rows of one batch of base counts, in the columns of ``CALLED_SCHEMA``."""
        counts = {c: batch.column(c).to_numpy() for c in COUNT_COLUMNS}
        total = sum(counts.values())
        quality = np.where(total > 0, batch.column("qual_sum").to_numpy() / np.maximum(total, 1), 30.0)
        scores = self.scores(counts, batch.column("ref_base").to_numpy(zero_copy_only=False), np.minimum(0.75, 10 ** (-quality / 10)))
        best = scores.argmax(axis=0)
        certain = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        phred = np.minimum(99, np.floor(-10 * np.log10(np.maximum(1 - certain, 1e-10)))).astype(np.int32)
        genotype = pa.array(self.genotypes).take(pa.array(best))

        def level(kept: str, converted: str, strand: str) -> pa.Array:
            """Methylation of the called allele: half the reads of a heterozygote are not its own."""
            own, other = counts[f"{strand}_{kept.lower()}"], counts[f"{strand}_{converted.lower()}"]
            share = self.methylated_share(own, other)
            has = {letter: np.array([letter in g for g in self.genotypes])[best] for letter in (kept, converted)}
            share = np.where(has[converted], np.minimum(1, 2 * share), share)
            return pa.array(share, mask=(own + other == 0) | ~has[kept])

        columns = [*(batch.column(c) for c in ("barcode", "chrom", "start_pos", "ref_base")), genotype, pa.array(phred),
                   *(batch.column(c) for c in COUNT_COLUMNS), level("C", "T", "c2t"), level("G", "A", "g2a")]
        return pa.RecordBatch.from_arrays(columns, names=CALLED_COLUMNS)


CALLED_COLUMNS = ["barcode", "chrom", "start_pos", "ref", "genotype", "gq", *COUNT_COLUMNS, "meth_plus", "meth_minus"]
CALLED_SCHEMA = ("barcode string, chrom string, start_pos long, ref string, genotype string, gq int, "
                 + ", ".join(f"{c} long" for c in COUNT_COLUMNS) + ", meth_plus double, meth_minus double")


def call_genotypes(pileup: DataFrame, conversion=(0.01, 0.05), reference_bias: float = 2.0,
                   haploid: bool = False) -> DataFrame:
    """Likeliest genotype per position, with a phred quality and conversion-corrected methylation.

    With under- and over-conversion rates u and o, a methylated fraction m and
    the mean base error e: on C->T reads allele C reads as C with probability
    r = m(1 - o) + (1 - m)u, else as T (G->A reads mirror this for G); other
    alleles read as themselves; error turns p into p(1 - e) + (1 - p)e/3;
    a genotype averages its two alleles.  m is estimated per strand from
    C / (C + T) (doubled for a C/T heterozygote) and reported NULL without
    informative reads.  Priors favour the reference by ``reference_bias``.
    The posterior of the best genotype (ties broken alphabetically) gives
    gq = floor(-10 log10(1 - posterior)), capped at 99.

    NumPy scores the ten genotypes of many positions together; as column
    expressions they are too long to be compiled.
    """
    model = GenotypeModel(conversion, reference_bias, haploid)
    counts = pileup.select("barcode", "chrom", "start_pos", "ref_base", *COUNT_COLUMNS, "qual_sum")
    return counts.mapInArrow(lambda batches: map(model.call, batches), CALLED_SCHEMA)


def call_reads(records: DataFrame, tiles: DataFrame, conversion=(0.01, 0.05), reference_bias: float = 2.0, haploid: bool = False) -> DataFrame:
    """``call_genotypes`` of the ``reads_pileup`` of usable alignments, at all positions of the genome ``tiles``.

    Positions are called where they are counted, as they are far more than reads.
    """
    model = GenotypeModel(conversion, reference_bias, haploid)
    return reads_pileup(records, tiles, then=lambda counts: model.call(counts.filter(counts.column("ref_base").is_valid())), schema=CALLED_SCHEMA)


def calls_for_extraction(called: DataFrame) -> DataFrame:
    """Calls from the genotype model in the shape of stored calls, ready for cytosine extraction.

    The reference context (offsets -2..+2) is left NULL; neighbouring calls
    supply the context bases.
    """
    return called.select(
        "barcode", "chrom", "start_pos", "ref", F.lit(".").alias("alt"), F.lit(None).cast("double").alias("qual"),
        F.lit("PASS").alias("filter"), "genotype", F.lit("PASS").alias("ft"),
        sum(F.col(x) for x in COUNT_COLUMNS).cast("int").alias("dp"), "gq", *COUNT_COLUMNS,
        F.lit(None).cast("string").alias("cs"), F.lit(None).cast("string").alias("context5"))
