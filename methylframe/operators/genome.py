"""Genome tables: calling groups, control contigs, sequence dictionary, bisulfite seeds and header tags."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylframe.operators.calling import pool_of

EMPTY_MD5 = hashlib.md5(b"").hexdigest()


def contig_groups(genome_contigs: DataFrame) -> DataFrame:
    """Whole-contig intervals with their calling group: pool, chrom, start_pos 0, end_pos = length."""
    return genome_contigs.select(pool_of(F.col("chrom")).alias("pool"), "chrom",
                                 F.lit(0).cast("bigint").alias("start_pos"), F.col("length").alias("end_pos"))


def add_control_contigs(genome_contigs: DataFrame, main: str, extra: str, control: str | None = None) -> DataFrame:
    """Contigs of the assembly and of the spike-in genome, with the control contig flagged.

    Ranks continue from the main file into the extra one.  The control is
    the extra contig named ``control`` (its first word), or else the extra
    file's first contig; naming no extra contig is an error.
    """
    rows = genome_contigs.where(F.col("file_name").isin(main, extra)).withColumn(
        "source", F.when(F.col("file_name") == main, F.lit("main")).otherwise(F.lit("extra")))
    rank = F.row_number().over(Window.orderBy(F.col("source") == "extra", "contig_rank")) - 1
    ranked = rows.withColumn("contig_rank", rank.cast("int"))
    if control is not None:
        wanted = control.strip().split()[0] if control.strip() else control
        target = F.lit(wanted)
    else:
        first_extra = ranked.where(F.col("source") == "extra").agg(F.min_by("chrom", "contig_rank").alias("t"))
        ranked = ranked.withColumn("_one", F.lit(1)).join(
            F.broadcast(first_extra.withColumn("_one", F.lit(1))), "_one").drop("_one")
        target = F.col("t")
    flagged = ranked.withColumn("is_control", (F.col("source") == "extra") & (F.col("chrom") == target))
    found = flagged.agg(F.count_if("is_control").alias("n")).withColumn("_one", F.lit(1))
    checked = flagged.withColumn("_one", F.lit(1)).join(F.broadcast(found), "_one").withColumn(
        "is_control", F.when(F.col("n") == 1, F.col("is_control")).otherwise(
            F.raise_error(F.lit(f"control contig not found among the extra genome's contigs: {control}"))
            .cast("boolean")))
    return checked.select("chrom", "contig_rank", "length", "source", "is_control")


def _stream_md5(batches):
    current, digest, rank = None, None, None
    for pdf in batches:
        for chrom, r, seq in zip(pdf["chrom"], pdf["contig_rank"], pdf["seq"]):
            if chrom != current:
                if current is not None:
                    yield pd.DataFrame({"chrom": [current], "contig_rank": [rank], "md5": [digest.hexdigest()]})
                current, digest, rank = chrom, hashlib.md5(), r
            digest.update(seq.encode("ascii", "replace"))
    if current is not None:
        yield pd.DataFrame({"chrom": [current], "contig_rank": [rank], "md5": [digest.hexdigest()]})


def contig_md5(tiles: DataFrame) -> DataFrame:
    """MD5 of each contig's upper-cased sequence, streamed tile by tile in order.

    MD5 is sequential, so each contig is hashed by one task, but its tiles
    are streamed through the digest in Arrow batches and never held whole.
    Contigs are spread over tasks by hashing their names.
    """
    ordered = tiles.select("chrom", "contig_rank", "tile_start", "seq").repartition("chrom").sortWithinPartitions(
        "chrom", "tile_start")
    return ordered.mapInPandas(_stream_md5, "chrom string, contig_rank int, md5 string")


def sequence_dictionary(genome_contigs: DataFrame, tiles: DataFrame, assembly: str | None = "GRCh38",
                        species: str | None = "Homo_sapiens") -> DataFrame:
    """Per contig: chrom, contig_rank, length, md5, assembly, species and uri (its file)."""
    sums = contig_md5(tiles).select("contig_rank", "md5")
    return genome_contigs.join(sums, "contig_rank", "left").select(
        "chrom", "contig_rank", "length", F.coalesce("md5", F.lit(EMPTY_MD5)).alias("md5"),
        F.lit(assembly).cast("string").alias("assembly"), F.lit(species).cast("string").alias("species"),
        F.col("file_name").alias("uri"))


def bisulfite_seeds(tiles: DataFrame, k: int = 20, stride: int = 4,
                    max_count: int = 100, tile: int = 4096, salt: int = 16) -> DataFrame:
    """Sampled k-mers of the C->T and G->A converted genome: conversion, kmer, chrom, pos.

    Each tile is extended by the first k - 1 bases of the next tile so a
    k-mer crossing an edge is read whole, and a k-mer is emitted only by the
    tile holding its start.  k-mers are counted with a partial aggregate;
    the over-frequent ones (at most 1 / ``max_count`` of all seeds) are
    removed by an anti join salted on their side only, so the rows of a
    k-mer that occurs millions of times are spread over ``salt`` tasks, and
    the small salted side can be broadcast when its measured size allows.
    """
    nxt = tiles.select("chrom", (F.col("tile_start") - tile).alias("tile_start"),
                       F.substring("seq", 1, k - 1).alias("next_head"))
    # Whole tiles are converted, so that a k-mer is only cut out.  Cutting from bytes needs no walk over characters.
    plain = F.regexp_replace(F.concat(F.col("seq"), F.coalesce("next_head", F.lit(""))), "[^ACGT]", "N")
    # A tile gives thousands of k-mers, so tiles are dealt to all tasks, however few bytes they have.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ext = tiles.join(nxt, ["chrom", "tile_start"], "left").select("chrom", "tile_start", plain.alias("ext")).repartition(tasks, "chrom", "tile_start")
    both = ext.select("chrom", "tile_start", F.explode(F.array(
        F.struct(F.lit("C2T").alias("conversion"), F.translate("ext", "C", "T").cast("binary").alias("ext")),
        F.struct(F.lit("G2A").alias("conversion"), F.translate("ext", "G", "A").cast("binary").alias("ext")),
    )).alias("s")).select("chrom", "tile_start", "s.*")
    first = F.pmod(-F.col("tile_start"), F.lit(stride)).cast("int")
    last = F.least(F.length("ext") - k, F.lit(tile - 1))
    # k-mers are cut before the explode, which would copy the tile into every row.
    cut = F.transform(F.sequence(first, last, F.lit(stride)), lambda o: F.struct(
        (F.col("tile_start") + o).cast("bigint").alias("pos"), F.substring(F.col("ext"), o + 1, F.lit(k)).cast("string").alias("kmer")))
    clean = both.where(last >= first).select("conversion", "chrom", F.explode(cut).alias("s")).select(
        "conversion", "s.kmer", "chrom", "s.pos").where(~F.contains("kmer", F.lit("N")))
    over = clean.groupBy("conversion", "kmer").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_count)
    salted_over = over.select("conversion", "kmer", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("_salt"))
    salted = clean.withColumn("_salt", F.pmod(F.xxhash64("chrom", "pos"), F.lit(salt)).cast("int"))
    return salted.join(salted_over, ["conversion", "kmer", "_salt"], "left_anti").drop("_salt")


def parse_contig_metadata(lines: DataFrame) -> DataFrame:
    """Tags per contig from metadata lines (``line_no``, ``line``): chrom, tags map.

    A line's first TAB field names the contig; later fields starting LN:,
    M5:, AS: or SP: give tag = first two characters, value = text after the
    third.  The last field of a tag wins within a line, and the last line of
    a name wins.
    """
    fields = lines.select("line_no", F.split("line", "\t").alias("f"))
    named = fields.select("line_no", F.col("f")[0].alias("chrom"),
                          F.posexplode(F.slice("f", F.lit(2), F.size("f"))).alias("fpos", "field"))
    tagged = named.where(F.substring("field", 1, 3).isin("LN:", "M5:", "AS:", "SP:")).select(
        "chrom", "line_no", "fpos", F.substring("field", 1, 2).alias("tag"),
        F.expr("substring(field, 4)").alias("value"))
    last_line = lines.select(F.split("line", "\t")[0].alias("chrom"), "line_no").groupBy("chrom").agg(
        F.max("line_no").alias("line_no"))
    latest = tagged.join(last_line, ["chrom", "line_no"], "left_semi")
    per_tag = latest.groupBy("chrom", "tag").agg(F.max_by("value", "fpos").alias("value"))
    return per_tag.groupBy("chrom").agg(F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("meta"))


def enrich_sequence_header(header: DataFrame, metadata: DataFrame) -> DataFrame:
    """Header @SQ rows (chrom, tags) with LN, M5, AS and SP overwritten from contig metadata.

    Metadata for contigs absent from the header adds nothing; other header
    rows pass through.
    """
    joined = header.join(metadata, "chrom", "left")
    merged = F.when(F.col("meta").isNull(), F.col("tags")).otherwise(
        F.map_zip_with("tags", "meta", lambda _k, old, new: F.coalesce(new, old)))
    return joined.select("chrom", merged.alias("tags"))
