"""Expressions over SAM fields: flag bits, CIGAR spans, tags and qualities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits used by the filters and reports.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_IN_PAIR = 64
SECOND_IN_PAIR = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has_bits(flag: Column, bits: int) -> Column:
    return flag.bitwiseAND(bits) == bits


def lacks_bits(flag: Column, bits: int) -> Column:
    return flag.bitwiseAND(bits) == 0


def is_primary(flag: Column) -> Column:
    """Neither secondary nor supplementary."""
    return lacks_bits(flag, SECONDARY | SUPPLEMENTARY)


def cigar_reference_length(cigar: Column) -> Column:
    """Summed lengths of the M, D, N, = and X operations (bases of reference spanned)."""
    lengths = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MDN=X]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def cigar_aligned_length(cigar: Column) -> Column:
    """Summed lengths of the M, = and X operations (bases paired with the reference)."""
    lengths = F.regexp_extract_all(cigar, F.lit(r"(\d+)[M=X]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def cigar_ops(cigar: Column) -> Column:
    """The CIGAR as an array of (len, op) structs in order."""
    lens = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(cigar, F.lit(r"\d+([MIDNSHP=X])"), 1)
    return F.arrays_zip(lens.alias("len"), ops.alias("op"))


def tag_map(tags: Column) -> Column:
    """Map TAG -> VALUE from TAB-separated ``TAG:TYPE:VALUE`` fields; empty for ''."""
    fields = F.filter(F.split(tags, "\t"), lambda f: f != "")
    entries = F.transform(
        fields,
        lambda f: F.struct(
            F.substring_index(f, ":", 1).alias("key"),
            F.regexp_extract(f, r"^[^:]*:[^:]*:(.*)$", 1).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def tag_value(tags: Column, tag: str) -> Column:
    """The VALUE of the first ``tag:TYPE:VALUE`` field in a TAB-separated tag string, or NULL."""
    found = F.regexp_extract(tags, rf"(?:^|\t){tag}:[^:\t]*:([^\t]*)", 1)
    present = tags.rlike(rf"(?:^|\t){tag}:[^:\t]*:")
    return F.when(present, found)


def nm_value(tags: Column) -> Column:
    """The NM (edit distance) tag as an integer, NULL when absent."""
    return tag_value(tags, "NM").try_cast("int")


def bs_strand(tags: Column) -> Column:
    """'C2T' or 'G2A' from the XB tag value C or G, else NULL."""
    xb = tag_value(tags, "XB")
    return F.when(xb == "C", F.lit("C2T")).when(xb == "G", F.lit("G2A"))


def phred_values(qual: Column) -> Column:
    """Array of phred scores (character code - 33) of a quality string."""
    return F.transform(F.split(qual, ""), lambda c: F.ascii(c) - 33)


def phred_sum(qual: Column) -> Column:
    """Summed phred scores of a quality string."""
    return F.aggregate(phred_values(qual), F.lit(0).cast("bigint"), lambda acc, q: acc + q.cast("bigint"))
