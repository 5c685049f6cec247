"""Sample and context keys carried in output file names.

The extractor writes ``.../<barcode>_{cpg,chg,chh}.bed.gz``; jobs downstream
recover the sample and the cytosine context from the name alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name endings of the three bedMethyl files and the context each holds.
CONTEXT_ENDINGS = (
    ("_cpg.bed.gz", "CG", "cpg"),
    ("_chg.bed.gz", "CHG", "chg"),
    ("_chh.bed.gz", "CHH", "chh"),
)


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def barcode_from_path(path: Column) -> Column:
    """The file name (after the last '/') up to its first '_'."""
    return F.substring_index(basename(path), "_", 1)


def context_from_path(path: Column) -> Column:
    """'CG', 'CHG' or 'CHH' from the file-name ending; NULL for other files."""
    expr = None
    for ending, context, _ in CONTEXT_ENDINGS:
        cond = path.endswith(ending)
        expr = F.when(cond, F.lit(context)) if expr is None else expr.when(cond, F.lit(context))
    return expr


def context_code_from_path(path: Column) -> Column:
    """'cpg', 'chg' or 'chh' from the file-name ending; NULL for other files."""
    expr = None
    for ending, _, code in CONTEXT_ENDINGS:
        cond = path.endswith(ending)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def is_cpg_file(path: Column) -> Column:
    return path.endswith("_cpg.bed.gz")


def experiment_of(dataset: Column) -> Column:
    """An experiment is a dataset up to its first '_' (the whole dataset without one)."""
    return F.substring_index(dataset, "_", 1)
