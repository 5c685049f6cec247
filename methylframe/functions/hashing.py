"""Stable sample barcodes derived from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_barcode(text: Column) -> Column:
    """Decimal value of the first 15 hex digits of the lower-case MD5 of ``text``.

    Fifteen hex digits (60 bits) always fit a signed long, so the value is
    exact and the same in any engine that has MD5 and base conversion.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10)
