"""Run folders for job outputs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from methylframe.session import output_dir


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: ``<out_dir>/<job>/<timestamp>-<id>``.

    Every run writes to its own folder, so no earlier output is ever replaced
    or removed.
    """
    base = out_dir or output_dir(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
