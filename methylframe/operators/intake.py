"""Checks of FASTQ records before mapping, so that long jobs neither fail nor lose reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylframe.sources.fastq import read_name, sheet_files


def mate_files(samples: DataFrame) -> DataFrame:
    """Files that a sheet row names beside each other, in both directions: file_name, mate_file."""
    both = F.array(F.struct(F.col("file1").alias("file_name"), F.col("file2").alias("mate_file")), F.struct(F.col("file2").alias("file_name"), F.col("file1").alias("mate_file")))
    return samples.where("file1 is not null and file2 is not null").select(F.explode(both).alias("f")).select("f.*").distinct()


def checked_records(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Records of the sheet's files with their read name and the ``rules`` that they break.

    length_mismatch: bases and qualities differ in number.  repeated_name: an
    earlier record of the file has the name.  no_mate: a mate file lacks the name.
    """
    key = ["file_name", "name"]
    named = records.join(sheet_files(samples).select("file_name").distinct(), "file_name", "left_semi").withColumn("name", read_name(F.col("header")))
    names = named.groupBy(*key).agg(F.min("record_no").alias("first_no"))
    wanted = names.join(mate_files(samples), "file_name").select(*key, "mate_file")
    there = names.select(F.col("file_name").alias("mate_file"), "name")
    alone = wanted.join(there, ["mate_file", "name"], "left_anti").select(*key).distinct().withColumn("alone", F.lit(True))
    rules = F.array_compact(F.array(F.when(F.length("seq") != F.length("qual"), "length_mismatch"), F.when(F.col("record_no") > F.col("first_no"), "repeated_name"),
                                    F.when(F.col("alone"), "no_mate")))
    return named.join(names.join(alone, key, "left"), key).withColumn("rules", rules).drop("alone")


def intake_report(checked: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per file and broken rule with the number of its records; ``no_records`` for a file without any."""
    broken = checked.select("file_name", "record_no", F.explode("rules").alias("rule")).groupBy("file_name", "rule").agg(
        F.count("*").alias("records"), F.min("record_no").alias("first_record"))
    empty = sheet_files(samples).select("file_name").distinct().join(checked, "file_name", "left_anti")
    return broken.unionByName(empty.select("file_name", F.lit("no_records").alias("rule"), F.lit(0).cast("long").alias("records"), F.lit(None).cast("long").alias("first_record")))


def sound_records(checked: DataFrame, samples: DataFrame) -> DataFrame:
    """Records that break no rule and whose mates don't either, so that mate files stay in step."""
    broken = checked.where((F.col("record_no") == F.col("first_no")) & (F.size("rules") > 0)).select("file_name", "name")
    left_over = broken.join(mate_files(samples), "file_name").select(F.col("mate_file").alias("file_name"), "name").distinct()
    return checked.where(F.size("rules") == 0).join(left_over, ["file_name", "name"], "left_anti").drop("name", "first_no", "rules")
