"""From raw documents to a clean, mixed and tokenised corpus.

Each stage takes ``(spark, docs, sf_dir)``, the documents that its predecessor
kept and the folder of stored tables, and returns a DataFrame.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylframe.llm import quality, toxicity
from methylframe.llm.bpe import WORD_TOKENIZER, encode_documents
from methylframe.llm.common import remainder_of_id, shared_folder, table, tokenizer_file
from methylframe.llm.mixing import mixed_order
from methylframe.llm.near_duplicates import near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more."""
    model = quality.fit_on_labels(quality.measured(docs), table(spark, sf_dir, "labels"), remainder_of_id("doc_id", 3) == 1)
    return docs.where(quality.score_of_text(model)("text") >= 0.5)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    score = toxicity.fit_on_labels(docs, table(spark, sf_dir, "labels"), remainder_of_id("doc_id", 5) == 0)
    return docs.where(score("text") < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, linked by a similarity of 0.8 or more."""
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, sorted so that every stretch holds the sources in their target shares."""
    order = mixed_order(docs).dropDuplicates(["doc_id"]).select("doc_id", F.struct("turn", "place").alias("_mix_place"))
    return docs.join(order, "doc_id", "left").orderBy("_mix_place").select(*docs.columns)


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position``, the rows' numbers from 0 in the order in which they were written, in place of a column of that name.

    ``docs`` are read from Parquet files as Spark writes them: a sorted table's
    parts are numbered in order.  A reader may take the files in any order.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_file").select(
        *(c for c in docs.columns if c != "position"), (F.col("_start") + F.col("_row")).alias("position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, with digests of the ids and of the decoded text.

    ``position`` is the document's place in the mix.
    """
    return encode_documents(with_position(docs), tokenizer_file(WORD_TOKENIZER), digests=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the stored documents, sorted by ``position``.

    Each stage's rows are written to the shared folder.
    """
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("position")
