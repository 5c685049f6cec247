"""Exact token-length histogram of a corpus, and what it answers.

Documents are aggregated by encoded length, so the histogram has one row per
distinct length however many documents there are.  Sums over all longer
documents then give totals, quantiles and truncated totals for every context
limit without another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylframe.llm.bpe import WORD_TOKENIZER, encode_documents
from methylframe.llm.common import stored, table, tokenizer_file

LENGTHS_PER_BIN = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """One row per distinct encoded length of the whole texts, with sums over the longer ones.

    Columns: ``length``; ``documents`` of that length; ``longer_documents``
    and ``longer_tokens`` of all greater lengths; ``truncated_tokens``, the
    corpus total if every text is cut at this length; ``share``, the part of
    documents no longer than this.  Null and empty texts have length 0,
    repeated rows count each time, and an empty table gives no rows.
    """
    lengths = encode_documents(docs, tokenizer_path, text, keep=[], ids=False)
    counts = stored(lengths.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("documents")))
    counts = counts.withColumn("_bin", F.floor(F.col("length") / LENGTHS_PER_BIN))
    # Sums within a bin of neighbouring lengths, and over whole bins: no task sorts all lengths.
    above = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    bins = (counts.groupBy("_bin")
            .agg(F.sum("documents").alias("_d"), F.sum(F.col("documents") * F.col("length")).alias("_t"))
            .select("_bin", F.coalesce(F.sum("_d").over(above), F.lit(0)).alias("_bins_d"),
                    F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_bins_t"),
                    F.sum("_d").over(every).alias("_all_d"), F.sum("_t").over(every).alias("_all_t")))
    within = Window.partitionBy("_bin").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_bins_d") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    tokens = F.col("_bins_t") + F.coalesce(F.sum(F.col("documents") * F.col("length")).over(within), F.lit(0))
    return (counts.join(bins, "_bin")
            .withColumns({"longer_documents": longer, "longer_tokens": tokens})
            .select("length", "documents", "longer_documents", "longer_tokens",
                    (F.col("_all_t") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_tokens"),
                    (1 - F.col("longer_documents") / F.col("_all_d")).alias("share")))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: documents cut by a context limit, tokens kept and tokens lost.

    The limit need not be a length that occurs.
    """
    kept = F.least(F.col("length"), F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(F.when(F.col("length") > limit, F.col("documents"))), F.lit(0)).alias("cut_documents"),
                         F.coalesce(F.sum(kept), F.lit(0)).alias("kept_tokens"),
                         F.coalesce(F.sum(F.col("length") * F.col("documents") - kept), F.lit(0)).alias("lost_tokens"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row with the smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("share") >= share).agg(F.min("length").alias("length"))


def token_lengths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length histogram of all documents."""
    return length_histogram(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
