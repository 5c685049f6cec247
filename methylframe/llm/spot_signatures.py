"""Document fingerprints from spot signatures.

Common words (anchors) mark natural-language text.  A run of anchors and the two
content words after it, further anchors skipped, form one signature; a document's
fingerprint is the set of these, and two fingerprints are compared by Jaccard
similarity.  Where a least similarity is asked for, sets whose lengths alone
rule it out are never intersected: lengths are dealt in partitions, and only
equal or neighbouring ones can match.  Where a text has no anchors for a while, as in a
table or a list, its words themselves are signatures.  Everything runs as built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylframe.llm.common import once, table

# Common words of English, German, French and Spanish.
ANCHORS = """
    a an and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht und von zu
    au aux dans de du est et la le les par pour que qui un une
    al con del el en las los no para por se su y
""".split()
MARK = "\u0001"
# Words that belong to an anchor, before and after it; all others are signatures themselves.
REACH = 5
ROWS_TOGETHER = 500
MOST_RANGES = 1 << 16


def spot_signatures(text: Column) -> Column:
    """The sorted distinct 64-bit signatures of a text.

    Case, punctuation and white space do not count.  Words more than REACH words
    away from all anchors are signatures as well, and in a text without any
    signature, as a very short one, each word is one.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Anchors are tied to the word after them, so each space now ends a content word.
    tied = F.regexp_replace(plain, f"(?<= )({'|'.join(ANCHORS)}) ", f"$1{MARK}")

    def chains(words: Column) -> Column:
        return F.filter(F.transform(words, lambda word, i: F.when(
            word.contains(MARK), F.xxhash64(word, F.substring_index(F.get(words, i + 1), MARK, -1)))), lambda signature: signature.isNotNull())

    def apart(stretches: Column) -> Column:
        def middle(stretch: Column, i: Column) -> Column:
            first, last = F.when(i == 0, 0).otherwise(REACH), F.when(i == F.size(stretches) - 1, 0).otherwise(REACH)
            return once(F.split(F.trim(stretch), " "), lambda words: F.slice(words, first + 1, F.greatest(F.size(words) - first - last, F.lit(0))))

        return F.transform(F.flatten(F.transform(stretches, middle)), lambda word: F.xxhash64(word))

    def signatures(words: Column) -> Column:
        return once(F.concat(chains(words), once(F.split(F.trim(tied), MARK), apart)), lambda found: F.when(F.size(found) > 0, found).otherwise(F.transform(words, lambda word: F.xxhash64(word))))

    return F.array_sort(F.array_distinct(once(F.split(F.trim(tied), " "), signatures)))


def length_partition(signatures: Column, least: float) -> Column:
    """Sets whose similarity can reach ``least`` lie in equal or neighbouring partitions."""
    return F.floor(F.log(F.size(signatures).cast("double")) / -math.log(least)).cast("int")


def likeness(a: Column, b: Column, least: float | None = None) -> Column:
    """Jaccard similarity of two signature sets.

    Where only similarities from ``least`` on matter, sets whose lengths rule
    that out get 0 and aren't compared.
    """
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    if least is None:
        return exact
    apart = F.abs(length_partition(a, least) - length_partition(b, least)) > 1
    return F.when(apart | (F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b))), F.lit(0.0)).otherwise(exact)


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: sixteen hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def with_next(docs: DataFrame, doc_id: str, columns: list[str], derive: dict[str, Column] | None = None) -> DataFrame:
    """Each row with ``next_<column>`` of the row before it by id; the first row's next is the last.

    Rows are dealt by ranges of ids, so no task sorts them all, and move once.
    Each range's last row is also dealt to the range above it, as the next of
    that range's first.  ``derive`` columns are made after rows have moved.
    """
    count = docs.count()
    ranges = min(MOST_RANGES, count // ROWS_TOGETHER + 1)
    ends = docs.agg(F.percentile_approx(doc_id, [(i + 1) / ranges for i in range(ranges)], F.lit(max(10_000, 10 * ranges)))).first()[0]
    ends = sorted(set(ends or [0]))
    bounds, last = F.lit(ends), len(ends)
    # Binary search for the number of bounds below the id.
    steps = F.lit([1 << k for k in reversed(range(last.bit_length()))])
    range_no = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= last) & (F.get(bounds, F.least(at + step, F.lit(last)) - 1) < F.col(doc_id)), at + step).otherwise(at))
    own = F.struct(F.coalesce(F.col("_range"), F.lit(0)).alias("range"), F.lit(0).alias("guest"))
    above = F.struct(((F.col("_range") + 1) % last).alias("range"), F.lit(1).alias("guest"))
    is_end = F.get(bounds, F.col("_range")) == F.col(doc_id)
    dealt = (docs.withColumn("_range", range_no)
             .withColumn("_at", F.explode(F.when(is_end, F.array(own, above)).otherwise(F.array(own))))
             .withColumns({"_range": F.col("_at.range"), "_guest": F.col("_at.guest")}).drop("_at").repartition("_range"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last(doc_id))
    dealt = dealt.withColumns(derive or {})
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("_guest = 0").drop("_range", "_guest"))


def fingerprints_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and their likeness.

    The edited text has its last half replaced by as much of the next
    document's beginning (ids descending; after the last comes the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text
    counts as empty.  Of rows that share an id, any may be the next.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    paired = with_next(rows, "doc_id", ["text", "own"], {"own": spot_signatures(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", "text"), F.lit(1), half))
    return (paired.withColumn("edited", edited).withColumn("changed", spot_signatures(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.coalesce("next_own", "own")).alias("near_next")))


def fingerprints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprints_with_edits(table(spark, tables_dir, "documents"))
