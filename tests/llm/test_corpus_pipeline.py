"""Stages of the corpus pipeline on small rows. All texts are made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_copies_of_eighty_percent_are_dropped(spark):
    words = [f"word{i}" for i in range(104)]  # 100 shingles
    changed = [*words[:-9], *(f"other{i}" for i in range(9))]  # shares 91 of 109, a similarity of 0.83
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_encoded_documents_tell_their_place_in_the_mix(spark, scratch_dir):
    # The last part is the largest, and readers take large files first.
    rows = [(i, "river " * (1 + 200 * (i // 250)), f"s{i % 3}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch_dir}/sorted")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/sorted"), "")
    assert [(r.position, r.doc_id) for r in encoded.orderBy("position").collect()] == [(i, i) for i in range(1000)]


def test_columns_named_like_results_are_no_obstacle(spark, scratch_dir):
    rows = [(i, f"text number {i}" if i else None, f"s{i % 2}", i, -i, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, turn long, place long, position string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect()), key=lambda r: r[0]) == rows
    mixed.write.parquet(f"{scratch_dir}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "")
    assert sorted(r.position for r in encoded.collect()) == list(range(40))


def test_all_stages_keep_clean_documents(spark, scratch_dir):
    """Made-up documents: clean ones, junk, insults and copies."""
    words = "river stone garden window letter market bridge winter summer engine".split()
    texts, quality, toxic = [], [], []
    for i in range(1200):
        text = " ".join(f"{words[(i * 7 + k * k) % 10]}{(i * k) % 97}" for k in range(12 + i % 30)) + "."
        kind = i % 6
        texts.append({1: "%% #" * 20 + str(i), 2: f"you stupid worthless idiot {text}", 3: texts[-3] if kind == 3 else ""}.get(kind, text))
        quality.append(int(kind != 1))
        toxic.append(int(kind == 2))
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, (q, t) in enumerate(zip(quality, toxic))], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch_dir)
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert found.agg(F.count("*"), F.max("position")).first() == (len(kept), len(kept) - 1)
    assert not any(i % 6 == 2 for i in kept) and sum(i % 6 == 1 for i in kept) < 10
    clean = {i for i in range(1200) if i % 6 in (0, 4, 5)}
    assert len(kept & clean) >= 0.97 * len(clean)
    assert not any(i in kept and i - 3 in kept for i in range(1200) if i % 6 == 3)  # copies of the text three rows before
