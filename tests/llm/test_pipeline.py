"""Stages from documents to training sequences, on small rows that include odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shroud.llm.tables import written


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(50)) for name in ("ash", "birch", "cedar", "date"))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, b), (None, c), (None, c), (4, d), (4, "other text"), (5, None), (6, "")]
    docs = written(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (4, d), (4, "other text"), (5, None)], key=str)


SCHEMA = "doc_id long, text string, n_chars int, piece string"


def test_stages_keep_odd_rows(spark, tmp_path):
    # made-up rows; every tenth labelled one is toxic by a made-up word
    polite, rude = "thank you for the kind letter", "you grubblick of a grubblick"
    rows = [(i, f"{rude if i % 10 == 0 else polite} number {i % 7}", 0, "x") for i in range(500)]
    odd = [(None, None, None, None), (1000, "", 0, "x"), (1001, None, 0, "x"), (1002, polite, 0, "x"), (1002, polite, 0, "x"), (1003, f"{rude} again", 0, "x")]
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(500)] + [(1000, 1, 0), (1001, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows + odd, SCHEMA)

    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([r for r in rows + odd if rude not in (r[1] or "")], key=str)

    secret = "password = abcdefgh12345678 and more"
    masked = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(odd[:3] + [(7, secret, 1, "x")] * 2, SCHEMA), "").collect()
    assert sorted((r["text"] or "", r["n_chars"]) for r in masked if r["text"]) == [(t := masked[-1]["text"], len(t))] * 2
    assert "abcdefgh" not in t and sum(r["text"] is None for r in masked) == 2 and len(masked) == 5

    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed.groupBy("doc_id").count().count() == 500 + 5 and packed.count() == len(rows + odd)
    assert packed.where("doc_id = 1001").first()["length"] == 1
    for name, stage in corpus_pipeline.STAGES[2:]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_whole_run_places_every_kept_document(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert filled and all(r["tokens"] == r["end"] <= 4096 for r in filled)
