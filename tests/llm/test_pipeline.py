"""The whole corpus pipeline, from documents to token ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import mixing, pieces
from tests.conftest import dataset


def test_pipeline_keeps_documents_once_and_encodes_them(spark):
    base = dataset("sf0.001")
    before = {r["doc_id"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, base).collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) <= before and len(ids) > len(before) / 2
    assert all(r["token_ids"] for r in rows if r["text"])


def test_token_ids_keep_the_order_of_the_mix(spark, tmp_path):
    # Made-up texts; every 50th is long enough to be encoded in chunks.
    docs = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"),
                                   F.repeat(F.lit("one more word "), F.when(F.col("id") % 50 == 0, pieces.GIANT_CHARS // 10).otherwise(F.col("id") % 40 + 1).cast("int")).alias("text"))
    want = [r["doc_id"] for r in mixing.mix_sources(docs).orderBy("slot", "place").collect()]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    mixed.repartitionByRange(5, F.monotonically_increasing_id()).write.parquet(str(tmp_path / "mixed"))
    read = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(read.inputFiles()) == 5
    coded = corpus_pipeline.encode_texts(spark, read, "").collect()
    assert [r["doc_id"] for r in coded] == want
    assert [r["doc_id"] for r in sorted(coded, key=lambda r: r["mix_place"])] == want


def _run(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_takes_odd_rows_and_empty_tables(spark, tmp_path):
    # Made-up documents: missing values in every column, a repeated row and an extra column.
    text = "these are more than ten words of one text that nobody has written before"
    rows = [(0, text, "en", "a", 73, "x"), (0, text, "en", "a", 73, "x"), (1, None, None, None, None, None), (2, "", "en", "a", 0, "x"),
            (None, "a text without an id, a language or a source that still has enough words to stay", None, None, None, None)]
    got = _run(spark, tmp_path / "odd", rows)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row", "mix_place", "token_ids"]
    assert {(r["doc_id"], r["_row"]) for r in got.collect()} == {(0, "x"), (None, None)} and got.count() == 2
    assert _run(spark, tmp_path / "empty", []).count() == 0
