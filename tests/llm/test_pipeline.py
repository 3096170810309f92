"""The corpus pipeline on documents with odd rows."""

import zlib

import corpus_pipeline


def test_stages_keep_the_columns_and_one_of_each_group(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd)
        assert left.columns == docs.columns and 0 < left.count() < docs.count(), name
        docs = left
    assert corpus_pipeline.pack(spark, docs, odd).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_packed_sequences_hold_their_token_ids(spark):
    docs = spark.createDataFrame([(1, "a short text"), (2, "more words " * 3000), (3, None)], "doc_id long, text string")
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    for doc in (1, 2, 3):
        mine = [r for r in pieces if r.doc_id == doc]
        assert sum(len(r.ids) for r in mine) == 4 * mine[0].doc_tokens
