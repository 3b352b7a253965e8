"""The whole pipeline on the stored documents, and on hand-built odd ones."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > docs.count() / 2
    few = docs.limit(30).unionByName(docs.limit(1).selectExpr("null doc_id", "null text", "null lang", "null source", "null n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, few, sf001).columns == docs.columns


def test_clean_documents_keep_their_line_breaks(spark, sf001):
    text = "Title\n\n  indented line\n\tlast  line\n"  # made up for the test
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf001).collect()] == [(1, text, len(text))]
