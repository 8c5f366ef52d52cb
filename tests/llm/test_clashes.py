"""Filters on documents that already have columns with the names of helpers."""

from pyspark.sql import functions as F

from paddock.llm import perplexity, secrets


def test_own_columns_stay(spark):
    # The password is made up for the test.
    rows = [(1, "en", "see password=abcdEFGH12345678 here"), (2, "en", "nothing to hide"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    for name in ("spans", "found_id", "found_hash", "found_spans", "gone_id"):
        docs = docs.withColumn(name, F.lit("own"))
    masked = secrets.redact(docs)
    assert masked.columns == docs.columns
    found = {r.doc_id: r for r in masked.collect()}
    assert "abcdEFGH" not in found[1].text and found[2].text == "nothing to hide" and found[3].text is None
    assert all(r.spans == r.found_id == r.found_hash == "own" for r in found.values())
    assert secrets.find_spans(docs).where(F.size("spans") > 0).count() == 1
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = perplexity.keep_likely(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
