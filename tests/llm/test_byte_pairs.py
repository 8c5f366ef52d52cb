"""Byte-level encoding against the tokenizer library."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from paddock.llm import bytepairs
from paddock.llm.tables import shared_folder, stored

LIBRARY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_library_s(spark, ranks):
    rng = random.Random(5)
    signs = "abcdeABC  \n\t'st12éßب中१\U0001f600 ՘\U00031350Ɤ.,#-"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    texts += ["".join(rng.choices("etaoin shrdlu", k=200)) for _ in range(100)]
    texts += [None, "", " ", "a" * 50_000, "<|endoftext|> don't", "x\u0000y", "\r\n\r\n ", texts[0], texts[0]]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash")))
    library = tiktoken.Encoding("all", pat_str=LIBRARY_PATTERN, mergeable_ranks=bytepairs.read_ranks(ranks), special_tokens={})
    encoded = stored(bytepairs.encode(docs, ranks))
    found = {r.doc_id: r for r in bytepairs.decode(encoded.withColumn("n", F.octet_length("ids")).withColumn("own", F.col("ids")), ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert bytes(found[i].own) == b"".join(n.to_bytes(4, "little") for n in ids), repr(text)
        assert bytes(found[i].data).decode() == (text or "") and found[i].n == 4 * len(ids)


def test_no_rows_and_repeated_rows(spark, ranks):
    path = shared_folder(spark)
    spark.createDataFrame([(7, "one two"), (7, "one two"), (None, "two")], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert sorted(len(r.ids) for r in bytepairs.encode(docs, ranks).collect()) == [4, 8, 8]
    assert bytepairs.encode(docs.limit(0), ranks).count() == 0
    assert bytepairs.decode(spark.createDataFrame([(1, None)], "a int, ids binary"), ranks).first().data is None
