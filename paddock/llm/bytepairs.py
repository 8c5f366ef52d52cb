"""Byte-level byte-pair encoding and decoding by a tiktoken rank file.

A text's ids are those of its words, as the split pattern cuts them, and most words occur many
times. Each block of texts therefore asks only once for each of its words, and equal words of many
blocks are encoded together. Spark's higher-order functions do that: an array of bytes is folded
by joining, again and again, the two neighbours whose join has the lowest rank. Blocks then put
the ids back in place of the words.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from paddock.llm.tables import documents, release_memory

#: How texts are cut into words; LETTER and NUMBER stand for the classes of characters.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[LETTER]+| ?[NUMBER]+| ?[^\sLETTERNUMBER]+|\s+(?!\S)|\s+"
#: The rank map is split by checksum, as Spark reads through a map from its start.
PARTS = 1 << 16
#: Bytes of the longest word that is folded. Folding takes the square of the length, so longer
#: words are left to the tokenizer library, whose time grows with the length alone.
LONGEST = 64
#: Words whose ids are put back at once, or those of one longer text.
WORDS_AT_ONCE = 500_000
#: Equal words of so many neighbouring partitions are encoded together.
TOGETHER = 64


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each piece, which is also its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


@functools.cache
def whole_words(path: str) -> tiktoken.Encoding:
    """The library's encoder, which takes any text as one word."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(path), special_tokens={})


def ranges(characters: str) -> str:
    """Characters as ranges for a pattern."""
    runs = groupby(enumerate(sorted(map(ord, characters))), lambda pair: pair[1] - pair[0])
    ends = [(run[0][1], run[-1][1]) for run in (list(r) for _, r in runs)]
    return "".join(f"\\x{{{first:x}}}-\\x{{{last:x}}}" for first, last in ends)


def split_pattern(spark: SparkSession) -> str:
    """PATTERN for Spark, with the library's letters and numbers.

    The library may follow a newer Unicode version than Java; what Java lacks is added by ranges.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    pattern = PATTERN
    for name, kind in (("LETTER", r"\p{L}"), ("NUMBER", r"\p{N}")):
        finder = tiktoken.Encoding(name, pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        known = finder.decode(finder.encode_ordinary(every))
        lacking = spark.range(1).select(F.regexp_replace(F.lit(known), kind + "+", "")).first()[0]
        pattern = pattern.replace(f"{name}", kind + ranges(lacking))
    return "(?U)" + pattern


def words_of(text: Column, spark: SparkSession) -> Column:
    """The words of a text, in order; null and empty texts have none."""
    plain = "(?U)" + PATTERN.replace("LETTER", r"\p{L}").replace("NUMBER", r"\p{N}")
    # The pattern with ranges is slow and only needed where Java doesn't know a character.
    newer = F.regexp_extract_all(text, F.lit(split_pattern(spark)), F.lit(0))
    return F.coalesce(F.when(text.rlike(r"\p{Cn}"), newer).otherwise(F.regexp_extract_all(text, F.lit(plain), F.lit(0))), F.array())


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: PARTS maps from a piece in hexadecimal digits to its rank."""
    parts: list[dict[str, int]] = [{} for _ in range(PARTS)]
    for piece, rank in ranks.items():
        parts[zlib.crc32(piece) % PARTS][piece.hex().upper()] = rank
    return F.from_json(F.lit(json.dumps(parts)), "array<map<string, int>>")


def with_value(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_ids(word: Column, ranks: Column) -> Column:
    """The ids of a word, an array, by folding its bytes."""
    return with_value(ranks, lambda ranks: _folded(word, ranks))  # one copy of the map is sent, not one per use


def _folded(word: Column, ranks: Column) -> Column:
    def rank(piece: Column) -> Column:
        return F.get(ranks, F.pmod(F.crc32(piece), F.lit(PARTS)).cast("int"))[F.hex(piece)]

    def join_lowest(state: Column, _: Column) -> Column:
        # joins[i] is the rank of pieces i - 1 and i together; at both ends there is none.
        pieces, joins = state["pieces"], state["joins"]

        def join(at: Column) -> Column:
            def joined(piece: Column) -> Column:
                left, right = F.concat(F.get(pieces, at - 2), piece), F.concat(piece, F.get(pieces, at + 1))
                return F.struct(
                    F.transform(F.filter(pieces, lambda _, i: i != at), lambda old, i: F.when(i == at - 1, piece).otherwise(old)).alias("pieces"),
                    F.transform(
                        F.filter(joins, lambda _, i: i != at),
                        lambda old, i: F.when(i == at - 1, rank(left)).when(i == at, rank(right)).otherwise(old),
                    ).alias("joins"),
                )

            return with_value(F.concat(F.get(pieces, at - 1), F.get(pieces, at)), joined)

        lowest = F.array_position(joins, F.array_min(joins)).cast("int") - 1
        return F.when(F.array_min(joins).isNull(), state).otherwise(with_value(lowest, join))

    def fold(pieces: Column) -> Column:
        inner = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece, i: rank(F.concat(F.get(pieces, i), piece)))
        none = F.array(F.lit(None).cast("int"))
        start = F.struct(pieces.alias("pieces"), F.concat(none, inner, none).alias("joins"))
        return F.aggregate(
            F.sequence(F.lit(1), F.size(pieces)), start, join_lowest, lambda state: F.transform(state["pieces"], rank)
        )

    data = F.encode(word, "UTF-8")
    single = F.transform(F.sequence(F.lit(1), F.octet_length(word)), lambda i: F.substring(data, i, F.lit(1)))
    return with_value(rank(data), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(with_value(single, fold)))


def numbered(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a block, each text's words as numbers, and how many it has.

    The most frequent words come first, equally frequent ones in their order.
    """
    lists = batch.column(1)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    order = order[np.argsort(-np.bincount(numbers, minlength=len(order))[order], kind="stable")]
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return coded.dictionary.take(pa.array(order)), place[numbers], sizes


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed byte plane by byte plane."""
    return pa.Codec("zstd", 9).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def encode(docs: DataFrame, path: str) -> DataFrame:
    """The token ids of every text by the rank file at `path`: doc_id, ids.

    `ids` holds them as little-endian unsigned 32-bit integers, `text` is read from `docs`. Null
    and empty texts have no ids. Repeated rows are encoded each, an empty table gives an empty one.
    Special tokens' names in a text are ordinary text. `docs` must be read from storage: it is
    read twice, and an error is raised if the second reading gives other words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), words_of(F.col("text").cast("string"), docs.sparkSession))

    def known(words: pa.Array) -> np.ndarray:
        """Which words need no folding where they are asked for: pieces themselves, and very long ones."""
        pieces = pc.is_in(words.cast(pa.binary()), value_set=pa.array(list(read_ranks(path)), pa.binary()))
        return pc.or_(pieces, pc.greater(pc.binary_length(words), LONGEST)).to_numpy(zero_copy_only=False)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        return enumerate(batches, TaskContext.get().partitionId() << 32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in blocks(batches):
            words = numbered(batch)[0]
            number = np.flatnonzero(~known(words))
            columns = [pa.array(np.full(len(number), block)), pa.array(number.astype(np.int32)), words.take(pa.array(number))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "number", "word"])
        release_memory()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in blocks(batches):
            words, numbers, sizes = numbered(batch)
            own = np.flatnonzero(known(words))
            ids = [whole_words(path).encode_ordinary(word) for word in words.take(pa.array(own)).to_pylist()]
            row = {
                "block": block, "n_words": len(words), "doc_id": batch.column(0).to_pylist(), "sizes": sizes.tolist(),
                "numbers": packed(numbers), "own": own.tolist(), "own_ids": ids,
            }
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(fields))
        release_memory()

    fields = {
        "block": pa.int64(), "n_words": pa.int32(), "doc_id": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()),
        "numbers": pa.binary(), "own": pa.list_(pa.int32()), "own_ids": pa.list_(pa.list_(pa.int32())),
    }

    def put_back(kept: pa.Table, answers: pa.Table) -> pa.Table:
        block = kept.to_pylist()[0]
        sizes = np.array(block["sizes"], np.int64)
        number = np.concatenate([answers["number"].to_numpy(), np.array(block["own"], np.int32)])
        if len(number) != block["n_words"]:
            raise ValueError("the texts changed between two readings; store them first")
        own_ids = pa.array(block["own_ids"], pa.list_(pa.int32()))
        ids = pa.concat_arrays([*answers["ids"].cast(own_ids.type).chunks, own_ids])
        ids = ids.take(pa.array(np.argsort(number)))
        numbers, ends = unpacked(block["numbers"], int(sizes.sum())), np.concatenate([[0], np.cumsum(sizes)])
        cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // WORDS_AT_ONCE)) + 1), len(sizes)]
        parts = []
        for start, end in zip(cuts, cuts[1:]):
            words = ids.take(pa.array(numbers[ends[start] : ends[end]]))
            tokens = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
            offsets = (4 * tokens[ends[start : end + 1] - ends[start]]).astype(np.int32)
            data = pa.py_buffer(words.flatten().to_numpy().astype("<u4"))
            whole = pa.BinaryArray.from_buffers(pa.binary(), end - start, [None, pa.py_buffer(offsets), data])
            parts.append(pa.RecordBatch.from_arrays([pa.array(block["doc_id"][start:end], pa.int64()), whole], ["doc_id", "ids"]))
        del ids, numbers, words, data
        release_memory()
        return pa.Table.from_batches(parts)

    # A word is encoded once for some neighbouring partitions, so no group grows with the table.
    together = F.shiftright("block", 32).cast("int") / TOGETHER
    asked = texts.mapInArrow(ask, "block long, number int, word string").withColumn("part", together.cast("int"))
    places = asked.repartition("word", "part").groupBy("word", "part").agg(F.collect_list(F.struct("block", "number")).alias("places"))
    ids = word_ids(F.col("word"), rank_map(read_ranks(path))).alias("ids")
    answers = places.select("places", ids).select(F.inline("places"), "ids")
    ddl = "block long, n_words int, doc_id array<long>, sizes array<int>, numbers binary, own array<int>, own_ids array<array<int>>"
    kept = texts.mapInArrow(keep, ddl).groupBy("block")
    return kept.cogroup(answers.groupBy("block")).applyInArrow(put_back, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The bytes of every row's `ids`, as `encode` returns them, in place of these: the other columns, data.

    Null ids give null. Unknown ids raise an error.
    """

    rest = [field for field in encoded.schema if field.name not in ("ids", "data")]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(path)
        pieces = pa.array([piece for piece, _ in sorted(ranks.items(), key=lambda item: item[1])], pa.binary())

        def data(ids: pa.Scalar) -> bytes | None:
            if not ids.is_valid:
                return None
            found = pieces.take(pa.array(np.frombuffer(ids.as_buffer(), "<u4")))
            ends = np.frombuffer(found.buffers()[1], np.int32)
            return found.buffers()[2].slice(0, int(ends[len(found)])).to_pybytes()  # the pieces, one after the other

        for batch in batches:
            columns = [batch.column(field.name) for field in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(map(data, batch.column("ids")), pa.binary())], [*(f.name for f in rest), "data"])
        release_memory()

    return encoded.select(*(f"`{f.name}`" for f in rest), "ids").mapInArrow(join, StructType([*rest, StructField("data", BinaryType())]))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text of the `documents` table, decode it again, and give both results' checksums.

    The environment variable TOKENIZER_DIR names the folder of the rank file.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(documents(spark, folder), path)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(counted, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
