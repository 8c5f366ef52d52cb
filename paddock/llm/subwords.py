"""SentencePiece encoding and decoding in one pass over the text.

An Aho-Corasick automaton over the vocabulary reports, at each character, all pieces that end
there. They are tried through the automaton's output links, longest first, to settle the best
way to reach that character from one settled before (Viterbi):

* for unigram models, the way with the highest sum of scores;
* for BPE models, the one way whose last two pieces stay as they are under the model's merges.
  A text's pieces up to any character are settled by this rule alone, so the ids are those that
  merging the whole text would give.

Pieces never reach over the start of a word, so words are segmented once and remembered.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from paddock.llm.tables import documents

SPACE = "\u2581"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
BPE = 2
#: Words, and pairs of pieces, kept per Python worker, some 150 MB; a full cache starts anew.
KEPT_WORDS, KEPT_PAIRS = 400_000, 800_000
#: Texts encoded or decoded before they are handed on.
AT_ONCE = 1000


class Cache(dict):
    """A dictionary that computes missing values and starts anew when it is full."""

    def __init__(self, most: int, compute: Callable):
        super().__init__()
        self.most, self.compute = most, compute

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Vocabulary:
    """A SentencePiece model file, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        self.processor = SentencePieceProcessor(model_file=path)
        spec = model.normalizer_spec
        self.plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.merges = model.trainer_spec.model_type == BPE
        self.texts = [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.scores.values()) - 10
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p.piece in self.scores:
                self.automaton.add_word(p.piece, (len(p.piece), i, p.score))
        self.automaton.make_automaton()
        inner = any(SPACE in t.lstrip(SPACE) for t in self.scores)
        self.words = None if inner else Cache(KEPT_WORDS, lambda word: self.packed(SPACE + word))
        self.stable = Cache(KEPT_PAIRS, self.stays)
        kinds = {p.piece: p.type for p in model.pieces}
        raw = {i: bytes([b]) for b, i in self.bytes.items()}
        self.surfaces = [
            raw.get(i) or (t.replace(SPACE, " ").encode() if kinds[t] in (NORMAL, USER_DEFINED) else b"")
            for i, t in enumerate(self.texts)
        ]
        self.surfaces[self.unknown] = model.trainer_spec.unk_surface.encode()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the model's merges: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [s for s in pairs if s is not None]
            if not known:
                break
            at = pairs.index(max(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays(self, pair: int) -> bool:
        """Whether merging the text of two pieces (or one, after -1) gives these pieces."""
        before, piece = (pair >> 32) - 1, pair & 0xFFFFFFFF
        parts = [self.texts[piece]] if before < 0 else [self.texts[before], self.texts[piece]]
        return self.merged("".join(parts)) == parts

    def by_merges(self, text: str) -> list[int]:
        """The last piece up to each character, -1 where the character is unknown."""
        last, stable = [-1] * (len(text) + 1), self.stable
        for end, (length, piece, _) in self.automaton.iter(text):
            if last[end + 1] < 0 and stable[last[end + 1 - length] + 1 << 32 | piece]:
                last[end + 1] = piece
        return last

    def by_scores(self, text: str) -> list[int]:
        """The last piece on the best way to each character, -1 for an unknown character."""
        last, best = [-1] * (len(text) + 1), [0.0] * (len(text) + 1)
        reached = 0
        for end, (length, piece, score) in self.automaton.iter(text):
            end += 1
            while reached < end:  # at first, each character counts as unknown
                reached += 1
                best[reached] = best[reached - 1] + self.unknown_score
            if best[end - length] + score > best[end]:
                best[end], last[end] = best[end - length] + score, piece
        return last

    def segment(self, text: str) -> list[int]:
        """The ids of a normalised text."""
        last = (self.by_merges if self.merges else self.by_scores)(text)
        ids: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
                end -= len(self.texts[piece])
                continue
            end -= 1
            if self.bytes:
                ids.extend(self.bytes[b] for b in reversed(text[end].encode()))
            elif not ids or ids[-1] != self.unknown:  # a run of unknown characters is one piece
                ids.append(self.unknown)
        return ids[::-1]

    def packed(self, text: str) -> bytes:
        return np.array(self.segment(text), "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        if not self.plain:
            text = self.processor.normalize(text)
        elif self.words is not None and self.prefix and "  " not in text and SPACE not in text and text[0] != " ":
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        else:
            text = self.prefix + text.replace(" ", SPACE)
        if self.words is None:
            return self.packed(text)
        return b"".join(map(self.packed, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+$", text)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; without the blank that encoding puts first."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The model of a file, loaded once per Python worker."""
    return Vocabulary(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and the ids of each text. Null and empty texts have no ids; repeated rows are kept."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(model)
        for part in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            ids = [own.encode(text.as_py() or "") for text in part.column(1)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(add, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """`encoded` (doc_id, ids) with the text that the ids stand for; null ids give an empty text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(model)
        for part in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            ids = (np.asarray(i.values).tolist() if i.is_valid else [] for i in part.column(1))
            texts = pa.array([own.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(add, "doc_id long, ids array<int>, text string")


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """The 32k-vocabulary ids of every text in `documents`, and a checksum of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode(encode(documents(spark, folder), model), model)
    checksum = F.crc32(F.encode("text", "UTF-8")).alias("text_crc32")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", checksum)
