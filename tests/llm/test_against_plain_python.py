"""Credential formats against Python's own patterns, and the score search against all segmentations."""

import os
import random
import re

import ahocorasick
import pytest
from pyspark.sql import functions as F

from paddock.llm import secrets, subwords
from tests.conftest import data_dir

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_formats_equal_plain_patterns(spark):
    """The texts of a small table, and made-up ones put together from parts of credentials."""
    rng = random.Random(5)
    parts = ["password", "API_KEY", "token", "secret", "='", ": ", " = ", '"', "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef", "ab12", "é", "😀", "\n", "x", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    folder = data_dir("odd")
    texts += [r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("text").collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in secrets.find_spans(table).select("doc_id", spans.alias("spans")).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        assert found[number] == plain_spans(text or ""), text


def test_scores_of_segments_are_the_best():
    """A made-up vocabulary; `d` is in none of its pieces."""
    rng = random.Random(6)
    pieces = {p: -rng.uniform(1, 6) for p in ("a", "b", "c", "ab", "bc", "abc", "ca", "bca", "aa", "cab")}
    model = object.__new__(subwords.Vocabulary)
    model.unknown_score = -16.0
    model.automaton = ahocorasick.Automaton()
    for number, (piece, score) in enumerate(pieces.items()):
        model.automaton.add_word(piece, (len(piece), number, score))
    model.automaton.make_automaton()
    names = list(pieces)

    def best(text):
        if not text:
            return 0.0
        ways = [score + best(text[len(p) :]) for p, score in pieces.items() if text.startswith(p)]
        return max([model.unknown_score + best(text[1:]), *ways])

    for _ in range(300):
        text = "".join(rng.choices("abcd", (4, 4, 4, 1), k=rng.randrange(1, 12)))
        last, end, score = model.by_scores(text), len(text), 0.0
        while end:
            piece = names[last[end]] if last[end] >= 0 else None
            assert piece is None or text[:end].endswith(piece)
            score += pieces[piece] if piece else model.unknown_score
            end -= len(piece or "x")
        assert score == pytest.approx(best(text))
