"""Rule-based quality filtering with cutoffs that limit how many good texts are lost.

Each text gets a few measures, such as the share of symbols or of repeated lines. For every
measure and language a cutoff is chosen on labelled texts: candidates are tried from the loosest
to the strictest, as long as the exact binomial (Clopper-Pearson) bound shows that the share of
good texts beyond the cutoff stays below a limit. Trying in a fixed order needs no correction
for the number of candidates; the error rate is shared out over measures and languages
(Bonferroni), so all cutoffs hold together at the stated confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import documents, release_memory, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\v\f\r"

#: What rejects a text from above, each in [0, 1].
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}
#: Candidate cutoffs are the multiples of 1 / STEPS.
STEPS = 50
#: Factors that tell the five places of a window apart in its 64-bit hash.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 1], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in five-word windows found twice or more, told apart by 64-bit hashes."""
    size = len(PLACES)
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i : i + n] * PLACES[i] for i in range(size))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    found = np.flatnonzero(np.isin(windows, twice))
    for i in range(size):
        covered[found + i] = True
    return int(covered.sum())


def count(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a text. Words are split at ASCII white space; null has none."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
    )


def measured(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """`docs` with the COUNTS of its text in a struct `counts`, and without the text unless kept."""
    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count(text.as_py()) for text in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            columns = [batch.column(0), *([batch.column(1)] if keep_text else []), *map(pa.array, found.T)]
            names = ["row", *(["text"] if keep_text else []), *COUNTS]
            yield pa.RecordBatch.from_arrays(columns, names)
        release_memory()

    row = rows.schema["row"].dataType.simpleString()
    ddl = f"row {row}, " + "text string, " * keep_text + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(add, ddl)


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """P(X <= k) for X binomial(n, share), for k below the mean; 1 from there on."""
    if k >= n * share:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        + k * math.log(share) + (n - k) * math.log1p(-share)
    )
    total = 0.0
    while term > total * 1e-16:
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return total


def strictest_cutoff(beyond: np.ndarray, n: int, limit: float, error: float) -> float | None:
    """The lowest cutoff proven to reject at most `limit` of good texts; None if none is.

    beyond[i]: the labelled good texts, of n, with a measure over i / STEPS.
    """
    best = None
    for i in range(STEPS - 1, 0, -1):
        if chance_of_at_most(int(beyond[i]), n, limit) > error:
            break
        best = i / STEPS
    return best


def texts_needed(strata: int, max_loss: float, error: float) -> int:
    """The fewest good texts that can prove a cutoff, where the error is shared by so many strata."""
    return math.ceil(math.log(error / (len(MEASURES) * strata)) / math.log1p(-max_loss / len(MEASURES)))


def fit_cutoffs(table: DataFrame, labels: DataFrame, max_loss: float = 0.01, error: float = 0.05) -> DataFrame:
    """Cutoffs per language: lang, and one column per measure, null where none is proven.

    `labels` has doc_id and quality, 1 for good. The null row has the shared cutoffs, fitted on the
    good texts of all languages. They apply wherever a language has no cutoff of its own, for want
    of labelled texts or of proof. With confidence 1 - `error` for all cutoffs together, a
    language's own cutoffs reject at most `max_loss` of its good texts, and the shared ones at most
    `max_loss` of all good texts; of a single language these may reject more.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("label_id")).distinct()
    steps = [F.ceil(F.expr(m) * STEPS).cast("int").alias(name) for name, m in MEASURES.items()]
    held = table.select(F.col("row.doc_id").cast("long").alias("label_id"), F.col("row.lang").alias("lang"), *steps)
    held = held.join(good, "label_id").select("lang", F.posexplode(F.array(*MEASURES)).alias("measure", "step"))
    counts = held.groupBy("lang", "measure", "step").count()
    sizes = held.where("measure = 0").groupBy("lang").agg(F.count("*").alias("n"))
    enough = sizes.where((F.col("n") >= texts_needed(2, max_loss, error)) & F.col("lang").isNotNull())
    ordered = enough.orderBy(F.desc("n"), "lang").collect()  # bounded: large languages
    # Each language with its own cutoffs is one more stratum, so all of them need more texts.
    own = max((i for i, row in enumerate(ordered, 1) if row.n >= texts_needed(i + 1, max_loss, error)), default=0)
    large = F.col("lang").isin([row.lang for row in ordered[:own]])
    counts = counts.groupBy(F.when(large, F.col("lang")).alias("lang"), "measure", "step")
    found: dict[str | None, np.ndarray] = {None: np.zeros((len(MEASURES), STEPS + 2), np.int64)}
    for lang, measure, step, n in counts.agg(F.sum("count")).collect():  # bounded: large languages, measures, steps
        for stratum in {lang, None}:
            found.setdefault(stratum, np.zeros((len(MEASURES), STEPS + 2), np.int64))[measure, min(step, STEPS + 1)] += n
    rows = []
    for lang, by_step in found.items():
        beyond = by_step[:, ::-1].cumsum(axis=1)[:, ::-1]
        share = error / (len(MEASURES) * len(found))
        cuts = [strictest_cutoff(b[1:], int(b[0]), max_loss / len(MEASURES), share) for b in beyond]
        rows.append((lang, *cuts))
    names = ", ".join(f"{m} double" for m in MEASURES)
    return table.sparkSession.createDataFrame(rows, f"lang string, {names}")


def judged(table: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """A `measured` table with base_failed and kept.

    Texts of fewer than ten words fail at once, and so do texts with over a fifth of their words
    in repeated windows. The others are kept unless a measure is over its language's cutoff, or over
    the shared one where the language has none.
    """
    own = F.broadcast(cutoffs.where("lang IS NOT NULL").select(F.col("lang").alias("own_lang"), F.struct(*MEASURES).alias("own")))
    shared = cutoffs.where("lang IS NULL").select(*MEASURES).first()
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    beyond = F.lit(False)
    for name, measure in MEASURES.items():
        cut = F.coalesce(F.col(f"own.{name}"), F.lit(shared[name]).cast("double"))
        beyond |= F.coalesce(F.expr(measure) > cut, F.lit(False))
    table = table.join(own, F.col("row.lang") == F.col("own_lang"), "left")
    return table.withColumn("base_failed", failed).withColumn("kept", ~failed & ~beyond).drop("own", "own_lang")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the rules, with the columns they had.

    Null texts have no words and go. Rows with a null language are judged by the shared cutoffs.
    """
    table = stored(measured(docs, keep_text=True))
    kept = judged(table, fit_cutoffs(table, labels)).where("kept")
    return kept.select(*(F.col("text") if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every row of the `documents` table."""
    table = stored(measured(documents(spark, folder).select("doc_id", "lang", "text")))
    return judged(table, fit_cutoffs(table, documents(spark, folder, "labels"))).select(
        "row.doc_id", *COUNTS[:5], "base_failed", "kept"
    )
