"""The language model against one in plain dictionaries, and limits for every language."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm import perplexity, rules
from paddock.llm.tables import stored


def test_log_probabilities_equal_a_dictionary_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "FREQUENT", 20)  # so that both ways to find a pair are taken
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(60)], k=rng.randrange(40))) for _ in range(120)]
    docs = stored(spark.createDataFrame([(i, "en", t) for i, t in enumerate([*texts, None, "unheard words"])], "doc_id long, lang string, text string"))
    trusted = docs.where("doc_id < 80").select("doc_id")
    counts = perplexity.pair_counts(docs, trusted, 3)
    found = {r.doc_id: r.log_p for r in perplexity.scores(docs, counts, perplexity.PairModel(counts), 3).collect()}

    code = lambda text: [0, *perplexity.word_codes(text).tolist()]
    pairs = lambda text: list(zip(code(text), code(text)[1:]))
    seen = Counter(pair for text in texts[:80] for pair in pairs(text))
    of_count = Counter(seen.values())
    y = of_count[1] / (of_count[1] + 2 * of_count[2])
    discount = [k - (k + 1) * y * of_count[k + 1] / of_count[k] for k in (1, 2, 3)]
    discount = [min(max(d, 0.1), k - 0.1) for k, d in enumerate(discount, 1)]
    total, taken, follows = Counter(), Counter(), Counter()
    for (before, word), n in seen.items():
        total[before] += n
        taken[before] += discount[min(n, 3) - 1]
        follows[word] += 1

    def chance(before, word):
        single = (follows[word] + 0.5) / (follows.total() + 0.5 * perplexity.WORDS)
        if not total[before]:
            return single
        n = seen[before, word]
        return (n - discount[min(n, 3) - 1] if n else 0) / total[before] + taken[before] / total[before] * single

    for i, text in enumerate([*texts, None, "unheard words"]):
        assert found[i] == pytest.approx(sum(math.log(chance(*pair)) for pair in pairs(text))), i


def test_every_language_has_its_own_limit(spark):
    rng = random.Random(1)
    rows = [(lang, rng.gauss(middle, 0.1)) for lang, middle, n in (("en", 5.0, 3000), ("es", 7.0, 40), (None, 6.0, 5)) for _ in range(n)]
    limits, overall = perplexity.thresholds(spark.createDataFrame(rows, "lang string, surprise double"), 0.998)
    most = {r.own_lang: r.most for r in limits.collect()}
    assert 5.2 < most["en"] < 5.5 and 6.9 < most["es"] < 7.6 and 5.5 < most[None] < 6.4 and overall > 6
    none, overall = perplexity.thresholds(spark.createDataFrame([], "lang string, surprise double"), 0.998)
    assert none.count() == 0 and overall is None


def test_small_languages_share_cutoffs_with_a_large_one(spark):
    """Made-up counts: 6,000 good texts in one language and 1,333 in three others together."""
    table = spark.range(7333).select(
        F.struct(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "en").otherwise(F.concat(F.lit("l"), F.col("id") % 3)).alias("lang")).alias("row"),
        *(F.lit(100 if c in ("n_words", "word_chars", "n_lines") else 0).cast("long").alias(c) for c in rules.COUNTS),
    )
    labels = spark.range(7333).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    cutoffs = rules.fit_cutoffs(table, labels)
    assert {r.lang for r in cutoffs.collect()} == {"en", None}
    junk = table.where("row.doc_id IN (1, 6001, 6002, 6003)").withColumn("n_symbols", F.lit(95))
    assert [r.kept for r in rules.judged(junk, cutoffs).collect()] == [False] * 4
    assert rules.judged(table, cutoffs).where("NOT kept").count() == 0
