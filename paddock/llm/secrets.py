"""Secrets in text: known credential formats, and strings that look drawn at random.

Formats are regular expressions. Beyond them, all long runs of letters and digits, with and without
the separators that an encoding may use, are read in the encoding that their characters suggest, and tested for randomness in three ways: a chi-squared
test of the alphabet's uniformity, a runs test, and a test of serial correlation. Text, names
and counters fail; keys pass. The tests of all candidates are judged together: within each
encoding and length class, the Benjamini-Hochberg rule dismisses candidates as not random while
keeping the expected share of truly random ones among the dismissed below a set rate.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents, stored, unused

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Shortest value of an assignment that counts as a secret.
ASSIGNED_VALUE = 12
#: Kinds in the order in which spans at one place are listed. `random` comes from the tests.
KINDS = ("assign", "access", "hex", "random")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Runs of 20 or more characters that are tested, and what they must hold. Each fits one alphabet, and
#: a key behind a path is tested apart from it, too. Runs without separators count once, as the first.
RUNS = {
    "plain": (r"[A-Za-z0-9]{20,}", ""),
    "base64": (r"[A-Za-z0-9+/]{20,}", "[+/]"),
    "base64url": (r"[A-Za-z0-9_-]{20,}", "[_-]"),
}

#: The alphabets that a candidate may be written in; the first that holds all of it is taken.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Steps per power of ten in which p-values are counted, and the smallest power told apart.
P_STEPS, P_LEAST = 20, 30


def matches_of(text: Column, kind: str) -> Column:
    """The matches of a kind in order: the text's length before each, its own length, the match.

    Null where there are none, so most texts are scanned once.
    """
    run, needed = RUNS.get(kind, (None, None))
    pattern = run or {"assign": ASSIGNED, "access": ACCESS, "hex": HEX}[kind]
    number = KINDS.index("random") + list(RUNS).index(kind) if run else KINDS.index(kind)

    def holds(part: Column) -> Column:
        if kind == "assign":
            return F.char_length(part["value"]) >= ASSIGNED_VALUE
        return F.rlike(part["match"], F.lit(needed)) if needed else F.lit(True)

    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(2)) if kind == "assign" else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    rows = F.transform(
        F.slice(parts, 1, F.size(found)),
        lambda p, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("nth"),
            F.char_length(p["gap"]).cast("long").alias("gap"),
            F.char_length(p["match"]).cast("long").alias("length"),
            holds(p).alias("holds"),
            (p["match"] if run else F.lit(None).cast("string")).alias("match"),
        ),
    )
    likely = F.rlike(text, regex)
    if kind == "assign":  # plain searches rule out most texts sooner than the pattern does
        low = F.lower(text)
        words = [F.contains(low, F.lit(w)) for w in ("password", "passwd", "secret", "token", "apikey", "api_key")]
        likely = (words[0] | words[1] | words[2] | words[3] | words[4] | words[5]) & likely
    elif kind == "access":
        likely = F.contains(text, F.lit("AKIA")) & likely
    return F.when(likely, rows)


def upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by a logistic approximation good to 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def randomness(token: Column, encoding: Column) -> Column:
    """A p-value of the hypothesis that a string is drawn uniformly from its encoding's alphabet.

    Three times the smallest of the three tests' p-values (Bonferroni).
    """
    alphabet = F.element_at(F.create_map(*(F.lit(x) for kv in ALPHABETS.items() for x in kv)), encoding)
    codes = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c).cast("double"))
    k = F.char_length(alphabet).cast("double")

    def battery(x: Column) -> Column:
        n = F.size(x).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(
            F.transform(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda v: v == c)).cast("double"), 2))
        )
        chi = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))

        high = F.transform(x, lambda v: (v > k / 2).cast("double"))
        above = total(high)
        turns = total(F.zip_with(F.slice(high, 2, F.size(x)), high, lambda a, b: F.coalesce(F.abs(a - b), F.lit(0.0))))
        expected = 2 * above * (n - above) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs = F.abs(turns - expected) / spread

        mean = total(x) / n
        off = F.transform(F.array(mean), lambda m: F.transform(x, lambda v: v - m))[0]  # the mean is taken once
        lagged = total(F.zip_with(F.slice(off, 2, F.size(x)), off, lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        own = F.greatest(total(F.transform(off, lambda v: v * v)), F.lit(1e-9))
        serial = F.abs(lagged / own + 1 / n) * F.sqrt(n)
        return F.least(F.lit(1.0), 3 * F.least(upper_tail(chi), 2 * upper_tail(runs), 2 * upper_tail(serial)))

    return F.transform(F.array(codes), battery)[0]


def encoding_of(token: Column) -> Column:
    fits = [
        F.when(F.rlike(token, F.lit("^[" + letters.replace("-", "\\-") + "]+$")), name)
        for name, letters in ALPHABETS.items()
    ]
    return F.coalesce(*fits)


def dismissed(candidates: DataFrame, rate: float) -> DataFrame:
    """Per encoding and length class, the largest p-value step that counts as not random.

    Benjamini-Hochberg on counts per step of p, so the work at the end is on a table whose size
    is bounded by the steps, the encodings and the logarithm of the lengths.
    """
    counts = candidates.groupBy("encoding", "class", "step").count()
    group = Window.partitionBy("encoding", "class")
    below = group.orderBy(F.desc("step"))
    counts = counts.select(
        "encoding", "class", "step", F.sum("count").over(below).alias("rank"), F.sum("count").over(group).alias("all")
    )
    most_p = F.pow(F.lit(10.0), -F.col("step") / P_STEPS)
    kept = counts.where(most_p <= rate * F.col("rank") / F.col("all"))
    return kept.groupBy("encoding", "class").agg(F.min("step").alias("from_step"))


def find_spans(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """All secrets in each text: the columns of `docs` but text and any spans of theirs, and spans.

    `spans` is an array of (kind number in KINDS, start, end), sorted by start, then kind; starts
    count code points from 0, ends are exclusive. Patterns match leftmost and without overlap
    within a kind. A random string counts only where no pattern's span overlaps it, and random strings
    that overlap each other count as one. Null and
    empty texts, and texts without secrets, have an empty array; repeated rows each get theirs.
    `rate` is the share of truly random strings that the tests may dismiss among the dismissed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [F.coalesce(matches_of(text, kind), F.array()) for kind in (*KINDS[:-1], *RUNS)]
    kept = F.struct(*(c for c in docs.columns if c.lower() not in ("text", "spans")))
    table = stored(docs.select(F.monotonically_increasing_id().alias("id"), kept.alias("row"), F.concat(*found).alias("found")))

    parts = table.where(F.size("found") > 0).select("id", F.inline("found")).repartition("id")
    so_far = Window.partitionBy("id", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    parts = parts.withColumn("end", end).where("holds").withColumn("start", F.col("end") - F.col("length"))
    base = F.col("kind") < KINDS.index("random")
    by_place = Window.partitionBy("id").orderBy("start", "kind")
    reached = F.max(F.when(base, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    next_base = F.min(F.when(base, F.col("start"))).over(by_place.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(next_base, F.col("end")) >= F.col("end"))
    parts = parts.withColumn("free", free).where(base | F.col("free"))

    encoding = F.when(~base, encoding_of(F.col("match")))
    parts = parts.withColumn("encoding", encoding).where(base | F.col("encoding").isNotNull())
    p = F.when(~base, randomness(F.col("match"), F.col("encoding")))
    step = F.floor(-F.log10(F.greatest(p, F.lit(10.0**-P_LEAST))) * P_STEPS)
    parts = stored(
        parts.select(
            "id", "kind", "start", "end", "encoding", F.floor(F.log2("length")).alias("class"), step.alias("step")
        )
    )
    limits = dismissed(parts.where("encoding IS NOT NULL"), rate)
    spans = parts.join(F.broadcast(limits), ["encoding", "class"], "left")
    spans = spans.where("encoding IS NULL OR from_step IS NULL OR step < from_step")
    spans = spans.withColumn("kind", F.least("kind", F.lit(KINDS.index("random"))))
    in_order = Window.partitionBy("id", "kind").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", (F.coalesce(before, F.lit(0)) <= F.col("start")).cast("int"))
    spans = spans.withColumn("nth", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("id", "kind", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("spans"))
    spans = spans.select(
        "id",
        F.transform(
            F.array_sort("spans"),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        ).alias("spans"),
    )
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return table.join(spans, "id", "left").select("row.*", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in its text replaced by `mask`, and `n_chars`, if there, set anew.

    Overlapping secrets get one mask. Other rows, null texts among them, stay as they are.
    """
    found_id, found_hash, spans = (unused(docs, name) for name in ("found_id", "found_hash", "found_spans"))
    key = [F.col("doc_id").alias(found_id), F.xxhash64("text").alias(found_hash)]
    found = find_spans(docs.select(*key, "text")).where(F.size("spans") > 0).dropDuplicates([found_id, found_hash])
    found = found.withColumnRenamed("spans", spans)

    def cut(done: Column, span: Column) -> Column:
        at, start, end = done["at"], span["start"], span["end"]
        gap = F.substr(F.col("text"), (at + 1).cast("int"), F.greatest(start - at, F.lit(0)).cast("int"))
        new = F.concat(done["out"], gap, F.when(start >= at, mask).otherwise(""))
        return F.struct(F.greatest(at, end).alias("at"), F.when(end > at, new).otherwise(done["out"]).alias("out"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, none, cut, lambda done: F.concat(done["out"], F.substr(F.col("text"), (done["at"] + 1).cast("int"))))
    same = F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64("text") == F.col(found_hash))
    out = docs.join(found, same, "left").withColumn("text", F.when(F.col(spans).isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(spans).isNotNull(), size).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of the `documents` table: counts per kind, and all spans."""
    found = find_spans(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
