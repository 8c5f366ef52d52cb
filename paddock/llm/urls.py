"""URL filtering by rules on hosts and paths, and by character models where no rule fits.

The URLs that rules allow or block train one character model each: a Markov model whose order
varies, as it uses the longest context that was seen often enough, smoothed with the shorter
ones (Witten-Bell). Other URLs are blocked where the model of blocked ones explains them better,
by more per character than a threshold. The threshold is set on URLs held back from training, so
that few allowed ones would be blocked.

The models keep every string. Their counts stay in shared tables, which are joined with the strings
of the URLs to be judged.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents, stored

#: Characters of context at most.
ORDER = 5
#: URLs scored together, on average.
PER_BLOCK = 2000
#: One URL in so many is held back from training.
HELD_BACK = 5

Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path up to ? or #; both empty where there is no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of rule and verdict."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    cases = [
        F.when(
            ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, start in ordered
    ]
    return F.coalesce(*cases)


def count_strings(judged: DataFrame) -> DataFrame:
    """How often each string of up to ORDER + 1 characters occurs in allowed and blocked URLs.

    Strings of URLs whose `blocked` is null are listed too, but not counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool | None, Counter] = {False: Counter(), True: Counter(), None: Counter()}

        def ready() -> Iterator[pa.RecordBatch]:
            for blocked, counts in found.items():
                if counts:
                    texts, n = list(counts), list(counts.values())
                    columns = [pa.array([blocked] * len(n), pa.bool_()), pa.array(texts), pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["blocked", "string", "n"])
                    counts.clear()

        for batch in batches:
            for blocked, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = "\n" + text + "\n"
                counts = found[blocked]
                for size in range(1, ORDER + 2):
                    counts.update(text[i : i + size] for i in range(len(text) - size + 1))
                if len(counts) > 500_000:
                    yield from ready()
        yield from ready()

    strings = judged.select("blocked", "text").mapInArrow(count, "blocked boolean, string string, n long")
    n = lambda blocked: F.sum(F.when(F.col("blocked") == blocked, F.col("n")).otherwise(0))
    return strings.groupBy("string").agg(n(False).alias("allowed"), n(True).alias("blocked"))


def blocked_lead(counts: DataFrame) -> DataFrame:
    """How much better the blocked model explains the last character of each string: string, lead in nats.

    Strings are settled by length, as each one's chance is smoothed with that of the string without
    its first character. So a join meets at most one row per character of the alphabet and key.
    """
    context = Window.partitionBy(F.expr("left(string, char_length(string) - 1)"))
    terms = [F.col("string"), F.char_length("string").alias("size")]
    for side in ("allowed", "blocked"):
        kinds = F.sum((F.col(side) > 0).cast("long")).over(context)
        seen = F.sum(side).over(context) + kinds
        terms.append(F.coalesce(F.try_divide(F.col(side), seen), F.lit(0.0)).alias(f"{side}_own"))
        terms.append(F.coalesce(F.try_divide(kinds, seen), F.lit(1.0)).alias(f"{side}_rest"))
    table = stored(counts.select(*terms))

    chance = lambda side, shorter: (F.col(f"{side}_own") + F.col(f"{side}_rest") * shorter).alias(side)
    levels = [stored(table.where("size = 1").select("string", *(chance(s, F.lit(1 / 256)) for s in ("allowed", "blocked"))))]
    for size in range(2, ORDER + 2):
        shorter = levels[-1].select(F.col("string").alias("end"), F.col("allowed").alias("a"), F.col("blocked").alias("b"))
        longer = table.where(F.col("size") == size).withColumn("end", F.substring("string", 2, size)).join(shorter, "end")
        levels.append(stored(longer.select("string", chance("allowed", F.col("a")), chance("blocked", F.col("b")))))
    return functools.reduce(DataFrame.union, levels[1:]).select("string", F.log(F.col("blocked") / F.col("allowed")).alias("lead"))


def endings(text: str) -> list[str]:
    """Each character of a text, and its end, with up to ORDER characters before it."""
    text = "\n" + text + "\n"
    return [text[max(0, i - ORDER) : i + 1] for i in range(1, len(text))]


def add_scores(texts: DataFrame, leads: DataFrame) -> DataFrame:
    """`texts` with the mean lead per character as score, instead of block and text.

    Each block asks once for each of its strings, so strings that most URLs share stay few rows.
    """

    def ask(block: pa.Table) -> pa.Table:
        strings = list({s for text in block["text"].to_pylist() for s in endings(text)})
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(strings), pa.int64()), "string": pa.array(strings, pa.string())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        lead = dict(zip(answers["string"].to_pylist(), answers["lead"].to_pylist()))
        found = [[lead[s] for s in endings(text)] for text in block["text"].to_pylist()]
        scores = pa.array([sum(x) / len(x) for x in found], pa.float64())
        return block.drop_columns(["block", "text"]).append_column("score", scores)

    answers = texts.select("block", "text").groupBy("block").applyInArrow(ask, "block long, string string").join(leads, "string")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("block", "text")]
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, ", ".join([*fields, "score double"]))


def judge(pages: DataFrame, rules: list[Rule], lost: float = 0.01) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url: page_id and these.

    `score` is the lead of the blocked model, null where a rule decides. At most a share of
    about `lost` of the allowed URLs would be blocked by score. URLs that are null or have no
    :// have an empty host and path and are judged like others. Without both allowed and
    blocked URLs to learn from, all URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    table = pages.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    table = stored(table.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    text = F.concat("host", "path").alias("text")

    known = table.where("found IS NOT NULL").select((F.col("found.verdict") == "block").alias("blocked"), text)
    known = stored(known.distinct().withColumn("held", F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0))
    rest = table.where("found IS NULL").select("page_id", "host", "path", "row", text)
    limit = 0.0
    if known.where("NOT held").select("blocked").distinct().count() == 2:
        blocks = table.count() // PER_BLOCK + 1
        block = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")
        held = known.where("held AND NOT blocked").select(block("text"), "text")
        asked = held.select("text").union(rest.select("text")).select(F.lit(None).cast("boolean").alias("blocked"), "text")
        leads = stored(blocked_lead(count_strings(known.where("NOT held").select("blocked", "text").union(asked))))
        most = add_scores(held, leads).agg(F.percentile_approx("score", 1 - lost, 100_000)).first()[0]
        limit = max(most or 0.0, 0.0)
        rest = add_scores(rest.select("page_id", "host", "path", block("row"), "text"), leads)
    else:
        rest = rest.withColumn("score", F.lit(-math.inf))
    ruled = table.where("found IS NOT NULL").select(
        "page_id", "host", "path", "found.rule", "found.verdict", F.lit(None).cast("double").alias("score")
    )
    verdict = F.when(F.col("score") > limit, "block").otherwise("allow")
    rest = rest.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), verdict.alias("verdict"), "score")
    return ruled.unionByName(rest)


#: Example rules: academic and French pages are welcome, German ones and some sections are not.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every url of the `pages` table under RULES."""
    return judge(documents(spark, folder, "pages"), RULES)
