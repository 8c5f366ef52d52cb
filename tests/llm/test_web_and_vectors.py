"""URL filter, archive conversion and vector search on made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import archives, topk, urls
from paddock.llm.tables import shared_folder


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "bad.com", "/")]
    known = [(i, f"http://s{i}.org/news/story{i}") for i in range(200)]
    known += [(200 + i, f"http://x{i}.bad.com/casino/win{i}") for i in range(200)]
    odd = [
        (900, None), (901, "no address"), (902, "HTTP://WWW.Example.ORG/es/1?q#f"), (903, "http://example.org"),
        (904, "http://notexample.org/es/1"), (905, "http://new.net/casino/win77"), (906, "http://new.net/news/story7"),
    ]
    pages = spark.createDataFrame(known + odd, "page_id long, url string").withColumn("score", F.lit("clash"))
    found = {r.page_id: r for r in urls.judge(pages, rules, lost=0.1).collect()}
    assert len(found) == 407
    assert (found[902].host, found[902].path, found[902].rule, found[902].verdict) == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert (found[903].path, found[903].rule, found[904].rule) == ("", None, "org/")
    assert (found[900].host, found[900].path, found[901].host) == ("", "", "")
    assert (found[905].verdict, found[906].verdict) == ("block", "allow")
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_url_models_keep_rare_strings(spark):
    """Scores equal those of models in plain dictionaries, also where allowed URLs fill most of them."""
    rng = random.Random(4)
    word = lambda letters, n: "".join(rng.choices(letters, k=n))
    allowed = [f"{word('abcdefghijklmnopqrstuvwxyz0123456789', 60)}.org" for _ in range(3000)]
    blocked = [f"bad.com/{word('XYZ', 5)}" for _ in range(60)]
    asked = ["new.net/XYZZY", "new.net/abc", "\u00fcber.net/XY"]
    pages = spark.createDataFrame(list(enumerate("http://" + u for u in allowed + blocked + asked)), "page_id long, url string")
    found = urls.judge(pages, [("allow", "org", ""), ("block", "bad.com", "/")]).where("rule IS NULL").collect()

    held = {r.text for r in pages.select(F.substring("url", 8, 999).alias("text")).where(f"pmod(xxhash64(text), {urls.HELD_BACK}) = 0").collect()}
    models = []
    for texts in (allowed, blocked):
        followers = defaultdict(Counter)
        for text in set(texts) - held:
            text = f"\n{text}\n"
            for i, char in enumerate(text):
                for size in range(min(i, urls.ORDER) + 1):
                    followers[text[i - size : i]][char] += 1
        models.append(followers)

    def chance(model, context, char):
        p = 1 / 256
        for start in range(len(context), -1, -1):
            if seen := model.get(context[start:]):
                p = (seen[char] + len(seen) * p) / (seen.total() + len(seen))
        return p

    for row in found:
        text = f"\n{row.host}{row.path}\n"
        steps = [(text[max(0, i - urls.ORDER) : i], text[i]) for i in range(1, len(text))]
        score = sum(math.log(chance(models[1], *s) / chance(models[0], *s)) for s in steps) / len(steps)
        assert abs(row.score - score) < 1e-9
    assert len(found) == len(asked)


def test_archives_of_both_versions_come_back(spark):
    bodies = [b"first", b"\xff\x00 bytes\r\n\r\nWARC/1.1\r\n", b"first", b""]

    def arc(version, extra):
        about = version + b" 0 Test\n" + archives.ARC_FIELDS[version] + b"\n"
        out = b"filedesc://t.arc 0.0.0.0 20200101 text/plain %d\n" % len(about) + about
        for i, body in enumerate(bodies):
            body = b"HTTP/1.0 200 OK\r\nX-N: %d\r\n\r\n" % i + body
            out += b"\nhttp://a b/%d 1.2.3.4 2020010203040%d text/html " % (i, i) + extra + b"%d\n" % len(body) + body
        return out

    for version, extra in ((b"1", b""), (b"2", b"200 - - 0 t.arc ")):
        files = spark.createDataFrame([(arc(version, extra),), (None,), (b"",)], "content binary")
        path = shared_folder(spark)
        archives.write_warc(archives.with_originals(archives.captures(files), "date"), path)
        written = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
        found = {int(r.x_n): r for r in archives.read_warc(written, ("X-N",)).collect()}
        assert [found[i].record_type for i in range(4)] == ["response", "response", "revisit", "response"]
        assert found[2].refers_to == found[0].record_id and found[2].payload_digest == found[0].payload_digest
        assert [bytes(found[i].payload) for i in (0, 1, 3)] == [bodies[0], bodies[1], bodies[3]]
        assert found[1].uri == "http://a b/1" and found[1].date == "2020-01-02T03:04:01Z"


def test_old_heads_and_repeated_captures(spark, monkeypatch):
    """Made-up records: heads that end in bare line feeds, and one capture that was stored twice."""
    monkeypatch.setattr(archives, "BATCH_BYTES", 50)  # so that a file comes in several batches
    bodies = [b"HTTP/1.0 200 OK\nX-N: %d\n\n" % n + page for n, page in ((0, b"one\r\n\r\npage"), (1, b"two"), (1, b"two"))]
    line = b"\nhttp://a/ 1.2.3.4 20200102030405 text/html %d\n"
    content = b"".join(line % len(body) + body for body in bodies)
    files = spark.createDataFrame([("a.arc", content), ("b.arc", content)], "path string, content binary")
    path = shared_folder(spark)
    archives.write_warc(archives.with_originals(archives.captures(files), "date"), path)
    written = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = archives.read_warc(written, ("X-N",)).collect()
    assert len({r.record_id for r in found}) == 6
    responses = {r.x_n: r for r in found if r.record_type == "response"}
    assert {n: bytes(r.payload) for n, r in responses.items()} == {"0": b"one\r\n\r\npage", "1": b"two"}
    revisits = [r for r in found if r.record_type == "revisit"]
    assert len(revisits) == 4 and all(r.refers_to == responses[r.x_n].record_id for r in revisits)


def test_top_k_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(500, 16))]
    vectors[40:60] = [vectors[40]] * 20  # ties
    vectors[3], vectors[4], vectors[5] = None, [None] * 16, [float("nan")] * 16
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = topk.top_k(table.withColumn("rank", F.lit(1)), F.col("vec_id") % 20 == 0, 5).collect()
    valid = [i for i in range(500) if i not in (3, 4, 5)]
    whole = {i: np.floor(1024 * np.array(vectors[i])) for i in valid}
    expected = set()
    for q in range(0, 500, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in valid if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0
