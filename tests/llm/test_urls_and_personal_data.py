import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import pii, urls

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page(page_id, url, *links):
    return page_id, url, "".join(f'<a class="x" href="{link}">y</a>' for link in links)


def test_the_longest_fitting_rule_decides(spark):
    rows = [
        page(1, "http://A.Example.NET/en/1?q"), page(2, "http://example.net/de/"), page(3, "x://example.com/de/a#b"),
        page(4, "http://notexample.com/de/"), page(5, "https://x.org/fr"), page(6, "https://x.org/fr/"), page(7, "net/en/"),
        page(8, None), page(9, "http://net"), page(10, "http://a?b=http://example.net/de/"), (None, "", None),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.net", "/de/", "net/", "block"),
        3: ("example.com", "/de/a", "example.com/de/", "block"),
        4: ("notexample.com", "/de/", None, "allow"),
        5: ("x.org", "/fr", None, "allow"),
        6: ("x.org", "/fr/", "org/fr/", "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("net", "", None, "allow"),
        10: ("a", "", None, "allow"),
        None: ("", "", None, "allow"),
    }


def test_distrust_flows_back_to_hosts_that_link_to_blocked_ones(spark):
    rows = [
        page(1, "http://bad.net/x"), page(2, "http://farm.biz/", "http://BAD.net/x", "//bad.net/"), page(3, "http://ring.biz/", "http://farm.biz/"),
        page(4, "http://good.org/fr/", "https://friend.biz/a"), page(5, "http://friend.biz/"), page(6, "http://own.biz/", "/bad.net"),
    ]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit(1))
    found = {r.page_id: r.verdict for r in urls.judge_urls(docs, RULES).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
    assert urls.judge_urls(docs.limit(0), RULES).count() == 0


def test_trusted_hosts_elsewhere_change_no_verdict(spark):
    # friend.biz has a link from a trusted host and links to a blocked one itself.
    rows = [
        page(1, "http://good.org/fr/", "http://friend.biz/"), page(2, "http://friend.biz/", "http://bad.net/", "http://a.biz/", "http://b.biz/"),
        page(3, "http://bad.net/"), page(4, "http://other.biz/", "http://bad.net/"),
    ]
    more = [page(i, f"http://h{i}.org/fr/") for i in range(10, 60)]
    for docs in (rows, rows + more):
        found = urls.judge_urls(spark.createDataFrame(docs, "page_id long, url string, html string"), RULES)
        assert {r.page_id: r.verdict for r in found.where("page_id < 10").collect()} == {1: "allow", 2: "allow", 3: "block", 4: "block"}


def test_ranks_match_repeated_multiplication(spark):
    draw = np.random.default_rng(3)
    share = draw.random((12, 12)) * (draw.random((12, 12)) < 0.3)
    share /= np.maximum(share.sum(1, keepdims=True), 1e-12)
    seeds = np.where(np.arange(12) < 3, [0.6, 1.0, 0.8] + [0] * 9, 0)
    want = np.zeros(12)
    for _ in range(100):
        want = (1 - urls.DAMPING) * seeds + urls.DAMPING * want @ share
    edges = spark.createDataFrame([(str(i), str(j), float(share[i, j])) for i, j in zip(*np.nonzero(share))], "node string, to_node string, share double")
    found = urls.spread(edges, spark.createDataFrame([(str(i), float(seeds[i])) for i in range(3)], "node string, weight double"))
    ranks = {int(r.node): r["rank"] for r in found.collect()}
    assert sum(abs(ranks.get(i, 0) - want[i]) for i in range(12)) <= urls.TOLERANCE * seeds.sum()


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


# Addresses and numbers below are made up for the tests.
TEXTS = [
    None, "", "😀 é mail a.b@c.de, x@y.z_q@r.st and a@b a@@b.c d@e..f", "1.2.3.4.5.6.7.8 300.1.1.1 0.0.0.0 00255.1.2.3 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 41111111111111111111", "+1 (650) 555-0100 +12 + 3 +1() +44 20 7946 0000.", "+1" * 50 + "5" * 3000,
    "a" * 20_000 + "@", "9" * 20_000, "1 " * 5_000, "@" * 2_000 + "x@y.com", "4111111111111111@4111.1111",
]


def test_base_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("spans", F.lit("kept out"))
    found = pii.find_personal_data(docs).select("doc_id", pii.written_spans(F.col("base")).alias("base"), "spans")
    assert {r.doc_id: r.base for r in found.collect()} == {i: plain_spans(t) for i, t in enumerate(TEXTS)}
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_a_trusted_context_gives_away_an_unseen_number(spark):
    rows = [(i, f"{i}x call +1 (650) 555-01{i:02d} now") for i in range(20)]
    rows += [(50, "please call 650 555 0199 today"), (51, "room 650 555 0198 is free")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", pii.written_spans(F.col("spans")).alias("spans")).collect()}
    assert spans[50] == "phone:12:24" and spans[51] == ""


@pytest.mark.parametrize("kind", pii.KINDS)
def test_places_are_in_code_points(spark, kind):
    text = {"email": "é😀 a@b.cc", "ip": "é😀 1.2.3.4", "card": "é😀 12", "phone": "é😀 +123"}[kind]
    row = spark.createDataFrame([(text,)], "text string").select(pii.places(F.col("text"), pii.PATTERNS[kind]).alias("at")).first()
    assert [(m.start, m.end) for m in row["at"]] == [(3, len(text))]


def test_long_texts_take_time_in_proportion(spark):
    # Made-up numbers: none is personal data of a real person.
    text = lambda n: " ".join(f"{i % 9000 + 1000}" if i % 50 else f"10.0.{i % 250}.7 a{i}@example.com" for i in range(n))
    texts = [text(2_000), text(200_000)]
    assert len(texts[1]) > 1_000_000
    seconds = []
    for long in (texts[0], *texts):
        docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
        begun = time.perf_counter()
        (row,) = pii.find_personal_data(docs).collect()
        seconds.append(time.perf_counter() - begun)
        patterns = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 1: r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"}
        want = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, long)]
        assert [tuple(s) for s in row.base if s.kind < 2] == want
    assert seconds[2] < 60  # a hundred times the text; in the square of it, this would take hours
