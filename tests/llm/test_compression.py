"""Compression bands and word rules against plain Python."""

import random
import re
from collections import Counter

from civicflow.llm import compression
from tests.llm.rows import DOCS, odd_documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    own, again, seen = WORD.findall(text or ""), 0, set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_counts_match_plain_python(spark):
    line = " ".join(words(5, 9))
    texts = [f"{line}\n{line}\n\n\n {line}\n{line[:20]}", "a b c d e a b c d e f", "# | <b> 100%\n#\n#", "a a a a a a a", "\n", "é\r\né\n\té"]
    rows = odd_documents() + [(50 + i, t, "s", None, None, None) for i, t in enumerate(texts)]
    found = compression.judge_texts(spark.createDataFrame(rows, DOCS)).collect()
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = Counter((r.doc_id, *(r[c] for c in counts), r.base_failed, r.row) for r in found)
    want = Counter()
    for doc_id, text, _, row, *_ in rows:
        n = plain_counts(text)
        want[doc_id, *n, n[0] < 10 or 100 * n[4] > 20 * n[0], row] += 1
    assert got == want


def test_prose_is_kept_and_repetitive_or_random_text_is_not(spark):
    pick = random.Random(3)
    vocabulary = [w for w in words(1, 1500) if len(w) > 1]
    prose = lambda n: " ".join(pick.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    noise = lambda n: " ".join("".join(chr(pick.randrange(33, 127)) for _ in range(8)) for _ in range(n))
    # Numbered lines have no repeated five-word window, so only compression tells that they repeat.
    menu = lambda n: " ".join(f"item {i} of the {i}" for i in range(n))
    texts = {"prose": [prose(n) for n in (30, 300, 3000, 30_000)], "noise": [noise(n) for n in (300, 3000)], "menu": [menu(n) for n in (200, 2000)]}
    texts["part menu"] = [prose(3000) + menu(1800)]
    docs = spark.createDataFrame([(kind, t) for kind, own in texts.items() for t in own], "kind string, text string")
    found = compression.judge_texts(docs).collect()
    assert {(r.kind, r.kept) for r in found} == {("prose", True), ("noise", False), ("menu", False), ("part menu", False)}
    assert not any(r.base_failed for r in found)


def test_an_empty_table_stays_empty(spark):
    assert compression.judge_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
