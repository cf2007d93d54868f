"""Quality rules: counts against brute force, exact tails, and the promised limit on false rejections."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from probesift.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, lang string, n_words string, cutoff double"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words, repeated = WORD.findall(text), set()
    runs = Counter(zip(words, words[1:], words[2:]))
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    draw = np.random.default_rng(1)
    texts = [None, "", " \n\t\x0b ", "one", "a b", "a b c", "a a a a", "a a a a b a a a", "x\ny\nx\n\n\nx", "é#1 漢字 <b> | &\r\n  z", "w " * 30_000]
    texts += [" ".join(draw.choice(list("abcd"), n)) for n in (5, 20, 60, 200)] + ["\n".join(draw.choice(["a b", "c", " ", "c d e"], 40))]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "n", 0.1) for i, t in enumerate(texts)] * 2, SCHEMA)
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    rows = Q.quality_rules(docs, labels).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        want = counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want, texts[r.doc_id][:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and r.kept == (not r.base_failed)
    assert Q.quality_rules(docs.limit(0), labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    rows = spark.createDataFrame([(0, 10), (3, 50), (5, 5), (12, 400), (700, 60_000)], "k long, n long")
    for r in rows.select("k", "n", Q.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p")).collect():
        exact = sum(math.comb(r.n, i) * 0.0125**i * 0.9875 ** (r.n - i) for i in range(r.k + 1)) if r.n < 1000 else None
        assert r.p == pytest.approx(exact, rel=1e-9) if exact is not None else 0 < r.p < 0.05


def test_cutoffs_keep_their_promise_and_need_enough_labels(spark):
    draw = np.random.default_rng(2)
    rows = []
    for stratum, size in (("en", 4000), ("xx", 60), (None, 1500)):
        for i in range(size):
            good = int(i % 4 > 0)
            symbols = int(draw.integers(0, 6) if good else draw.integers(4, 60))  # of 100 characters; made up so that the classes overlap
            rows.append((stratum, good, symbols, 100, 20, 0, 2, 0))
    examples = spark.createDataFrame(rows, "stratum string, good int, n_symbols int, word_chars int, n_words int, n_repeat_words int, n_lines int, n_dup_lines int")
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in Q.safe_cutoffs(examples).collect()}
    assert {s for s, _ in cutoffs} == {"en", None}
    for (stratum, rule), cutoff in cutoffs.items():
        good = [r for r in rows if r[0] == stratum and r[1]]
        assert rule.startswith("symbols") and 5 <= cutoff <= 7
        assert sum(r[2] > cutoff for r in good) / len(good) <= 0.05 / len(Q.RULES)
