"""Token alignment against a plain walk over both tokenizations."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from probesift.llm import alignment as A

SCHEMA = "doc_id long, text string, block long, pairs string"
TEXTS = ["The quick brown fox, 1234567 times!", "The quick brown fox again", None, "", " leading and  double  spaces\n\tand tabs ", "naïve Ünïcödé 漢字漢字 🙂🙂",
         "x" * 3000, "<|endoftext|> and <s> are plain text", "one", "The quick brown fox again", "word " * 4000, "﻿mark ﬁ ligature"]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A.BYTE_LEVEL, A.PIECES)]


def walk(a, b, ends_a, ends_b):
    """Links and written groups, token by token."""
    links, groups, i, j, group = [], [], 0, 0, ([], [])
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = ends_a[i], ends_b[j]
        if x <= y:
            group[0].append(a[i])
            i += 1
        if y <= x:
            group[1].append(b[j])
            j += 1
        if x == y:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
    return links, groups


def test_alignment_matches_a_walk(spark):
    import sentencepiece
    import tokenizers

    first, second = paths()
    reader = tokenizers.Tokenizer.from_file(first)
    reader.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=second)
    letters, each, seen = A._byte_letters(), {}, Counter()
    for n, text in enumerate(TEXTS):
        a, b = reader.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in reader.id_to_token(i)) for i in a]
        bytes_b = [A._piece_bytes(pieces.id_to_piece(i)) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b = [], []
        links, groups = walk(a, b, np.cumsum([len(t) for t in bytes_a]), np.cumsum([len(t) for t in bytes_b]))
        each[n] = (len(a), len(b), len(groups), links, ";".join(groups))
        seen.update(set(links))
    highest = defaultdict(int)
    for (a, _), n in seen.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in A.token_alignment(docs, first, second).collect()}
    assert len(got) == len(TEXTS) and sum(e[0] > 0 for e in each.values()) >= 8
    for n, (n_a, n_b, n_groups, links, groups) in each.items():
        r = got[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links)), TEXTS[n]
        assert (r.n_best, r.count_sum) == (sum(seen[x] == highest[x[0]] for x in links), sum(seen[x] for x in links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1, None), (None, "a b", 1, None), (3, None, 1, None)], SCHEMA)
    rows = A.token_alignment(docs, *paths()).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in rows) == [(False, 0, 0), (True, 2, 4), (True, 2, 4)]
    assert A.token_alignment(docs.limit(0), *paths()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_shared_ends(seed):
    draw = np.random.default_rng(seed)
    a, b = (np.union1d(draw.choice(500, draw.integers(1, 200)), [500]) for _ in range(2))
    assert a[A.shared_cuts(a, b, np.array([len(a) - 1]))].tolist() == np.intersect1d(a, b).tolist()
