"""Hard negatives against brute force."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from probesift.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score double, `list` string"


def brute(rows, anchors, positives=5, negatives=10, low=30, high=90):
    """The same lists from all products, with repeated vec_ids only among the neighbours."""
    out = []
    for a, x, label in anchors:
        scored = sorted((-int(x @ y), i, k) for i, y, k in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(n, j) for n, j, k in scored if k != label and low * -p <= 100 * -n <= high * -p][:negatives]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(window)]
    return sorted(out)


def whole(rows):
    return [(i, np.floor(256 * np.array(x, np.float32).astype(float)).astype(int), k) for i, x, k in rows]


@pytest.mark.parametrize("scale", [0.2, 40.0])
def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch, scale):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=24) * scale).tolist(), int(draw.integers(0, 3))) for i in range(700)]
    rows += [(700 + i, rows[5][1], i % 3) for i in range(120)]  # a large group of equal vectors
    odd = [(2000, None, 1), (2001, [None] * 24, 1), (2002, [float("nan")] * 24, 2), (2003, [float("inf")] * 24, 2), (2100, rows[0][1], None), (None, rows[0][1], 1)]
    monkeypatch.setattr(H, "ANCHORS", 5)  # several blocks
    frame = spark.createDataFrame([(*r, 0.5, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = sorted(map(tuple, H.hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()))
    vectors = whole(rows)
    assert got == brute(vectors, [v for v in vectors if v[0] % 50 == 0]) and len(got) > 300


def test_lists_fill_over_many_chunks(monkeypatch):
    monkeypatch.setattr(H, "CHUNK", 64)
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.normal(size=(1000, 32)) * 50)
    labels, ids = draw.integers(0, 2, 1000), np.arange(1000)
    every = np.arange(8)
    want = H.Lists(ids[:8], labels[:8], vectors[:8], every, np.full(8, -np.inf), np.full(8, np.inf), 5, True)
    batch = pa.RecordBatch.from_pydict({"vec_id": ids, "label": labels, "embedding": list((vectors / 256).astype(np.float32))})
    out = next(H._fill(SimpleNamespace(value=want))(iter([batch]))).to_pydict()
    for a in every:
        scored = sorted((-int(vectors[a] @ vectors[i]), i) for i in ids if i != a and labels[i] == labels[a])[:5]
        assert sorted((-s, i) for q, i, s in zip(out["list"], out["vec_id"], out["score"]) if q == a) == scored


def test_empty_tables_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.1], 0, 0.0, "")], SCHEMA)
    assert H.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert H.hard_negatives(frame, F.col("vec_id") == 9).count() == 0
    assert H.hard_negatives(frame, F.lit(True)).count() == 0
