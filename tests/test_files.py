"""Export parsing, inferred scans, snapshots and report files, checked by brute force and round trips."""

import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from probesift.jobs import model
from probesift.operators.history import current_reports
from probesift.sources import snapshot as S

CSV_TYPES = {
    "lineid": "bigint", "accountid": "bigint", "snapshotmonth": "date", "loadedat": "timestamp", "age": "int",
    "zip": "int", "plan": "string", "plan_type": "string", "tenuremonths": "int", "monthlyfee": "double",
    "datagb": "double", "voicemin": "int", "smscount": "int", "roamingeur": "double", "droppedcalls": "int",
    "supporttickets": "int", "ticketnote": "string", "vip": "boolean", "tier": "double", "channel": "string",
    "device": "string", "region": "string", "nationcode": "int", "spend": "string", "payment": "string",
    "latepayments": "int", "contractmonths": "int", "priorscore": "double", "signupdate": "date", "churn": "int",
}


def brute_records(path):
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    out, bad = [], []
    for name, g in pdf.groupby("file_name"):
        lines = dict(zip(g.line_no, g.line))
        header = [h.strip().lower() for h in lines[1].split("|")] if 1 in lines else None
        for no, line in lines.items():
            if no == 1 or line.strip() == "":
                continue
            fields = line.split("|")
            if header is None or len(fields) != len(header):
                bad.append((name, no))
            else:
                out.append((name, no, dict(zip(header, fields))))
    return out, bad


def test_snapshot_is_reused_and_replaced(spark, data_root):
    d = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="snap-")
    a = S.cached_sample(spark, f"{d}/subscriber_train.parquet", root, "LineID", 0.1)
    b = S.cached_sample(spark, f"{d}/subscriber_train.parquet", root, "LineID", 0.1)
    c = S.cached_sample(spark, f"{d}/subscriber_train.parquet", root, "LineID", 0.2)
    assert not a.reused and b.reused and not c.reused
    assert a.path == b.path != c.path and a.count == b.count < c.count
    out = f"{root}/replace"
    S.write_snapshot(spark.range(5), out)
    assert S.write_snapshot(spark.range(3), out).count() == 3


def test_cached_sample_job_keeps_key_decisions(spark, data_root):
    d = f"{data_root}/odd"
    s = model.cached_sample(spark, d)
    t = s.where("dataset = 'train'")
    full = spark.read.parquet(f"{d}/subscriber_train.parquet")
    kept = {r.LineID for r in t.select("LineID").distinct().collect()}
    per_key = full.where(F.col("LineID").isin(list(kept))).count()
    assert t.count() == per_key


@pytest.mark.parametrize("name", ["cached_sample", "parquet_scan", "parquet_sink"])
def test_snapshot_jobs_match_sql(spark, data_root, name):
    from tests.oracle import assert_same
    d = f"{data_root}/odd"
    assert_same(getattr(model, name)(spark, d), d, getattr(model, name.upper() + "_SQL"))
