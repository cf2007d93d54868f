"""Streaming ingestion from a landing folder this test writes itself."""

import tempfile

from pyspark.sql import functions as F

from probesift.operators.history import current_reports
from probesift.streaming import ingest as S
from tests.oracle import rows_of


def test_report_stream_equals_latest_rows(spark, data_root):
    scratch = tempfile.mkdtemp(prefix="lib-hist-")
    rows = spark.read.parquet(f"{data_root}/odd/model_reports.parquet")
    rows.orderBy(F.rand(3)).repartition(4).write.parquet(f"{scratch}/landing")
    S.start_report_stream(spark, f"{scratch}/landing", rows.schema, f"{scratch}/h", f"{scratch}/c").awaitTermination()
    got = S.read_report_history(spark, f"{scratch}/h")
    want = current_reports(rows)
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want.select(*got.columns)), key=str)
