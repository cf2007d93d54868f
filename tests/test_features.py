"""Mended datasets and account history, against SQL over all pairs of rows and their laws."""

import datetime as dt

import pytest
from probesift.operators import account
from probesift.sources.snapshot import read_snapshot


def test_history_holds_only_what_was_loaded_before_the_month(spark):
    day = lambda m, d=1: dt.date(2025, m, d)
    schema = "accountid long, snapshotmonth date, loadedat timestamp, churn int, fee double"
    at = lambda m, d, h=0: dt.datetime(2025, m, d, h, tzinfo=dt.timezone.utc)
    train = spark.createDataFrame([(1, day(1), at(1, 9), 1, 10.0), (1, day(2), at(2, 28, 23), None, float("nan")), (1, day(2), at(3, 1), 0, 30.0),
                                   (None, day(1), at(1, 2), 1, 5.0), (2, day(1), at(1, 2), 0, 0.0)], schema)
    asked = spark.createDataFrame([(1, day(m), at(1, 1), None, 20.0) for m in (1, 2, 3, 4)] + [(None, day(4), None, None, 1.0), (2, day(4), None, None, 1.0)], schema)
    got = {(r.accountid, r.snapshotmonth.month): (r.history_rows, r.history_churn_rate, r.months_since, r.fee_to_history)
           for r in account.with_account_history(asked, train, ["fee"]).collect()}
    assert got == {(1, 1): (0, None, None, None), (1, 2): (1, 1.0, 1, 2.0), (1, 3): (2, 1.0, 1, 2.0), (1, 4): (3, 0.5, 2, 1.0),
                   (None, 4): (0, None, None, None), (2, 4): (1, 0.0, 3, None)}
