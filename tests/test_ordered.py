"""Bucketed order-dependent operators equal their single-window definitions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from ordermill.operators.ordered import previous_in_group, prior_running_max


def test_previous_in_group_matches_pandas_shift(spark):
    rng = random.Random(3)
    # Invented orders: one customer holds most rows and spans many days, with ties on the date.
    rows = []
    for i in range(1, 2001):
        cust = 7 if rng.random() < 0.6 else rng.randint(1, 30)
        day = dt.datetime(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 40), hours=rng.choice([0, 0, 5, 13]))
        rows.append((i, cust, day))
    df = spark.createDataFrame(rows, "order_id long, cust long, ts timestamp_ntz")
    got = previous_in_group(df, "cust", ["ts", "order_id"], ["order_id", "ts"])
    got = {r.order_id: (r.prev_order_id, r.prev_ts) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["order_id", "cust", "ts"]).sort_values(["cust", "ts", "order_id"])
    pdf["p"] = pdf.groupby("cust")["order_id"].shift(1)
    for oid, prev in zip(pdf["order_id"], pdf["p"]):
        want = None if pd.isna(prev) else int(prev)
        assert got[oid][0] == want


def test_prior_running_max_matches_cummax(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 10_000)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.prior_max for r in prior_running_max(df, "id", "v", block_size=64).collect()}
    best = None
    for i, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_prior_running_max_null_for_first(spark):
    df = spark.createDataFrame([(10, 5), (3, 9)], "id long, v long")
    got = {r.id: r.prior_max for r in prior_running_max(df, "id", "v").collect()}
    assert got == {3: None, 10: 9}
    assert prior_running_max(df, "id", "v").where(F.col("prior_max").isNull()).count() == 1
