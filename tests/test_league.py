"""League tables against their reference SQL, and tied ranks by hand."""

import pytest


def test_average_rank_shares_ties(spark):
    from benchmarq.functions.windows import average_rank

    df = spark.createDataFrame([("m", 0.9), ("m", 0.9), ("m", 0.5), ("n", None)], "g string, v double")
    got = sorted((r.v, r.rk) for r in df.select("v", average_rank("v", ["g"]).alias("rk")).collect()
                 if r.v is not None)
    assert got == [(0.5, 3.0), (0.9, 1.5), (0.9, 1.5)]
