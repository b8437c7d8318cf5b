"""Generated tables have the right shape, balance and moments."""

import pytest
from pyspark.sql import functions as F

from quadmargin.sources.generators import paired_table, single_vector_table


def _moments(df, label, pos):
    r = df.where(F.col("label") == label).agg(
        F.avg(F.col("features")[pos]).alias("m"), F.var_samp(F.col("features")[pos]).alias("v")).first()
    return r["m"], r["v"]


def test_single_vector_table(spark):
    df = single_vector_table(spark, 40001, 3)
    assert df.count() == 40000
    assert df.where("label = 1").count() == 20000
    assert df.where("size(features) != 3").count() == 0
    for pos in range(3):
        m, v = _moments(df, 1.0, pos)
        assert m == pytest.approx(0.25, abs=0.01) and v == pytest.approx(0.0375, abs=0.004)
        m, v = _moments(df, -1.0, pos)
        assert m == pytest.approx(2.0, abs=0.06) and v == pytest.approx(4.0, abs=0.3)
    assert df.collect() == single_vector_table(spark, 40001, 3).repartition(7).orderBy("id").collect()


def test_paired_table(spark):
    df = paired_table(spark, 20000, 2)
    assert df.where("slice(features, 1, 2) != slice(features, 3, 2)").count() == 0
    m, v = _moments(df, 1.0, 0)
    assert m == pytest.approx(2.0, abs=0.06) and v == pytest.approx(2.0, abs=0.15)
    m, v = _moments(df, -1.0, 1)
    assert m == pytest.approx(1.0, abs=0.05) and v == pytest.approx(1.0, abs=0.1)
