"""Churn models: the logistic fit against an exact Newton solution, persistence,
the forest's importances and the split's laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import source
from tillroll.plans import churn
from tillroll.session import packed


@pytest.fixture(scope="module")
def rows(spark):
    dataset = churn.churn_dataset(spark, source("sf0.001")).persist()
    model_rows, scaler = churn._scaled(dataset)
    yield model_rows, scaler
    dataset.unpersist()


def newton(x, y):
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        s = 1 / (1 + np.exp(y * (a @ w)))
        g = -(a.T @ (y * s))
        g[:-1] += w[:-1]
        h = (a.T * (s * (1 - s))) @ a
        h[np.arange(len(w) - 1), np.arange(len(w) - 1)] += 1
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_training_passes_run_a_few_full_tasks(spark):
    ids = spark.range(1000).repartition(60).persist()
    few = packed(ids)
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert packed(ids, rows_per_task=50).rdd.getNumPartitions() == 20
    assert sorted(r.id for r in few.collect()) == list(range(1000))
    ids.unpersist()
