"""Tables that a job computes once and reads several times."""

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tillroll.session import materialize


def test_materialized_tables_are_compressed_files(spark):
    rows = spark.range(20_000).select("id", F.lit("the same long line on every row " * 4).alias("text"))
    saved = materialize(rows)
    files = [urlparse(f).path for f in saved.inputFiles()]
    assert files and sum(map(os.path.getsize, files)) < 200_000  # the text alone has 2.5 MB
    assert saved.dtypes == rows.dtypes
    assert saved.exceptAll(rows).isEmpty() and saved.count() == 20_000
