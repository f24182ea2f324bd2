"""Win classifier: scores, split sizes and learning on a separable set."""

import random

from pyspark.sql import functions as F
from formline.plans.form import split_sides


def test_split_sizes(spark):
    for n, k in [(1, 0), (10, 9), (19, 17), (20, 18)]:
        df = spark.createDataFrame([(i, None) for i in range(n)], "log_id long, match_date date")
        sides, cut = split_sides(df)
        assert (cut.total, cut.before) == (n, k)
        assert sides.where(F.col("side") == "train").count() == k
