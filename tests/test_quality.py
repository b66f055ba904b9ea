"""Best possible matchings, exact medians and time blocks against brute force."""

import itertools
import math
import random
import statistics

import brute
import numpy as np
import pytest
from curbside.operators.quantiles import exact_median
from curbside.plans.dispatch import replay_tables


def test_exact_median_of_a_large_group(spark):
    rng = random.Random(4)
    values = {"big": [rng.choice([rng.random() * 1e6, 3.5, -1e-9]) for _ in range(20_000)], "one": [7.0], "two": [1.0, 2.0], "same": [0.1] * 50}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("two", None), ("none", None)], "g string, v double")
    assert dict(map(tuple, exact_median(rows, "g", "v").collect())) == {g: statistics.median_low(vs) for g, vs in values.items()}
