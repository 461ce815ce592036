"""Errors of quantile estimates against the same formula over all rows in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from panelspark.plans.quantile_errors import slope_differences


def test_without_rows_nothing_is_known(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert slope_differences(empty, "y", ["x"]) == [("(Intercept)", *[None] * 9), ("x", *[None] * 9)]
