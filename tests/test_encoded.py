"""Masking of encoded values against plain Python, on made-up secrets and on the tables."""

from __future__ import annotations

import base64
import re

import pytest
from shroud.operators.encoded import mask_encoded
from shroud.plans.redaction import distinct_samples

STRETCH = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")


def test_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "x", base64.b64encode(b"mail a@example.com").decode())], "runs_before int, redacted_by string, text string")
    assert mask_encoded(df).columns == ["runs_before", "redacted_by", "runs", "redactions", "redacted"]
    assert mask_encoded(df.limit(0)).collect() == []
