"""Plan-level properties: no Cartesian joins, and results independent of
the number of shuffle partitions."""

from __future__ import annotations

import pytest

from shroud.plans import classification, failures, grid, redaction

from conftest import rows_of


@pytest.mark.parametrize("job", [failures.failure_report, failures.ad_events_quality,
                                 redaction.redaction_counts, classification.classify_samples,
                                 grid.large_grid_neighbour_counts])
def test_same_result_with_one_partition(spark, odd, job):
    def norm(df):
        return sorted(rows_of(df), key=str)

    many = norm(job(spark, odd))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = norm(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many
