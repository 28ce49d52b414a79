"""Divergence of sources against SQL over one row for each term and group."""

from __future__ import annotations

import pytest

from shroud.llm import source_audit
from conftest import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_sql(spark, data_root, folder):
    base = str(data_root / folder)
    assert_same(source_audit.audit_documents(spark, base), source_audit.SOURCE_DIVERGENCE_SQL, base)


def test_small_tasks_and_batches_change_nothing(spark, odd, monkeypatch):
    monkeypatch.setattr(source_audit, "HELD_TERMS", 50)
    monkeypatch.setattr(source_audit, "HELD_SHARES", 60)
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    few = source_audit.divergence(docs).collect()
    monkeypatch.undo()
    assert sorted(few) == sorted(source_audit.divergence(docs).collect())


def test_nulls_repeats_and_groups_without_terms(spark):
    rows = [("Wort wort", None, "a", 1)] * 3 + [("1 2 3", None, "b", 1), (None, "de", "a", 1), ("x", "de", None, 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, value int")
    found = {tuple(r) for r in source_audit.divergence(docs).collect()}
    # one kept term has the whole share in each source
    assert found == {("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1), ("de", "a", "pair", "", 0, 1), ("de", "", "pair", "a", 0, 1)}
    assert source_audit.divergence(docs.limit(0)).collect() == []
