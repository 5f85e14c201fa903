"""The whole control job: decisions from the raw streams, and a rerun that repeats nothing."""

from __future__ import annotations
from roadpulse.plans.records import export_documents_at_triggers
from roadpulse.sources.tables import read_table


def test_exports_without_a_trigger_are_empty(spark, sf_tiny, scratch):
    none = spark.createDataFrame([], "export_step bigint")
    docs = export_documents_at_triggers(spark, read_table(spark, sf_tiny, "vehicle_log"),
                                        read_table(spark, sf_tiny, "lane_log"), none, scratch)
    assert docs.columns == ["export_step", "index", "doc_type", "doc"] and docs.count() == 0
