"""Jobs over the daily files as they arrived: what was known when, and what later copies changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseatlas.operators import history
from caseatlas.plans.chain import CaseChain


def case_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a county's totals per file date, with the time span in which it was the current one."""
    chain = CaseChain(spark, folder)
    copies = chain.materialize("copy-spans", history.copy_spans(chain.report_lines))
    return history.county_versions(chain.report_lines, chain.key_rules, copies)
