"""Tests that corpus jobs with a SQL equivalent match their reference query."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tillroll.llm.jaccard_join import document_similarity_classes
from tillroll.llm.line_dedup import document_line_losses
from tillroll.llm.quality_rules import document_rule_verdicts
from tillroll.llm.url_filter import page_url_verdicts
from tillroll.plain_sql import load_job_sql

JOBS_WITH_SQL = [
    document_similarity_classes,
    document_line_losses,
    document_rule_verdicts,
    page_url_verdicts,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_tables, job):
    data_dir = str(sample_tables / "sf0.001")
    assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)
