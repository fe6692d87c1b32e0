"""Jobs give the same rows when running tasks and finished shuffle output are lost under them."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.llm.corpora import bag
from tests.losses import run_with_executor_loss

JOBS = (
    jobs.repeated_substring_removal,
    jobs.archived_pages,
    jobs.quality_scores,
    jobs.spot_signature_components,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_lost_work_changes_no_row(spark, data_root, job):
    def rows() -> list:
        return job(spark, str(data_root / "sf0.001")).collect()

    disturbed, killed = run_with_executor_loss(spark, rows)
    assert killed and bag(disturbed) == bag(rows())
