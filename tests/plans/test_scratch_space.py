"""Tests that a completed job retains only the scratch tables its result reads."""

from pathlib import Path

import pytest

from citeloom import jobs


@pytest.mark.parametrize(
    "job", [jobs.kb_organisations, jobs.eval_paper_match, jobs.publisher_author_link]
)
def test_job_deletes_unreferenced_scratch_tables(spark, data_root, tmp_path, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = job(spark, str(data_root / "sf0.001"), out_dir=str(tmp_path))
    referenced_tables = {Path(file).parent.name for file in result_df.inputFiles()}
    assert {
        table.name for table in set(checkpoint_dir.iterdir()) - existing_paths
    } <= referenced_tables
    assert result_df.count() > 0
