"""Tests that an interrupted job resumes from its persisted state and produces the same result."""

from unittest import mock

import pytest

from citeloom import jobs
from citeloom.plans.journals.incremental import WeightTable
from citeloom.sources.workspace import Workspace
from tests.support import assert_same_rows


class InjectedFailure(Exception):
    pass


def _spy_on_method(target_class: type, method_name: str, stop_at: str | None = None):
    """Record calls to a method, raising ``InjectedFailure`` when its first argument equals ``stop_at``."""
    original = getattr(target_class, method_name)

    def call_or_fail(self, name, *args, **kwargs):
        if name == stop_at:
            raise InjectedFailure
        return original(self, name, *args, **kwargs)

    return mock.patch.object(
        target_class, method_name, autospec=True, side_effect=call_or_fail
    )


@pytest.mark.parametrize(
    "name, remaining",
    [
        (
            "identity_graph_rows",
            ["catalog_library_links", "person_id_links", "identity_graph"],
        ),
        ("works_library_author_link", ["candidates_by_doi", "works_library_links"]),
        ("top_subject_documents", ["subject_documents"]),
    ],
)
def test_resume_builds_only_missing_stages(spark, awkward, tmp_path, name, remaining):
    expected = awkward[name].rows
    with _spy_on_method(Workspace, "store", stop_at=remaining[0]), pytest.raises(
        InjectedFailure
    ):
        jobs.JOBS[name](spark, awkward.data_dir, str(tmp_path))
    with _spy_on_method(Workspace, "store") as store_spy:
        resumed_df = jobs.JOBS[name](spark, awkward.data_dir, str(tmp_path))
    assert [call.args[1] for call in store_spy.call_args_list] == remaining
    assert_same_rows(resumed_df.toArrow(), expected)


def test_batches_are_applied_exactly_once_in_chronological_order(
    spark, awkward, tmp_path
):
    expected = awkward["journal_weights_incremental"].rows
    batches = list(WeightTable(spark, f"{awkward.out_dir}/journal_weights").applied())
    assert batches == sorted(batches) and batches[-1] == "undated"

    with _spy_on_method(WeightTable, "apply", stop_at=batches[2]), pytest.raises(
        InjectedFailure
    ):
        jobs.journal_weights_incremental(spark, awkward.data_dir, str(tmp_path))
    assert (
        list(WeightTable(spark, f"{tmp_path}/journal_weights").applied()) == batches[:2]
    )
    for _ in range(2):
        assert_same_rows(
            jobs.journal_weights_incremental(
                spark, awkward.data_dir, str(tmp_path)
            ).toArrow(),
            expected,
        )
        assert (
            list(WeightTable(spark, f"{tmp_path}/journal_weights").applied()) == batches
        )
