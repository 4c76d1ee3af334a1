"""Tests that compare job results with their SQL specifications, where available, and inspect physical plans."""

import inspect
import re

import pytest

from citeloom.jobs import JOBS
from citeloom.plans.specification import (
    build_specification_sql,
    list_specification_names,
)
from tests.support import assert_same_rows, run_sql


def _needs_only_tables(job) -> bool:
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    return "data_dir" in parameters and required <= {"spark", "data_dir"}


JOBS_WITH_SPECS = [name for name in JOBS if name in list_specification_names()]
TABLE_JOBS = [name for name, job in JOBS.items() if _needs_only_tables(job)]


def _check(runs, name: str) -> None:
    assert_same_rows(
        runs[name].rows, run_sql(build_specification_sql(name), runs.data_dir)
    )


def _get_physical_plans(runs, name: str, capsys) -> str:
    """Return the physical plans of all DataFrames that a job wrote or returned."""
    for df in runs[name].frames:
        df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_sample_tables(sample, name):
    assert len(sample[name].rows) > 0
    _check(sample, name)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_edge_case_tables(awkward, name):
    _check(awkward, name)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", TABLE_JOBS)
def test_handles_empty_tables(empty, name):
    if name in JOBS_WITH_SPECS:
        _check(empty, name)
    else:
        assert len(empty[name].rows) == 0


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_plans_use_only_equi_joins_and_vectorized_udfs(sample, name, capsys):
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        _get_physical_plans(sample, name, capsys),
    )


@pytest.mark.parametrize(
    "name",
    ["catalog_library_author_link", "works_library_author_link", "kb_dump_convert"],
)
def test_name_matching_and_parsing_use_no_python_udfs(sample, name, capsys):
    assert not re.findall(
        "EvalPython|InArrow|InPandas", _get_physical_plans(sample, name, capsys)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(sample, capsys):
    plans = _get_physical_plans(sample, "papers_by_type_year", capsys)
    assert "GreaterThan(pub_year,2011)" in plans
    assert "ReadSchema: struct<doc_type:string,pub_year:int>" in plans
    assert "abstract" not in _get_physical_plans(
        sample, "catalog_library_author_link", capsys
    )
