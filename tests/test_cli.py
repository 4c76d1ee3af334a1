from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from citeloom.cli import build_parser, main
from citeloom.jobs import JOBS
from tests.support import only_file_lines


def first_row(rows, group_rows):
    return rows.head(1)


def test_job_help_includes_docstring_summary(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, parameter, value",
    [
        ("journal_top_papers --fraction 1/10", "fraction", Fraction(1, 10)),
        ("venue_sample_export --journal-ids 1 2", "journal_ids", [1, 2]),
        ("org_case_lookup --registry-ids a", "registry_ids", ["a"]),
        ("citation_rank --conf a=b=c --conf d=e", "conf", [("a", "b=c"), ("d", "e")]),
        ("journal_group_rows --row-wise", "row_wise", True),
        (
            "journal_group_rows --calculation tests.test_cli:first_row",
            "calculation",
            first_row,
        ),
    ],
)
def test_parses_options_to_parameter_types(command, parameter, value):
    assert (
        vars(build_parser().parse_args([*command.split(), "--data-dir", "tables"]))[
            parameter
        ]
        == value
    )


def test_main_runs_job_and_writes_outputs(spark, sample_dir, tmp_path, capsys):
    path_args = [
        "--data-dir",
        sample_dir,
        "--out-dir",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    main(["papers_by_type_year", *path_args, "--after-year", "2019"])
    assert "year_total" in capsys.readouterr().out
    assert min(pq.read_table(tmp_path / "result")["pub_year"].to_pylist()) == 2020
    assert only_file_lines(tmp_path / "out/papers_per_year.csv")[1].startswith("2020,")
