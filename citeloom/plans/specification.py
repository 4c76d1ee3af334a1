"""Load the SQL specifications that define each job's expected output."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"/\* include: (\w+) \*/")


def _files(extra_dirs: tuple[Path, ...]) -> dict[str, Path]:
    search_dirs = (Path(__file__).parents[1], *extra_dirs)
    return {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }


def list_specification_names(*extra_dirs: Path) -> set[str]:
    """Return the names of all job specifications and the SQL fragments they depend on."""
    return set(_files(extra_dirs))


def build_specification_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single DuckDB query for the specification ``name``.

    Dependencies listed in a ``-- uses:`` line become CTEs, and ``/* include: other */`` is expanded inline.
    """
    files = _files(extra_dirs)
    statements: dict[str, str] = {}

    def collect_statements(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        sql = _INCLUDE_PATTERN.sub(
            lambda match: files[match[1]].read_text(encoding="utf-8"), sql
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                collect_statements(dependency)
        statements.setdefault(statement_name, sql)

    collect_statements(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
