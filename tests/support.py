"""Test helpers for comparing results, running SQL specifications, and building small input tables."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _mask_floats(value):
    if isinstance(value, (list, tuple)):
        return [_mask_floats(item) for item in value]
    return 0.0 if isinstance(value, float) else value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: (repr(_mask_floats(row)), repr(row)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows are equal, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are written empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def only_file_lines(folder: Path) -> list[str]:
    """Read the lines of an export, which must have exactly one part file."""
    (file,) = list_part_files(folder)
    return file.read_text(encoding="utf-8").split("\n")[:-1]


def read_single_file_export(folder: Path, separator: str = ",") -> list[list[str]]:
    """Read the records of a delimited export, which must have exactly one part file."""
    (file,) = list_part_files(folder)
    csv.field_size_limit(1 << 30)
    with file.open(encoding="utf-8", newline="") as handle:
        return list(csv.reader(handle, delimiter=separator))


def read_report_rows(out_dir: Path, name: str) -> list[dict]:
    files = list_part_files(Path(out_dir) / "reports" / name)
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def evaluate(spark: SparkSession, expression: Column, schema: str, inputs) -> list:
    """Evaluate the expression for each input, preserving order. Each input is a row tuple or a single value."""
    rows = [
        (index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(inputs)
    ]
    values = (
        spark.createDataFrame(rows, f"place int, {schema}")
        .select("place", expression)
        .collect()
    )
    return [value for _, value in sorted(values, key=lambda row: row[0])]
