import pytest

from citeloom.sources import formats
from tests.support import sort_rows, rows_of

SCHEMA = "id int, text string"

# Synthetic edge cases for delimited formats: quotes, escapes, delimiters, whitespace, comment markers and nulls.
LINE_BREAKS = ["two\nlines", "a\r\nb", "a\rb"]
TEXTS = [
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\\",
    "a,b;c\td",
    " both ",
    *LINE_BREAKS,
    "#1",
    "null",
    "山",
    None,
]


@pytest.mark.parametrize(
    "name", ["CSV", "SEMICOLON_CSV", "TSV", "HEADERLESS_TSV", "JSON_LINES"]
)
def test_round_trip_preserves_values(spark, tmp_path, name):
    text_format = getattr(formats, name)
    rows = list(enumerate(TEXTS))
    text_format.writer(spark.createDataFrame(rows, SCHEMA)).save(f"{tmp_path}/file")
    assert rows_of(text_format.read(spark, f"{tmp_path}/file", SCHEMA)) == sort_rows(
        rows
    )


def test_unquoted_format_reads_quotes_as_literals(spark, tmp_path):
    (tmp_path / "file").write_text('1|"open\n2|shut"\n3|\n')
    df = formats.PIPE_SEPARATED.read(spark, f"{tmp_path}/file", SCHEMA)
    assert rows_of(df) == [(1, '"open'), (2, 'shut"'), (3, None)]


def test_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "file").write_text("id,text\n1,a\n")
    assert formats.CSV.read(spark, f"{tmp_path}/file").dtypes == [
        ("id", "string"),
        ("text", "string"),
    ]
    assert formats.CSV.read(spark, f"{tmp_path}/file", inferSchema=True).dtypes == [
        ("id", "int"),
        ("text", "string"),
    ]
