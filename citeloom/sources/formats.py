"""Text formats whose readers and writers share one set of options, so that values survive a round trip."""

import csv
import io
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.functions.text import parse_json_object
from citeloom.operators.joins import with_computed_column

Paths = str | list[str]
Schema = StructType | str

# Validating readers put the text of a corrupt record in this column. It is null for valid records.
CORRUPT_RECORD_COLUMN = "damaged_line"


def _to_struct_type(schema: Schema) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited text format. Empty strings and nulls are indistinguishable.

    With ``quoted``, values may contain separators and quotes (RFC 4180); otherwise quotes are literal characters.
    If quoted values may also contain ``line_breaks``, each file is read by one task. Otherwise files are splittable.
    """

    separator: str = ","
    header: bool = True
    quoted: bool = True
    line_breaks: bool = True

    def _options(self) -> dict:
        quoting = {"quote": '"', "escape": '"'} if self.quoted else {"quote": ""}
        # Spark would infer the line ending from the first line break, which without a header may be inside a value.
        line_ending = {"lineSep": "\n"} if self.quoted and not self.header else {}
        return {"sep": self.separator, "header": self.header, **quoting, **line_ending}

    def read(
        self, spark: SparkSession, paths: Paths, schema: Schema | None = None, **options
    ) -> DataFrame:
        """Read files or directories. Without a schema all columns are strings, unless ``inferSchema`` is set."""
        reader = spark.read.options(
            **self._options(), multiLine=self.quoted and self.line_breaks
        ).options(**options)
        return reader.csv(paths, schema=schema)

    def read_checked(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: Schema,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Read and validate, setting `CORRUPT_RECORD_COLUMN` on a wrong field count, a type mismatch or a null key."""
        struct = _to_struct_type(schema)
        df = self.read(
            spark,
            paths,
            _to_struct_type(struct).add(CORRUPT_RECORD_COLUMN, "string"),
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        text = F.array_join(
            F.array(*(df[f"`{name}`"].cast("string") for name in struct.names)),
            self.separator,
            "",
        )
        return df.withColumn(
            CORRUPT_RECORD_COLUMN,
            F.coalesce(
                CORRUPT_RECORD_COLUMN, *(F.when(df[key].isNull(), text) for key in keys)
            ),
        )

    def heading(self, columns: Sequence[str]) -> str:
        """Return the header line for ``columns``, or an empty string if the format has no header."""
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=self.separator, lineterminator="\n").writerow(
            columns
        )
        return buffer.getvalue() if self.header else ""

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("csv").options(
            **self._options(),
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


@dataclass(frozen=True)
class JsonFormat:
    """JSON with one record per line or, with ``multi_line``, one record or array of records per file."""

    multi_line: bool = False

    def read(
        self, spark: SparkSession, paths: Paths, schema: Schema | None = None, **options
    ) -> DataFrame:
        """Read plain or compressed files. Without a schema Spark infers one, at the cost of a full scan."""
        return spark.read.options(multiLine=self.multi_line, **options).json(
            paths, schema=schema
        )

    def heading(self, columns: Sequence[str]) -> str:
        return ""

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("json")


TextFormat = DelimitedFormat | JsonFormat

CSV = DelimitedFormat()
SEMICOLON_CSV = DelimitedFormat(";")
TSV = DelimitedFormat("\t")
HEADERLESS_TSV = DelimitedFormat("\t", header=False)
RAW_TSV = DelimitedFormat("\t", header=False, quoted=False)
PIPE_SEPARATED = DelimitedFormat("|", header=False, quoted=False)
JSON_LINES = JsonFormat()
MULTI_LINE_JSON = JsonFormat(multi_line=True)


def schema_from_json(text: str) -> StructType:
    """Parse a schema from the JSON string produced by ``StructType.json()``."""
    return StructType.fromJson(json.loads(text))


def schema_from_sample(spark: SparkSession, sample_file: str) -> StructType:
    """Infer the schema from a small JSON Lines file, to avoid running inference over a whole dump."""
    return JSON_LINES.read(spark, sample_file).schema


def read_lines(
    spark: SparkSession, paths: Paths, column: str = "line", **options
) -> DataFrame:
    """Read plain text as one row per line."""
    return spark.read.text(paths, **options).select(F.col("value").alias(column))


def parse_json_lines(
    lines: DataFrame, schema: Schema, key: str | None = None
) -> DataFrame:
    """Parse ``line`` into columns, setting `CORRUPT_RECORD_COLUMN` if it isn't one complete object or lacks ``key``."""
    record = F.col("_record")
    other_cols = [name for name in lines.columns if name != "line"]
    corrupt_record = F.when(
        (record[key] if key else record).isNull(), F.col("line")
    ).alias(CORRUPT_RECORD_COLUMN)
    return with_computed_column(
        lines, "_record", parse_json_object("line", _to_struct_type(schema))
    ).select(*other_cols, "_record.*", corrupt_record)
