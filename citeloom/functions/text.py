"""Text expressions: strict JSON, inverted indexes, delimited lists, prefixes and phrases."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from citeloom.functions.values import (
    ColumnOrName,
    to_column,
    flatten_arrays,
    let,
    sorted_set,
)

INVERTED_INDEX = "map<string,array<bigint>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse a string containing exactly one complete JSON object; return null for anything else.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an array
    whose second element must be a sentinel. The sentinel is the input's own hash, so the input cannot forge it.
    """
    object_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wrapper_schema = StructType().add(
        "values", ArrayType(StructType(list(object_schema)).add("_seal", "long"))
    )
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"values":['),
        to_column(text),
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["_seal"] == sentinel),
            values[0].dropFields("_seal"),
        )

    return let(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)["values"],
        unwrap_if_valid,
    )


def text_from_index(index: ColumnOrName) -> Column:
    """Reconstruct text from a token-to-positions map, skipping missing positions. A null index returns null."""
    index = to_column(index)
    token_positions = F.transform(
        F.map_entries(index),
        lambda entry: F.transform(
            F.array_compact(entry["value"]),
            lambda pos: F.struct(pos.alias("at"), entry["key"].alias("token")),
        ),
    )
    return F.when(
        index.isNotNull(),
        F.array_join(F.sort_array(flatten_arrays(token_positions))["token"], " "),
    )


def text_from_index_json(text: ColumnOrName) -> Column:
    """Reconstruct text from ``{"InvertedIndex": {token: [positions]}}``; null if the JSON is malformed."""
    return let(
        parse_json_object(text, f"struct<InvertedIndex:{INVERTED_INDEX}>")[
            "InvertedIndex"
        ],
        text_from_index,
    )


def strip_prefixes(text: ColumnOrName, *prefixes: str) -> Column:
    """Extract the ID from a URI by removing every occurrence of the given prefixes."""
    return reduce(
        lambda acc, prefix: F.replace(acc, F.lit(prefix)), prefixes, to_column(text)
    )


def normalise_url(url: ColumnOrName) -> Column:
    """Strip the HTTP(S) scheme and all slashes so that variants of the same URL compare equal."""
    return F.regexp_replace(url, "https?://|/", "")


def clean_label(text: ColumnOrName) -> Column:
    """Lowercase a label, remove double quotes and trim surrounding spaces."""
    return F.trim(F.replace(F.lower(text), F.lit('"')))


def split_to_set(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator and return the distinct non-empty values, sorted."""
    return sorted_set(F.array_remove(F.split(text, re.escape(separator)), ""))


@dataclass(frozen=True)
class Phrase:
    """A literal search phrase and its matching options."""

    text: str
    ignore_case: bool = False
    at_start: bool = False


def count_phrases(text: ColumnOrName, phrases: Sequence[Phrase]) -> Column:
    """Count how many of the phrases occur in the text."""
    text = to_column(text)
    lowered = F.lower(text)

    def matches_phrase(phrase: Phrase) -> Column:
        target, substring = (
            (lowered, phrase.text.lower())
            if phrase.ignore_case
            else (text, phrase.text)
        )
        return (
            target.startswith(substring)
            if phrase.at_start
            else target.contains(substring)
        )

    return reduce(
        operator.add,
        (matches_phrase(phrase).cast("int") for phrase in phrases),
        F.lit(0),
    )
