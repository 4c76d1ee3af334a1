"""Build a copy of the sample tables with the data quality issues found in real dumps.

All issues are synthetic: nulls, duplicates, hot keys, malformed JSON and invalid numbers.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from citeloom.sources.tables import SCHEMAS
from tests.support import write_tables

NON_NULL_COLUMNS = {
    "papers": ("paper_id", "title"),
    "authors": ("author_id",),
    "paper_authors": ("paper_id", "author_id"),
    "paper_references": ("paper_id", "cited_id"),
    "paper_subjects": ("paper_id", "subject_id"),
    "paper_headings": ("paper_id", "descriptor_id", "descriptor"),
    "embeddings": ("vec_id",),
    "catalog_terms": ("term_id", "kind"),
    "library_papers": ("library_id",),
    "works_dump": ("line_no", "delivered_at", "line"),
    "entity_dump": ("line_no", "line"),
    "organisations": ("aff_id",),
    "author_records": ("record_id", "source"),
    "paper_lists": ("row_no", "list_name"),
}
# In these tables, rows that share an ID must remain exact duplicates.
DEDUP_KEYS = {"library_papers": "library_id", "author_records": "record_id"}
TABLES_ALLOWING_DUPLICATES = (
    "paper_authors",
    "paper_references",
    "paper_subjects",
    "paper_headings",
    *DEDUP_KEYS,
)
SKEWED_COLUMNS = {
    "papers": "journal_id",
    "paper_references": "cited_id",
    "paper_subjects": "subject_id",
    "library_papers": "doi",
    "organisations": "country_code",
}

NAN = float("nan")
_VECTORS = [
    [],
    [0.0] * 16,
    [NAN] * 16,
    [None] * 16,
    [1.0] * 15,
    [-1.0] * 16,
    [float("inf")] + [1.0] * 15,
]
_IDS = ["", " 12 ", "12.0", "-12", "1" * 19, "12\n", "١٢"]
_NAMES = [
    "",
    " ",
    "...",
    "Ø",
    "  Łukasz   Weiß ",
    "Иванов И.",
    "合阪  幸三",
    "A\tB",
    "𝒜da 𝒷yron",
]
_INDEXES = [
    "",
    "{}",
    "null",
    '{"InvertedIndex":{}}',
    '{"InvertedIndex":{"cut":[0',
    '{"InvertedIndex":{"a":[0]}} left over',
    '{"InvertedIndex":{"b":[1,1,null],"a":[1,7],"none":null,"\\u00e9\\"":[0]}}',
]
EDGE_CASE_VALUES = {
    "papers": {
        "paper_vector": _VECTORS,
        "journal_id": _IDS,
        "abstract_index": _INDEXES,
        "title": ['a,"b"\t\\\n c '],
    },
    "authors": {"display_name": _NAMES, "normalized_name": _NAMES},
    "paper_authors": {
        "original_author": _NAMES,
        "original_affiliation": ["", ",;", " "],
    },
    "paper_subjects": {"score": [NAN, float("inf"), float("-inf"), -0.0]},
    "library_papers": {
        "embedding": _VECTORS,
        "catalog_id": _IDS,
        "authors": [
            [],
            [None],
            [{"name": None, "ids": None}],
            [{"name": "", "ids": [None, ""]}],
        ],
        "study_fields": [[], [None, "", "Art", "Art"]],
        "pids": [
            [None, {"scheme": "doi", "value": None}],
            [{"scheme": "DOI", "value": "x"}] * 2,
        ],
    },
    "organisations": {
        "urls": ["||", "https://a/|||b"],
        "latitude": [0.0],
        "parent_ids": ["null", "|", "null|nul"],
    },
    "author_records": {
        "first_name": _NAMES,
        "last_name": _NAMES,
        "affiliations": [[], [None, ""]],
        "doi": [""],
    },
    "paper_lists": {
        "entry": ["", "|", "||||"],
        "author_ids": [[], [None]],
        "catalog_id": _IDS,
    },
}
_MALFORMED_LINES = [
    "",
    "{}",
    "null",
    '"just some text"',
    '{"id":null,"type":"item"}',
    "{'id':'Q1','type':'item'}",
]
EDGE_CASE_LINES = {
    "works_dump": [
        *_MALFORMED_LINES,
        '[{"id":"W1"}]',
        '{"id":"W2"} {"id":"W3"}',
        '{"id":"W4"}',
        '{"id":"W5","authorships":[null,{},{"author":{},"institutions":[null,{}]}],"concepts":[null,{}]}',
    ],
    "entity_dump": [
        *_MALFORMED_LINES,
        '{"id":"Q1","type":"item"},,',
        '{"id":"Q2","type":"item","labels":{"en":{}},"aliases":{"en":[],"fr":[{}]},"claims":{"P3500":[{}]}},',
        json.dumps(
            {
                "id": "Q3",
                "type": "item",
                "claims": {"P236": [{"mainsnak": {"property": "P236"}}], "P31": []},
            }
        ),
    ],
}


def _inject_edge_cases(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table in DEDUP_KEYS:
        rows = list({row[DEDUP_KEYS[table]]: row for row in rows}.values())
    if table in SKEWED_COLUMNS:
        hot_key = next(
            row[SKEWED_COLUMNS[table]] for row in rows if row[SKEWED_COLUMNS[table]]
        )
        for row in rows[::3]:
            row[SKEWED_COLUMNS[table]] = hot_key
    for row in rows:
        row.update(
            {
                column: None
                for column in row
                if column not in NON_NULL_COLUMNS[table] and rng.random() < 0.05
            }
        )
    for column, values in EDGE_CASE_VALUES.get(table, {}).items():
        for row, value in zip(rng.sample(rows, len(values)), values):
            row[column] = value
    extra_rows = [
        rows[0] | {"line_no": -i, "line": line}
        for i, line in enumerate(EDGE_CASE_LINES.get(table, []), 1)
    ]
    duplicates = (
        rng.choices(rows, k=len(rows) // 5)
        if table in TABLES_ALLOWING_DUPLICATES
        else []
    )
    return rows + extra_rows + duplicates


def write_edge_case_tables(source_dir: Path, out_dir: Path) -> str:
    rng = random.Random(1)
    tables = {}
    for name, schema in SCHEMAS.items():
        rows = pq.read_table(
            source_dir / f"{name}.parquet", columns=StructType.fromDDL(schema).names
        ).to_pylist()
        tables[name] = _inject_edge_cases(name, rows, rng)
    return write_tables(out_dir, **tables)
