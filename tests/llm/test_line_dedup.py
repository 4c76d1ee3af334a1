import re

from citeloom.llm.line_dedup import (
    _find_duplicate_occurrences,
    _line_occurrences,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from citeloom.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, by_id, create_documents_df, random_text


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    first_doc_by_key, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        keys = [
            re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\v\f\r"))
            for line in lines
        ]
        keep_mask = [
            len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        deduplicated[doc_id] = "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
    return deduplicated


def test_keeps_duplicate_lines_only_in_first_document(spark, many_partitions):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            "A shared line\nA shared line\nninechars\nÉlan and éclat\n🙂🙂🙂🙂🙂🙂🙂🙂🙂",
        ),
        (
            2,
            " \va SHARED line\r\nninechars\nélan and éclat\nÉLAN AND éclat\n🙂🙂🙂🙂🙂🙂🙂🙂🙂\n",
        ),
        (3, "a shared line"),
        (4, "\n".join(f"numbered line {number}" for number in range(0, 20_000, 3))),
        (5, "\n".join(f"numbered line {number}" for number in range(30_000))),
        *(
            (doc_id, f"{random_text(doc_id, 5)}\nthe line of a whole site\n" * 2)
            for doc_id in range(10, 2500)
        ),
    ]
    docs = create_documents_df(spark, rows)
    result = drop_repeated_lines(docs)
    actual = {row.doc_id: row.text for row in result.collect()}
    assert result.columns == docs.columns
    assert actual == reference_line_dedup(by_id(rows)) | {-1: None, -10: None}


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    text_with_duplicate = "\n" * 191 + "a line that repeats"
    bitmaps = build_keep_bitmaps(
        create_documents_df(
            spark, [(1, "a line that repeats"), (2, text_with_duplicate)]
        )
    )
    assert bitmaps.collect() == [(2, {2: 2**63 - 1})]
    assert build_keep_bitmaps(create_documents_df(spark, [])).count() == 0


def test_dedup_window_reuses_range_partitioning_without_python_udfs(spark):
    occurrences = materialize(
        _line_occurrences(create_documents_df(spark, EDGE_CASE_ROWS), 10)
    )
    plan = (
        _find_duplicate_occurrences(occurrences, 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"Window .*\n.*Sort .*\n.*Exchange rangepartitioning", plan)
    assert not re.search("Python|Pandas|Arrow", plan)
