import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from citeloom.sources.scratch import materialize
from tests.llm.samples import apply_random_edits, random_text, with_conflicting_columns

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(data_dir, rows: list[tuple], benchmark_texts: list[str]) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if doc_id != 2 else None}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": range(len(benchmark_texts)), "text": benchmark_texts}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    benchmark_text = random_text(50, 30)
    footer = random_text(51, 8)
    rows = [
        *[
            (1, f"{random_text(1, 200)}\n{footer}"),
            (2, f"{random_text(2, 200)}\n{footer}"),
            (3, random_text(3, 20_000)),
        ]
        * 2,
        *[
            (4, None),
            (5, ""),
            (6, "1234 5678"),
            (7, footer),
            (None, random_text(4, 20)),
        ],
        *[
            (8, apply_random_edits(random_text(3, 20_000), 0, 5)),
            (9, f"{random_text(9, 100)} {benchmark_text} {random_text(10, 100)}"),
        ],
    ]
    data_dir = write_corpus(tmp_path, rows, [benchmark_text])
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    input_columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
    assert {name: set(rows_by_id) for name, rows_by_id in stage_outputs.items()} == {
        "language_id": {1, 2, 3, 7, 8, 9, None},
        "line_dedup": {1, 2, 3, 8, 9},
        "near_duplicates": {1, 2, 3, 9},
        "decontamination": {1, 2, 3},
        "packing": {1, 2, 3},
    }
    doc_without_footer = stage_outputs["decontamination"][2]
    assert (doc_without_footer.text, doc_without_footer.n_chars) == (
        random_text(2, 200),
        len(random_text(2, 200)),
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], [random_text(1, 20)])
        ).count()
        == 0
    )
