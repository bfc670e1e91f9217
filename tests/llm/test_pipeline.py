"""End-to-end tests for the corpus pipeline, using a synthetic corpus with documents for each filter stage to drop."""

import pytest

import corpus_pipeline
from buzzgauge.llm.piece_model import PieceModel
from buzzgauge.llm.pieces import decode
from buzzgauge.session import materialize
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text

CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(100)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 120).upper().replace(" ", "!! ")) for n in range(100, 130)
]
BENCHMARK_ITEM = generate_text(999, 30)
BAD_DOCS_BY_STAGE = {
    "quality": [*LOW_QUALITY_DOCS, (200, None), (201, "")],
    "toxicity": [(202, generate_text(202, 120) + " you stupid, worthless idiot")],
    "near_duplicates": [(203, CLEAN_DOCS[3][1]), (204, CLEAN_DOCS[4][1] + " more")],
    "decontamination": [(205, f"{generate_text(205, 120)} {BENCHMARK_ITEM}")],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    label_rows = [(n, int(n < 100), 0) for n in range(10, 125)]
    spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    clean_docs = [
        (None, generate_text(300, 120)),
        *CLEAN_DOCS,
        (301, generate_text(301, 50_000)),
    ]
    docs_df = documents(
        spark,
        [
            *clean_docs,
            CLEAN_DOCS[5],
            *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs),
        ],
    )
    *filter_stages, (_, encoding_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(rows(docs_df, "doc_id", "text")) - set(
            rows(filtered_df, "doc_id", "text")
        ) == set(BAD_DOCS_BY_STAGE[name])
        docs_df = filtered_df
    assert (
        rows(
            encoding_stage(spark, docs_df, data_dir).select(
                "doc_id", decode("ids", PieceModel.load())
            )
        )
        == clean_docs
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (result_df.columns, rows(result_df)) == (
        ["doc_id", "n_tokens", "ids", "round_trip"],
        [],
    )
