"""Pipeline tests on a small corpus with synthetic toxic, corrupted and duplicate documents."""

import pytest

import corpus_pipeline
from tests.llm.building import (
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)

CLEAN = [generate_prose(seed, 30 + 20 * seed) for seed in range(40)] + [
    generate_prose(40, 20_000)
]
TOXIC = [f"{generate_prose(50, 40)} you stupid idiot"]
LOW_QUALITY = [None, "", "too short", generate_prose(51, 300).replace(" ", " ### ")]
DUPLICATES = [CLEAN[3], CLEAN[3].replace(" ", "  "), f"{CLEAN[-1]} The end."]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents(spark, [*CLEAN, *DUPLICATES, *LOW_QUALITY, *TOXIC])
    null_id_df = make_dataframe(
        spark,
        docs_df.schema.toDDL(),
        [(None, generate_prose(60, 99), None, None, None)],
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 0")).union(null_id_df)
    labels_df = make_dataframe(spark, "doc_id long, toxic int", [(0, 0), (1, None)])
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, rows = docs_df.dtypes, docs_df.collect()
    removals_by_stage = [TOXIC, LOW_QUALITY, [*DUPLICATES, CLEAN[0]]]
    for (_, stage), expected_removed in zip(corpus_pipeline.STAGES, removals_by_stage):
        docs_df = stage(
            spark,
            with_conflicting_columns(docs_df, "score", "kept", "component_id"),
            folder,
        )
        for row in (output_rows := docs_df.collect()):
            rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert sorted(str(row.text) for row in rows) == sorted(
            map(str, expected_removed)
        )
        rows = output_rows


def test_packs_documents_that_pass_all_filters(spark, folder):
    first_chunks_df = (
        corpus_pipeline.run(spark, folder).filter("piece = 0").orderBy("doc_id")
    )
    assert [row.doc_id for row in first_chunks_df.collect()] == [
        None,
        *range(len(CLEAN)),
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
