"""The pipeline on a corpus with one planted case for each stage. The insult is made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit

import corpus_pipeline
from routeloom.core.frames import create_literal_df
from routeloom.llm.bpe import decode_tokens
from routeloom.llm.tables import load_vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import bag

FOOTER = "\n".join(generate_text(seed, 5) for seed in (50, 51, 52))
ITEM = generate_text(53, 30)
ORIGINAL = generate_text(54, 3000)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 160)]
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 30)} snarkfiend {generate_text(-doc_id, 30)} snarkfiend",
    )
    for doc_id in range(200, 240)
]
INJECTED_DOCS = [
    (300, f"{generate_text(300, 40)}\n{FOOTER}"),
    (301, f"{generate_text(301, 40)}\n{FOOTER}"),
    (302, FOOTER),
    (310, ORIGINAL),
    (311, f"{ORIGINAL} extra"),
    (320, f"{generate_text(320, 40)} {ITEM.replace(ITEM.split()[15], 'other')}"),
]


def write_data_folder(spark, input_dir, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": lit(None).cast("long"), "a.b": lit(1)}
    )
    labels = (
        [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS[:30]]
        if rows
        else []
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    benchmark_df = create_literal_df(
        spark, [(1, ITEM)] if rows else [], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    input_dir = write_data_folder(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + make_edge_case_rows()
    )
    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, input_dir).write.parquet(f"{input_dir}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{input_dir}/{name}")
        assert docs_df.dtypes == previous_df.dtypes
        dropped_ids_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in (
                    bag(previous_df, "doc_id") - bag(docs_df, "doc_id")
                ).elements()
            )
        )
    assert dropped_ids_by_stage == [
        *map(Counter, (range(200, 240), [302, None], [311, 2, 3, 4, None], [320]))
    ]
    trimmed_row = (301, generate_text(301, 40), len(generate_text(301, 40)))
    unchanged_row = (*INJECTED_DOCS[0], None)
    assert {trimmed_row, unchanged_row} <= bag(
        docs_df, "doc_id", "text", "n_chars"
    ).keys()

    tokens_df = corpus_pipeline.run(spark, input_dir)
    expected_df = docs_df.select("doc_id", coalesce("text", lit("")).cast("binary"))
    assert bag(decode_tokens(tokens_df, load_vocabulary())) == bag(expected_df)
    assert set(bag(tokens_df, "round_trips")) == {(True,)}


@pytest.mark.usefixtures("no_broadcast")
def test_empty_input_returns_empty_result_and_cleans_up_intermediate_output(
    spark, tmp_path, shared_dir
):
    tokens_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "round_trips"],
        [],
    )
    assert len(list(shared_dir.glob("routeloom-corpus-*/*"))) == 1
