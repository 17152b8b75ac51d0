"""The toxicity model by its accuracy on texts it has not seen. The insults are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from routeloom.core.frames import create_literal_df
from routeloom.llm import queries
from routeloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tests.support import bag, collect_by_key, get_data_folder

INSULTS = ["grumblewart", "snarkfiend", "blörgnose"]


def text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(30, 90)).split() + (
        rng.choices(insults, k=3) if insults else []
    )
    return " ".join(rng.sample(words, len(words)))


def make_labelled_df(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'' AS text", "1 AS label"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + n, text(n, INSULTS if n % 4 == 0 else [])) for n in range(300)]
    # A third of the examples are near-duplicates of one toxic text, whose benign words must not outweigh the insults.
    rows += [
        (
            1000 + n,
            f"{generate_text(999, 200)} grumblewart {generate_text(1000 + n, 2)}",
        )
        for n in range(150)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 1000)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 0),
        (4, 0),
        (5, 0),
        (100, 0),
        (99_999, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows(100)),
        make_labelled_df(spark, labels + edge_case_labels),
    )


def compute_flagged_rate(spark, model, insults: list[str]) -> float:
    unseen_df = documents(spark, [(n, text(n, insults)) for n in range(5000, 5100)])
    return score_toxicity(unseen_df, model).agg({"predicted": "avg"}).first()[0]


def test_classifies_unseen_texts(spark, model):
    assert compute_flagged_rate(spark, model, INSULTS) >= 0.95
    assert compute_flagged_rate(spark, model, []) <= 0.02


def test_flags_unseen_misspellings(spark, model):
    assert (
        compute_flagged_rate(
            spark, model, ["GRUMBLEWARTZ!", "snaarkfiend", "blörgnoses", "grumblew4rt"]
        )
        >= 0.8
    )


def test_scores_full_text_of_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (8, f"{generate_text(8, 50_000)} {' '.join(INSULTS * 1500)}"),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert Counter((row.doc_id, row.predicted) for row in scored_rows) == Counter(
        (doc_id, int(doc_id == 8)) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1
    assert bag(drop_toxic(documents(spark, rows), model)) == bag(
        documents(spark, rows[:-1])
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_empty_training_set_scores_one_half_and_threshold_is_inclusive(spark):
    model = train_toxicity_model(documents(spark, []), make_labelled_df(spark, []))
    assert score_toxicity(
        documents(spark, [(1, "any")]), model, threshold=0.5
    ).collect() == [(1, 0.5, 1)]


def test_training_sample_is_capped_per_class(spark):
    docs_df = documents(spark, [(n, "?" * n) for n in range(50)])
    labels_df = make_labelled_df(spark, [(n, 0) for n in range(50)])
    model = train_toxicity_model(docs_df, labels_df, examples_per_class=8)
    assert score_toxicity(docs_df, model).first().score == pytest.approx(1 / (8 + 2))


def test_query_ranks_held_out_documents_without_label_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    labels = dict(stored(folder, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id
        for (doc_id,) in stored(folder, "documents", "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    corrupted_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    make_labelled_df(spark, corrupted_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    result = collect_by_key(queries.toxicity_scores(spark, str(tmp_path)))
    assert {
        doc_id for doc_id, (is_held_out, *_) in result.items() if is_held_out
    } == held_out_ids
    assert all(predicted == (score >= 0.7) for _, score, predicted in result.values())
    clean_scores, toxic_scores = (
        np.array(
            [
                result[doc_id][1]
                for doc_id in held_out_ids
                if labels.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.85
    assert (clean_scores >= 0.7).mean() < 0.02 and (toxic_scores >= 0.7).mean() >= 0.5
