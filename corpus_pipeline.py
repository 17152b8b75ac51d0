"""Corpus pipeline: remove toxic documents, repeated lines, near duplicates and benchmark leaks, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of column names.

In every stage, null text is treated as empty, null ids sort last, long texts are never truncated, and empty input
produces empty output. Duplicate rows are treated identically until the near-duplicate stage keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from routeloom.core.storage import Workspace
from routeloom.llm.bpe import verified_tokens
from routeloom.llm.decontamination import drop_contaminated
from routeloom.llm.lines import drop_repeated_lines
from routeloom.llm.queries import load_training_labels
from routeloom.llm.simhash import drop_near_duplicates
from routeloom.llm.tables import load_vocabulary, read_table, read_texts
from routeloom.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the ones it flags. Drops nothing without labels."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans (keeping the first), drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs, window_lines=3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words replaced."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``token_ids`` and whether decoding reproduces its text."""
    return verified_tokens(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
        workspace.keep_only(docs)
    return docs
