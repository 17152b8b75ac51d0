"""Train a bag-of-subwords classifier (see ``subwords``) and use it to score documents for toxicity.

Few of the millions of subwords are predictive of toxicity, and an embedding for each would overfit the training
data. The vocabulary is therefore built by forward selection: at each stage, Spark tests every subword in the
examples against the current model's residuals, the informative ones get embeddings, and all embeddings are
retrained jointly with the softmax layer.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    desc,
    first,
    get,
    lit,
    split,
    sqrt,
    transform,
    xxhash64,
)

from routeloom.core.frames import with_columns_evaluated_once, union_all
from routeloom.core.storage import Workspace
from routeloom.llm.arrays import flatten_lists, to_list_array
from routeloom.llm.documents import (
    iter_text_chunks,
    to_keyed_docs,
    apply_text_udf,
    to_utf8_bytes,
)
from routeloom.llm.subwords import (
    NUM_HASH_BUCKETS,
    SubwordBags,
    SubwordClassifier,
    build_subword_bags,
)

DEFAULT_THRESHOLD = 0.7

_DIMENSIONS = 8
_MAX_STAGES = 6
_SUBWORDS_PER_STAGE, _SUBWORDS_TO_START = 384, 256
# Minimum z-score for a subword's overrepresentation in texts whose toxicity the model underestimates.
_MIN_EVIDENCE = 3.5
_PENALTY, _TRAINING_STEPS = 0.1, 300
_FAMILY_TESTS, _EXAMPLES_PER_FAMILY = 2, 3


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Deterministically sample keyed documents, returning each distinct ``text`` with its ``digest`` and ``label``."""
    valid_labels = labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    class_samples = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    texts = docs.select("id", "digest", "text").join(
        broadcast(union_all(class_samples)), "id"
    )
    deduplicated = _first_by_digest(texts, 1, "id")
    return deduplicated.groupBy("digest").agg(
        first("text").alias("text"), F.max("label").alias("label")
    )


def _first_by_digest(
    examples: DataFrame, limit: int, *group_cols: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("digest"))
    return (
        examples.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _downsample_near_duplicates(examples: DataFrame) -> DataFrame:
    """Downsample clusters of near-duplicates, whose benign words would otherwise all appear predictive.

    Texts are clustered by the MinHash of their three-word shingles, which near-duplicates usually share.
    """
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    words = col("words")

    def minhash(salt: int) -> Column:
        def hash_shingle(word: Column, index: Column) -> Column:
            return xxhash64(
                lit(salt), word, get(words, index + 1), get(words, index + 2)
            )

        return array_min(transform(words, hash_shingle)).alias(f"family_{salt}")

    tokenized = with_columns_evaluated_once(
        examples.repartition(num_partitions), words=split("text", " ")
    )
    sampled = tokenized.select(
        "digest",
        to_utf8_bytes("text").alias("text"),
        "label",
        *map(minhash, range(_FAMILY_TESTS)),
    )
    for salt in range(_FAMILY_TESTS):
        sampled = _first_by_digest(
            sampled, _EXAMPLES_PER_FAMILY, "label", f"family_{salt}"
        )
    return sampled.select("digest", "text", "label").repartition(num_partitions)


def _compute_score_test_stats(
    model: SubwordClassifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's score test sums per subword: the weighted residuals (``pull``) and their ``variance``."""
    residual_sum, variance = np.zeros((2, NUM_HASH_BUCKETS), np.float32)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            texts = batch["text"][chunk]
            labels = batch["label"].to_numpy()[chunk]
            bags = build_subword_bags(texts)
            scores = model.scores(texts)
            residuals = labels - scores
            weights = np.sqrt(bags.amounts)
            residual_variances = (scores * (1 - scores) + residuals**2) / 2
            np.add.at(
                residual_sum,
                bags.subword,
                (residuals[bags.text] * weights).astype(np.float32),
            )
            np.add.at(
                variance,
                bags.subword,
                (residual_variances[bags.text] * weights**2).astype(np.float32),
            )
    subword_ids = np.flatnonzero(variance)
    yield pa.record_batch(
        {
            "subword": subword_ids,
            "pull": residual_sum[subword_ids],
            "variance": variance[subword_ids],
        }
    )


def _select_informative_subwords(
    examples: DataFrame, model: SubwordClassifier
) -> np.ndarray:
    """Select the subwords with the highest z-scores. An empty vocabulary is seeded even if none is significant."""
    partial_stats = examples.mapInArrow(
        lambda batches: _compute_score_test_stats(model, batches),
        "subword long, pull float, variance float",
    )
    z_score = F.round(F.sum("pull") / sqrt(F.sum("variance") + 1), 2).alias("evidence")
    candidates = (
        partial_stats.groupBy("subword").agg(z_score).filter(col("evidence") > 0)
    )
    top_rows = candidates.orderBy(desc("evidence"), "subword").take(_SUBWORDS_PER_STAGE)
    num_selected = max(
        sum(row.evidence >= _MIN_EVIDENCE for row in top_rows),
        0 if len(model.vocabulary) else _SUBWORDS_TO_START,
    )
    return np.array([row.subword for row in top_rows[:num_selected]], np.int64)


def _featurize_texts(model: SubwordClassifier, texts: pa.Array) -> pa.Array:
    bags = model.bags(texts)
    offsets = np.searchsorted(bags.text, np.arange(len(texts) + 1))
    list_arrays = to_list_array(bags.subword, offsets), to_list_array(
        bags.share, offsets
    )
    return pa.StructArray.from_arrays(list_arrays, ["subwords", "shares"])


def _refit_model(examples: DataFrame, model: SubwordClassifier) -> SubwordClassifier:
    """Retrain the model on the driver, collecting bags of in-vocabulary subwords instead of the raw texts."""
    bag = apply_text_udf(
        partial(_featurize_texts, model),
        "text",
        "subwords array<long>, shares array<double>",
    )
    table = (
        examples.withColumn("bag", bag)
        .select("digest", "label", "bag.*")
        .toArrow()
        .sort_by("digest")
    )
    (subwords, offsets), (shares, _) = flatten_lists(table["subwords"]), flatten_lists(
        table["shares"]
    )
    bags = SubwordBags(
        np.repeat(np.arange(len(table)), np.diff(offsets)), subwords, shares
    )
    return model.fitted(bags, table["label"].to_numpy(), _PENALTY, _TRAINING_STEPS)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SubwordClassifier:
    """Train a classifier on the full text of at most ``examples_per_class`` documents per class (toxic and clean).

    Features come from the text only. Labels with a null id or value are ignored, and conflicting labels for the
    same id or identical texts resolve to toxic. If an id has several texts, only one is used. With no training
    examples, the model scores every text 0.5.
    """
    workspace = Workspace(docs.sparkSession, "toxicity")
    labels = labels.select(
        col(id_col).cast("long"), col(label_col).cast("boolean").cast("int")
    ).toDF("id", "label")
    examples = workspace.save(
        _downsample_near_duplicates(
            _sample_training_examples(
                to_keyed_docs(docs, id_col, text_col), labels, examples_per_class
            )
        )
    )
    counts = dict(examples.groupBy("label").count().collect())
    model = SubwordClassifier.from_prior(
        counts.get(0, 0), counts.get(1, 0), _DIMENSIONS
    )
    tried_subwords = np.zeros(0, np.int64)
    for _ in range(_MAX_STAGES):
        selected = _select_informative_subwords(examples, model)
        if np.isin(selected, tried_subwords).all():
            break
        model = _refit_model(examples, model.extended(selected))
        tried_subwords = np.union1d(tried_subwords, selected)
    workspace.clear()
    return model


def toxicity(text: Column | str, model: SubwordClassifier) -> Column:
    """Return the probability that a whole text is toxic. Null, empty and wordless texts get the model's base rate."""
    return apply_text_udf(lambda texts: pa.array(model.scores(texts)), text, "double")


def score_toxicity(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, :func:`toxicity` ``score`` and ``predicted`` label (1 if ``score >= threshold``, else 0).

    Rows are scored independently, so null and duplicate ids pass through. Extra columns are ignored, and empty
    input produces an empty result.
    """
    scored = docs.select(id_col, toxicity(text_col, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose :func:`toxicity` is below the threshold, preserving all columns."""
    return docs.filter(toxicity(text_col, model) < threshold)
