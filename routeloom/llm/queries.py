"""Predefined queries that run the operators on the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from routeloom.llm.bpe import round_trip
from routeloom.llm.decontamination import find_overlaps
from routeloom.llm.html_text import extract_main_text
from routeloom.llm.licenses import scan_licenses
from routeloom.llm.lines import dedup_lines
from routeloom.llm.neighbours import find_nearest_neighbours
from routeloom.llm.simhash import near_duplicate_groups
from routeloom.llm.substrings import remove_repeated_substrings
from routeloom.llm.tables import load_vocabulary, read_table, read_texts
from routeloom.llm.toxicity import score_toxicity, train_toxicity_model

# Licence names whose exact matches are counted separately from all other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def is_held_out() -> Column:
    """Return whether a document is in the one-third evaluation split. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    model = train_toxicity_model(
        read_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    scored = score_toxicity(read_texts(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents over three-word shingles and group those within a Hamming distance of 2."""
    return near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"), window_lines=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents and benchmark items that share 13 consecutive words, allowing up to two mismatches."""
    return find_overlaps(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the kept bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(read_texts(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. ``score`` is the edit similarity of its best match, or 0 if none."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["phrase"].isin(*BASE_PHRASES) & (match["edits"] == 0),
    )
    similarities = transform(
        matches, lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )
