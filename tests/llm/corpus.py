"""Small test corpora. All texts here and in the test modules are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routeloom.core.frames import create_literal_df

# Names that the operators use for their internal and output columns.
COLLIDING_COLUMN_NAMES = """id digest row lines filled firsts covered kept window words at seed item_id code label first block
score predicted fingerprint component_id n_tokens token_ids n_words matches scan n_bytes rows trip result""".split()


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns whose names collide with the operators' own."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns(
        {
            name: lit(None if len(name) % 2 else name).cast("string")
            for name in COLLIDING_COLUMN_NAMES
        }
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows with null and empty texts, null and duplicate ids, duplicate rows, non-ASCII and very long text."""
    shared_text = "\n".join(generate_text(seed, 9) for seed in range(4))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\x0b\x0c "),
        (None, shared_text),
        (None, None),
        (4, shared_text),
        (4, shared_text),
        (5, generate_text(5, 30)),
        (5, generate_text(6, 30)),
        (-(2**63), "ÀÉ İß 漢字かな 🛫🛫 \x00 a b c"),
        (6, "one"),
        (7, f"{generate_text(7, long_text_words)}\n{shared_text}"),
    ]


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        operator in plan
        for operator in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
