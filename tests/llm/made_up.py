"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pursewatch.sources.tables import create_literal_table

SYLLABLES = {
    "aa": "ka ki ku ta te to ma mi na no ra ri".split(),
    "bb": "sch ein ung ber ich auf zel tür öff gen".split(),
    "cc": "ción ar ez ño que lla dos ués ja bo".split(),
}


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and at most two partitions."""
    return create_literal_table(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def read_sample_rows(data_dir: Path, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    ]


def run_sql(data_dir: Path, statement: str) -> list[tuple]:
    connection = duckdb.connect(config={"threads": 2})
    for table_name in ("documents", "benchmark", "conversations"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir / table_name}.parquet'"
        )
    return connection.sql(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
