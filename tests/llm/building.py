"""Builders for synthetic test documents and pages."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "an ber ci do el fu gra hin ist jo ka lem mo nur op pri que ro sta tu ven".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "\n lead and trail \n\n",
    "ÉCOLE école İ ß ΟΔΟΣ e\u0301 \u0301x",
    "no\u00a0break\u2003space\x1c\x85\u2028here",
    "中文没有空格 🙂🙂 𝒜 \x00 \ufeff",
    "it's they'll 'Re ''s 12 345 ½ <|endoftext|> x<|endoftext|>",
]


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with `doc_id` numbered from 0 and a fixed language and source."""
    rows = (
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return make_dataframe(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy map columns whose names collide with the columns an operator creates."""
    return df.withColumns(
        {name: F.create_map(F.lit("k"), F.lit(name)) for name in names}
    )


def generate_prose(seed: int, num_words: int, words_per_line: int = 40) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    for i in range(0, num_words, 10):
        tokens[i], tokens[i - 1] = tokens[i].capitalize(), f"{tokens[i - 1]}."
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert operator not in plan
