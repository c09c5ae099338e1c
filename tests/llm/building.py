"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key group draw rank slice count site lines places found host path score kept slot "
    "position selected fingerprint component content words x length start emptied id vector list"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def document(doc_id, text, lang="en", source="a") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA)


def prose(seed: int, words: int = 120, letters: str = "aeiostnrld") -> str:
    """Generate random text with 20 words per line, so that different seeds share no lines."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[start : start + 20]) + "." for start in range(0, words, 20)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        (None, None, None, None, None),
        document(None, prose(9001)),
        document(9002, None),
        document(9003, ""),
        document(9004, " \t\n\r "),
        document(9005, prose(9005), lang=None, source=None),
        document(9006, prose(9006, words=70_000)),
        document(9007, prose(9007)),
        document(9007, prose(9007)),
        document(9008, prose(9008)),
        document(9008, prose(9009)),
        document(-(2**63), "É\u00a0😀 \x00\u2028 İ"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
