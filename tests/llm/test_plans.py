"""Test the corpus plans against their reference SQL and through the CLI."""

import duckdb
import pyarrow as pa
import pytest

from skyledger.llm import plans, statements
from skyledger.llm.__main__ import main
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.url_verdicts, statements.URL_VERDICTS),
        (plans.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE),
        (plans.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["urls", "lines", "archives"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    assert len(expected) > 0
    assert_same_table(plan(spark, sample_dir).toArrow(), expected)


def test_plan_runs_from_cli(spark, sample_dir, tmp_path):
    main(["source_mix", sample_dir, str(tmp_path / "mix")])
    documents = plans.read_corpus_table(spark, sample_dir, "documents")
    assert spark.read.parquet(str(tmp_path / "mix")).count() == documents.count()
