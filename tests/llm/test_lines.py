from pyspark.sql.functions import col, explode, sequence

from skyledger.llm.lines import (
    remove_boilerplate,
    find_boilerplate_lines,
    without_boilerplate,
)
from skyledger.operators import skew
from tests.building import collect_row_counts
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

ROWS = [
    document(1, "menu\nfirst\n\nshared\n menu\r\n", source="a"),
    document(2, "shared\nmenu\nMenu", source="b"),
    document(3, "menu\n \nmenu", source=None),
    *(document(10 + i, "refrain\nrefrain", source="a") for i in range(20)),
]
EXPECTED = {
    (1, "first\n\nshared\n", 2, False): 1,
    (2, "shared\nMenu", 1, False): 1,
    (3, " ", 2, True): 1,
} | {(10 + i, "refrain\nrefrain", 0, False): 1 for i in range(20)}


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    cleaned_df = remove_boilerplate(make_documents(spark, ROWS), min_sites=3)
    assert (
        collect_row_counts(cleaned_df, "doc_id", "text", "removed_lines", "emptied")
        == EXPECTED
    )


def test_result_is_unchanged_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    cleaned_df = remove_boilerplate(make_documents(spark, ROWS), min_sites=3)
    assert (
        collect_row_counts(cleaned_df, "doc_id", "text", "removed_lines", "emptied")
        == EXPECTED
    )


def test_counts_near_threshold_are_exact_despite_sketch_error(spark):
    lines = spark.range(1, 700).withColumnRenamed("id", "line_hash")
    sites = explode(sequence(col("line_hash") * 1_000 + 1, col("line_hash") * 1_001))
    boilerplate_rows = find_boilerplate_lines(
        lines.withColumn("site", sites), 200, sketch_bits=6
    ).collect()
    assert sorted(row.line_hash for row in boilerplate_rows) == list(range(200, 700))
    assert all(row.sites == row.line_hash for row in boilerplate_rows if row.exact)
    assert any(row.sites != row.line_hash for row in boilerplate_rows if not row.exact)


def test_removes_all_boilerplate_from_very_long_text(spark):
    rows = [document(1, "menu\nown\n" * 100_000), document(2, "menu", source="b")]
    cleaned_df = without_boilerplate(make_documents(spark, rows), min_sites=2)
    assert collect_row_counts(cleaned_df, "doc_id", "text") == {
        (1, "own\n" * 100_000): 1
    }


def test_preserves_edge_case_rows_and_cleans_each_duplicate(spark):
    rows_with_boilerplate = [
        document(None, f"menu\nown {name}", source=name) for name in "aab"
    ]
    df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows() + rows_with_boilerplate)
    )
    cleaned_df = without_boilerplate(df, min_sites=2)
    expected_df = make_documents(
        spark, make_edge_case_rows() + [document(None, f"own {name}") for name in "aab"]
    )
    assert cleaned_df.columns == df.columns
    assert set(collect_row_counts(cleaned_df, "emptied", "lines")) == {
        ("extra", "extra")
    }
    assert collect_row_counts(cleaned_df, "doc_id", "text") == collect_row_counts(
        expected_df, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []
