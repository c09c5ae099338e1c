from pyspark.sql.functions import col, expr, lit

from skyledger.llm import frames
from tests.building import collect_row_counts


def test_wrap_and_unwrap_preserve_columns_and_overwrite_only_added_ones(spark):
    df = spark.sql(
        "SELECT 1 AS row, 2 AS `a.b`, 3 AS Score, 4 AS twice, 5 AS twice, 6 AS _"
    )
    result = frames.unwrap_rows(
        frames.wrap_rows(df, score=lit(7), new=lit(8)), "score", "new"
    )
    assert result.columns == ["row", "a.b", "score", "twice", "twice", "_", "new"]
    assert tuple(result.first()) == (1, 2, 7, 4, 5, 6, 8)


def test_content_hash_distinguishes_null_positions(spark):
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL), ('', NULL)")
    assert df.select(frames.content_hash(df[0], df[1])).distinct().count() == 4


def test_rank_matches_row_number_per_group(spark):
    df = spark.range(3_000).withColumns(
        {"group": (col("id") >= 2_990).cast("int") * 2, "draw": frames.uniform("id")}
    )
    expected_rank = expr("row_number() OVER (PARTITION BY group ORDER BY draw) - 1")
    ranked_df = frames.with_rank(df.withColumn("size", lit(1)), [2_990, 0, 10])
    assert collect_row_counts(ranked_df, "id", "rank") == collect_row_counts(
        df.select("id", expected_rank.alias("rank"))
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        frames.bounded_sample(spark.range(0, 5_000, 1, n), "id", 70, 5_000)
        for n in (1, 7)
    )
    assert collect_row_counts(single_partition_sample) == collect_row_counts(
        multi_partition_sample
    )
    assert single_partition_sample.count() == 70
