from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from skyledger.llm import mixing, pfair
from skyledger.llm.mixing import Sources, mix_sources
from tests.building import collect_row_counts
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_corpus(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark, [document(i, "text", source=name) for i, name in enumerate(sources)]
    )


def make_large_corpus(spark, sizes):
    sources_df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    exploded_df = sources_df.select(
        "source", explode(sequence(lit(1), "size")).alias("number")
    )
    return exploded_df.select(xxhash64("source", "number").alias("doc_id"), "source")


def largest_deviation(mix_pdf, weights):
    """Return the largest deviation of any source from its target share over all prefixes, in blocks."""
    total_weight = sum(weights.values())
    max_deviation = 0
    for source, slots in mix_pdf.groupby("source")["slot"]:
        slots = np.unique(slots)
        weight = weights[source] / total_weight
        lag = weight * slots - np.arange(len(slots))
        max_deviation = max(max_deviation, lag.max(), (1 - weight - lag).max())
    return max_deviation


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=9))
def test_every_schedule_prefix_is_within_one_block_of_target_shares(shares):
    shares = [share for share in shares if share]
    turns = pfair.Tiers(shares, [1] * len(shares)).turns(
        0, sum(shares), [0] * len(shares)
    )
    schedule = pd.DataFrame(turns, columns=pfair.SCHEDULE_COLUMNS)
    block_counts = Counter()
    assert len(schedule) == sum(shares)
    for row in schedule.itertuples():
        assert row.release <= row.slot < row.deadline
        assert row.turn == block_counts[row.tier]
        block_counts[row.tier] += 1
        for tier, share in enumerate(shares):
            assert abs(
                block_counts[tier] * len(schedule) - share * (row.slot + 1)
            ) < len(schedule)


def test_integer_shares_preserve_simple_ratios_and_tiny_weights():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.to_integer_shares([1 / 3, 2 / 3]) == [1, 2]
    assert mixing.to_integer_shares([1, 1e-9]) == [10**9, 1]
    with pytest.raises(ValueError):
        mixing.to_integer_shares([1, -1])


def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"hot": 0.5, "b": 0.3, "c": 0.2}
    rows = mix_sources(
        make_corpus(spark, hot=900, b=120, c=400, d=5), weights, block_size=4
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1_425))
    assert {row.slot for row in rows if row.source == "d"} == {None}
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(404))
    source_counts = Counter()
    for count, row in enumerate(selected_rows, 1):
        source_counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(source_counts[name] - weight * count) < 4
            for name, weight in weights.items()
        )
    assert source_counts["b"] == 120


def test_large_mix_selects_all_documents_and_stays_within_one_block(spark):
    sizes = {"hot": 200_003, "b": 49_999} | {f"site{i}": 3 + i for i in range(20)}
    num_slots = sum(sizes.values())
    mixed_df = mix_sources(
        make_large_corpus(spark, sizes), sizes, block_size=1, slots=num_slots
    )
    mix_pdf = mixed_df.where("selected").select("source", "slot").toArrow().to_pandas()
    assert np.array_equal(np.sort(mix_pdf["slot"]), np.arange(num_slots))
    assert largest_deviation(mix_pdf, sizes) < 1


def test_mix_follows_weights_with_long_period(spark):
    weights = {name: size**0.7 for name, size in zip("abcd", (300, 70, 20, 11))}
    mix_pdf = mix_sources(
        make_corpus(spark, a=300, b=70, c=20, d=11), weights, block_size=1
    ).toPandas()
    assert mix_pdf["slot"].nunique() == 401
    assert sorted(mix_pdf["slot"][mix_pdf["selected"]]) == list(
        range(mix_pdf["selected"].sum())
    )
    assert mix_pdf["selected"][mix_pdf["source"] == "d"].all()
    assert largest_deviation(mix_pdf, weights) < 1


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    mixed_df = mix_sources(
        make_corpus(spark, a=50, b=4),
        {"a": 1, "b": 1},
        block_size=1,
        slots=40,
        epochs=3,
    )
    expected = {("a", 0): 20, ("b", 0): 4, ("b", 1): 4, ("b", 2): 4}
    assert collect_row_counts(mixed_df.where("selected"), "source", "epoch") == expected


def test_supports_weighting_by_character_count(spark):
    rows = [document(i, "x" * (5 + i % 10), source="short") for i in range(500)]
    rows += [document(i, "x" * (60 + i % 80), source="long") for i in range(500, 600)]
    weights = {"short": 1, "long": 1}
    char_imbalance = 0
    mixed_df = mixing.select_mixed_documents(
        make_documents(spark, rows), weights, block_size=50, size_column="n_chars"
    )
    for row in mixed_df.collect():
        char_imbalance += row.n_chars if row.source == "long" else -row.n_chars
        assert abs(char_imbalance) < 50 + 140
    assert mixed_df.where("source = 'short'").count() == 500


def test_order_depends_on_seed_not_partitioning(spark):
    corpus_df = make_corpus(spark, a=200, b=100)
    weights = {"a": 2, "b": 1}

    def collect_doc_ids(df, seed):
        return [
            row.doc_id
            for row in mixing.select_mixed_documents(df, weights, seed=seed).collect()
        ]

    assert (
        collect_doc_ids(corpus_df, 1)
        == collect_doc_ids(corpus_df.repartition(5), 1)
        != collect_doc_ids(corpus_df, 2)
    )


def test_many_sources_are_weighted_and_scheduled_individually(spark):
    sites = [f"site{i}" for i in range(10_000)]
    corpus_df = make_large_corpus(spark, {"hot": 100_000} | dict.fromkeys(sites, 20))
    weights_df = mixing.compute_tempered_weights(corpus_df)
    expected = {"hot": 1_097} | dict.fromkeys(sites, 3)
    assert dict(weights_df.collect()) == expected
    mixed_df = mix_sources(
        corpus_df, weights_df, slots=mixing.compute_schedule_length(weights_df)
    )
    mix_pdf = mixed_df.where("selected").toArrow().to_pandas()
    assert Counter(mix_pdf["source"]) == {"hot": 8_776} | dict.fromkeys(sites, 20)
    assert (mix_pdf["weight"] == mix_pdf["source"].map(expected) / 31_097).all()
    assert sorted(mix_pdf.drop_duplicates(["source", "block"])["slot"]) == list(
        range(31_097)
    )
    assert largest_deviation(mix_pdf, expected) < 1


def test_supports_explicit_weights_for_many_sources(spark):
    sizes = {f"site{i}": 1 + i % 3 for i in range(1_500)}
    mix_pdf = (
        mix_sources(make_large_corpus(spark, sizes), sizes, block_size=1)
        .where("selected")
        .toPandas()
    )
    assert Counter(mix_pdf["source"]) == sizes
    assert largest_deviation(mix_pdf, sizes) < 1


def test_others_weight_pools_unlisted_sources(spark):
    corpus_df = make_corpus(spark, hot=180, b=20, c=3, d=1)
    weights = {"hot": 135, "b": 20, Sources.OTHERS: 4}
    mixed_df = mixing.select_mixed_documents(
        corpus_df, weights, block_size=1, slots=159
    )
    assert collect_row_counts(mixed_df, "source") == {
        ("hot",): 135,
        ("b",): 20,
        ("c",): 3,
        ("d",): 1,
    }


def test_every_edge_case_row_gets_a_position(spark):
    corpus_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    mixed_df = mix_sources(corpus_df, {"a": 5, None: 1}, block_size=1)
    assert sorted(row.position for row in mixed_df.collect()) == list(range(12))
    assert collect_row_counts(mixed_df, "doc_id", "text", "rank") == collect_row_counts(
        corpus_df, "doc_id", "text", "rank"
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents(spark, [])
    assert mixing.compute_tempered_weights(empty_df).collect() == []
    assert (
        mix_sources(empty_df, {}).count()
        == mix_sources(empty_df, {"a": 1}).count()
        == 0
    )
