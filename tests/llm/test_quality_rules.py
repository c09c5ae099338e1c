import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import robust
from skyledger.llm.quality_rules import apply_quality_rules
from skyledger.llm.text_statistics import STATISTICS, with_statistics
from skyledger.operators import skew
from tests.building import collect_row_counts
from tests.inspecting import get_executed_plan
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines),
        duplicate_line_count,
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<>",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\v",
        "\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(400)]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n" * 60_000,
        *(row[1] for row in make_edge_case_rows()),
    ]
    statistics_df = with_statistics(
        table(spark, list(enumerate(texts)), "id int, text string")
    )
    assert collect_row_counts(statistics_df) == {
        (i, *reference_statistics(text)): 1 for i, text in enumerate(texts)
    }
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(statistics_df))


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        robust.chi_square_quantile(*case) for case in [(1, 0.95), (2, 0.5), (5, 0.975)]
    ]
    assert quantiles == pytest.approx([3.8415, 1.3863, 12.8325], abs=1e-4)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_mcd_estimates_are_robust_to_clustered_outliers(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(2)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0.3], [0, 0.3, 1]])
    points_by_group = {
        group: rng.multivariate_normal([10 * group, 0, 5], covariance, 5_000)
        for group in (0, 1)
    }
    points_by_group[1][:1_000] = rng.normal([18, -6, 5], 0.1, (1_000, 3))
    rows = [(group, x) for group, vectors in points_by_group.items() for x in vectors]
    estimates = robust.fit_mcd(
        table(spark, rows, "group int, x array<double>"), [0.01] * 3
    ).collect()
    assert len(estimates) == 2
    for row in estimates:
        cholesky_factor = np.array(
            [factor_row + [0] * (3 - len(factor_row)) for factor_row in row.factor]
        )
        assert row.mean == pytest.approx([10 * row.group, 0, 5], abs=0.15)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            covariance, rel=0.15, abs=0.15
        )


def test_outliers_are_detected_relative_to_their_group(spark):
    def make_shop_text(seed):
        return prose(seed, words=80 + seed % 90).replace(" ", " $")

    inliers = [document(i, prose(i, words=80 + i % 90)) for i in range(100)]
    inliers += [document(i, make_shop_text(i), source="shop") for i in range(100, 160)]
    inliers += [
        document(160, prose(160), source="tiny"),
        document(161, prose(161), "rare", "tiny"),
    ]
    duplicates = [document(i, make_shop_text(0)) for i in range(200, 500)]
    outliers = [
        document(500, make_shop_text(1), source="tiny"),
        document(501, prose(2).replace("a", "a" * 20)),
    ]
    results = apply_quality_rules(
        make_documents(spark, inliers + duplicates + outliers)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if row.kept) == list(range(162))


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(num_unique, num_repeated):
        return " ".join([*map(str, range(num_unique)), *["again"] * num_repeated])

    boundary_rows = [
        document(i, make_text(*counts))
        for i, counts in enumerate([(49, 0), (50, 0), (25, 25), (25, 26)])
    ]
    rows = boundary_rows + make_edge_case_rows()
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows))
    )
    should_pass = [False, True, True, False] + [
        reference_statistics(row[1])[0] >= 50 for row in make_edge_case_rows()
    ]
    expected = [
        (row[0], *reference_statistics(row[1]), not passes, None, passes)
        for row, passes in zip(rows, should_pass)
    ]
    assert collect_row_counts(
        result_df, "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
