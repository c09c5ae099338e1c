"""Reject documents whose statistics are outliers for their language and source.

Fixed thresholds only suit one language and type of text. Instead, a robust mean and covariance are
estimated per language and source, and each document is scored by its Mahalanobis distance.
Only DataFrame functions are used; texts are read once and never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from skyledger.llm.frames import content_hash, materialize
from skyledger.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from skyledger.llm.text_statistics import STATISTICS, with_statistics
from skyledger.operators.skew import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each feature expression (transformed to be roughly symmetric) to its resolution: a difference
# too small to matter even in a group with almost no variance. The smoothing constants in the
# denominators keep a single symbol or duplicate line from making a short text an outlier.
FEATURE_RESOLUTIONS = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / (word_chars + 100))": 0.02,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.09,
    "sqrt(n_repeat_words / (n_words + 50))": 0.08,
}


def apply_quality_rules(
    documents: DataFrame,
    *,
    false_positive_rate: float = 1e-10,
    support: float = 0.6,
    min_group_size: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in
    repeated windows. Such texts get a null distance and are excluded from fitting. Other texts are
    kept unless the tail probability of their distance under a multivariate normal is below
    ``false_positive_rate``. Texts are deduplicated before fitting so that heavy duplication cannot
    bias the estimates.

    A (language, source) group with fewer than ``min_group_size`` texts falls back to its language,
    then to the whole corpus. If the corpus is also too small, the distance is null and only the
    base rules apply.

    Each input row produces one output row, regardless of its id. Null text is treated as empty. A
    null language or source is treated as a regular value. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    lang = col(lang_column)
    source = col(source_column)
    text = col(text_column)
    texts = documents.select(
        col(id_column).alias("doc_id"),
        text.alias("text"),
        xxhash64(text).alias("content"),
        array(content_hash(lang, source), content_hash(lang), lit(0)).alias("groups"),
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    stats = materialize(with_statistics(texts), "statistics").withColumn(
        "base_failed", base_failed
    )
    stats = stats.withColumn(
        "x", when(~base_failed, array(*map(expr, FEATURE_RESOLUTIONS)))
    )

    candidates = stats.filter(~base_failed)
    members = candidates.select(
        explode("groups").alias("group"), "content", "x"
    ).distinct()
    members = materialize(members, "members")
    reference_groups = broadcast_if_small(
        _select_reference_groups(candidates, members, min_group_size)
    )
    points = materialize(
        members.join(reference_groups, "group", "left_semi").drop("content"), "points"
    )
    estimates = fit_mcd(points, list(FEATURE_RESOLUTIONS.values()), support)

    num_features = len(FEATURE_RESOLUTIONS)
    reference_estimates = broadcast_if_small(
        reference_groups.join(estimates, "group"), weight=num_features**2
    )
    distances = with_mahalanobis_distance(
        stats.join(reference_estimates, "groups", "left"), num_features
    )
    is_outlier = col("distance_squared") > chi_square_quantile(
        num_features, 1 - false_positive_rate
    )
    return distances.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        sqrt("distance_squared").alias("distance"),
        (~base_failed & ~is_outlier.eqNullSafe(True)).alias("kept"),
    )


def _select_reference_groups(
    candidates: DataFrame, members: DataFrame, min_group_size: int
) -> DataFrame:
    """Select the most specific sufficiently large ``group`` in each ``groups`` hierarchy."""
    eligible_groups = (
        members.groupBy("group").count().filter(col("count") >= min_group_size)
    )
    hierarchies = candidates.select("groups").distinct()
    levels = hierarchies.select("groups", posexplode("groups").alias("level", "group"))
    most_specific_group = min_by("group", "level").alias("group")
    return (
        levels.join(eligible_groups, "group").groupBy("groups").agg(most_specific_group)
    )
