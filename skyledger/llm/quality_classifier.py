"""Classify document quality by combining a text score with host- and path-level priors.

Quality varies across hosts and across paths within a host. This is modelled as a beta-binomial
hierarchy: each host's rate of high-quality documents is drawn around the global rate, and each
path's rate around its host's. The global rate and both prior strengths are estimated from the corpus
by empirical Bayes, so small sites shrink towards their parent while large sites are dominated by
their own data. The path rate is then used as the prior and updated with the document's own evidence.

Only sums by path and host are needed. Tasks pre-aggregate these, so sites can be any size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    when,
)

from skyledger.llm.frames import (
    content_hash,
    document_key,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from skyledger.llm.text_model import TextModel
from skyledger.llm.urls import url_host, url_path
from skyledger.operators.skew import broadcast_if_small, prepare_skew_join_lookup
from skyledger.sources.scratch import checkpoint

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6

# Clamp site priors to [p, 1 - p] so that strong text evidence can always override them.
_MIN_PRIOR_PROBABILITY = 0.02


def url_site(url: Column) -> dict[str, Column]:
    """Extract the ``host`` and ``path`` (top-level directory) arguments from a URL column."""
    return {"host": url_host(url), "path": regexp_extract(url_path(url), "^/[^/]*/", 0)}


def classify_quality(
    documents: DataFrame,
    model: TextModel,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, four quality probabilities and a ``kept`` flag for each row.

    ``text_score`` uses only the document's full text. ``host_score`` and ``path_score`` use the
    other documents on the same host and path. ``score`` combines them, and the document is kept if
    it is at least ``threshold``.

    Each input row produces one output row, regardless of its id. Duplicate texts within a path get
    the same result and count once towards the site. Null, empty or blank text scores 0, is rejected
    and is excluded from site statistics. A null host or path is treated as a regular value. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = _score_documents(
        documents, model, host, path, threshold, id_column, text_column
    )
    score_columns = ("text_score", "host_score", "path_score", "score", "kept")
    return scored.select(col("key.id").alias("doc_id"), *score_columns)


def filter_by_quality(
    documents: DataFrame,
    model: TextModel,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`classify_quality`, preserving all input columns."""
    scored = _score_documents(
        documents, model, host, path, threshold, id_column, text_column
    )
    rejected_keys = broadcast_if_small(
        scored.filter("NOT kept").select("key").distinct()
    )
    keyed_rows = wrap_rows(
        documents, key=document_key(col(id_column), col(text_column), host, path)
    )
    return unwrap_rows(keyed_rows.join(rejected_keys, "key", "left_anti"))


def with_site_scores(scored: DataFrame) -> DataFrame:
    """Add ``host_score`` and ``path_score``, computed from the ``text_score`` of each ``content``.

    Both are posterior means that treat text scores as soft labels. They are leave-one-out
    estimates, because a row's own evidence is applied afterwards.
    """
    soft_label = col("text_score")
    distinct_scores = (
        scored.select("host", "path", "content", "text_score").dropna().distinct()
    )
    path_stats = checkpoint(
        distinct_scores.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_rows"),
            F.sum(soft_label).alias("path_good"),
            F.sum(soft_label * soft_label).alias("squares"),
        )
    )
    host_stats = checkpoint(
        path_stats.groupBy("host").agg(
            F.sum("path_rows").alias("host_rows"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("squares"),
            count("*").alias("paths"),
            expr("sum(path_good * path_good / path_rows)").alias("path_squares"),
            expr("sum(path_rows * path_rows)").alias("path_pairs"),
        )
    )
    global_rate, host_strength, path_strength = estimate_priors(host_stats)
    site_stats = path_stats.drop("squares").join(
        prepare_skew_join_lookup(host_stats.select("host", "host_rows", "host_good")),
        "host",
    )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        label_sum = coalesce(f"{level}_good", lit(0.0)) - coalesce(soft_label, lit(0.0))
        row_count = coalesce(f"{level}_rows", lit(0.0)) - soft_label.isNotNull().cast(
            "int"
        )
        return (strength * prior + label_sum) / (strength + row_count)

    return (
        scored.join(broadcast_if_small(site_stats), ["host", "path"], "left")
        .withColumn(
            "host_score", posterior_mean("host", lit(global_rate), host_strength)
        )
        .withColumn(
            "path_score", posterior_mean("path", col("host_score"), path_strength)
        )
        .select(*scored.columns, "host_score", "path_score")
    )


def estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths (as document pseudo-counts).

    The variances between hosts and between paths within a host come from an unbalanced nested
    ANOVA. A level with no variance beyond sampling noise gets the maximum prior strength.
    """
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_rows) AS rows",
        "sum(host_good) AS good",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(host_good * host_good / host_rows) AS host_squares",
        "sum(path_pairs / host_rows) AS pairs_by_host",
        "sum(path_pairs) / sum(host_rows) AS path_pairs",
        "sum(host_rows * host_rows) / sum(host_rows) AS host_pairs",
    ).first()
    if not totals.hosts:
        return 0.5, MAX_STRENGTH, MAX_STRENGTH

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0) / weight if weight > 1e-9 * totals.rows else 0.0

    global_rate = totals.good / totals.rows
    within_var = estimate_variance(
        totals.squares - totals.path_squares, totals.rows - totals.paths
    )
    if totals.rows == totals.paths:
        # With one document per path, path variance is indistinguishable from sampling noise.
        within_var = estimate_variance(
            totals.squares - totals.host_squares, totals.rows - totals.hosts
        )
    if totals.rows == totals.hosts:
        return global_rate, MAX_STRENGTH, MAX_STRENGTH
    path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * within_var,
        totals.rows - totals.pairs_by_host,
    )
    sampling_noise = (totals.hosts - 1) * within_var + (
        totals.pairs_by_host - totals.path_pairs
    ) * path_var
    host_var = estimate_variance(
        totals.host_squares - totals.good * global_rate - sampling_noise,
        totals.rows - totals.host_pairs,
    )
    total_var = global_rate * (1 - global_rate)
    return (
        global_rate,
        _prior_strength(total_var, host_var),
        _prior_strength(total_var - host_var, path_var),
    )


def _prior_strength(total_var: float, between_var: float) -> float:
    """Return the clamped beta prior strength implied by the total and between-group variances."""
    return (
        min(max(total_var / between_var - 1, MIN_STRENGTH), MAX_STRENGTH)
        if between_var
        else MAX_STRENGTH
    )


def _score_documents(
    documents: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    text = col(text_column)
    scored = documents.select(
        document_key(col(id_column), text, host, path).alias("key"),
        content_hash(host).alias("host"),
        content_hash(path).alias("path"),
        when(text.rlike(r"\S"), model.log_odds(text)).alias("log_odds"),
    )
    scored = materialize(scored, "scores").withColumns(
        {"content": col("key.content"), "text_score": _sigmoid(col("log_odds"))}
    )
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    prior = least(
        greatest("path_score", lit(_MIN_PRIOR_PROBABILITY)),
        lit(1 - _MIN_PRIOR_PROBABILITY),
    )
    score = _sigmoid(log_likelihood_ratio + log(prior / (1 - prior)))
    return with_site_scores(scored).withColumns(
        {
            "text_score": coalesce("text_score", lit(0.0)),
            "score": coalesce(score, lit(0.0)),
            "kept": coalesce(score >= threshold, lit(False)),
        }
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
