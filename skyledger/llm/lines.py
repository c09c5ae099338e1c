"""Boilerplate removal: drop lines that occur on many distinct sites.

Lines are classified by distinct site count rather than total frequency, so a line repeated on only
one site is always kept. The implementation uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.frames import (
    content_hash,
    document_key,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from skyledger.operators import skew
from skyledger.operators.skew import broadcast_if_small, prepare_skew_join_lookup
from skyledger.sources.scratch import checkpoint

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 6

_WHITESPACE = " \t\v\f\r"


def remove_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = 8,
    sketch_bits: int = 10,
    spare_emptied: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    Texts are split on line feeds, and lines are compared by a 64-bit hash of their trimmed content.
    Blank lines are always kept, and retained lines keep their content and order. Adds the count
    ``removed_lines`` and the flag ``emptied``, which marks texts that lost lines and have only
    blank ones left, such as a text duplicated across enough sites. With ``spare_emptied``, these
    texts are flagged but left unchanged.

    Returns one row per input row, even with duplicate rows or null ids. Null and empty texts pass
    through unchanged. All null sites count as a single site. Runtime is linear in text length.
    Empty input produces empty output.
    """
    join_key = document_key(col(id_column), col(text_column))
    wrapped_df = wrap_rows(documents, key=join_key, site=content_hash(col(site_column)))
    text = col("row")[text_column]
    lines_df = materialize(
        explode_lines(wrapped_df.select("key", "site", text.alias("text"))), "lines"
    )
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites, sketch_bits)
    joined_df = wrapped_df.join(
        _collect_boilerplate_positions(lines_df, boilerplate_df), "key", "left"
    )
    boilerplate_positions = col("places")

    def drop_boilerplate_lines(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), boilerplate_positions
        )
        return array_join(transform(retained_positions, lambda pos: lines[pos]), "\n")

    # Passing the lines as a lambda argument splits the text only once. The explode_outer below
    # blocks predicate pushdown, so downstream filters do not re-evaluate the expression.
    cleaned_text = transform(array(split(text, "\n")), drop_boilerplate_lines)[0]
    cleaned_df = (
        joined_df.withColumn(
            "shortened", when(boilerplate_positions.isNotNull(), cleaned_text)
        )
        .withColumn("shortened", explode_outer(array("shortened")))
        .withColumn(
            "removed_lines", coalesce(array_size(boilerplate_positions), lit(0))
        )
        .withColumn(
            "emptied", _trim(col("shortened"), _WHITESPACE + "\n").eqNullSafe("")
        )
    )
    if spare_emptied:
        not_emptied = ~col("emptied")
        cleaned_df = cleaned_df.withColumns(
            {
                "shortened": when(not_emptied, col("shortened")),
                "removed_lines": when(not_emptied, col("removed_lines")).otherwise(0),
            }
        )
    updated_row = col("row").withField(text_column, coalesce("shortened", text))
    return unwrap_rows(
        cleaned_df.withColumn("row", updated_row), "removed_lines", "emptied"
    )


def without_boilerplate(
    documents: DataFrame,
    *,
    spare_emptied: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    **options,
) -> DataFrame:
    """Apply :func:`remove_boilerplate` and return only the input columns.

    Emptied rows are dropped, or passed through unchanged if ``spare_emptied`` is set.
    """
    wrapped_df = wrap_rows(
        documents, doc_id=col(id_column), text=col(text_column), source=col(site_column)
    )
    wrapped_df = wrapped_df.withColumn(
        "row", col("row").withField(text_column, lit(""))
    )
    cleaned_df = remove_boilerplate(wrapped_df, spare_emptied=spare_emptied, **options)
    if not spare_emptied:
        cleaned_df = cleaned_df.filter("NOT emptied")
    return unwrap_rows(
        cleaned_df.select(col("row").withField(text_column, col("text")).alias("row"))
    )


def explode_lines(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with its position (``place``) and hash."""
    lines_df = df.select(
        "*", posexplode_outer(split("text", "\n")).alias("place", "line")
    )
    line = _trim(col("line"), _WHITESPACE)
    return (
        lines_df.filter(line != "")
        .withColumn("line_hash", xxhash64(line))
        .drop("text", "line")
    )


def build_site_sketches(lines_df: DataFrame, sketch_bits: int) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct sites for each line.

    Sketches are partially aggregated within each task and then merged, so even the most common line
    shuffles only one sketch per task, regardless of its site count.
    """
    return lines_df.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites, with a ``sites`` count and an ``exact`` flag.

    Lines far from the threshold are classified by their sketch estimate. Borderline lines get an
    exact distinct count, and their cardinality is never far above the threshold.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    error_factor = (1 + 1.04 / 2 ** (sketch_bits / 2)) ** SKETCH_MARGIN_SIGMAS
    estimates_df = checkpoint(
        build_site_sketches(lines_df, sketch_bits)
        .select("line_hash", hll_sketch_estimate("sketch").alias("sites"))
        .filter(col("sites") >= min_sites / error_factor)
    )
    above_margin = col("sites") > min_sites * error_factor
    borderline_df = broadcast_if_small(
        estimates_df.filter(~above_margin).select("line_hash")
    )
    exact_df = (
        lines_df.join(borderline_df, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
        .filter(col("sites") >= min_sites)
    )
    return exact_df.unionByName(
        estimates_df.filter(above_margin).withColumn("exact", lit(False))
    )


def _collect_boilerplate_positions(
    lines_df: DataFrame, boilerplate_df: DataFrame
) -> DataFrame:
    """Aggregate each document's boilerplate positions into ``places``, broadcasting if small."""
    hashes_df = broadcast_if_small(boilerplate_df.select("line_hash"))
    positions_df = checkpoint(
        lines_df.join(hashes_df, "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
    total = positions_df.agg(F.sum(size("places"))).first()[0] or 0
    return (
        broadcast(positions_df)
        if total <= skew.MAX_BROADCAST_ROWS
        else prepare_skew_join_lookup(positions_df)
    )


def _trim(text: Column, characters: str) -> Column:
    return btrim(text, lit(characters))
