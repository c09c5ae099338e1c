"""Text statistics computed with built-in DataFrame functions only, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE = " \t\v\f\r"


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``STATISTICS`` of the full text, treating null as empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    All counts are exact and cost no more than sorting the words.
    """
    text = coalesce("text", lit(""))
    words, lines = col("words"), col("lines")
    tokenized_df = df.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE)) != ""
            ),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        }
    )
    starts = col("repeat_starts")
    # Count only the words that do not overlap the previous repeated n-gram.
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": aggregate(new_word_counts, lit(0), lambda acc, x: acc + x),
    }
    passthrough_columns = [name for name in df.columns if name != "text"]
    counts_struct = struct(
        *(counts[name].cast("long").alias(name) for name in STATISTICS)
    )
    counts_df = _with_repeat_starts(tokenized_df).select(
        *passthrough_columns, counts_struct.alias("counts")
    )
    # The generator prevents downstream filters from being pushed down into the array expressions.
    return counts_df.select(*passthrough_columns, inline_outer(array("counts")))


def _with_repeat_starts(tokenized_df: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the start positions of n-grams that occur more than once in ``words``.

    Integers sort fastest, so each n-gram is packed into one, with its hash in the high bits and its
    position in the low bits. Only candidates that share a hash are compared by text. Each array is
    stored in its own column so that it is evaluated once per row rather than once per element.
    """
    words = col("words")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicates(sorted_column: str, key_fn) -> Column:
        def matches_adjacent(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_column, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(element) == prev_key) | (key_fn(element) == next_key)

        return F.filter(sorted_column, matches_adjacent)

    def get_hash_bits(packed: Column) -> Column:
        return packed.bitwiseAND(-1 << 32)

    def unpack_ngram(packed: Column) -> Column:
        start = (packed - get_hash_bits(packed)).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    placeholders = array_repeat(lit(0), size(words) - WINDOW_WORDS + 1)
    packed_ngrams = transform(
        placeholders, lambda _, i: get_hash_bits(xxhash64(*get_ngram(i))).bitwiseOR(i)
    )
    candidates = transform(find_duplicates("hashed", get_hash_bits), unpack_ngram)
    duplicates = find_duplicates("suspects", lambda candidate: candidate["text"])
    return (
        tokenized_df.withColumn("hashed", sort_array(packed_ngrams))
        .withColumn("suspects", sort_array(candidates))
        .withColumn("repeat_starts", sort_array(duplicates["start"]))
    )
