"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
The out-of-place distance sums the differences between each n-gram's rank in a document profile and
its rank in a language profile. N-grams have one to three characters and are taken from lowercased,
space-padded words. Each is encoded losslessly as three 21-bit code points packed into one integer.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from skyledger.llm.frames import unwrap_rows, wrap_rows

UNDETERMINED = "und"

# Profiles are broadcast, so the total number of n-grams across all languages is capped.
MAX_PROFILE_ENTRIES = 2_000_000

_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE_CODE_POINT = ord(" ")
_CHARACTERS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Profiles:
    """Inverted index of profiles: ascending ``grams``, each with a ``language`` and ``rank``."""

    names: list[str]
    length: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance.

        An n-gram missing from a language's profile gets the maximum penalty of ``length``.
        """
        starts = np.searchsorted(self.grams, profile)
        hit_counts = np.searchsorted(self.grams, profile, side="right") - starts
        doc_rank = np.repeat(np.arange(len(profile)), hit_counts)
        postings = (
            np.arange(len(doc_rank))
            + (starts - hit_counts.cumsum() + hit_counts)[doc_rank]
        )
        similarity = np.maximum(self.length - np.abs(self.rank[postings] - doc_rank), 0)
        scores = np.bincount(self.language[postings], similarity, len(self.names))
        best_index = scores.argmax()
        return self.names[best_index], scores[best_index] / (self.length * len(profile))


def train_profiles(
    documents: DataFrame,
    *,
    length: int = 1_000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> Profiles:
    """Build profiles from the ``length`` most frequent n-grams in each language's full texts.

    Rows with a null text or language are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by code point. N-grams are pre-aggregated within each task, so only
    counts are shuffled.
    """
    letters_broadcast = documents.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, text in _concat_texts_by_language(batches):
            grams, counts = count_ngrams(text, letters_broadcast.value)
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(grams))
            yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})

    labelled_df = documents.select(
        col(lang_column).cast("string").alias("lang"),
        col(text_column).cast("binary").alias("text"),
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    entries = (
        labelled_df.dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", row_number().over(frequency_window).alias("place"))
        .filter(col("place") <= length)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError("too many languages for profiles of this length")
    names, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    rank = entries["place"].to_numpy() - 1
    return Profiles(
        names.tolist(), length, entries["gram"].to_numpy(), language_ids, rank
    )


def identify_languages(
    documents: DataFrame,
    profiles: Profiles,
    *,
    length: int = 300,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] from each full text's top ``length`` n-grams.

    Uses only the text column, needs no shuffle and returns one row per input row. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty. Ties
    go to the language whose name sorts first. Empty input produces empty output.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (vars(profiles), _build_letter_table())
    )
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        model = Profiles(**broadcast.value[0])
        letters = broadcast.value[1]
        predictions = []
        for raw_text in texts:
            text = (raw_text.as_py() or b"").decode(errors="replace")
            if model.names and any(map(str.isalpha, text)):
                grams, counts = count_ngrams(text, letters)
                predictions.append(
                    model.nearest(grams[np.argsort(-counts, kind="stable")[:length]])
                )
            else:
                predictions.append((UNDETERMINED, 0.0))
        return pa.array(predictions, result_type)

    scored_df = wrap_rows(
        documents, found=predict_language(col(text_column).cast("binary"))
    )
    return unwrap_rows(scored_df.select("row", "found.*"), "lang_pred", "score")


def count_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, with their counts.

    Only trigrams are sorted. Bigram and unigram counts are aggregated from trigram prefixes.
    """
    trigrams, trigram_counts = _count_trigrams(f" {text}  ", letters)
    bigrams, bigram_counts = _aggregate_prefix_counts(trigrams, trigram_counts)
    unigrams, unigram_counts = _aggregate_prefix_counts(bigrams, bigram_counts)
    within_word = np.concatenate(
        [
            unigrams != _SPACE_CODE_POINT,
            bigrams != (_SPACE_CODE_POINT << _CODE_POINT_BITS | _SPACE_CODE_POINT),
            trigrams >> _CODE_POINT_BITS & _CODE_POINT_MASK != _SPACE_CODE_POINT,
        ]
    )
    grams = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return grams[within_word], counts[within_word]


def _count_trigrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count character trigrams, recursively splitting large texts to bound memory usage."""
    if len(text) <= 2 * _CHARACTERS_AT_ONCE:
        codes = letters[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(np.int64)
        trigrams = (
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )
        return np.unique(trigrams, return_counts=True)
    halves = text[: len(text) // 2 + 2], text[len(text) // 2 :]
    grams, counts = map(
        np.concatenate, zip(*(_count_trigrams(half, letters) for half in halves))
    )
    unique_grams, inverse_indices = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse_indices, counts).astype(np.int64)


def _aggregate_prefix_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = grams >> _CODE_POINT_BITS
    starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    return prefixes[starts], np.add.reduceat(counts, starts)


def _concat_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str]]:
    """Yield concatenated texts per language, flushing the buffer when it reaches its size limit."""
    buffer: dict[str, list[str]] = {}
    buffered_chars = 0
    for batch in batches:
        for lang, raw_text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = raw_text.as_py().decode(errors="replace")
            buffer.setdefault(lang, []).append(text)
            buffered_chars += len(text) + 1
            if buffered_chars >= _CHARACTERS_AT_ONCE:
                yield from ((lang, " ".join(texts)) for lang, texts in buffer.items())
                buffer, buffered_chars = {}, 0
    yield from ((lang, " ".join(texts)) for lang, texts in buffer.items())


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
