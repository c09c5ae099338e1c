"""A logistic regression classifier for text quality, trained on labelled documents."""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from skyledger.llm.frames import bounded_sample
from skyledger.sources.scratch import checkpoint

# ASCII character classes. All other bytes fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\<>[]{}=_",
    "#*$%&@^~+`",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_BUCKETS = 256
_EXAMPLE_BATCH_SIZE = 1_000

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_BUCKETS + 5


def extract_features(text: bytes | None) -> np.ndarray:
    """Extract a length-normalized feature vector from an entire text.

    Features are the relative frequencies of character-class bigrams, word hash buckets, consecutive
    duplicate words, duplicate words overall, and duplicate word trigrams. A square root transform
    stabilizes their variance. The reciprocal of the word count captures the granularity of these
    frequencies, and the last feature is the constant 1 for the intercept.
    """
    text = text or b""
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_counts = np.bincount(
        class_ids[:-1] * _NUM_CHAR_CLASSES + class_ids[1:],
        minlength=_NUM_CHAR_CLASSES**2,
    )
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    bucket_counts = np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
    trigrams = word_hashes[:-2] << 30 ^ word_hashes[1:-1] << 15 ^ word_hashes[2:]
    repeat_counts = [
        np.count_nonzero(a[1:] == a[:-1])
        for a in (word_hashes, np.sort(word_hashes), np.sort(trigrams))
    ]
    word_features = np.concatenate([bucket_counts, repeat_counts, [1]]) / max(
        len(word_hashes), 1
    )
    return np.sqrt(
        np.concatenate([bigram_counts / max(len(text), 1), word_features, [1.0]])
    )


@dataclass(frozen=True)
class TextModel:
    """Model weights for :func:`extract_features` and the positive rate of the training set."""

    weights: np.ndarray
    base_rate: float

    def log_odds(self, text: Column) -> Column:
        """Return the log odds that a text is high quality."""
        weights = self.weights

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [extract_features(text.as_py()) @ weights for text in texts],
                pa.float64(),
            )

        return score_texts(text.cast("binary"))


def train_text_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    l2_penalty: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> TextModel:
    """Train the model on at most ``max_examples`` labelled documents, sampled by id hash.

    Labels are 1 for high quality and 0 for low quality; other labels and null ids are ignored.
    Documents are deduplicated by id, using the mean label and the minimum text. With fewer than two
    distinct labels in the sample, the model predicts a probability of 0.5 for every text.
    """
    doc_id = col(id_column).alias("id")
    texts = documents.select(doc_id, col(text_column).cast("binary").alias("text"))
    valid_labels = checkpoint(
        labels.select(doc_id, col(label_column).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = bounded_sample(
        valid_labels, "id", max_examples, valid_labels.count()
    )

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        rows = (extract_features(text.as_py()).astype(np.float32) for text in texts)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(featurize(F.min("text")).alias("features"))
        .toArrow()
    )
    order = np.argsort(examples["id"].to_numpy())
    targets = examples["label"].to_numpy()[order]
    if len(set(targets)) < 2:
        return TextModel(np.zeros(NUM_FEATURES), 0.5)
    rows = (np.frombuffer(examples["features"][i].as_py(), np.float32) for i in order)
    features = np.fromiter(rows, (np.float32, NUM_FEATURES), len(order))
    return TextModel(fit_logistic(features, targets, l2_penalty), float(targets.mean()))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using the damped Newton method.

    The last column is the intercept, which is effectively unregularized.
    """
    feature_batches = np.array_split(features, len(features) // _EXAMPLE_BATCH_SIZE + 1)
    training_batches = list(
        zip(feature_batches, np.array_split(targets, len(feature_batches)))
    )
    penalties = np.append(np.full(features.shape[1] - 1, l2_penalty), 1e-6)

    def compute_loss(weights: np.ndarray) -> float:
        logits = np.concatenate([batch @ weights for batch in feature_batches])
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    while True:
        gradient = penalties * weights
        hessian = np.diag(penalties)
        for batch, batch_targets in training_batches:
            probabilities = (1 + np.tanh(batch @ weights / 2)) / 2
            weighted_batch = (
                batch * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            gradient += (probabilities - batch_targets) @ batch
            hessian += weighted_batch.T @ weighted_batch
        # Avoid ``solve``: OpenBLAS's threaded LU can hang in a process that has forked a JVM.
        step = np.linalg.lstsq(hessian, gradient)[0]
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-4:
            return weights
