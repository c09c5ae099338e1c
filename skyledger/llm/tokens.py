"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import functools
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes that its alphabet maps to themselves.
# The atomic group does not affect matches; it keeps common cases out of the backtracking engine.
_BYTE_LEVEL_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine fails on a run of a million characters of the same class.
_MAX_FAST_PATH_LENGTH = 500_000


def get_default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(path: str) -> tuple[str, dict[bytes, int] | None]:
    """Load a tokenizer file as plain, broadcastable values for :func:`make_encoder`."""
    definition = Path(path).read_text(encoding="utf-8")
    return definition, _extract_merge_ranks(definition)


def make_encoder(
    definition: str, merge_ranks: dict[bytes, int] | None
) -> Callable[[str], np.ndarray]:
    """Return a function that encodes an entire text as token ids without adding special tokens.

    The ids always match those from ``tokenizers``. For plain byte-level BPE, tiktoken produces the
    same ids four times as fast, so it is used unless the text is very long or contains a special
    token.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    fast_encoder = merge_ranks and tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=merge_ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray:
        if (
            fast_encoder
            and len(text) <= _MAX_FAST_PATH_LENGTH
            and not any(token in text for token in special_tokens)
        ):
            return fast_encoder.encode_to_numpy(text, disallowed_special=()).astype(
                ID_TYPE, copy=False
            )
        encoded = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, ID_TYPE)

    return encode


@functools.lru_cache(maxsize=2)
def _extract_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Return ranks by token bytes for plain byte-level BPE with ids in merge order, else None."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin_1 = dict(enumerate(non_printable_bytes, start=256))
    special_tokens = {token["content"] for token in config["added_tokens"]}
    return {
        token.translate(to_latin_1).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
