"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.frames import unwrap_rows, wrap_rows
from skyledger.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# Maximum total rule length per broadcast trie, enough for about 250,000 typical rules.
MAX_TRIE_CHARACTERS = 6_000_000

# Fields of a rule match in precedence order, so the greatest struct is the best match.
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The matching rule with the longest combined host and path takes precedence. Ties prefer the
    longer host, then block rules. If no rule matches, ``rule`` is null and the verdict is
    ``default``. No shuffle is required. Rule lists too large for one trie are applied in multiple
    passes, with a checkpoint between passes.

    Returns one row per input row, including duplicates. A URL that is null, empty or missing
    ``://`` has an empty host and path and matches no rule. Ports and usernames are treated as part
    of the host. URL length is unlimited. Empty input produces an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"unknown verdict {default!r}")
    url = col(url_column)
    df = wrap_rows(pages, host=url_host(url), path=url_path(url), best=lit(None))
    broadcast_trie = None
    for rule_batch in _batch_rules(rules):
        if broadcast_trie:
            df = checkpoint(df)
            broadcast_trie.unpersist()
        broadcast_trie = pages.sparkSession.sparkContext.broadcast(
            build_trie(rule_batch)
        )
        df = df.withColumn("best", greatest("best", _match_rule(broadcast_trie)))
    verdict = coalesce("best.verdict", lit(default))
    result_df = df.withColumns({"rule": col("best.rule"), "verdict": verdict})
    return unwrap_rows(result_df, "host", "path", "rule", "verdict")


def build_trie(rules: Iterable[Rule]) -> tuple[dict, dict]:
    """Build a trie as two flat dicts over node ids, so it can be pickled regardless of depth.

    The first maps a node and an edge label to the child node. An edge label is either a host label
    or a path segment, whose trailing slash prevents collisions between the two. The second holds
    the rules that end at each node, keyed by the length and text of the path after its last slash.
    """
    transitions: dict[tuple[int, str], int] = {}
    rules_by_node: dict[int, dict[int, dict[str, tuple]]] = {}
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"malformed rule {(verdict, host, path)}")
        host = host.encode().lower().decode()
        *segments, segment_prefix = path.split("/")
        node = 0
        for edge_label in [
            *reversed(host.split(".")),
            *(segment + "/" for segment in segments),
        ]:
            node = transitions.setdefault((node, edge_label), len(transitions) + 1)
        entry = (len(host + path), len(host), verdict, host + path)
        rules_by_prefix = rules_by_node.setdefault(node, {}).setdefault(
            len(segment_prefix), {}
        )
        rules_by_prefix[segment_prefix] = max(
            entry, rules_by_prefix.get(segment_prefix, ())
        )
    return transitions, rules_by_node


def find_longest_match(trie: tuple[dict, dict], host: str, path: str) -> tuple | None:
    """Return the length, host length, verdict and text of the best matching rule, or None."""
    transitions, rules_by_node = trie
    segments = path.split("/")
    best_match, host_node = (), 0
    for label in reversed(host.split(".")):
        node = host_node = transitions.get((host_node, label))
        if host_node is None:
            break
        for segment in segments:
            for length, rules_by_prefix in rules_by_node.get(node, {}).items():
                best_match = max(best_match, rules_by_prefix.get(segment[:length], ()))
            node = transitions.get((node, segment + "/"))
            if node is None:
                break
    return best_match or None


def _batch_rules(rules: Iterable[Rule]) -> Iterator[list[Rule]]:
    batch, num_chars = [], 0
    for rule in map(Rule._make, rules):
        length = len(rule.host + rule.path)
        if batch and num_chars + length > MAX_TRIE_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
        batch.append(rule)
        num_chars += length
    yield batch


def _match_rule(broadcast_trie: Broadcast) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                find_longest_match(broadcast_trie.value, *url) or (0, 0, None, None)
                for url in urls
            ],
            _MATCH_TYPE,
        )

    return match_urls(make_valid_utf8("host"), make_valid_utf8("path"))
