import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import urls
from skyledger.llm.plans import URL_RULES
from skyledger.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from tests.building import collect_row_counts
from tests.inspecting import get_executed_plan
from tests.llm.building import table, with_conflicting_columns

LONG_PATH = "/en/1" + "/x" * 100_000

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/7?q=/en/#x",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/1234",
        "example.org",
        "/en/1234",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/es", "example.org", "/es", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?/es/", "example.org", "", None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", BLOCK),
    (
        "http://example.org" + LONG_PATH,
        "example.org",
        LONG_PATH,
        "example.org/en/1",
        BLOCK,
    ),
    ("example.com/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("ab/", max_size=4).map("/".__add__)


def test_parses_urls_and_applies_rules_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in CASES] * 2, "url string")
    )
    result_df = apply_url_rules(pages_df, URL_RULES)
    assert collect_row_counts(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == dict.fromkeys(CASES, 2)
    assert set(collect_row_counts(result_df, "found", "row")) == {("extra", "extra")}
    assert "Exchange" not in get_executed_plan(result_df)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths)),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    matching_rules.sort(
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    expected = (
        (matching_rules[-1].verdict, matching_rules[-1].host + matching_rules[-1].path)
        if matching_rules
        else None
    )
    longest_match = urls.find_longest_match(urls.build_trie(rules), host, path)
    assert (longest_match and longest_match[2:]) == expected


def test_splitting_rules_across_tries_preserves_verdicts(spark, monkeypatch):
    monkeypatch.setattr(urls, "MAX_TRIE_CHARACTERS", 16)
    result_df = apply_url_rules(
        table(spark, [case[:1] for case in CASES], "url string"), URL_RULES[::-1]
    )
    assert collect_row_counts(result_df) == dict.fromkeys(CASES, 1)


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [("http://a.org/",)], "url string")
    assert apply_url_rules(pages_df, [], default=BLOCK).first().verdict == BLOCK
    assert apply_url_rules(pages_df.limit(0), URL_RULES).collect() == []


@pytest.mark.parametrize(
    "rule", [Rule("maybe", "org"), Rule(ALLOW, "org", "es"), Rule(ALLOW, "")]
)
def test_malformed_rule_raises_value_error(rule):
    with pytest.raises(ValueError):
        urls.build_trie([rule])
