import random
import re

import pytest

from shelfpulse.llm import url_filter
from shelfpulse.llm.rows import MAX_LOOKUP_ROWS_SETTING
from shelfpulse.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows, group_limit, collect_rows
from tests.llm import corpora
from tests.llm.corpora import PAGES_SCHEMA, make_df, setting

RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/x#/",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.net/es/",
    "http://É.net/fr/\n",
    "http://x.org/?next=http://x.net/es/",
    "://net/es",
    "http://" + "a." * 50_000 + "net/fr/" + "b/" * 50_000,
]


def brute_force_match_url(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), len(h), v, h + p)
        for v, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("limit", [100_000, 40])
def test_colliding_prefixes_and_hot_urls_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_BYTES", limit)
    rng = random.Random(4)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def generate_path():
        return (
            "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))
            if rng.random() < 0.95
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    urls = (
        [f"http://{generate_host()}{generate_path()}" for _ in range(600)]
        + ["http://a.b/x/"] * 300
        + EDGE_CASE_URLS
    )
    with group_limit(spark, limit), setting(spark, MAX_LOOKUP_ROWS_SETTING, limit):
        pages_df = make_df(spark, [(url,) for url in urls], "url string")
        rules_df = make_df(spark, rules, RULES_SCHEMA)
        rows = collect_rows(
            apply_url_rules(pages_df, rules_df, "block", prefix_bytes=1)
        )
    assert_same_rows(rows, [brute_force_match_url(url, rules) for url in urls])


def test_handles_edge_case_rules_and_column_name_collisions(spark):
    rules = [
        ("block", "A.org", None),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("?", "org", "/"),
    ]
    pages_df = corpora.add_colliding_columns(
        make_df(spark, [(1, "x://a.org"), (2, "x://b.org/"), (3,)], PAGES_SCHEMA),
        "Host",
        "verdict",
    )
    rows = corpora.assert_colliding_columns_preserved(
        apply_url_rules(pages_df, make_df(spark, rules * 2, RULES_SCHEMA))
    )
    verdicts = {row.page_id: (row.rule, row.verdict) for row in rows}
    assert len(rows) == 3 and verdicts == {
        1: ("a.org", "block"),
        2: (None, "allow"),
        3: (None, "allow"),
    }
