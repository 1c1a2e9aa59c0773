import random
import re

import pytest

from tests.llm.corpus import (
    to_multiset,
    lower,
    pages,
    get_executed_plan,
    with_conflicting_columns,
)
from tidemill.llm.queries import URL_RULES
from tidemill.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tidemill.operators.frames import create_small_df

URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://.net/",
    "http://a.net./",
    "http://a.net?x=/en/",
    "http://a.net:80/",
    "http://planet/",
    "HTTP://WWW.Example.NET/en/page#/de/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://İ.Ä.example.com/de/\nx?y",
    "http://example.com/x/http://example.com/de/",
    "https://a.b.c.d.e.f.g.org/fr/a/b/c/d/e/f/g",
    "http://" + "a." * 50_000 + "org/fr" + "/x" * 50_000,
]


def expected_verdict_row(page_id, url, rules, default="allow"):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (
            len(rule_host + path_prefix),
            len(rule_host),
            verdict == "block",
            rule_host + path_prefix,
            verdict,
        )
        for rule_host, path_prefix, verdict in (
            (lower(h), p or "", v) for h, p, v in rules
        )
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    return (
        page_id,
        url,
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, default)),
    )


def test_handles_edge_case_urls_null_ids_duplicates_and_extra_columns(
    spark, either_join
):
    rows = [
        *enumerate(URLS),
        (None, URLS[5]),
        (None, None),
        (None, None),
        *[(11, URLS[11])] * 2,
    ]
    pages_df = with_conflicting_columns(pages(spark, [(*row, None) for row in rows]))
    result_df = apply_url_rules(
        pages_df, create_small_df(spark, URL_RULES, RULES_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        expected_verdict_row(*row, URL_RULES) for row in rows
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_resolves_hash_prefix_collisions_with_full_digest(spark, either_join):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "C"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    rules += [("b.a", None, "allow"), ("ab", "/x", "allow"), ("ab", "/x", "block")]
    rows = [
        (n, f"http://{generate_host()}{generate_path() if n % 9 else ''}", "")
        for n in range(500)
    ]
    rules_df = create_small_df(spark, rules, RULES_SCHEMA)
    result_df = apply_url_rules(
        pages(spark, rows), rules_df, default="block", prefix_bytes=1
    )
    assert to_multiset(result_df) == to_multiset(
        expected_verdict_row(*row[:2], rules, "block") for row in rows
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), create_small_df(spark, URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    single_page_df = pages(spark, [(1, "http://a.net/", "")])
    assert apply_url_rules(
        single_page_df, create_small_df(spark, [], RULES_SCHEMA)
    ).first()[-2:] == (None, "allow")
    with pytest.raises(ValueError, match="2 rules"):
        apply_url_rules(
            single_page_df,
            create_small_df(
                spark, [(None, "/", "block"), ("a", "/", "maybe")], RULES_SCHEMA
            ),
        )
