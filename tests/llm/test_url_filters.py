from random import Random

import pytest
from pyspark.sql import functions as F

from spinmart.llm import url_filters
from spinmart.llm.url_filters import (
    RULE_SCHEMA,
    canonicalize_url,
    apply_url_rules,
    url_verdicts,
)
from tests.llm.support import values, write_table
from tests.support import (
    assert_same_rows,
    create_local_df,
    collect_sorted_rows,
    run_sql,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://NET/",
    "http://planet/",
    "http://a.Example.NET/en/?q=/x#y",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:80/de/",
    "http://example.net./de/",
    "http://É..example.com/de/\nmore",
    "http://a.org?next=http://b.net/",
    "http://" + "a." * 20_000 + "org/fr/" + "b/" * 20_000,
]


def test_edge_case_and_sample_urls_match_reference_sql(spark, tmp_path, data_root):
    pages_df = create_local_df(
        spark,
        "page_id bigint, url string",
        [*enumerate(EDGE_CASE_URLS), (None, None)] * 2,
    )
    for data_dir in (
        write_table(tmp_path, "pages", pages_df),
        str(data_root / "sf0.01"),
    ):
        expected = run_sql(data_dir, url_filters.URL_VERDICTS_SQL)
        assert_same_rows(url_verdicts(spark, data_dir), expected)


@pytest.mark.parametrize("short_hashes_clash", [False, True])
def test_large_rule_list_matches_brute_force(
    spark, without_broadcasts, monkeypatch, short_hashes_clash
):
    if short_hashes_clash:
        one_bit_hash = F.expr("hash(digest) & 1 AS short_hash")
        monkeypatch.setattr(url_filters, "_short_hash", lambda: one_bit_hash)
    rng = Random(1)

    def generate_site(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_length)))[
                : rng.randint(0, max_length + 1)
            ],
        )

    rules = [(*generate_site(3), rng.choice(["allow", "block"])) for _ in range(80)]
    sites = [generate_site(4) for _ in range(500)]

    def find_best_match(host, path):
        matches = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[3:] if matches else (None, "review")

    urls_df = create_local_df(
        spark, "url string", [(f"http://{host}{path}",) for host, path in sites]
    )
    verdicts_df = apply_url_rules(
        urls_df, create_local_df(spark, RULE_SCHEMA, rules), default="review"
    )
    assert_same_rows(
        verdicts_df.drop("url"), [(*site, *find_best_match(*site)) for site in sites]
    )


def test_canonicalizes_urls(spark):
    changed = {
        " HTTP://kim:x@y@..Ex%61mple..COM.:8080": "http://example.com/",
        "http://example.com//en/../%64e/./a\tb/..?%41/../": "http://example.com/de/?%41/../",
        "http://example.com\\@other.org/%2e%2E/../de/.": "http://example.com/de/",
        "http://[::1]:80/a": "http://[::1]/a",
    }
    unchanged = [
        None,
        "",
        " no url ",
        "http://a.org/É+%2F%3f%2541%zz%/..a",
        EDGE_CASE_URLS[-1],
    ]
    assert values(spark, [*changed, *unchanged], canonicalize_url("text")) == [
        *changed.values(),
        *unchanged,
    ]

    urls_df = create_local_df(
        spark, "url string", [(url,) for url in list(changed)[1:3]]
    )
    rules_df = create_local_df(spark, RULE_SCHEMA, url_filters.SITE_RULES)
    verdicts_df = apply_url_rules(
        urls_df.withColumn("url", canonicalize_url("url")), rules_df
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("block",)] * 2


def test_handles_null_rules_empty_inputs_and_column_name_collisions(spark):
    urls_df = create_local_df(
        spark, "link string, host bigint, digest string", [("ftp://a.org", 1, "mine")]
    )
    rules = [
        (None, "", "allow"),
        ("a.org", "", None),
        ("", "", "allow"),
        ("ORG", None, "block"),
    ]
    rules = create_local_df(spark, RULE_SCHEMA, rules)
    assert collect_sorted_rows(apply_url_rules(urls_df, rules, "link")) == [
        ("ftp://a.org", "a.org", "mine", "", "org", "block")
    ]
    assert collect_sorted_rows(
        apply_url_rules(urls_df, rules.limit(0), "link"), "verdict"
    ) == [("allow",)]
    assert apply_url_rules(urls_df.limit(0), rules, "link").isEmpty()
