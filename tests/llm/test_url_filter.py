"""Tests that the sweep-line URL filter selects the same rule as brute-force matching."""

import random

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    get_query_plan,
)
from tests.llm.samples import PYTHON_OPERATORS, with_conflicting_columns
from upliftspark.llm import queries, queries_sql
from upliftspark.llm.url_filter import apply_url_rules
from upliftspark.runtime import create_small_dataframe

RULE_COLUMNS = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, zip(urls), "url string").repartition(3)
    )
    rules = with_conflicting_columns(create_small_dataframe(spark, rules, RULE_COLUMNS))
    return apply_url_rules(pages_df, rules, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_matches_reference_sql_on_sample_pages(spark):
    verdicts_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    assert not PYTHON_OPERATORS.search(get_query_plan(verdicts_df))
    assert_matches_sql(verdicts_df, data_dir("sf0.01"), queries_sql.URL_VERDICTS)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_nested_rules_across_partitions_with_host_skew(spark):
    rng = random.Random(7)

    def make_location(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("x/🩺", k=rng.randrange(max_path_length))
        )

    rules = {make_location(3, 4): rng.choice(["allow", "block"]) for _ in range(70)}
    locations = [make_location(4, 6) for _ in range(600)] + [
        ("a.a", f"/x{n % 200}") for n in range(400)
    ]
    locations += [("a.a", "/x")] * 400
    expected = []
    for host, path in locations:
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for (rule_host, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        decision = max(matching_rules)[2:] if matching_rules else (None, "allow")
        expected.append((f"http://{host}{path}", host, path, *decision))
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert_same_rows(
        run_url_filter(spark, [url for url, *_ in expected], rule_rows), expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Shop.test", None, "allow"),
        ("test", "/", "allow"),
        ("test", "/", "block"),
    ]
    rules += [(None, "/", "allow"), ("", "", "allow"), ("x.test", "/", None), rules[-1]]
    long_path = "/" + "p" * 200_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("shop.test/a", "", "", None, "block"),
        (
            "HTTP://É.SHOP.test?to=http://x.test/",
            "É.shop.test",
            "",
            "shop.test",
            "allow",
        ),
        ("://myshop.test/A#b", "myshop.test", "/A", "test/", "block"),
        ("http://x.test", "x.test", "", None, "block"),
        ("http://shop.test:80/", "shop.test:80", "/", None, "block"),
        (f"http://shop.test{long_path}", "shop.test", long_path, "shop.test", "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [url for url, *_ in expected], rules, default="block"),
        expected,
    )


def test_handles_empty_rules_or_pages(spark):
    assert_same_rows(
        run_url_filter(spark, ["x://a/"], []), [("x://a/", "a", "/", None, "allow")]
    )
    assert run_url_filter(spark, [], [("a", "/", "block")]).count() == 0
