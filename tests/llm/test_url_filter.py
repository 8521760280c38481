"""Test the URL filter against brute-force matching of every rule to every URL. All hosts are synthetic."""

import random
import re

from pyspark.sql.functions import lit, spark_partition_id

from holdfast.jobs import get_reference_sql
from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.url_filter import apply_url_rules
from holdfast.sources.inputs import create_small_df
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_rows_equal, read_arrow

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_match_rule(url, rules, default="allow"):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, default)
    )


def run_url_filter(spark, urls, rules, **options):
    pages = create_small_df(spark, enumerate(urls), "page_id long, url string")
    return apply_url_rules(
        pages, create_small_df(spark, rules, RULES_SCHEMA), **options
    )


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "\xe9"], k=rng.randint(1, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "y"], k=rng.randint(0, 3)))

    rules = [
        (
            random_host(),
            "/"[: rng.randint(0, 5)] + random_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    urls = [
        f"http://{rng.choice([random_host(), random_host(), 'b.a.a'])}{random_path()}{rng.choice(['', '?/x', '#y'])}"
        for _ in range(4000)
    ]
    expected = [
        (id, url, *brute_force_match_rule(url, rules, "block"))
        for id, url in enumerate(urls)
    ]
    assert_rows_equal(run_url_filter(spark, urls, rules, default="block"), expected)


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://NET/",
        "x://planet/",
        "x://a.net:80/",
        "x://a.net./",
    ]
    urls += [
        "x://A.Example.net/en/?u=http://b.org/fr/",
        "x://example.net/EN/",
        "x://\xc9.org/fr/\n",
        "x://.net/",
    ] * 2
    urls += ["x://" + "a." * 20_000 + "net/" + "p" * 100_000]
    rules = [*URL_RULES, *URL_RULES, (None, "/", "block"), ("planet", "/", None)]
    assert_rows_equal(
        run_url_filter(spark, urls, rules),
        [
            (id, url, *brute_force_match_rule(url, URL_RULES))
            for id, url in enumerate(urls)
        ],
    )
    assert run_url_filter(spark, ["x://a.net"], [("NET", None, "block")]).first()[
        -2:
    ] == ("net", "block")


def test_handles_empty_inputs_and_column_name_collisions(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    extra_columns = dict.fromkeys(["key", "row", "a.b", "host", "verdict"], lit("mine"))
    pages = spark.range(1).withColumns({"url": lit("x://a.net/"), **extra_columns})
    actual = (
        apply_url_rules(pages, create_small_df(spark, [], RULES_SCHEMA))
        .drop("id", "url")
        .first()
        .asDict()
    )
    assert actual == dict.fromkeys(extra_columns, "mine") | {
        "host": "a.net",
        "path": "/",
        "rule": None,
        "verdict": "allow",
    }


def test_hot_url_does_not_cause_partition_skew(large_table_session):
    actual = run_url_filter(large_table_session, ["x://hot.net/"] * 20_000, URL_RULES)
    partition_counts = actual.groupBy(spark_partition_id(), "verdict").count().collect()
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 2000


def test_query_matches_brute_force_and_reference_sql(spark, supplied_tables):
    pages = read_arrow(supplied_tables, "pages").to_pylist()
    expected = [
        (page["page_id"], *brute_force_match_rule(page["url"], URL_RULES))
        for page in pages
    ]
    result = url_verdicts(spark, supplied_tables)
    assert_rows_equal(result, expected)
    assert_rows_equal(
        result, run_duckdb_query(get_reference_sql(url_verdicts), supplied_tables)
    )
