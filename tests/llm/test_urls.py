"""Test URL verdicts against brute-force rule matching. The URLs are made up."""

import random

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from larder.llm import jobs
from larder.llm.bloom import apply_bloom_filter
from larder.llm.statements import URL_VERDICTS
from larder.llm.urls import MAX_RULE_LENGTH, apply_url_rules, create_rule_table
from tests.llm.corpus import in_order
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    run_duckdb_query,
    table,
    collect_sorted_tuples,
)

RULE_SCHEMA = "verdict string, host string, path string"


def create_pages_df(spark, rows):
    return table(spark, "page_id long, url string", list(rows)).repartition(3)


def test_edge_case_urls_match_expected_verdicts(spark):
    long_host = "a." * 20_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "HTTP://M.Example.NET/en/A?b/#c": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://Éxample.net/EN/": ("Éxample.net", "/EN/", "net/", "block"),
        "http://a.org?u=http://b.net/": ("a.org", "", None, "allow"),
        "x://example.com/de/\nmore": (
            "example.com",
            "/de/\nmore",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    pages_df = create_pages_df(spark, rows).withColumns(
        {"host": lit(0), "form": lit("mine")}
    )
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, jobs.URL_RULES)
    ).where("form = 'mine'")
    actual = collect_sorted_tuples(
        verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert actual == in_order((*row, *cases[row[1]]) for row in rows)


@pytest.mark.parametrize("bits_per_key", [0.01, 16])
def test_large_rule_set_is_exact_despite_bloom_false_positives(
    spark, settings, bits_per_key
):
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(1500)
    ]
    url_parts = [generate_host_and_path() for _ in range(1000)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((n, *max(matching_rules, default=(0, "allow", None))[1:]))
    pages_df = create_pages_df(
        spark,
        ((n, f"https://{host}{path}") for n, (host, path) in enumerate(url_parts)),
    )
    rules_df = table(
        spark, RULE_SCHEMA, [*rules, (None, "a.a", "/"), ("block", None, "/")]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = apply_url_rules(pages_df, rules_df, bits_per_key=bits_per_key)
        assert (
            collect_sorted_tuples(verdicts_df, "page_id", "verdict", "rule") == expected
        )
        assert "ShuffledHashJoin" in get_physical_plan(verdicts_df)


def test_blocklist_matches_normalized_urls_unless_a_rule_applies(spark):
    blocklist = ["http://bad.test/x?a=1&b=2", "http://a.org/fr/", None, "junk"]
    equivalent_urls = [
        "HTTPS://me@WWW.Bad.test.:443/x/?b=2&utm_source=z&a=1#top",
        blocklist[0],
    ]
    allowed_urls = [
        "http://bad.test/x",
        "http://bad.test:81/x?a=1&b=2",
        "http://a.org/fr/",
        None,
        "junk",
    ]
    blocklist_df = table(spark, "url string", [(url,) for url in blocklist])
    pages_df = create_pages_df(spark, enumerate(equivalent_urls + allowed_urls))
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, jobs.URL_RULES), blocklist_df
    )
    assert collect_sorted_tuples(
        verdicts_df.where("verdict = 'block'"), "page_id", "rule"
    ) == [(0, None), (1, None)]


def test_empty_rules_allow_all_and_oversized_rule_raises(spark):
    pages_df = create_pages_df(spark, [(1, "http://a.net/")])
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, create_rule_table(spark, [])), "verdict"
    ) == [("allow",)]
    with pytest.raises(ValueError, match="longer than"):
        apply_url_rules(
            pages_df,
            create_rule_table(spark, [("block", "net", "/" * MAX_RULE_LENGTH)]),
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(spark.range(200_000), spark.range(20_000), ["id"])
    true_positives, total_positives = filtered_df.agg(
        count_if(col("id") < 20_000), count("*")
    ).first()
    assert true_positives == 20_000
    assert total_positives - true_positives < 0.005 * 180_000


def test_job_matches_reference_sql_without_python_udfs(spark):
    result_df = jobs.url_verdicts(spark, data_dir("sf0.01"))
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(URL_VERDICTS, data_dir("sf0.01"))
    )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
