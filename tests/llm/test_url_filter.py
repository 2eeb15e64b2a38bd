"""Compare the Bloom cascade with exact membership and URL verdicts with brute-force matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.bloom_cascade import BloomCascade
from hazeline.llm.definitions import URL_VERDICTS_SQL
from hazeline.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    assert_native_plan,
    make_dataframe,
    with_conflicting_columns,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http:///en/",
        "http://net",
        "http://net/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://É.example.net/en",
    ),
    *(
        "http://notexample.net/en/",
        "http://a.net?x=/en/",
        "http://a.net#/",
        "http://a.net:80/",
    ),
    *(
        "http://a.net./",
        "http://..net/",
        "x?y=http://b.org/fr/z?u=http://c.net/",
        "a://b.net/\n",
    ),
    *("http://casino.org/fr/", "http://casino.org/en/"),
    f"http://{'a.' * 50_000}net/{'x' * 50_000}",
]


def test_cascade_is_exact_on_its_universe_despite_per_level_false_positives(spark):
    keys = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    members = keys.where("id % 40 = 0").union(
        spark.sql("VALUES (0, '0'), (0, NULL), (0, 'absent')")
    )
    cascade = BloomCascade.of(members, keys)
    assert (
        len(cascade.levels) >= 3
        and sum(8 * level.size for level in cascade.levels) < 3 * 5000
    )
    assert keys.where(cascade.levels[0].accepts(F.col("key"))).count() > 5000
    assert (
        keys.where(cascade.contains(F.col("key")) != (F.col("id") % 40 == 0)).count()
        == 0
    )
    assert keys.where(cascade.contains(F.lit(None).cast("string"))).count() == 0


def reference_verdict(
    url: str | None, rules: list[tuple], blocklist: set[str]
) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    *_, verdict, rule = max(
        matching_rules, default=("block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict


@pytest.mark.parametrize("keys_per_cascade", [1000, 70])
def test_verdicts_match_brute_force(spark, keys_per_cascade):
    rng = random.Random(0)

    def generate_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "net", "org"], k=rng.randint(min_labels, 4))
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/e", "/en"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(2), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(100)
    ]
    rules += [("a.a", "/", "allow"), ("a.a", "/", "block"), ("net", "/", "block")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "listed"),
    ]
    blocklist = {generate_host(2) for _ in range(20)}
    urls = [
        *EDGE_CASE_URLS,
        *(f"http://{generate_host(1)}{generate_path()}" for _ in range(2000)),
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, "url string", zip(urls)), "host", "hits", "row", "verdict"
    )
    result_df = classify_urls(
        pages,
        make_dataframe(spark, RULES_SCHEMA, rules + invalid_rules),
        make_dataframe(spark, "host string", zip([*blocklist, None])),
        keys_per_cascade=keys_per_cascade,
    )
    expected = [reference_verdict(url, rules, blocklist) for url in urls]
    assert result_df.select("host", "path", "rule", "verdict").collect() == expected


@pytest.mark.parametrize(
    ("urls", "rules"), [([], [("net", "/", "block")]), (["a://b.net/"], [])]
)
def test_handles_empty_pages_or_rules(spark, urls, rules):
    result_df = classify_urls(
        make_dataframe(spark, "url string", zip(urls)),
        make_dataframe(spark, RULES_SCHEMA, rules),
    )
    assert result_df.select("rule", "verdict").collect() == [(None, "allow")] * len(
        urls
    )


def test_query_matches_reference_sql_without_shuffling_pages(
    spark, small_tables, tmp_path
):
    edge_case_pages = make_dataframe(
        spark, "page_id long, url string", enumerate(EDGE_CASE_URLS, start=-100)
    )
    pages = (
        spark.read.parquet(f"{small_tables}/pages.parquet")
        .drop("html")
        .union(edge_case_pages)
    )
    pages.toPandas().to_parquet(tmp_path / "pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_native_plan(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(result_df.toArrow(), run_sql(URL_VERDICTS_SQL, str(tmp_path)))
