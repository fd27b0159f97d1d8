"""Test URL rules against reference SQL, and templates on held-out URLs. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.queries_sql import URL_RULE_MATCHES
from rowtide.llm.url_filter import ALLOW, BLOCK, TemplateTreeConfig, classify_urls
from tests.llm.corpus import collect_sorted_rows, fetch_sql_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/?a=/b#c",
    "http://É.example.com/en/\nx",
    "http://notexample.com/en/1",
    "http://example.com/EN/1",
    "http://example.com:80/en/1",
    "http://net/es/?next=http://example.com/en/",
    "http://internet/es/1",
    "http://a.net#/es/",
    "http://a.org" + "/deep" * 3000 + "/" + "f" * 100_000,
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, label boolean")
    return df.selectExpr("*", "0 AS host", "0 AS path", "0 AS verdict", "0 AS shape")


def test_rules_match_reference_sql(spark, sample_dir):
    edge_cases_df = pages(
        spark, [(-n - 1, url, None) for n, url in enumerate(EDGE_CASE_URLS)]
    )
    input_df = edge_cases_df.unionByName(
        queries.read_corpus_table(spark, sample_dir, "pages"), True
    )
    classified_df = classify_urls(
        input_df, queries.URL_RULES, settings=TemplateTreeConfig(max_depth=3)
    )
    assert (
        classified_df.filter("verdict IN ('allow', 'block')").count()
        == input_df.count()
    )
    actual_df = classified_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert collect_sorted_rows(actual_df.drop("template", "purity")) == fetch_sql_rows(
        URL_RULE_MATCHES, pages=input_df
    )


def test_templates_generalise_merge_and_require_min_support(spark):
    rng = random.Random(1)

    def make_slug():
        return "".join(rng.choices("ghjkmnpqrs", k=9))

    rows = []
    for n in range(40):
        rows.append((f"http://a.example/news/{n}.html", n == 0))
        rows.append((f"http://a.example/user/{make_slug()}/likes", True))
        rows.append((f"http://a.example/user/{make_slug()}/essay", False))
        rows.append((f"http://b.example/tag/{n}", False))
    for n in range(6):
        rows += [
            (f"http://a.example/{segment}/{n}", True)
            for segment in ("ads", "promo", "tag")
        ]
        rows += [
            (f"http://a.example/docs/{n}", None),
            (f"http://c.example/ads/{n}", True),
        ]
    held_out = {
        "http://a.example/news/999.html": ("allow", "/news/{n}.html"),
        "http://a.example/user/stranger/likes": ("block", "/user/*/likes"),
        "http://a.example/user/3f2a9c0e-77aa-4b1c/essay": ("allow", "/user/*/essay"),
        "http://a.example/promo/999": ("block", "/{ads..tag}/{n}"),
        "http://a.example/docs/999": ("allow", "/docs/{n}"),
        "http://b.example/tag/999": ("allow", "/tag/{n}"),
        "http://c.example/ads/999": ("allow", "/ads/{n}"),
    }
    input_rows = [(None, *row) for row in rows] + [(1, url, None) for url in held_out]
    classified_rows = classify_urls(
        pages(spark, input_rows), is_bad=F.col("label")
    ).collect()
    assert len(classified_rows) == len(input_rows)
    actual = {
        f"http://{r.host}{r.path}": (r.verdict, r.template)
        for r in classified_rows
        if r.page_id
    }
    assert actual == held_out


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), queries.URL_RULES).collect() == []


def test_accepts_large_blocklist_dataframe_with_edge_case_rules(spark):
    ids_df = spark.range(100_000)
    site_rules = ids_df.selectExpr("'block'", "concat('site', id, '.example')", "'/'")
    user_rules = ids_df.selectExpr(
        "'block'", "'forum.example'", "concat('/user/', id, '/')"
    )
    edge_case_rules = [
        (ALLOW, "site7.example", "/"),
        (ALLOW, "WWW.Site7.example", None),
        (ALLOW, "WWW.Site7.example", None),
        (BLOCK, None, "/"),
        (None, "other.example", "/"),
    ]
    rules = spark.createDataFrame(
        edge_case_rules, "verdict string, host string, path string"
    )
    expected = {
        "http://site7.example/": ("site7.example/", BLOCK),
        "http://www.site7.example/a": ("www.site7.example", ALLOW),
        "http://a.b.c.site99999.example/a": ("site99999.example/", BLOCK),
        "http://parasite7.example/": (None, ALLOW),
        "http://forum.example/user/4711/posts": ("forum.example/user/4711/", BLOCK),
        "http://forum.example/user/4711": (None, ALLOW),
        "http://other.example/": (None, ALLOW),
    }
    input_df = pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    classified_rows = (
        classify_urls(input_df, rules.union(site_rules).union(user_rules))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in classified_rows] == list(
        expected.values()
    )
