import random

from linkrank.llm.queries import URL_RULES
from linkrank.llm.url_filter import Rule, UrlModel, fit_url_model, classify_urls
from tests.frames import make_df
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns, words

LONG_PATH = "/en/" + "é" * 100_000

# Synthetic URLs with their expected host, path, matching rule and verdict, given a model that allows everything.
URL_FILTER_CASES = [
    ("https://shop.com/a?b#c", "shop.com", "/a", "com/", "allow"),
    ("http://m.EXAMPLE.com/en/X", "m.example.com", "/en/X", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("ftp://net/es/x", "net", "/es/x", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://a.com?to=http://b.net/fr/", "a.com", "", None, "allow"),
    ("http://Ü.com:80/\n#/", "Ü.com:80", "/\n", None, "allow"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    return with_clashing_columns(
        make_df(spark, [(None, url) for url in urls], "page_id bigint, url string")
    )


def create_labelled_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "url string, verdict string"))


def example(number):
    """Return a (URL, verdict) pair, blocked only if the host contains "casino" or the path contains "pills"."""
    rng = random.Random(number)
    host_keyword, path_keyword = rng.choices(["casino", "pills", "news", "garden"], k=2)
    host_prefix, path_suffix = words(number, 2)
    is_blocked = host_keyword == "casino" or path_keyword == "pills"
    return f"https://{host_prefix}{host_keyword}.test/{path_keyword}-{path_suffix}", (
        "block" if is_blocked else "allow"
    )


def test_longest_rule_applies_and_unmatched_urls_fall_back_to_model(spark):
    model = fit_url_model(create_labelled_df(spark, []))
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in URL_FILTER_CASES]),
        URL_RULES,
        model,
        carry=["url", "host"],
    )
    assert to_sorted_tuples(classified_df.collect()) == to_sorted_tuples(
        (*row, 0.5) for row in URL_FILTER_CASES
    )
    assert classify_urls(create_pages_df(spark, []), [], model).collect() == []


def test_rules_override_model_and_block_wins_ties(spark):
    rules = [
        Rule("allow", "a.test", "/"),
        Rule("allow", "b.test", "/"),
        Rule("block", "b.test", "/"),
    ]
    pages_df = create_pages_df(spark, [f"http://{name}.test/" for name in "abc"])
    classified_df = classify_urls(pages_df, rules, UrlModel([0.0, 5.0]))
    assert [row.verdict for row in classified_df.orderBy("host").collect()] == [
        "allow",
        "block",
        "block",
    ]


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    edge_case_labels = [
        (None, "allow"),
        ("http://casino.test/", None),
        ("http://casino.test/", "unsure"),
        example(0),
    ]
    model = fit_url_model(
        create_labelled_df(spark, [*map(example, range(400)), *edge_case_labels]),
        max_passes=12,
    )
    held_out = dict(map(example, range(400, 600)))
    classified_df = classify_urls(
        create_pages_df(spark, held_out), [], model, carry=["url"]
    )
    assert {row.url: row.verdict for row in classified_df.collect()} == held_out
