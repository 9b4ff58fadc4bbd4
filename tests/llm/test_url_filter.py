"""URL filter tests. All URLs are synthetic."""

import re

import numpy as np
import pytest

from tests.llm.support import TextGenerator, table
from tests.support import rows
from wardlake.llm import url_filter

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "a.example.org/e": "allow",
    "example.org/es/ok": "allow",
}
BLOCK_ALL = url_filter.UrlModel(np.array([0.0, 0.0, 5.0]))


def test_classifies_unseen_hosts_and_paths_by_ngrams(spark, capsys):
    generator = TextGenerator()
    templates = {
        "https://{}casino.test/{}": True,
        "http://{}.test/pills/{}": True,
        "https://{}.test/news/{}": False,
    }
    records = [
        (template.format(*generator.words(2)), blocked)
        for _ in range(80)
        for template, blocked in templates.items()
    ]
    schema = "url string, blocked boolean"
    model = url_filter.train_url_model(
        table(spark, [*records[:150], (None, True), ("x", None)], schema), buckets=2048
    )
    classified_df = url_filter.classify_urls(
        table(spark, records[150:], schema).repartition(2), model, {}
    )
    assert set(rows(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 200_000
    expected = {
        "HTTP://WWW.Example.ORG/ES/?next=http://x/y": (
            "www.example.org",
            "/ES/",
            "org/",
            "allow",
        ),
        "https://example.org/es/1#top": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://a.example.org/es/ok/": (
            "a.example.org",
            "/es/ok/",
            "example.org/es/ok",
            "allow",
        ),
        "https://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?a=/": ("example.org", "", None, "block"),
        "https://É.cyborg:80/a\nb": ("É.cyborg:80", "/a\nb", None, "block"),
        f"://org{long_path}": ("org", long_path, "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = table(spark, [(url,) for url in [*expected, None]], "url string")
    classified_rows = url_filter.classify_urls(pages_df, BLOCK_ALL, RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert [row["a.b"] for row in classified_rows] == ["extra"] * (len(expected) + 1)


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    empty_df = table(spark, [], "url string, blocked boolean")
    model = url_filter.train_url_model(empty_df, buckets=8)
    classified_df = url_filter.classify_urls(
        table(spark, [("http://a.test/",)], "url string"), model, RULES
    )
    assert rows(classified_df, "verdict", "block_score") == [("allow", 0.5)]
    assert url_filter.classify_urls(empty_df, model, RULES).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        url_filter.classify_urls(empty_df, model, {"org/": "maybe"})
