import pytest
from pyspark.sql import functions as F

from lotwise.llm import urls
from lotwise.llm.queries import URL_RULES


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("HTTP://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/fr/en/", "example.net", "/fr/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
        ("http://x.example.com/de/?u=http://a.net/", "x.example.com", "/de/", "example.com/de/"),
        ("x://É.org/fr/#a", "É.org", "/fr/", "org/fr/"),
        ("//a.net/", "", "", None),
        ("http:///net/", "", "/net/", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_longest_rule_wins(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string")
    row = urls.with_rule(urls.with_host_and_path(df), URL_RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)


def test_trees_learn_from_labelled_urls(spark):
    # Blocked URLs have many digits and parameters; the same holds for two hosts without a rule.
    rows = [(i, f"http://{h}/{'a' * (i % 9)}") for i, h in enumerate(["good.org", "new.site"] * 60)]
    rows += [(1000 + i, f"http://{h}/{i * 7919 % 99991}?a={i}&b=2&c=3") for i, h in enumerate(["bad.com", "other.site"] * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [urls.Rule("good.org", "/", block=False), urls.Rule("bad.com", "/", block=True)]
    judged = urls.judge(pages, rules)
    assert judged.count() == len(rows)
    wrong = judged.filter((F.col("verdict") == "block") != (F.col("page_id") >= 1000)).count()
    assert wrong <= 3


def test_urls_without_a_rule_are_judged_by_their_look_under_every_domain(spark):
    # Made-up URLs.  Rules block some of .com and allow some of .org, a few of which look like the
    # other kind, so that only the domain tells the labels apart fully.  The URLs without a rule are of both kinds.
    clean = [f"http://{{}}/{'a' * (i % 9)}" for i in range(60)]
    spam = [f"http://{{}}/{i * 7919 % 99991}?a={i}&b=2&c=3" for i in range(60)]
    hosts = [("ruled.com", spam[6:] + clean[::10]), ("ruled.org", clean[6:] + spam[::10])] + [(f"free.{end}", kind) for end in ("com", "org") for kind in (clean, spam)]
    rows = [(u.format(host), "?" in u, host) for host, kind in hosts for u in kind]
    pages = spark.createDataFrame([(i, u) for i, (u, *_) in enumerate(rows)], "page_id long, url string")
    rules = [urls.Rule("ruled.com", "/", block=True), urls.Rule("ruled.org", "/", block=False)]
    wrong = [rows[r.page_id][2] for r in urls.judge(pages, rules).collect() if (r.verdict == "block") != rows[r.page_id][1]]
    assert all(wrong.count(host) <= 12 for host in ("free.com", "free.org"))


def test_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (None, None), (1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in urls.judge(pages, URL_RULES).collect()] == ["allow"] * 3
    assert urls.judge(pages.limit(0), URL_RULES).count() == 0
