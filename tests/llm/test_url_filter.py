"""Address rules against plain Python, and templates on hosts made up here."""

from __future__ import annotations

import random
import re

from epirank.llm import url_filter

SCHEMA = "page_id long, url string, host string"


def ruled(url):
    """Host, path and longest rule, by hand."""
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(rule), rule) for rule, _ in url_filter.RULES
        if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])
    ]
    return host, path, max(fits)[1] if fits else None


def test_rules_match_plain_python(spark):
    rng = random.Random(6)
    hosts = ["www.example.com", "EXAMPLE.com", "a.www.example.com", "example.net", "myexample.com", "com", "xcom", "É.net", "net:80", ""]
    paths = ["/en/", "/en", "/es/1", "/fr/a/../b", "", "//en/", "/EN/x", "/es/\n", "/é/%20"]
    ends = ["", "?x=/es/", "#://net/es/", "?u=http://a.com/en/"]
    urls = [f"{rng.choice(['http', 'x', ''])}://{h}{p}{e}" for h in hosts for p in paths for e in ends]
    urls += [None, "", "example.com/en/", "://", "mailto:a@b.com", urls[0], urls[0]]
    frame = spark.createDataFrame([(i, u, "kept apart") for i, u in enumerate(urls)], SCHEMA)
    verdicts = dict(url_filter.RULES)
    got = {r.page_id: r for r in url_filter.judge_urls(frame).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == ruled(url), url
        if got[i].rule:
            assert got[i].verdict == verdicts[got[i].rule]


def test_templates_carry_labels_to_pages_without_a_rule(spark):
    rules = (("shop.test/item/1", "block"), ("shop.test/deal/2", "block"), ("shop.test/help/", "allow"), ("shop.test/new/1", "block"), ("shop.test/new/2", "allow"), ("wide.test/10", "block"))
    urls = [f"http://shop.test/{kind}/{n}" for kind in ("item", "help", "new", "about") for n in range(100, 400)]
    urls += [f"http://shop.test/deal/{n}?x=1" for n in range(196, 212)]  # too few blocked to be judged alone
    urls += [f"http://wide.test/{n}" for n in range(9000)]  # few of them are blocked, which says little of the rest
    urls += [f"http://calm.test/item/{n}" for n in range(100, 200)]
    frame = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], SCHEMA)
    found = url_filter.judge_urls(frame, rules, min_share=0.005).collect()
    verdicts = {}
    for r in found:
        if r.rule is None:
            verdicts.setdefault(r.host + (r.template or ""), set()).add(r.verdict)
    assert verdicts == {
        "shop.test/item/*": {"block"}, "shop.test/deal/*": {"block"},  # alike, so they share their evidence
        "shop.test/new/*": {"allow"}, "shop.test/about/*": {"allow"}, "wide.test/*": {"allow"},
        "calm.test": {"allow"},
    }


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
