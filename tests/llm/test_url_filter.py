import math
import random
import re
from collections import Counter, defaultdict

import pytest

from foliovec.llm import queries
from foliovec.llm.url_filter import ALLOW, BLOCK, Rule, fit_path_tree
from tests.llm.texts import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def reference_rule_match(url: str | None) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_sample_pages_match_reference_rules(spark, sample_dir):
    urls = {page["page_id"]: page["url"] for page in table(sample_dir, "pages")}
    for row in queries.filter_urls(spark, sample_dir).collect():
        *expected_fields, verdict = reference_rule_match(urls.pop(row.page_id))
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (verdict or (BLOCK if row.bad_share >= 0.6 else ALLOW))
    assert not urls


def test_templates_generalise_merge_and_reject_by_smoothed_purity(spark):
    # Synthetic site: two spam sections, two clean sections, and user pages whose tag lists are spam.
    usernames = [f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"]
    paths = [
        (f"/{section}/{n}.html", True)
        for section in ("ads", "promo")
        for n in range(30)
    ]
    paths += [
        (f"/{section}/{n}.html", n == 0)
        for section in ("news", "blog")
        for n in range(60)
    ]
    paths += [
        (f"/{name}/{page}", page == "tags")
        for name in usernames
        for page in ("tags", "about")
    ]
    rows = [(0, f"https://site.test{path}", is_bad) for path, is_bad in paths]
    rows += [(0, f"https://other.test/ads/{n}.html", False) for n in range(20)]
    rows += [
        (0, "https://tiny.test/page", True),
        (0, "https://site.test/news/7.html", None),
    ]
    tree = fit_path_tree(spark.createDataFrame(rows, PAGES_SCHEMA))

    cases = {
        "site.test/ads/99999.html": (BLOCK, "/ads|+1/{n}.html"),
        "site.test/promo/5.html?x=/news/": (BLOCK, "/ads|+1/{n}.html"),
        "site.test/promo/1.html": (ALLOW, "/ads|+1/{n}.html"),
        "site.test/news/0.html": (ALLOW, "/blog|+1/{n}.html"),
        "site.test/newcomer/tags/": (BLOCK, "/*/tags"),
        "site.test/newcomer/about": (ALLOW, "/*/about"),
        "site.test/newcomer/tags/deeper": (ALLOW, "/*/tags/*"),
        "other.test/ads/1.html": (ALLOW, "/ads/{n}.html"),
        "tiny.test/page": (ALLOW, "/*"),
        "unseen.test/ads/1.html": (ALLOW, "/*/*"),
    }
    unlabelled = [(page_id, f"http://{url}", None) for page_id, url in enumerate(cases)]
    pages = spark.createDataFrame(unlabelled, PAGES_SCHEMA)
    predictions = tree.judge(pages, [Rule("site.test", "/promo/1", ALLOW)]).orderBy(
        "page_id"
    )
    assert predictions.select("verdict", "template").collect() == list(cases.values())


def reference_templates(pages, depth=0, template=""):
    """Recursively yield (template, pages) pairs, where each page is (id, segments, is_bad)."""
    children = defaultdict(list)
    branches = defaultdict(list)
    for page in pages:
        children[page[1][depth] if depth < len(page[1]) else None].append(page)
    if terminal_pages := children.pop(None, []):
        yield template, terminal_pages
    labels = [is_bad for child in children.values() for _, _, is_bad in child]
    for segment, child in sorted(children.items()):
        count = len(child)
        bad_count = sum(is_bad for _, _, is_bad in child)
        bad_rate = sum(labels) / len(labels)
        stddev = math.sqrt(
            bad_rate * (1 - bad_rate) * count * (1 - count / len(labels))
        )
        is_distinct = len(children) == 1 or 0 < 3 * stddev <= abs(
            bad_count - count * bad_rate
        )
        rate_bin = (
            int(5 * (bad_count + 0.5) / (count + 1))
            if is_distinct and count >= 5
            else None
        )
        branches[rate_bin].append(segment)
    for rate_bin, (first, *rest) in branches.items():
        name = "*" if rate_bin is None else first + (f"|+{len(rest)}" if rest else "")
        branch_pages = [
            page for segment in (first, *rest) for page in children[segment]
        ]
        yield from reference_templates(branch_pages, depth + 1, f"{template}/{name}")


def test_templates_and_bad_rates_match_recursive_reference(spark):
    rng = random.Random(0)
    pages_by_host = defaultdict(list)
    risks = {"ads": 0.5, "win": 0.5, "faq": -0.4, "a": 0, "b": 0, "c": 0.1, "7": 0.2}
    for page_id in range(3000):
        segments = rng.choices(list(risks), k=rng.randrange(4))
        is_bad = rng.random() < 0.3 + sum(map(risks.get, segments))
        normalized_segments = [segment.replace("7", "{n}") for segment in segments]
        pages_by_host[f"host{min(page_id % 9, 2)}.test"].append(
            (page_id, normalized_segments, is_bad)
        )
    rows = [
        (
            page_id,
            f"http://{host}/" + "/".join(normalized_segments).format(n=page_id),
            is_bad,
        )
        for host, pages in pages_by_host.items()
        for page_id, normalized_segments, is_bad in pages
    ]

    def smooth_bad_rate(pages, prior):
        return (sum(page[2] for page in pages) + 5 * prior) / (len(pages) + 5)

    expected = {}
    global_bad_rate = sum(row[2] for row in rows) / len(rows)
    for pages in pages_by_host.values():
        for template, template_pages in reference_templates(pages):
            bad_rate = smooth_bad_rate(
                template_pages, smooth_bad_rate(pages, global_bad_rate)
            )
            prediction = (
                template,
                BLOCK if bad_rate >= 0.6 else ALLOW,
                pytest.approx(bad_rate),
            )
            expected |= {page_id: prediction for page_id, _, _ in template_pages}
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    predictions = fit_path_tree(pages).judge(pages).collect()
    assert {
        row.page_id: (row.template, row.verdict, row.bad_share) for row in predictions
    } == expected
    assert len({row.template for row in predictions if row.verdict == BLOCK}) > 3


def test_deep_segment_determines_verdict_and_crawler_trap_adds_no_level(spark):
    # Synthetic site whose labels depend only on the 41st path segment, plus a crawler trap.
    def make_page(page_id, kind):
        prefix = "/".join(f"d{chr(97 + (page_id + level) % 7)}" for level in range(40))
        return page_id, f"http://deep.test/{prefix}/{kind}/index", kind == "ads"

    rows = [
        make_page(page_id, kind) for page_id in range(28) for kind in ("ads", "news")
    ]
    rows += [(0, "http://trap.test" + "/a" * 20_000, i % 2 == 0) for i in range(8)]
    tree = fit_path_tree(spark.createDataFrame(rows, PAGES_SCHEMA), named_levels=1)
    assert list(tree.branches) == [0, 40]
    unseen = spark.createDataFrame(
        [make_page(100, "ads"), make_page(101, "news")], PAGES_SCHEMA
    )
    assert tree.judge(unseen).orderBy("page_id").select(
        "verdict", "template"
    ).collect() == [
        (BLOCK, "/*" * 40 + "/ads/*"),
        (ALLOW, "/*" * 40 + "/news/*"),
    ]


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    pages = spark.createDataFrame([(1, "http://a.org/bc", None)], PAGES_SCHEMA)
    rules = [Rule("org", "/bc", BLOCK), Rule("a.org", "/", ALLOW)]
    tree = fit_path_tree(pages.limit(0))
    assert [tree.judge(pages, r).first().verdict for r in (rules, rules[::-1])] == [
        BLOCK,
        ALLOW,
    ]


def test_edge_case_urls(spark, as_if_large):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net/",
        "http://net",
        "http://internet/",
        "HTTP://WWW.Example.NET/en/A",
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "http://notexample.net/en/",
        "http://example.net?/en/",
        "http://É.org/fr/#a?b",
        "x?u=http://a.org/fr/http://b.net/",
        "http://a\nb.org/fr/\n//x",
        "http://deep.test" + "/a" * 20_000,
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [
        (None, "http://a.net/x", False)
    ] * 40
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "template", "verdict", "bad"
    )
    predictions = (
        fit_path_tree(pages, named_levels=2).judge(pages, queries.URL_RULES).collect()
    )
    expected = [
        (n, *reference_rule_match(url)[:3], reference_rule_match(url)[3] or ALLOW)
        for n, url, _ in rows
    ]
    assert Counter(row[:5] for row in predictions) == Counter(expected)


def test_empty_table(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert fit_path_tree(pages).judge(pages).collect() == []
