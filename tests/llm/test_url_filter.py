from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from hourglass.llm.url_filter import Rule, judged_urls

RULES = [Rule.of("block", "net/"), Rule.of("allow", "example.net/en/"), Rule.of("block", "example.com/de/"), Rule.of("allow", "org/fr/")]


def judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, rules).collect()}


def test_rules(spark):
    cases = {
        "http://A.Example.NET/en/5?x=/de/": ("a.example.net", "/en/5", "example.net/en/", "allow"),
        "https://notexample.net/en/5": ("notexample.net", "/en/5", "net/", "block"),
        "https://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "https://myexample.com/de/a": ("myexample.com", "/de/a", None, "allow"),
        "https://example.com/DE/a": ("example.com", "/DE/a", None, "allow"),
        "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "https://x.org/fr": ("x.org", "/fr", None, "allow"),
        "http://only.net?q": ("only.net", "", None, "allow"),
        "http://ÄB.org/fr/x\ny://z": ("Äb.org", "/fr/x\ny://z", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http:///fr/": ("", "/fr/", None, "allow"),
    }
    assert list(judge(spark, cases).values()) == list(cases.values())


def test_longest_rule_wins(spark):
    rules = [Rule.of("block", "a.org/x/"), Rule.of("allow", "org/x/long/"), Rule.of("allow", "org/"), Rule.of("block", "org/")]
    found = judge(spark, ["http://a.org/x/long/1", "http://a.org/x/1", "http://b.org/"], rules)
    assert [f[2:] for f in found.values()] == [("org/x/long/", "allow"), ("a.org/x/", "block"), ("org/", "block")]


def test_templates_carry_labels_over(spark):
    # All pages of /ads/ but some new kinds are known to be bad; those of /news/ are not labelled.
    rules = [Rule.of("block", f"shop.com/ads/{n}") for n in range(1, 10)] + [Rule.of("allow", "shop.com/help/")]
    urls = [f"http://shop.com/ads/{n}" for n in range(60)] + [f"http://shop.com/news/{n}" for n in range(60)] + ["http://shop.com/help/1", "http://other.com/ads/0"]
    found = judge(spark, urls, rules)
    assert found[0] == ("shop.com", "/ads/0", None, "block")
    assert {v[3] for v in list(found.values())[60:]} == {"allow"}


def brute_force(urls, rules):
    """The same tree by loops over dictionaries."""
    parts = [(m[1].lower(), m[2]) if (m := re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u)) else ("", "") for u in urls]
    verdicts = []
    for host, path in parts:
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        verdicts.append(max(fitting, key=lambda r: len(r.host + r.path)).verdict if fitting else None)
    split = [tuple(re.sub("[0-9]+", "#", path[1:]).split("/")) for _, path in parts]
    labels = defaultdict(Counter)
    for (host, _), segments, verdict in zip(parts, split, verdicts):
        labels[host, segments][verdict] += 1
    branches = defaultdict(lambda: defaultdict(Counter))
    for (host, segments), seen in labels.items():
        label = "block" if seen["block"] else "allow" if seen["allow"] else None
        for depth, segment in enumerate(segments):
            onward = segments[depth + 1] if depth + 1 < len(segments) else None
            kind = onward if onward in (None, "") else "#" in onward
            branches[host, segments[:depth]][segment][kind, label] += seen.total()
    apart = set()
    for node, children in branches.items():
        kinds = sum(children.values(), Counter())
        total, freedom = kinds.total(), len(kinds) - 1
        for segment, own in children.items():
            n = own.total()
            if freedom and n < total:
                value = sum((own[k] - n * c / total) ** 2 / (n * c / total) + (own[k] - n * c / total) ** 2 / ((total - n) * c / total) for k, c in kinds.items())
                if value > freedom * (1 - 2 / (9 * freedom) + 3.09 * (2 / (9 * freedom)) ** 0.5) ** 3:
                    apart.add((*node, segment))
    template = lambda host, segments: (host, *(s if s in ("", "#") or (host, segments[:i], s) in apart else "*" for i, s in enumerate(segments)))
    purity = defaultdict(Counter)
    for (host, segments), seen in labels.items():
        purity[template(host, segments)] += seen
    bad = {t for t, seen in purity.items() if (seen["block"] + 1) / (seen["block"] + seen["allow"] + 2) >= 0.8}
    return [v or ("block" if template(host, segments) in bad else "allow") for (host, _), segments, v in zip(parts, split, verdicts)]


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    rules = [Rule.of("block", f"h{h}.com/a{n}/{d}") for h in range(4) for n in range(3) for d in range(1, 7)] + [Rule.of("allow", "h1.com/a1/x")]
    segment = lambda: draw.choice(["a0", "a1", "a2", "x", "y", str(draw.randrange(100)), f"{draw.randrange(99)}.html", f"slug{draw.choice('abcdef')}"])
    urls = [f"http://h{draw.randrange(4)}.com/{draw.choice(['a0', 'a1', 'a2', 'b'])}" + "".join("/" + segment() for _ in range(draw.randrange(3))) for _ in range(600)]
    found = [v[3] for v in judge(spark, urls, rules).values()]
    expected = brute_force(urls, rules)
    assert found == expected
    assert any(e == "block" and r[2] is None for e, r in zip(expected, judge(spark, urls, rules).values()))


def test_long_urls_repeated_rows_and_other_columns(spark):
    rows = [(1, "http://a.net/" + "x/" * 3000, "h", 1)] * 2 + [(None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, segments int")
    found = judged_urls(pages, RULES)
    assert found.columns == ["page_id", "url", "segments", "host", "path", "rule", "verdict"]
    assert sorted(r.verdict for r in found.collect()) == ["allow", "block", "block"]
    assert judged_urls(pages.limit(0), RULES).count() == 0
