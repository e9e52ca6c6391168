import random

from shopfloor.llm.url_filter import RULES, judge_links


def plain(url):
    """Host, path and longest fitting rule, by hand."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r, _ in RULES for d, p in [r.split("/", 1)]
            if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/",
            "http://a.example.com/en/1", "http://notexample.com/en/", "http://a.www.example.com/en/2",
            "http://example.com", "http://com/", "http://x.net/es/1", "http://x.net/ES/1", "http://x.net?/es/",
            "http://x.net/fr", "http://É.net/fr/#a", "a://b://c/d", "http://x.org/\n/é", "http://x.net/es/1",
            "http://" + "a." * 5000 + "com/" + "b/" * 5000]
    pages = spark.createDataFrame([(i, u, None, "clash", "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, features string, id string")
    got = judge_links(pages).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
        assert r.verdict == dict(RULES).get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert judge_links(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_links(pages.where("url IS NULL")).collect()} == {"allow"}


def test_trees_learn_what_marks_blocked_links(spark):
    # Made-up links: blocked ones are deep and full of digits.
    rng = random.Random(7)
    rows, bad = [], set()
    for i in range(1500):
        blocked = rng.random() < 0.4
        path = "/".join(str(rng.randrange(10**9)) for _ in range(5)) if blocked else rng.choice(["news", "about/us"])
        host = rng.choice(["bad.test", "free.test"] if blocked else ["good.test", "free.test"])
        bad |= {i} if blocked else set()
        rows.append((i, f"http://{host}/{path}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = judge_links(pages, (("bad.test/", "block"), ("good.test/", "allow"))).where("rule IS NULL").collect()
    assert len(got) > 500 and sum((r.verdict == "block") == (r.page_id in bad) for r in got) > 0.97 * len(got)
