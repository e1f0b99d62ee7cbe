from terrastat.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("shop.org", "/fr/ab", "block"), ("twice.io", "/", "allow"), ("twice.io", "/", "block"), (None, "/", "block")]
URLS = [
    "http://a.example.net/en/1", "http://example.net/fr/1", "http://net/", "http://net", "https://WWW.Example.COM/de/x?q=/en/", "http://example.com/DE/x",
    "http://b.org/fr/", "http://shop.org/fr/abc/d", "http://shop.org/fr/ac", "http://myexample.com/de/", "no scheme", "", None, "x://y://z/de/", "http://twice.io/a",
    "http://a..net/x#/y", "http://example.com?/de/", "http://example.com/de", "http://example.com/de/\nnext", "http://shop.org:80/fr/abc",
]


def split(url):
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    stop = min([path.find(c) for c in "?#" if c in path], default=len(path))
    return rest[:end].lower(), path[:stop]


def expected(url):
    host, path = split(url)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_equal_a_plain_scan_of_the_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x"), (None, URLS[1], "x")], "page_id long, url string, host string")
    rows = [tuple(r) for r in judge_urls(pages, rules).collect()]
    wanted = [(i, *expected(u)) for i, u in enumerate(URLS)] + [(0, *expected(URLS[0])), (None, *expected(URLS[1]))]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
