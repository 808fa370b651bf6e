"""URL verdicts against a plain loop over all rules."""
import random
import re

from revline.llm import url_rules


def brute(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        found = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1])
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, default)


def judged(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}


def test_nested_rules(spark):
    rng = random.Random(1)
    part = lambda: rng.choice(["a", "ab", "b", "c"])
    rules = {(".".join(part() for _ in range(rng.randrange(1, 4))), "/" + "".join(part() for _ in range(rng.randrange(0, 5)))):
             rng.choice(["allow", "block"]) for _ in range(150)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{'.'.join(part() for _ in range(rng.randrange(1, 5)))}/{''.join(part() for _ in range(rng.randrange(0, 8)))}?q"
            for _ in range(1500)]
    assert judged(spark, urls, rules) == {i: brute(u, rules) for i, u in enumerate(urls)}


def test_odd_urls_and_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "", "allow"), ("é.com", "/ü", "block")]
    urls = [None, "", "no scheme/es/", "http://", "HTTP://EXAMPLE.ORG/es/x", "http://example.org", "http://my-example.org/es/",
            "x://a.example.org/es/#f", "http://É.com/ü", "http://é.com/üb?x", "http://www.example.org?/es/", "a://b://c/", "http://org/\nx"] * 2
    assert judged(spark, urls, rules) == {i: brute(u, rules) for i, u in enumerate(urls)}
    assert judged(spark, ["http://a.org/"], [(None, "/", "block"), ("org", "/", "block"), ("org", "/", "allow")]) == {
        0: ("a.org", "/", "org/", "block")}
    assert judged(spark, urls[:3], rules[:0]) == {i: brute(u, []) for i, u in enumerate(urls[:3])}
    assert judged(spark, [], rules) == {}
