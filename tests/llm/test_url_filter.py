"""Url parts, rules and templates on made-up urls."""

from visitlens.llm import url_filter


def test_parts_and_rules(spark):
    urls = {
        "HTTP://WWW.Example.ORG/ES/x?q=/a#b": ("www.example.org", "/ES/x", "org/", "allow"),
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "x://a.example.org/en/17": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "x://org": ("org", "", None, None), "x://a.com?u=http://b.org/": ("a.com", "", None, None),
        "https://b.com/fr/://c": ("b.com", "/fr/://c", "com/fr/", "allow"), "https://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "no scheme.org/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "x://É.ORG/": ("É.org", "/", "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), i
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_templates_learn_from_labelled_branches(spark):
    urls = [f"http://a.net/{kind}/{i}.html" for i in range(60) for kind in ("good/item", "bad/item", "new")]
    urls += [f"http://b.net/{kind}/item/{i}" for i in range(30) for kind in ("good", "bad")]
    rules = {"a.net/good/": "allow", "a.net/bad/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules=rules).toPandas()
    assert set(got.template) == {"/good/item/*", "/bad/item/*", "/new/*"}
    other = got[got.host == "b.net"].groupby("template").verdict.unique().map(list).to_dict()
    assert other == {"/good/item/*": ["allow"], "/bad/item/*": ["block"]}


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    sizes = {"en": 1940, "de": 30, "it": 30}
    urls = [f"http://a.com/{section}/{i}" for section, n in sizes.items() for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules={"com/en/": "allow", "com/de/": "block"}).toPandas()
    assert got.groupby("template").verdict.unique().map(list).to_dict() == {"/en/*": ["allow"], "/de/*": ["block"], "/it/*": ["allow"]}


def test_sections_deep_in_the_path_are_judged_apart(spark):
    urls = [f"http://{host}.net/a/b/c/d/{section}/{i}/x/{i % 3}" for host in "pq" for section in ("good", "bad") for i in range(60)]
    # Many copies of one long path add no levels.
    urls += ["http://p.net/a/b/c/" + "z/" * 500] * 40
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules={"p.net/a/b/c/d/good/": "allow", "p.net/a/b/c/d/bad/": "block"}).toPandas()
    other = got[got.host == "q.net"].groupby("template").verdict.unique().map(list).to_dict()
    assert other == {"/a/b/c/d/good/*": ["allow"], "/a/b/c/d/bad/*": ["block"]}
    assert set(got[got.path.str.contains("z/")].template) == {"/a/b/c/*"}


def test_purity_by_hand(spark):
    """Four branches of one host: two stand apart, the other two pool their counts."""
    counts = {"/a": (20, 20), "/b": (20, 0), "/c": (20, 9), "/d": (20, 11)}
    rows = [("h", "", t, i < good) for t, (n, good) in counts.items() for i in range(n)] + [("h", "", "/c", None)]
    got = {r.template: r.purity for r in url_filter.template_purity(spark.createDataFrame(rows, "host string, parent string, template string, allowed boolean")).collect()}

    def smooth(good, n, prior):
        return (good + 10 * prior) / (n + 10)

    wide = {t: smooth(good, n, 0.5) for t, (n, good) in counts.items()}
    expected = {"/a": smooth(20, 20, wide["/a"]), "/b": smooth(0, 20, wide["/b"]), "/c": smooth(20, 40, wide["/c"]), "/d": smooth(20, 40, wide["/d"])}
    assert {t: round(p, 9) for t, p in got.items()} == {t: round(p, 9) for t, p in expected.items()}


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
