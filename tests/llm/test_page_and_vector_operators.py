"""URL filter, page text and vector search on small tables made up for the tests."""

import numpy as np
import pytest

from apportion.llm import html_extract, url_filter, vector_search


def test_rules_decide_by_longest_match(spark):
    rows = [
        ("http://A.com/x?q#f", "a.com", "/x", "com/", "allow"),
        ("https://sub.example.com/en/1", "sub.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://x.net/es/", "x.net", "/es/", "net/es/", "block"),
        ("http://com?a=/", "com", "", None, None), ("http://xcom/", "xcom", "/", None, None),
        ("no scheme.com/x", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
        ("a://b.net/fr/é://c.com/", "b.net", "/fr/é://c.com/", "net/fr/", "block"),
    ]
    table = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.filter_urls(table.union(table.limit(1))).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(table.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(table.where("page_id > 4 and page_id < 9")).collect()} == {"allow"}


def test_trees_learn_the_look_of_blocked_urls(spark):
    bad = [f"http://{i}-win-{i * 37}-cash.biz/p{i}?a={i}&b={i * 3}&c=1" for i in range(300)]
    good = [f"http://garden.org/notes/day{i % 9}" for i in range(300)]
    rules = (("biz", "/p1", "block"), ("garden.org", "/notes/day1", "allow"), ("garden.org", "/notes/day2", "allow"))
    table = spark.createDataFrame([(i, u) for i, u in enumerate(bad + good)], "page_id long, url string")
    judged = url_filter.filter_urls(table, rules=rules).where("rule is null").toPandas()
    assert len(judged) > 400 and ((judged["verdict"] == "block") == (judged["page_id"] < 300)).mean() > 0.98


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><ul><li><a href="/a">Home</a><li><a>News</a></ul></nav><div class="ad">Buy now</div><article><h1>Fish &amp; chips</h1>
<p>First   line <b>bold</b>.<p>Second<br>part<script>var a = "</p>";</script></p><div class="cookie-notice">We use cookies.</div>
<form><label>Mail</label><button>Send</button></form></article><aside>More</aside>
<div id="comments"><p>I read all of it, and it was worth it.</p></div><footer>&copy; me</footer></body></html>"""
TEXT = "Fish & chips\nFirst line bold .\nSecond\npart"


@pytest.fixture(scope="module")
def model():
    return html_extract.learn([(PAGE, TEXT)] * 20)


def test_main_text(spark, model):
    text = TEXT.replace("bold .", "bold.")
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<article><p>cut sho", "x"), (5, "<p", "x"),
                                   (6, "<nav>menu</nav>", "x"), (7, PAGE[: PAGE.index("</article>")], "x")], "page_id long, html string, text string")
    got = {r.page_id: r for r in html_extract.extract_pages(pages, model).collect()}
    assert {i: r.text for i, r in got.items()} == {1: text, 2: "", 3: "", 4: "cut sho", 5: "", 6: "", 7: text}
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_extract.extract_pages(pages.limit(0), model).count() == 0


def test_messages_give_exact_marginals(model):
    nodes, _ = html_extract.parse("<div><p>one<p>two</div><ul class=menu><li>three</ul>")
    weight = np.zeros((2,) * len(nodes))
    for states in np.ndindex(weight.shape):
        own = sum(model.evidence(n) for n, s in zip(nodes, states) if s)
        weight[states] = np.exp(own + sum(model.tie(n)[states[n.parent]][s] for n, s in list(zip(nodes, states))[1:]))
    for i, odds in enumerate(model.content_odds(nodes)):
        on, off = weight.take(1, i).sum(), weight.take(0, i).sum()
        assert odds == pytest.approx(np.log(on / off), rel=1e-6)


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 12))
    data = (centres[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(size=(3000, 12))).astype(np.float32)
    data[100:160] = data[100]  # more copies than a search returns
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, [float("inf")] * 12),
           (9100, [1.0, 2.0]), (9120, [3.0, 1.0]), (9140, [])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).toPandas()
    hits = 0
    for i in range(0, 3000, 20):
        scores = data.astype(np.float64) @ data[i].astype(np.float64)
        scores[i] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        found = got[got["query_id"] == i].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21))
        assert found["score"].to_numpy() == pytest.approx(scores[found["vec_id"]], rel=1e-12)
        hits += len(set(found["vec_id"]) & set(best))
        if i in (100, 120, 140):
            assert found["vec_id"].tolist() == best.tolist()
    assert hits >= 0.95 * 150 * 20
    assert got[got["query_id"] >= 3000][["query_id", "vec_id", "score"]].values.tolist() == [[9100, 9120, 5.0], [9120, 9100, 5.0]]
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_a_suffix_with_one_kind_of_label_does_not_decide_its_other_urls(spark):
    # Short .com paths are allowed and long ones blocked; all labelled .net URLs happen to be blocked.
    rows = [(i, f"https://a{i}.com/{'x' * (40 if i % 2 else 2)}/{'block' if i % 2 else 'allow'}") for i in range(200)]
    rows += [(1000 + i, f"https://b{i}.net/{'x' * 40}/block") for i in range(50)] + [(2000 + i, f"https://c{i}.net/xx/other") for i in range(50)]
    rules = tuple((f"a{i}.com", "/xx/" if i % 2 == 0 else "/xxx", "allow" if i % 2 == 0 else "block") for i in range(200)) + (("net", "/xxx", "block"),)
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules)
    assert got.where("page_id >= 2000 and verdict = 'allow'").count() == 50


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {(r.query_id, r.vec_id) for r in vector_search.nearest(table, table).collect()} == {(1, 2), (2, 1)}


def _story_page(i: int, story: str, other: str) -> tuple[str, str]:
    """A page made up for the tests, without an article or main element, and its main text."""
    lines = [f"Part {j} of story {i} tells what happened then." for j in range(1 + i % 4)]
    text = "".join(f"<p>{line}</p>" for line in lines)
    return (f"<body><div class={other}><p>Offer {i} ends soon, so call us today.</p></div><div class='{story}'>{text}"
            f"<div class={other}>Offer {i}</div></div><footer>us</footer></body>"), "\n".join(lines)


@pytest.mark.parametrize("story,other", [("entry-text", "teaserbox"), ("widget", "kicker")])
def test_names_are_learned_from_labelled_pages(story, other):
    """Unknown names get a meaning, and a name that usually means boilerplate can come to mean content."""
    untrained = html_extract.learn([])
    trained = html_extract.learn(_story_page(i, story, other) for i in range(200))
    held_out = [_story_page(i, story, other) for i in range(1000, 1040)]
    assert all(html_extract.extract(page, trained) == text for page, text in held_out)
    assert not any(html_extract.extract(page, untrained) == text for page, text in held_out)


@pytest.mark.parametrize("tag", ["<p data-x=it's>", "<p title=\"a > b\">", "<p title='\"'>", "<p \"odd\">", "<p a = \"x\" b=y/>", "<p a=>", "<p\nclass=x\n>", "<p a=\"it's\">"])
def test_no_markup_stays_in_the_text(model, tag):
    assert html_extract.extract(f"<article>{tag}First one.</p><p>It's <b>two</b>.</p></article>", model) == "First one.\nIt's two."
