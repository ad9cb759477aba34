"""Operators on pages and vectors, on small made-up tables."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from learnlytics.llm import block_labeller, url_models, vantage_trees


@pytest.fixture(scope="module")
def model():
    return block_labeller.train_labeller(pages=600, rounds=5)


def test_labeller_on_unseen_pages(model):
    rng, right, total = np.random.default_rng(99), 0, 0
    for _ in range(150):
        page, labels = block_labeller.practice_page(rng)
        blocks = block_labeller.read_blocks(page)
        assert len(blocks) == len(labels)
        right += ((block_labeller.label_pages(model, [blocks])[0] >= 0.5) == np.array(labels)).sum()
        total += len(labels)
    assert right / total > 0.97


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = block_labeller.Labeller.fresh(5, rng)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    x, y = rng.normal(size=(4, 3, 5)), rng.integers(0, 2, (4, 3)).astype(float)
    mask = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 0, 0.0]])

    def loss():
        p = net.predict(x, mask)
        return -(mask * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / mask.sum()

    for name, grad in net.gradients(x, mask, y).items():
        at = tuple(int(n) // 2 for n in net.w[name].shape)
        net.w[name][at] += 1e-4
        up = loss()
        net.w[name][at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - grad[at]) < 1e-4, name
        net.w[name][at] += 1e-4


def test_one_very_long_page_among_short_ones(model):
    long = "<article>" + "<p>One more line of the story.</p>" * 20_000 + "</article><footer><p>Imprint</p></footer>"
    pages = [block_labeller.read_blocks(page) for page in ["<p>a</p>"] * 63 + [long]]
    tracemalloc.start()
    found = block_labeller.label_pages(model, pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(p) for p in found] == [1] * 63 + [20_001]
    assert peak < 80e6
    alone = block_labeller.label_pages(model, pages[-1:])[0]
    np.testing.assert_allclose(found[-1], alone, atol=1e-5)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies</p></div><article><h1>A &amp; B</h1><script>"</p>"</script>
<p>First <b>part<br>of</b>
 the text, and it goes on.<p>Second part &eacute; of it.</article><footer>&copy; 2026 Site</footer>"""


def test_text_of_a_page(spark, model):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "v", ""), (3, "w", "<")],
                                  "page_id long, url string, html string")
    rows = block_labeller.extract_text(pages, model).collect()
    text = "A & B\nFirst part of the text, and it goes on.\nSecond part é of it."
    assert [r.text for r in rows[:4]] == [text, text, "", ""] and rows[0].n_chars == len(text) and len(rows) == 5


@pytest.mark.parametrize("script", [
    "for(i=0;i<n;i++){}", "for (i = 0; i < n; i++) {}", "if(a<b){s='<p>it\\'s'}", "<!-- x", "s = '</scripts>'"])
@pytest.mark.parametrize("closing", ["</script>", "</SCRIPT >"])
def test_text_after_a_script_stays(script, closing):
    page = f"<body><p>Before <script>{script}{closing}it.</p><p>After it.</p><script>x</script><p>End.</p></body>"
    assert [text for _, text, _ in block_labeller.read_blocks(page)] == ["Before it.", "After it.", "End."]


def test_url_rules_and_models(spark):
    urls = [f"http://news{i}.example.com/en/story-{i}" for i in range(30)]
    urls += [f"http://casino-{i}.example.com/en/win" for i in range(10)]
    urls += ["HTTP://A.Example.NET/en/x?y", "http://b.net", "http://c.net/x#y", "http://x.org/fr/1", None, "nothing",
             "http://a.example.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_models.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert all(rows[i].verdict == "allow" for i in range(30)) and all(rows[i].verdict == "block" for i in range(30, 40))
    assert [tuple(rows[i][1:5]) for i in range(40, 47)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "", None, "allow"),
        ("c.net", "/x", "net/", "block"), ("x.org", "/fr/1", "org/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("a.example.com", "/de/1", "example.com/de/", "block")]
    assert url_models.judge_urls(pages.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(900, 6)), 2)
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    bad = [(901, None, 0), (902, [0.0] * 6, 0), (903, [float("nan")] * 6, 0), (None, [1.0] * 6, 0), (904, [None] * 6, 0)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    found = vantage_trees.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, relax=1.0, shard_rows=400,
                                  query_rows=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, 900, 20):
        score = np.round(x @ x[i], 9)
        want = [j for j in np.lexsort((np.arange(900), -score)) if j != i][:10]
        assert np.allclose(score[got[i]], score[want])
    assert len(got) == 45
    assert vantage_trees.neighbour_report(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("length", [30.0, 1e8, 1e150])
def test_a_long_vector_spoils_no_search(spark, length):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 12))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[7] *= length
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for relax, least in ((1.0, 1.0), (1.25, 0.95)):
        found = vantage_trees.nearest(vectors, vectors.where("vec_id % 40 = 7"), relax=relax).collect()
        right = 0
        for i in range(7, 2000, 40):
            want = [j for j in np.argsort(-(x @ x[i])) if j != i][:20]
            right += len({r.vec_id for r in found if r.query_id == i} & set(want))
        assert len(found) == 1000 and right >= least * 1000
