"""Main text, web archives and vector search on rows made up for the test."""

import hashlib

import numpy as np

from netpulse.llm import html_text, vector_search, warc

PAGE = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a><a>More</a></nav><article><h1>A title</h1>"
        "<p>First &amp; long  enough\nparagraph of text.<br>Same block.<aside>Buy this now</aside><p>Last.</article>"
        "<script>var a = '<p>no</p>'</script><footer>Many words that belong to the foot of the page</footer>")


def test_main_text(spark):
    weights = html_text.learn_weights([PAGE] * 10)
    want = "A title\n\nFirst & long enough paragraph of text. Same block.\n\nLast."
    assert html_text.main_text(PAGE, weights) == want
    assert html_text.main_text(PAGE.replace("article", "div"), weights) == want
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<<p <a \"")], "page_id long, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages, weights).collect()}
    assert texts[1] == want and texts[2] == texts[3] == ""


def test_names_of_elements_around_the_whole_page_do_not_count():
    def wrapped(page):
        return page.replace("<body>", "<body class='has-sidebar comments-open'><form id='aspnetForm'><div class='no-header'>")

    weights = html_text.learn_weights([PAGE] * 10)
    want = html_text.main_text(PAGE, weights)
    for learned in (weights, html_text.learn_weights([wrapped(PAGE)] * 10)):
        assert html_text.main_text(wrapped(PAGE), learned) == want
        assert html_text.main_text(wrapped(PAGE.replace("article", "div")), learned) == want
    beside = PAGE.replace("<article>", "<div class='no-header'>").replace("</article>", "</div>")
    assert html_text.main_text(beside, weights) == want


def test_elements_without_end_tag_hide_nothing_after_them():
    weights = html_text.learn_weights([PAGE] * 10)
    want = html_text.main_text(PAGE, weights)
    assert want and html_text.main_text(PAGE.replace("</head>", ""), weights) == want
    for lone in ("<svg/>", "<button>", "<select>", "<iframe src='x'>"):
        assert html_text.main_text(PAGE.replace("<article>", f"<article>{lone}"), weights) == want


def _prose(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_lists_inside_an_article_are_kept():
    weights = html_text.learn_weights([PAGE.replace("<a>More</a>", "<ul><li>One<li>Two</ul>")] * 10)
    items = "".join(f"<li>item {i}</li>" for i in range(30))
    page = f"<body><nav><ul><li>Home</li></ul></nav><article><p>{_prose('a', 40)}</p><ul>{items}</ul><div>{_prose('b', 60)}</div></article>"
    want = "\n\n".join([_prose("a", 40), *(f"item {i}" for i in range(30)), _prose("b", 60)])
    assert html_text.main_text(page, weights) == want
    assert html_text.main_text(page.replace("article>", "section>"), weights) == want


def test_names_below_the_mark_do_not_hide_its_text():
    weights = html_text.learn_weights([PAGE] * 10)
    for name in ("content no-sidebar", "share-buttons-on", "search-results", "widget-area"):
        page = f"<body><nav>Home</nav><main><div class='{name}'><p>{_prose('a', 40)}</p><p>{_prose('b', 9)}</p></div></main><footer>End</footer>"
        assert html_text.main_text(page, weights) == f"{_prose('a', 40)}\n\n{_prose('b', 9)}", name


def test_long_comments_are_not_the_article():
    weights = html_text.learn_weights([PAGE] * 10)
    news = f"<article><p>{_prose('a', 50)}</p></article>"
    for comments in (f"<article class='comment'><p>{_prose('c', 300)}</p></article>",
                     f"<article class='user-comment odd'><p>{_prose('c', 300)}</p></article>",
                     f"<div id='comments'><article><p>{_prose('c', 300)}</p></article></div>"):
        for page in (f"<body>{news}{comments}", f"<body><form id='all'>{news}{comments}</form>", f"<body><main>{news}{comments}</main>",
                     f"<body>{news.replace('article', 'div')}{comments}"):
            assert html_text.main_text(page, weights) == _prose("a", 50), page[:80]


def test_the_scan_finds_the_best_of_all_runs():
    weights = html_text.learn_weights([PAGE] * 10)
    rng = np.random.default_rng(3)
    for _ in range(60):
        page = "".join(rng.choice(["<div>", "</div>", "<p>", "<nav>", "</nav>", "<li>", f"{_prose('w', int(rng.integers(1, 6)))} "], 25))
        parts = list(html_text.read_parts(page))
        scores = html_text.part_scores(parts, weights)
        start, end = html_text.best_run(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert np.isclose(sum(scores[start:end]), max(every, default=0.0))


def test_long_values_and_deep_pages_are_read_whole():
    weights = html_text.learn_weights([PAGE] * 10)
    want = html_text.main_text(PAGE, weights)
    assert html_text.main_text(PAGE.replace("<article>", f"<article data-x='{'<b>no text</b> ' * 1000}'>"), weights) == want
    thread = "<div class='comments'>" + "<div>" * 300 + "deep" + "</div>" * 300 + "late</div>after"
    around = {p.text: p.around for p in html_text.read_parts(f"<p>{'word ' * 50}{thread}") if p.text}
    assert ".comments" in around["late"] and ".comments" not in around["after"]


def test_archives_round_trip(spark, tmp_path):
    long = "ä" * 800
    rows = [(1, "http://a/", long), (5, None, long), (3, "http://b/\r\nX: y", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(spark, pages, f"file://{tmp_path}/warc")).collect()
    assert len(read) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in read:
        revisit = r.page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(html[r.page_id]).hexdigest(), len(html[r.page_id]))
        assert revisit or bytes(r.payload) == html[r.page_id]


def test_recall_against_all_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    index = vector_search.build_index(spark, table, str(tmp_path / "index"), shard_vectors=500)
    found = vector_search.search(index, table.where("vec_id % 20 = 0"), 10, query_block=40).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query] if query < 1500 else np.zeros(0)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], score[own.sort_values("rank")["vec_id"]])
    assert hits >= 0.95 * 10 * 75 and found["query_id"].nunique() == 75
