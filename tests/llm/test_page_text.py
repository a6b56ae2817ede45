"""Main text of small hand-written pages."""

from alphaloom.llm import page_text

WEIGHTS = {"p": -0.05, "/p": -0.05, "b": -0.05, "/b": -0.05, "br": -0.05, "h1": -0.05, "/h1": -0.05, "div": -4.0, "/div": -4.0}
STORY = "one two three four five six seven eight nine ten eleven twelve"


def text(page):
    return page_text.main_text(page, WEIGHTS)


def test_keeps_the_article_alone():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body>
    <nav><ul><li><a href=x>Home page of ours</a></li></ul></nav><div class="cookie-notice">We use cookies on this site today</div>
    <article><header><h1>A &amp; B</h1></header><p>{STORY} f<b>o</b>o<br>bar<!-- no --><p class="x>y">caf&eacute;\n&#8217;s &lt;b&gt;
    <aside>Read more of this</aside><script>var a = "</p> <p>words";</script><p>End.</article>
    <section class='comments'><p>{STORY}</section><form><p>{STORY}</form><footer>{STORY}</footer></body></html>"""
    assert text(page) == f"A & B {STORY} foo bar café ’s <b> End."


def test_odd_pages():
    assert text(None) == text("") == text("<p></p>") == text("<nav>menu words</nav>") == ""
    assert text("plain words") == "plain words"
    assert text(f"<div><div><p>{STORY}</p><p>cut &am") == f"{STORY} cut &am"
    assert text(f"<p>{STORY}</p><p>cut <a hre") == f"{STORY} cut"
    assert text(f"<p>{STORY} 1 < 2") == f"{STORY} 1 < 2"


def test_weights_come_from_labelled_pages(spark):
    page = f"<body><nav><ul><li>a</li><li>b</li></ul></nav><article><p>{STORY}</p><p>x</p></article><p>out of it</body>"
    rows = [(k, "u", page, 1) for k in range(30)] + [(90, None, None, 1), (91, "u", "", 1), (91, "u", "", 1)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    weights = page_text.fit_tag_weights(frame)
    assert weights["li"] < -3 and weights["article"] < -2 and weights["p"] == -0.05
    got = page_text.extract_main_text(frame).collect()
    assert len(got) == 33 and {(r.text, r.n_chars) for r in got if r.page_id < 90} == {(f"{STORY} x", len(STORY) + 2)}
    assert {(r.text, r.n_chars) for r in got if r.page_id >= 90} == {("", 0)}
    assert page_text.extract_main_text(frame.limit(0)).collect() == []
