from tessera.llm.main_text import extract_main_text, main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
<nav><ul><li>Home</li></ul></nav><div class="wrap"><h1>Title {0}</h1><p>First &amp;  only{0}
line <b>bold</b>.</p><p>Second{0}<br>part</p></div><div class="promo-{1}">Same words on every page</div>
<div class="comments"><p>Reader says {0}</p></div><footer>Contact</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_repeated_branches_go_and_the_article_stays(spark):
    # Made-up pages of one site; the class name of the repeated branch says nothing.
    rows = [(i, f"https://a.example/{i}", PAGE.format(i, "x").replace("promo-x", "k7")) for i in range(20)]
    rows += [(100, None, None), (101, "", ""), (102, "x", "<p>a<p>b &lt;c"), (103, "https://a.example/0", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    for i in range(20):
        assert found[i] == f"Title {i} First & only{i} line bold. Second{i} part"
    assert [found[i] for i in (100, 101, 102, 103)] == ["", "", "a b <c", found[0]]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_a_marked_article_is_all_that_counts():
    html = "<div>Before</div><article><header><h1>Head</h1></header><p>Body</p><aside>Aside</aside></article><div>After</div>"
    assert main_text(html) == "Head Body"


def test_an_article_with_many_addresses_stays(spark):
    # Made-up pages: one article under 90 addresses, and ten other articles of the site.
    rows = [(i, f"https://a.example/story?from={i}", PAGE.format("X", "a")) for i in range(90)]
    rows += [(i, f"https://a.example/{i}", PAGE.format(i, "a")) for i in range(90, 100)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {n} First & only{n} line bold. Second{n} part" for i, n in [(0, "X"), (89, "X"), (90, 90), (99, 99)])


def test_repeated_subheadings_of_a_marked_article_stay():
    html = "<div>Menu</div><article><h2>Summary</h2><p>Body</p></article>"
    assert main_text(html, frozenset({"/div", "/article/h2"})) == "Summary Body"


def test_a_wrapper_named_after_its_layout_keeps_the_article():
    article, beside = "<h1>Head</h1><p>Body of the page</p>", '<div class="sidebar"><p>Beside</p></div>'
    comments = '<div class="comments"><article>Reader</article></div>'
    for tag in ("article", "main", "div"):
        html = f'<div class="site has-sidebar"><{tag}>{article}</{tag}>{beside}{comments if tag != "div" else ""}</div>'
        assert main_text(html) == "Head Body of the page"
    assert main_text(f"<article>{article}</article>{comments}") == "Head Body of the page"


def test_an_open_head_ends_with_the_page_body():
    for body in ("<body><p>Words of the page</p>", "<p>Words of the page</p>", "<article>Words of the page</article>"):
        assert main_text(f"<html><head><title>T</title><meta charset=utf-8>{body}</html>") == "Words of the page"


def test_a_form_around_the_page_keeps_it_and_other_forms_go():
    login = "<form><p>Name</p></form>"
    for tag in ("article", "div"):
        page = f"<{tag}><h1>Head</h1><p>Body of the page</p>{login}</{tag}>"
        assert main_text(f"<body><form action=x>{page}</form></body>") == "Head Body of the page"


def test_names_that_every_block_carries_say_nothing():
    blocks = "".join(f'<div class="text-widget"><p>Part {i} of the page</p></div>' for i in range(4))
    assert main_text(f"<body>{blocks}</body>") == " ".join(f"Part {i} of the page" for i in range(4))


def test_a_reader_comment_marked_as_article_goes():
    assert main_text('<article><p>Body of the page</p></article><article class="comment"><p>Reader</p></article>') == "Body of the page"


def test_classes_of_single_pages_do_not_keep_a_site_apart(spark):
    # Made-up pages whose body and blocks carry the page's number.
    html = '<body class="postid-{0} k{0}"><div class="b-{0}"><p>Only {0}</p></div><div class="k7"><p>The same words</p></div></body>'
    rows = [(i, f"https://b.example/{i}", html.format(i)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as _unimportant", "2 as _host", "3 as host")
    found = extract_main_text(pages).collect()
    assert all(r["text"] == f"Only {r['page_id']}" and (r["_unimportant"], r["_host"], r["host"]) == (1, 2, 3) for r in found)
