import time

from vigil.llm.html_text import extract_pages, main_text, text_blocks, trained_tree

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>No title</title><style>p{margin:0}</style><script>var t="</p><p>no";</script>
</head><body><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy this now, it is cheap and good for all of you.</div>
<article><header><h1>Fish &amp; chips</h1></header><p><b>The   first&nbsp;line<br>goes on.<p>In.</p>
<p>A longer paragraph with <a href="x">one link</a> and caf&eacute; &lt;b&gt; &#8212; in it.</p>
<div class="share-buttons">Tell your friends</div><aside>See also</aside>
<section id="comments"><p>I am a reader and I have written a long comment about this article of yours.</p></section></article>
<div id="cookie-notice">We use cookies to make this page better for you and for us, believe it or not.</div>
<form><label>Name</label><input name="n"><button>Send</button></form><footer>&copy; example</footer>"""
PLAIN = f"""<div><a href=1>One</a></div><div><a href=2>Two</a></div><div>{'Some words of a story. ' * 12}</div>
<div>{'And more of the same. ' * 9}</div><div><a href=3>Next</a></div><div><a href=4>Last</a></div>"""


def test_article_without_its_surroundings():
    assert main_text(ARTICLE, trained_tree()).split("\n") == [
        "Fish & chips",
        "The first line goes on.",
        "In.",
        "A longer paragraph with one link and café <b> — in it.",
    ]


def test_page_without_structure():
    assert main_text(PLAIN, trained_tree()).split("\n") == [("Some words of a story. " * 12).strip(), ("And more of the same. " * 9).strip()]


def test_neighbours_and_length_decide():
    def columns(tree):
        return set() if len(tree) == 1 else {tree[0]} | columns(tree[2]) | columns(tree[3])

    assert 0 in columns(trained_tree()) and columns(trained_tree()) & {2, 3, 4, 5}
    story = ("Some words of a story. " * 12).strip()
    linked = "Here <a href=1>some words</a> are links, " * 6
    menu = "<div><a href=1>One</a></div>"
    page = f"{menu}<div>All prices without tax</div>{menu}<div>{story}</div><div>{linked}</div><div>{story}</div><div>The end.</div>{menu}<div>Made with care</div>{menu}"
    assert main_text(page, trained_tree()).split("\n") == [story, ("Here some words are links, " * 6).strip(), story, "The end."]
    assert main_text(f"{menu}<div>{story}</div>", trained_tree()) == main_text(f"{menu}<div>{story}</div>{menu}", trained_tree()) == story


def test_wrappers_of_the_whole_page():
    story = ("Some words of a story. " * 12).strip()
    inner = f"<div class='post-header'><h1>The headline</h1></div><p>{story}</p><p>{story}</p><div class='ad'>Buy this now, it is cheap.</div>"
    for body in (inner, f"<article>{inner}</article>", f"<main>{inner}</main>"):
        for wrapper in ("<form id=f action=x>{}</form>", "<div class='has-sidebar'>{}</div>", "<div class='has-sidebar'><form>{}", "{}"):
            page = f"<nav><a href=1>One</a></nav>{wrapper.format(body)}<footer>Made with care</footer>"
            assert main_text(page, trained_tree()).split("\n") == ["The headline", story, story], page


def test_broken_markup():
    assert [b.text for b in text_blocks("a < b <p class='x>y'>c</div></p><p>d<!-- open <p>e")] == ["a < b", "c", "d"]
    assert text_blocks("<script>no end <p>text") == []
    assert [b.text for b in text_blocks("<div><p>one" * 2_000)] == ["one"] * 2_000


def test_named_wrappers_around_every_block():
    story = ("Some words of a story. " * 12).strip()
    menu = "<nav><a href=1>One</a></nav>"
    for name in ("elementor-widget", "widget", "form-item", "banner-text"):
        wrap = lambda text: f"<div class='{name} {name}-x'><div>{text}</div></div>"
        body = wrap("<h1>The headline of it</h1>") + wrap(f"<p>{story}</p>") * 3
        for page in (f"{menu}{body}<footer>Made with care</footer>", f"{menu}<main>{body}</main><footer>Made with care</footer>"):
            assert main_text(page, trained_tree()).split("\n") == ["The headline of it", story, story, story], page


def test_elements_that_only_look_like_unseen_ones():
    story = ("Some words of a story. " * 12).strip()
    for tag in ("<video-player src=x>", "<svg class='i'/>", "<svg class=i />", "<svg><path d=''/></svg>", "<scripted-part>", "<button>", "<video src=x>", "<object>"):
        page = f"<article><p>{story}</p>{tag}<p>{story}</p></article><footer>Made with care</footer>"
        assert main_text(page, trained_tree()).split("\n") == [story, story], tag
    assert [b.text for b in text_blocks("<p title=it's>one</p><p title='a > b'>two</p>")] == ["one", "two"]


def test_broken_pages_take_linear_time():
    pieces = ["<script ", "<a b='", '<a b="', "<a ", "<div", "<!--", "<!", "</", "<div>", "</p></b></div></i>", "<video>", "<svg>x", "<p class=", "<a b='>\"", "class = ", "&#"]
    for piece in pieces:
        for end in ("", "<p class='>'", '>">', "</script>"):
            start = time.process_time()
            text_blocks("<p>Text</p>" + piece * (300_000 // len(piece)) + end)
            assert time.process_time() - start < 5, (piece, end)


def test_pages_table(spark):
    rows = [(1, ARTICLE, "old"), (2, None, "old"), (3, "", "old"), (4, "<nav></nav>", None), (1, ARTICLE, "old"), (None, "<p>tiny", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_pages(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    got = found.collect()
    assert [r.n_chars for r in got[1:4]] == [0, 0, 0] and [r.text for r in got[1:4]] == [""] * 3
    assert got[0] == got[4] and got[0].n_chars == len(main_text(ARTICLE, trained_tree())) and got[5].text == "tiny"
    assert extract_pages(pages.limit(0)).collect() == []
