from callsight.llm.main_text import extract_pages, main_text

LONG = "Some words of the article that go on for quite a while, as articles do. " * 4


def test_marked_article():
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>{LONG}<br>next
    line</b><p>Short.<div class="ad">Buy!</div><p>Caf&eacute; end.</p><section id="comments"><p>First! {LONG}</p></section></article>
    <aside>{LONG}</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"A & B\n{LONG}next line\nShort.\nCafé end."


def test_article_between_surge_and_dive():
    links = "".join(f"<div><a href=/{i}>Page {i}</a></div>" for i in range(8))
    page = f"<body>{links}<h2>Heading</h2><div>{LONG}</div><div>Short.</div><div>{LONG}</div>{links}</body>"
    assert main_text(page) == f"Heading\n{LONG.strip()}\nShort.\n{LONG.strip()}"


def test_one_very_long_paragraph_among_short_ones():
    for size in (20, 300):
        texts = [f"{i} ".ljust(size, "x") for i in range(12)]
        texts[6] = "y" * 10000
        links = "".join(f"<div><a href=/{i}>Page {i}</a></div>" for i in range(8))
        assert main_text(f"<body>{links}{''.join(f'<p>{t}</p>' for t in texts)}{links}</body>") == "\n".join(texts)


def test_links_around_the_text_of_a_marked_article():
    links = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(8))
    body = f"<h2><a href=/this>Title</a></h2><p>By A</p><p>Rome</p><p>May</p><p>{LONG}</p><ul>{links}</ul><p>{LONG}</p><p>End.</p>"
    found = main_text(f"<main><h4>Sections</h4><ul>{links}</ul>{body}<ul>{links}</ul></main>").split("\n")
    assert found[:5] == ["Title", "By A", "Rome", "May", LONG.strip()] and found[-2:] == [LONG.strip(), "End."] and len(found) == 15
    assert main_text("<article><a href=/><h2>Title</h2><p>Text</p></a></article>") == "Title\nText"
    assert main_text(f"<article><a name=top><p>{LONG}</p><p>End.</p></article>") == f"{LONG.strip()}\nEnd."


def test_words_on_a_container_of_the_article():
    body = f"<h1>Title</h1><p>{LONG}</p><div class=ad>Buy!</div><p>End.</p>"
    article = f"Title\n{LONG.strip()}\nEnd."
    menu = "<div><a href=/>Home</a></div>"
    comments = f"<div id=comments><article class=comment><p>{LONG * 9}</p></article></div>"
    for page in (f'<div class="content with-sidebar"><article>{body}</article></div>', f'<article class="post comment-open">{body}</article>',
                 f"<form>{menu}<main>{body}</main></form>", f'<div class="page has-banner">{menu}{body}{menu}</div>',
                 f'<div class="with-sidebar"><article>{body}</article>{comments}</div>', f"<article>{body}</article>{comments}",
                 f"<form action=/>{menu}{body}{menu}</form>", f"<header>{body}</header>"):
        assert main_text(f"<body>{menu}{page}<footer>us</footer></body>") == article, page
    assert main_text(f"<body><p>Short.</p><div class=comments>{LONG * 9}</div></body>") == "Short."


def test_linked_paragraphs_at_the_end_of_an_article():
    references = "".join(f"<li><a href=/{i}>Reference {i}</a></li>" for i in range(5))
    found = main_text(f"<article><p>{LONG}</p><ol>{references}</ol><p>Thanks.</p><p><a href=/x>Read the report</a></p></article>")
    assert found.split("\n") == [LONG.strip(), *(f"Reference {i}" for i in range(5)), "Thanks.", "Read the report"]


def test_short_paragraphs_at_either_end_of_an_unmarked_article():
    links = "".join(f"<div><a href=/{i}>Page {i}</a></div>" for i in range(8))
    short = "".join(f"<p>{i}.</p>" for i in range(5))
    assert main_text(f"<body>{links}<h1>Title</h1>{short}<p>{LONG}</p>{short}{links}</body>").split("\n") == [
        "Title", *(f"{i}." for i in range(5)), LONG.strip(), *(f"{i}." for i in range(5))]


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (2, "u", ""), (3, None, "plain text"), (4, "u", "<p>a<p>b" * 20000), (5, "u", "<div <p>>&#xZZ;</")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert found[1] == found[2] == "" and found[3] == "plain text" and len(found[4].split("\n")) == 40000 and len(found) == 5
    assert extract_pages(pages.limit(0)).collect() == []
