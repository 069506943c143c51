"""All pages here are made up for the tests, some with broken markup on purpose."""

import html
import re

from stayreel.llm.main_text import extract_main_text
from stayreel.llm.queries import html_extraction
from stayreel.sources.dataset import load_table
from tests.support import assert_rows_equal, collect_sorted_rows

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower town was cut off. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Engineers will inspect both bridges, the old one first. Until then, ferries run every hour, day and night."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News, sport, weather.</a></ul>"

PAGES = {
    "declared furniture": (
        f"""<html><head><title>Site</title><style>p {{}}</style><script>let end = "</p>";</script></head>
        <body class="has-sidebar"><header><h2>The Daily</h2><nav>{MENU}</nav></header>
        <div id="cookieBanner"><p>We use cookies, as everyone does. Accept them, please.</p></div>
        <main><article><header><h1>Flood</h1></header><div class="text">{BODY}</div><div class="ad">Buy, now!</div>
        <h2>Next</h2><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p><a href="/map">A map</a></p>
        <section class="comments"><article><p>{FIRST_PARAGRAPH * 9}</p></article></section></article></main>
        <aside><p>{SECOND_PARAGRAPH * 3}</p></aside><form><p>Your name, please.</p></form><footer>&copy; Us</footer>""",
        [
            "Flood",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            "Next",
            "one",
            "two",
            "a",
            "b",
            "A map",
        ],
    ),
    "nothing but ratios to go by": (
        f"""<div><div>{MENU}</div><div><span>Monday</span></div><div>Weather: fine</div></div>
        <div><h1>Flood</h1><div>{BODY}<p>Short.</p></div></div><div><div>Most read</div><div>Contact us</div></div>""",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Short."],
    ),
    "a wordy sidebar and comments that nothing names": (
        f"""<div class="a"><p>{SECOND_PARAGRAPH}</p></div><div class="b"><h1>Flood</h1><div class="c">{BODY}</div></div>
        <div class="d"><h3>Your views</h3>{f'<div class="e"><b>Ann</b><p>{FIRST_PARAGRAPH}</p></div>' * 60}</div>""",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "an article that goes on after an advert": (
        f"<div class='x'><h1>Flood</h1>{BODY}</div><div class='y'>{FIRST_PARAGRAPH}</div><div class='x'><p>{SECOND_PARAGRAPH}</p></div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a title and a lead apart from the text": (
        f"""<body class="single-post"><header><h1>The Daily</h1></header><div><div class="entry-header"><h1>Flood</h1>
        <p>{SECOND_PARAGRAPH}</p></div><div class="text">{BODY}</div></div><div class="z"><p>{FIRST_PARAGRAPH}</p></div>""",
        ["Flood", SECOND_PARAGRAPH, FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a header in the main element": (
        f"<main><header><h1>Flood</h1></header>{BODY}</main>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "an article whose classes sound like furniture": (
        f"<article class='tag-social has-comments'><h1>Flood</h1>{BODY}</article><aside>{BODY * 3}</aside>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a form around it all": (
        f"<form><h1>Flood</h1>{BODY}<button>Send</button></form>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "references and white space": (
        "<p> Fish &amp;\n\tchips&nbsp;&lt;b&gt; caf&eacute; &#x1F41F; <b>bo</b>ld<br>next <!-- no --></p>",
        ["Fish & chips <b> café 🐟 bold next"],
    ),
    "broken markup": (
        f"<![if ie]><![?]></div><article><p><b>{FIRST_PARAGRAPH}<p hidden>no<p>{SECOND_PARAGRAPH}</b></i></article><footer>no",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "deep and long": (
        "<div>" * 5_000 + BODY * 5_000,
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5_000,
    ),
    "an endless reference": (f"a&#{'9' * 5_000};b", ["a\ufffdb"]),
    "no markup": ("Just text", ["Just text"]),
    "no article": (
        f"<nav>{MENU}</nav><div class='ad'>{FIRST_PARAGRAPH}</div><article></article>",
        [],
    ),
    "only links": (MENU, []),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_article_text_without_boilerplate(spark):
    pages = spark.createDataFrame(
        [(name, page) for name, (page, _) in PAGES.items()], "name string, html string"
    )
    for row in extract_main_text(pages).collect():
        assert row.text == "\n\n".join(PAGES[row.name][1]), row.name
        assert row.n_chars == len(row.text)


def test_extracts_article_element_text_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in collect_sorted_rows(load_table(spark, sample, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(html_extraction(spark, sample), expected)
