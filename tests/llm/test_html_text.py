"""Test article extraction and boilerplate removal on synthetic HTML pages."""

import pytest

from meterhouse.llm.html_text import PathRatioConfig, extract_pages
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal

FIRST_PARAGRAPH = "The harbour froze in January, and the ferries stopped. People walked across, carrying bread, coal and letters."
SECOND_PARAGRAPH = "By March the ice had turned grey. Nobody trusted it, though the postman, who was stubborn, went on as before."
LINKS = "".join(
    f'<li><a href="/{i}">Another story that you may like, number {i}.</a>'
    for i in range(9)
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

BOILERPLATE_TEMPLATES = {
    "semantic": f"<header><p>{FIRST_PARAGRAPH}</header><nav>{FIRST_PARAGRAPH}</nav>%s<aside>{BODY}</aside><footer>{SECOND_PARAGRAPH}</footer>",
    "named": f'<div class="cookieNotice">{BODY}</div>%s<div id="reader-comments"><article>{BODY * 3}</article></div>',
    "unnamed": f"<div><div>Town Gazette</div></div><ul>{LINKS}</ul>%s<div>Printed daily.</div><p>Top of page",
    "code": '<title>A title.</title><style>p {}</style><script>write("<p>No, no.</p>")</script><!-- <p>No. -->%s',
    "forms": f"%s<form><p>{FIRST_PARAGRAPH}<input><button>Send</button><select><option>One</select></form>",
    "hidden": f'<div hidden>{BODY}</div><div style="display: none">{BODY}</div>%s',
    "wrapped": '<body class="sidebar"><form><div class="content-sidebar"><main><div class="tag-ads">%s</form>',
}


@pytest.mark.parametrize(
    "container",
    ["<article>%s</article>", '<div class="x1">%s</div>', "<table><td>%s</table>"],
)
@pytest.mark.parametrize("name", BOILERPLATE_TEMPLATES)
def test_removes_boilerplate(name, container):
    assert (
        PathRatioConfig().main_text(BOILERPLATE_TEMPLATES[name] % (container % BODY))
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_keeps_short_blocks_adjacent_to_paragraphs():
    page = f"<div>Menu</div><div class=a><h1>Ice</h1><p>{FIRST_PARAGRAPH}<ul><li>Bread<li>Coal</ul><p>Yes.<ol>{LINKS}</ol></div>"
    assert PathRatioConfig().main_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        "Bread",
        "Coal",
        "Yes.",
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_title_above_article_body(tag):
    page = f"<div>Gazette</div><{tag} class=a><h1>Ice</h1><div>{BODY}</div></{tag}><div><h2>More</h2><ul>{LINKS}</ul></div>"
    assert PathRatioConfig().main_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_prefers_single_article_tag_over_longer_text_but_ignores_teasers():
    assert (
        PathRatioConfig().main_text(
            f"<article><p>{FIRST_PARAGRAPH}</article><div><div>{BODY * 9}</div></div>"
        )
        == FIRST_PARAGRAPH
    )
    teasers = "<article><p>Thaw is near.</article>" * 3
    assert (
        PathRatioConfig().main_text(f"<div class=a>{BODY}</div><div>{teasers}</div>")
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_decodes_entities_once_and_preserves_inline_text():
    page = "<p> Fish &amp;\n\tchi<b>ps, &lt;b&gt; &amp;amp; &#233;&#x4E2D;<br>and <a href=x>peas</a>."
    page += "<br><p>More.<br> <br>End."
    assert (
        PathRatioConfig().main_text(page)
        == "Fish & chips, <b> &amp; é中 and peas.\n\nMore.\n\nEnd."
    )


def test_extract_pages_returns_text_for_every_row(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{FIRST_PARAGRAPH}</nav><ul>{LINKS}</ul>", ""),
        ("Bare 🙂 text", "Bare 🙂 text"),
        (f"</div><![broken[ ]]><p>{FIRST_PARAGRAPH}</b></i>", FIRST_PARAGRAPH),
        ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (BODY * 10_000, "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)),
    ] * 2
    pages_df = create_dataframe(
        spark,
        "page_id long, url string, html string, text int",
        [(None, None, html, 1) for html, _ in cases],
    )
    assert_rows_equal(
        extract_pages(pages_df), [(None, None, text, len(text)) for _, text in cases]
    )
    assert_rows_equal(extract_pages(pages_df.limit(0)), [])
