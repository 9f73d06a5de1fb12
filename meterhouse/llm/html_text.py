"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

Article blocks share their tag paths from the root and have a lot of text and punctuation per block,
whereas menus and teasers have little text or mostly link text. Both ratios are aggregated per path,
smoothed over the path tree so that headings and lists inherit the scores of nearby paragraphs, then
combined and thresholded. Paths through elements marked as navigation, ads, comments or similar
boilerplate are ignored. Each page is processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.documents import sanitize_text
from meterhouse.llm.tasks import Columns, make_text_udf

# HTML element categories: void, inline, and never part of an article's text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta noscript "
    "q rt ruby s samp script select small span strike strong style sub sup svg time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_SCOPES = ("article", "main")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate, and layout or topic keywords that override them.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?。，、！？"


class _TagPath(NamedTuple):
    """A path's `parent` index, last `tag`, and `scope`: the nearest enclosing `article` or `main`, if any."""

    parent: int
    tag: str
    scope: str


class _TextBlock(NamedTuple):
    path: int
    text: str
    linked: int


class _Element(NamedTuple):
    """An open element, with the path of its own or enclosing block and flags that exclude its text.

    Everything inside a `muted` element is excluded. A nested `main` clears `furniture` (boilerplate), and
    a nested `main` or `article` clears `aside` (a form or page header), since sites wrap whole pages in these.
    """

    tag: str
    path: int
    muted: bool = False
    furniture: bool = False
    aside: bool = False


class _Page(HTMLParser):
    """A parsed page: its text `blocks`, its `paths` (parents before children) and its count of `articles`."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[_TextBlock] = []
        self.paths = [_TagPath(0, "", "")]
        self.articles = 0
        self._numbers: dict[tuple[int, str, str], int] = {}
        self._open = [_Element("", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False
        self.feed(html.replace("<![", "<!"))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS:
            self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._open_tags[self._open.pop().tag] -= 1
        elif tag == "a":
            self.handle_endtag("a")
        self._open.append(
            self._element(tag, {name: value or "" for name, value in attrs})
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS:
                self._end_block()
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not (element.muted or element.furniture or element.aside):
            self._pieces.append(data)
            self._path = element.path
            self._linked += len(data.strip()) if self._open_tags["a"] else 0
            self._after_break &= data.isspace()

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        path_id = parent.path
        scope = self.paths[parent.path].scope
        if tag not in _INLINE_TAGS:
            path_id = self._numbers.setdefault(
                (path_id, tag, attributes.get("class", "")), len(self.paths)
            )
            if path_id == len(self.paths):
                self.paths.append(
                    _TagPath(parent.path, tag, tag if tag in _SCOPES else scope)
                )
        ignored = parent.muted or tag in _NON_CONTENT_TAGS
        boilerplate = parent.furniture and tag != "main"
        if attributes and tag not in ("html", "body", "main"):
            ignored = (
                ignored
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
            boilerplate = boilerplate or any(
                _is_boilerplate(attributes.get(name, ""))
                for name in ("class", "id", "role")
            )
        aside = tag not in _SCOPES and (
            parent.aside or tag == "form" or (tag == "header" and not scope)
        )
        self.articles += tag == "article" != scope and not (ignored or boilerplate)
        return _Element(tag, path_id, ignored, boilerplate, aside)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                _TextBlock(self._path, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._after_break = [], 0, False


@lru_cache(maxsize=4096)
def _is_boilerplate(names: str) -> bool:
    tokenized = (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names.split()
    )
    return any(
        _LAYOUT_KEYWORDS.isdisjoint(words) and _BOILERPLATE_KEYWORDS & {*words}
        for words in tokenized
    )


@dataclass(frozen=True)
class PathRatioConfig:
    """Tag-path scoring settings. A path is content if it scores at least `threshold` times the page's best.

    Smoothing propagates a path's ratios to its siblings in full. Each further step scales them by
    `inward` going down the tree and by `outward` going up, except within an article. If a page has a
    single `article`, or failing that a `main` element, paths outside it are weighted by `unmarked`.
    `length_weight` weights the length ratio against punctuation in the combined score. A heading is
    kept with the content directly after it. Other paths that are mostly link text are never content.
    """

    threshold: float = 0.5
    inward: float = 0.85
    outward: float = 0.2
    unmarked: float = 0.03
    length_weight: float = 0.7

    def main_text(self, html: str) -> str:
        """Return the text of the blocks on a page's content paths."""
        page = _Page(html)
        content_paths = self._content_paths(page)
        texts = []
        is_content = False
        for block in reversed(page.blocks):
            is_content = block.path in content_paths or (
                is_content
                and page.paths[block.path].tag in _HEADINGS
                and not block.linked
            )
            texts += [block.text] * is_content
        return "\n\n".join(reversed(texts))

    def _content_paths(self, page: _Page) -> set[int]:
        block_counts, text_chars, link_chars, punct_counts = (
            [0.0] * len(page.paths) for _ in range(4)
        )
        for path_id, text, link_length in page.blocks:
            block_counts[path_id] += 1
            text_chars[path_id] += len(text) - link_length
            link_chars[path_id] += link_length
            punct_counts[path_id] += sum(map(text.count, _PUNCTUATION)) * (
                1 - link_length / len(text)
            )
        has_main = any(path.tag == "main" for path in page.paths)
        content_scopes = (
            ("article",) if page.articles == 1 else _SCOPES if has_main else ()
        )
        # Divide by the square root of the block count so that many short paragraphs outscore one long teaser.
        weights = [
            (1 if path.scope in content_scopes else self.unmarked)
            / max(count, 1) ** 0.5
            for path, count in zip(page.paths, block_counts, strict=True)
        ]
        length_scores, punct_scores = (
            self._smoothed(list(map(mul, totals, weights)), page.paths)
            for totals in (text_chars, punct_counts)
        )
        alpha = self.length_weight
        scores = [
            alpha * length + (1 - alpha) * punct
            for length, punct in zip(length_scores, punct_scores, strict=True)
        ]
        min_score = self.threshold * max(scores)
        return {
            i
            for i, score in enumerate(scores)
            if score >= min_score and text_chars[i] > link_chars[i]
        }

    def _smoothed(self, ratios: list[float], paths: list[_TagPath]) -> list[float]:
        """Return the maximum of each path's own and propagated ratios, normalised by the highest ratio."""
        propagated = ratios.copy()
        for path_id in range(len(paths) - 1, 0, -1):
            parent_id = paths[path_id].parent
            decay = 1 if paths[parent_id].scope == "article" else self.outward
            propagated[parent_id] = max(
                propagated[parent_id], ratios[path_id], decay * propagated[path_id]
            )
        scores = propagated.copy()
        for path_id, path in enumerate(paths):
            scores[path_id] = max(scores[path_id], propagated[path.parent])
            decay = 1 if paths[path.parent].scope == "article" else self.inward
            propagated[path_id] = max(
                propagated[path_id], decay * propagated[path.parent]
            )
        max_ratio = max(ratios) or 1
        return [score / max_ratio for score in scores]


def main_text(html: Column, config: PathRatioConfig = PathRatioConfig()) -> Column:
    """Extract a page's article text: its blocks in order, separated by blank lines, with HTML entities decoded.

    Whitespace within a block is collapsed to one space. Malformed markup is parsed leniently, and a
    page that is null or has no article yields an empty string.
    """

    def extract_batch(pages: pa.Array) -> Columns:
        return {"text": [config.main_text(page or "") for page in pages.to_pylist()]}

    return make_text_udf(extract_batch, "text string")(html).text


def extract_pages(
    pages: DataFrame, config: PathRatioConfig = PathRatioConfig()
) -> DataFrame:
    """Return `page_id`, `url`, the `text` from `main_text` and `n_chars` for every row, including duplicates."""
    texts = pages.select(
        "page_id", "url", main_text(sanitize_text("html"), config).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
