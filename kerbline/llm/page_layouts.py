"""Generate synthetic pages from a grammar of common layouts, to train an extractor when no labelled data exists.

Words are random letters, since no feature depends on the meaning of the text. Pages vary in structure: which
components they have, where those appear, and whether they are identified by tags, class names or not at all.
"""

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.html_dom import ROLE_KEYWORDS

_PAGES_PER_TASK = 200
_ROLE_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_NAMING_STYLE_WEIGHTS = {"tags": 4, "classes": 3, "opaque": 2, "bare": 1}
_WRAPPER_NAMES = (
    "page",
    "wrapper",
    "container",
    "site-content",
    "has-sidebar",
    "content-sidebar-wrap",
    "no-ads",
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``html`` and ``main_text`` (one block per line). Deterministic for a given seed."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    seeds_df = spark.range(
        first_seed,
        first_seed + num_pages,
        numPartitions=1 + num_pages // _PAGES_PER_TASK,
    )
    return seeds_df.mapInArrow(generate_partition, "html string, main_text string")


class _PageGenerator:
    """Generate one random page and record its main content blocks as ground truth."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._vocabulary = [self._letters(2, 9) for _ in range(400)]
        self._naming = self._any_naming()
        self._paragraph_words = self._pick(12, 30, 60, 120)
        self._paragraph_tag = self._pick("p", "p", "p", "p", "p", "div")
        self._paragraph_class = self._maybe(
            0.2, lambda: f' class="{self._letters(4, 6)}"'
        )
        wrapper = f'<div class="{self._letters(4, 6)}">{{}}</div>'
        self._block_wrapper = self._pick(
            *["{}"] * 15, wrapper, wrapper.format("<div>{}</div>"), "<div>{}</div>"
        )
        self._clutter = self._pick(0, 0.3, 0.6, 1, 1, 1, 1, 1, 1, 1)
        # Pages without semantic markup need an article, or their boilerplate would be indistinguishable from one.
        self._has_article = self._naming not in ("tags", "classes") or self._chance(
            0.93
        )
        self._lines: list[str] = []

    def page(self) -> dict[str, str]:
        site_name = self._words(1, 3)
        headline = self._words(2, 12).capitalize() + self._pick("", "", ".")
        title = self._pick(
            headline,
            headline,
            f"{headline} | {site_name}",
            site_name,
            self._words(3, 8),
            "",
        )
        top = [
            self._some({lambda: self._masthead(site_name): 0.6}),
            self._some({self._menu: 0.8}),
        ]
        top.insert(self._random.randint(0, 2), self._some({self._notice: 0.35}))
        top.append(self._some({self._advert: 0.45, self._form: 0.1}))

        main_column = self._some({self._menu: 0.2}) + (
            self._article(headline) if self._has_article else ""
        )
        main_column += self._some(
            {
                self._sidebar: 0.2,
                self._advert: 0.2,
                self._comments: 0.45,
                self._form: 0.15,
            }
        )
        columns = [
            self._pick(
                main_column, f"<div>{main_column}</div>", self._main(main_column)
            )
        ]
        for probability in (0.5, 0.15):
            columns.insert(
                self._pick(0, len(columns), len(columns)),
                self._some({self._sidebar: probability}),
            )
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]

        bottom = self._some({self._footer: 0.9}) + self._some({self._notice: 0.2})
        body = self._wrapped("".join(top) + self._wrapped("".join(columns)) + bottom)
        return {
            "html": f"<title>{title}</title><body>{body}</body>",
            "main_text": "\n".join(self._lines),
        }

    def _article(self, headline: str) -> str:
        if not self._clutter and self._chance(0.25):
            return self._pick(
                self._paragraph,
                lambda: self._kept(self._prose(1, self._paragraph_words)),
            )()
        tag = self._pick(*["h1"] * 6, "h2", "h2", "div", "p")
        headline_template = "<a href=x>{}</a>" if self._chance(0.08) else "{}"
        heading = self._maybe(
            0.88,
            lambda: self._block(tag, headline_template.format(self._kept(headline))),
        )
        heading += self._maybe(
            0.15, lambda: self._part("meta", self._words(2, 6), told=True)
        )
        if self._chance(0.2):
            heading = self._part("header", heading)
        if self._chance(0.07):
            body = self._kept(self._prose(5, 8 * self._paragraph_words))
        else:
            body = self._repeat(1, self._pick(1, 3, 8, 20), self._article_block)
        if self._chance(0.1):
            return self._interrupted(heading, body)
        if self._chance(0.2):
            body += self._repeat(1, 4, self._section)
        if self._chance(0.3):
            body = self._part("content", body, tag="div")
        body += self._some(
            {
                self._share_bar: 0.15,
                self._named_line: 0.1,
                lambda: self._comments(told=True): 0.1,
            }
        )
        if self._chance(0.1):
            return heading + self._part("content", body)
        if self._chance(0.04):
            # Content management systems add an article's topics and options to its CSS classes.
            topic = self._pick(*" ".join(ROLE_KEYWORDS.values()).split())
            return f'<div class="post tag-{topic}">{heading}{body}</div>'
        return (
            heading + body
            if self._chance(0.06 if self._clutter else 0.5)
            else self._part("content", heading + body)
        )

    def _interrupted(self, heading: str, body: str) -> str:
        """Generate an article split across identical containers, with ads between them."""
        container = self._part("content", "{}", tag="div")
        parts = self._pick([heading + body], [heading + body], [heading, body])
        parts += [
            self._repeat(1, 6, self._article_block) for _ in range(self._pick(1, 1, 2))
        ]
        has_attrs = "=" in container
        return "".join(
            container.format(part)
            + self._some({lambda: self._advert(not has_attrs): 0.7})
            for part in parts
        )

    def _section(self) -> str:
        heading = self._maybe(0.7, lambda: self._kept_block("h2", 1, 8))
        tag = "section" if self._naming == "tags" else "div"
        return f"<{tag}>{heading}{self._repeat(1, 4, self._article_block)}</{tag}>"

    def _article_block(self) -> str:
        def make_table_row() -> str:
            return (
                f"<tr>{self._repeat(2, 3, lambda: self._kept_block('td', 1, 4))}</tr>"
            )

        block_weights = {
            self._paragraph: 70,
            lambda: self._kept_block(self._pick("h2", "h3"), 1, 8)
            + self._paragraph(): 7,
            lambda: f"<ul>{self._repeat(2, 5, lambda: self._kept_block('li', 1, 16))}</ul>": 4,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 2,
            lambda: self._kept_block(self._pick("pre", "blockquote"), 3, 50): 3,
            lambda: f"<figure><img src=x>{self._kept_block('figcaption', 2, 14)}</figure>": 2,
            lambda: f"<table>{self._repeat(1, 4, make_table_row)}</table>": 2,
            lambda: f"{self._kept(self._prose(3, self._paragraph_words))}<hr>": 2,
            lambda: self._pick(
                self._advert, self._advert, self._sidebar, self._notice, self._form
            )(told=True): 6,
            self._named_line: 3,
            self._links: 1,
        }
        return self._block_wrapper.format(
            self._random.choices(list(block_weights), list(block_weights.values()))[0]()
        )

    def _paragraph(self) -> str:
        words = self._kept(
            self._prose(1, self._pick(4, *[self._paragraph_words] * 4, 250))
        ).split()
        if self._chance(0.3) and len(words) > 3:
            start = self._random.randrange(len(words))
            end = start + self._random.randint(1, min(8, len(words) // 2))
            open_tag, close_tag = self._pick(
                ("<a href=x>", "</a>"), ("<a href=x>", "</a>"), ("<b>", "</b>")
            )
            words[start:end] = [open_tag + " ".join(words[start:end]) + close_tag]
        return f"<{self._paragraph_tag}{self._paragraph_class}>{' '.join(words)}</{self._paragraph_tag}>"

    def _named_line(self) -> str:
        """Generate boilerplate that differs from a paragraph only by its class or ID."""
        role = self._pick("advert", "notice", "footer", "meta", "comments", "sidebar")
        tag = self._pick("p", "p", "div", "span")
        line = self._part(
            role, self._prose(2, self._paragraph_words), told=True, tag=tag
        )
        return self._line(line) if tag == "span" else line

    def _masthead(self, site_name: str) -> str:
        logo = self._block(
            self._pick("h1", "div", "div", "p"),
            self._pick(site_name, f"<a href=x>{site_name}</a>"),
        )
        tagline = self._maybe(0.4, lambda: self._line(self._prose(3, 14)))
        return self._part(
            "header", logo + tagline + self._some({self._menu: 0.4, self._form: 0.2})
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _share_bar(self) -> str:
        return self._part(
            self._pick("meta", "footer"),
            self._maybe(0.4, lambda: self._words(1, 2)) + self._links(),
        )

    def _notice(self, told: bool = False) -> str:
        text = self._prose(6, 50) + self._maybe(0.4, self._link)
        button = self._maybe(0.6, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._part("notice", self._pick(text, self._line(text)) + button, told)

    def _advert(self, told: bool = False) -> str:
        text = self._prose(2, 30)
        inner_html = self._pick(
            text,
            text,
            f"<a href=x>{text}</a>",
            self._line(text) + self._maybe(0.5, self._link),
        )
        return self._part(
            "advert",
            inner_html,
            told,
            self._pick("div", "div", "p") if inner_html == text else None,
        )

    def _form(self, told: bool = False) -> str:
        prompt = self._maybe(0.5, lambda: self._line(self._prose(3, 30)))
        fields = self._repeat(
            1, 3, lambda: self._line(f"<label>{self._words(1, 4)}</label><input>")
        )
        form = f"<form>{prompt}{fields}<button>{self._words(1, 2)}</button></form>"
        return self._pick(
            form, self._part("form", self._maybe(0.5, self._caption) + form, told)
        )

    def _sidebar(self, told: bool = False) -> str:
        teaser_tag = self._pick("div", "div", "li", "article")

        def make_teaser() -> str:
            return self._block(
                teaser_tag,
                self._block("h4", self._link(8)) + self._line(self._prose(5, 30)),
            )

        def make_widget() -> str:
            factories = (
                self._links,
                lambda: self._links(9),
                lambda: self._repeat(2, 4, make_teaser),
                self._blurb,
            )
            return self._maybe(0.7, self._caption) + self._pick(*factories)()

        widgets = (
            make_widget()
            if self._chance(0.6)
            else self._repeat(2, 3, lambda: self._block("div", make_widget()))
        )
        return self._part("sidebar", widgets, told)

    def _comments(self, told: bool = False) -> str:
        item_fmt = self._pick(
            self._part("comments", "{}"),
            "<div>{}</div>",
            "<li>{}</li>",
            "<article>{}</article>",
        )
        author_fmt = self._pick("{}", "{}", "<a href=x>{}</a>")
        byline_fmt = self._pick(
            *(
                self._block(tag, author_fmt)
                for tag in ("div", "div", "span", "h4", "header", "footer")
            ),
            "",
        )
        body_fmt = self._pick("{}", "{}", self._part("content", "{}", tag="div"))
        has_reply = self._chance(0.4)
        max_words = self._pick(15, 40, 120)

        def make_comment() -> str:
            text = self._repeat(
                1,
                self._pick(1, 1, 2),
                lambda: self._block("p", self._prose(3, max_words)),
            )
            return item_fmt.format(
                byline_fmt.format(self._words(1, 4))
                + body_fmt.format(text)
                + has_reply * self._link(1)
            )

        def make_inline_comment() -> str:
            return self._block(
                "p", f"<b>{self._words(1, 3)}</b> {self._prose(3, max_words)}"
            )

        thread = self._repeat(
            1, 6, make_inline_comment if self._chance(0.2) else make_comment
        )
        inner_html = self._maybe(0.7, self._caption) + self._pick(
            thread, f"<div>{thread}</div>"
        )
        return self._part("comments", inner_html + self._maybe(0.3, self._form), told)

    def _footer(self) -> str:
        notice = self._pick("&copy; ", "&copy; ", "") + self._prose(2, 30)
        extras = self._some({self._links: 0.4, self._blurb: 0.25, self._form: 0.05})
        if self._chance(0.1):
            return self._part("footer", notice, told=True, tag="p")
        return self._part("footer", extras + self._pick(notice, self._line(notice)))

    def _part(
        self, role: str, inner_html: str, told: bool = False, tag: str | None = None
    ) -> str:
        """Wrap a page component. Set ``told`` to force semantic markup when position alone doesn't identify its role."""
        naming_style = self._naming if self._chance(0.8) else self._any_naming()
        if naming_style == "tags" and role in _ROLE_TAGS and not tag:
            return self._block(_ROLE_TAGS[role], inner_html)
        tag = tag or self._pick("div", "div", "div", "section")
        if naming_style == "bare" and not told:
            return self._block(tag, inner_html)
        name = self._letters(4, 6)
        if told or naming_style != "opaque":
            keyword = self._pick(*ROLE_KEYWORDS[role].split())
            name = self._pick(
                keyword,
                keyword,
                f"{name}-{keyword}",
                f"{keyword} {name}",
                f"post-{keyword}",
            )
        return (
            f'<{tag} {self._pick("class", "class", "id")}="{name}">{inner_html}</{tag}>'
        )

    def _main(self, inner_html: str) -> str:
        return (
            self._block("main", inner_html)
            if self._naming == "tags"
            else self._part("content", inner_html, tag="div")
        )

    def _wrapped(self, inner_html: str) -> str:
        class_name = (
            self._pick(*_WRAPPER_NAMES)
            if self._naming in ("tags", "classes")
            else self._letters(4, 6)
        )
        if self._chance(0.02):
            return self._block("form", inner_html)
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.35)
            else inner_html
        )

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 7))]
        list_html = self._block(
            "ul", "".join(self._block("li", link) for link in links)
        )
        return self._pick(
            list_html,
            list_html,
            self._block("div", self._pick(" | ", " ", " &gt; ").join(links)),
        )

    def _link(self, max_words: int = 3) -> str:
        return f" <a href=x>{self._words(1, max_words)}</a>"

    def _caption(self) -> str:
        return self._block(self._pick("h2", "h3", "h3", "h4", "div"), self._words(1, 4))

    def _blurb(self) -> str:
        return self._repeat(1, 2, lambda: self._block("p", self._prose(8, 70)))

    def _line(self, inner_html: str) -> str:
        return self._block(self._pick("p", "div"), inner_html)

    @staticmethod
    def _block(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"

    def _kept_block(self, tag: str, min_words: int, max_words: int) -> str:
        return self._block(
            tag, self._kept(self._words(min_words, max_words) + self._pick("", "", "."))
        )

    def _kept(self, text: str) -> str:
        """Record a main content block. Only these are capitalized, so they never match a boilerplate block."""
        self._lines.append(text.capitalize())
        return self._lines[-1]

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._pick(".", ".", ".", ".", "")

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._vocabulary, k=self._random.randint(min_words, max_words)
            )
        )

    def _letters(self, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                string.ascii_lowercase, k=self._random.randint(min_length, max_length)
            )
        )

    def _any_naming(self) -> str:
        return self._random.choices(
            list(_NAMING_STYLE_WEIGHTS), list(_NAMING_STYLE_WEIGHTS.values())
        )[0]

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        """Sample boilerplate components independently and shuffle them. Probabilities are scaled down on plain pages."""
        parts = [
            self._maybe(self._clutter * probability, factory)
            for factory, probability in probabilities.items()
        ]
        return "".join(self._random.sample(parts, len(parts)))

    def _maybe(self, probability: float, factory: Callable[[], str]) -> str:
        return factory() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick[T](self, *options: T) -> T:
        return self._random.choice(options)
