"""Synthetic labelled pages for training the extractor, generated by filling common site layouts with placeholder text.

Crawled pages can be labelled only when their markup identifies the article. Synthetic pages cover the same sections in
the markup styles other sites use: semantic tags, ``div`` elements with descriptive names, or no hints at all. Some
names are misleading, as on real sites. A block's label comes from the section it was generated for, never from a name.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from wardlake.llm.marks import AMBIGUOUS_WORDS, NAME_GROUPS

FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
COMMENTS_HEADINGS = (
    "Comments",
    "3 comments",
    "One reply to Lorem",
    "12 thoughts on Ipsum",
    "Leave a reply",
)


class _PageBuilder:
    """Builder for one synthetic page. ``main`` collects the article's text blocks in generation order."""

    def __init__(self, seed: int):
        self.random, self.main = random.Random(seed), []
        self.style = self.random.choices(["tags", "names", "bare"], [8, 8, 4])[0]
        self.marks_article = self.style == "tags" or self.random.random() < 0.4
        self.in_article, self.gated_share = False, self.random.choice(
            [0] * 10 + [0.3, 0.9]
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        ).capitalize()

    def prose(self, max_words: int = 80) -> str:
        return self.words(
            1, self.random.choice([4, 20, max_words, max_words])
        ) + self.random.choice([".", ".", ".", ""])

    def some(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.random.random() < probability else ""

    def box(self, tag: str, name_group: str, inner_html: str) -> str:
        if (
            self.marks_article
            if name_group == "named_content"
            else self.style == "tags" and tag != "div"
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        tag = self.random.choice(["div", "div", "section"])
        name = self.random.choice(NAME_GROUPS[name_group].split())
        name = self.random.choice(
            [name, name, name, f"{name}-{self.random.choice(FILLER_WORDS)}"]
        )
        attribute = (
            "class"
            if self.in_article or name_group == "named_content"
            else self.random.choice(["class", "id"])
        )
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def misnamed(self, probability: float, inner_html: str) -> str:
        """Randomly wrap article text in a ``div`` with a misleading layout, page-builder or paywall class."""
        class_name = self.random.choice(
            [
                "lorem-sidebar-wrap",
                "widget",
                "lorem-widget-box",
                "rail-lorem",
                "paywall",
            ]
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self.random.random() < probability
            else inner_html
        )

    def blurb(self, max_words: int = 40) -> str:
        return self.random.choice(
            ["{}", "<p>{}</p>", '<p>{} <a href="/">More</a></p>']
        ).format(self.prose(max_words))

    def heading(self) -> str:
        return self.maybe(0.6, lambda: f"<h3>{self.words(1, 4)}</h3>")

    def links(self, max_words: int = 2) -> str:
        template = self.random.choice(
            ['<li><a href="/">{}</a></li>'] * 3 + ['<a href="/">{}</a> | ']
        )
        return f"<ul>{self.some(lambda: template.format(self.words(1, max_words)), 1, 6)}</ul>"

    def menu(self) -> str:
        return self.box("nav", "named_menu", self.links())

    def header(self) -> str:
        template = self.random.choice(
            ["<div>{}</div>", '<h1><a href="/">{}</a></h1>', "<h2>{}</h2>"]
        )
        template = (
            "<h1>{}</h1>"
            if self.style != "bare" and self.random.random() < 0.2
            else template
        )
        inner_html = (
            template.format(self.words(1, 3))
            + self.maybe(0.4, self.blurb)
            + self.maybe(0.5, self.menu)
        )
        return self.box("header", "named_header", inner_html)

    def footer(self) -> str:
        legal = self.random.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self.prose(40)
        )
        return self.box("footer", "named_footer", self.maybe(0.4, self.links) + legal)

    def sidebar(self) -> str:
        teaser = self.random.choice(["{}", "<article>{}</article>"]).format(
            self.maybe(0.6, self.blurb)
        )
        return self.box(
            "aside",
            "named_side",
            self.heading() + teaser + self.maybe(0.7, lambda: self.links(9)),
        )

    def notice(self) -> str:
        return self.box(
            "div", self.random.choice(["named_notice", "named_advert"]), self.blurb(60)
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 2)}</label><input><button>Send</button>"
        return self.box(
            "form", "named_form", self.heading() + self.maybe(0.6, self.blurb) + fields
        )

    def comments(self) -> str:
        template = self.random.choice(
            ["<div><b>{}</b><p>{}</p></div>", "<li>{}: {}</li>", "<p>{}. {}</p>"]
        )
        if self.style == "tags" and self.random.random() < 0.4:
            template = "<article><h4>{}</h4><p>{}</p></article>"
        entries = self.some(
            lambda: template.format(self.words(1, 2), self.prose()),
            1,
            self.random.choice([1, 8, 8]),
        )
        if self.random.random() < 0.4:
            section = f"<h3>{self.random.choice(COMMENTS_HEADINGS)}</h3>{entries}"
            return (
                f"<div>{section}</div>"
                if self.in_article or self.random.random() < 0.5
                else section
            )
        return self.box(
            "div",
            "named_comment",
            self.heading() + entries + self.maybe(0.3, self.form),
        )

    def interruption(self) -> str:
        """Generate mid-article boilerplate. Without markup hints, only links are distinguishable from article text."""
        if self.style == "bare":
            return self.box("div", "named_side", self.links(9))
        hidden = f"<p hidden>{self.prose()}</p>"
        renderers = [
            self.notice,
            self.notice,
            self.sidebar,
            self.form,
            self.menu,
            self.comments,
            lambda: hidden,
        ]
        return self.random.choice(renderers)()

    def kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        link_length = self.random.choices(
            [0, len(text) // 4, len(text) * 3 // 5, len(text)], [40, 8, 2, 1]
        )[0]
        paywall_attr = (
            ' class="paywall"'
            if tag == "p" and self.random.random() < self.gated_share
            else ""
        )
        return f'<{tag}{paywall_attr}><a href="/">{text[:link_length]}</a>{text[link_length:]}</{tag}>'

    def chapter(self) -> str:
        """Generate an article section whose id or class contains an ambiguous boilerplate keyword."""
        word = self.random.choice(sorted(AMBIGUOUS_WORDS))
        tag = self.random.choice(["section", "div"])
        attributes = [
            f'id="{word}-lorem"',
            f'class="ipsum-{word}"',
            *[f'id="{word}"'] * 2 * self.marks_article,
        ]
        inner_html = self.kept("h2", self.words(1, 3)) + self.some(
            lambda: self.kept("p", self.prose()), 1, 3
        )
        return f"<{tag} {self.random.choice(attributes)}>{inner_html}</{tag}>"

    def passage(self, paragraph_tag: str) -> str:
        renderers = [
            lambda: self.kept(paragraph_tag, self.prose()),
            lambda: self.kept("h2", self.words(1, 8)),
            lambda: f"<ul>{self.some(lambda: self.kept('li', self.prose(10)), 2, 4)}</ul>",
            lambda: f"<table><tr>{self.some(lambda: self.kept('td', self.words(1, 3)), 2, 4)}</tr></table>",
            lambda: self.kept(self.random.choice(["blockquote", "pre"]), self.prose()),
            lambda: f"<div>{self.some(lambda: self.kept('p', self.prose()), 1, 3)}</div>",
            self.interruption,
            self.chapter,
        ]
        return self.random.choices(renderers, [22, 3, 1, 1, 1, 1, 3, 1])[0]()

    def title(self) -> str:
        return self.kept(
            self.random.choice(["h1", "h1", "h1", "h2", "h3"]), self.prose(10)
        )

    def article(self) -> str:
        paragraph_tag, self.in_article = (
            self.random.choice(["p", "p", "p", "div"]),
            True,
        )
        title = self.random.choice(["{}", "{}", "<div>{}</div>"]).format(
            self.maybe(0.85, self.title)
        )
        text = self.kept(paragraph_tag, self.prose()) + self.some(
            lambda: self.passage(paragraph_tag), 0, 12
        )
        text = self.misnamed(
            0.1, self.random.choice(["{}", "{}", "<div>{}</div>"]).format(text)
        )
        self.in_article = False
        trailing_html = (
            ""
            if self.style == "bare"
            else self.maybe(0.15, self.footer) + self.maybe(0.15, self.comments)
        )
        html = self.box(
            self.random.choice(["article", "article", "main"]),
            "named_content",
            title + text + trailing_html,
        )
        return self.misnamed(0.1, html)

    def page(self) -> str:
        top = (
            self.maybe(0.3, self.notice)
            + self.maybe(0.7, self.header)
            + self.maybe(0.7, self.menu)
        )
        middle = (
            self.maybe(0.3, self.sidebar)
            + self.maybe(0.3, self.notice)
            + self.article()
        )
        middle += (
            self.maybe(0.4, self.comments)
            + self.maybe(0.5, self.sidebar)
            + self.maybe(0.3, self.form)
        )
        middle = self.random.choice(
            [middle, middle, self.box("main", "named_content", middle)]
        )
        return f"<body>{top}{middle}{self.maybe(0.9, self.footer)}{self.maybe(0.2, self.notice)}</body>"

    def plain_page(self) -> str:
        """Generate a page with its text directly in ``body`` and little or no surrounding boilerplate."""
        self.style = "tags"
        tag = self.random.choice(["p", "p", "div"])
        text = self.maybe(0.4, self.title) + self.kept(tag, self.prose())
        text += self.maybe(0.6, lambda: self.some(lambda: self.passage(tag), 1, 4))
        return f"<body>{self.maybe(0.3, self.menu)}{text}{self.maybe(0.3, self.footer)}</body>"


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. The result is deterministic for a given seed."""
    builder = _PageBuilder(seed)
    html = builder.plain_page() if builder.random.random() < 0.15 else builder.page()
    return html, "\n".join(builder.main)
