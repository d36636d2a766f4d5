"""Generate synthetic labelled pages in common web layouts, so a model can be trained without manual annotation.

Pages are assembled at random from typical components. The text is a placeholder, as the model has no word features.
"""

import random

from tieout.llm.pages.dom import LABEL_ATTRIBUTE
from tieout.llm.pages.hints import HINT_WORDS

_YES = f' {LABEL_ATTRIBUTE}="yes"'
_NO = f' {LABEL_ATTRIBUTE}="no"'
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
STYLES = ("semantic", "semantic", "named", "named", "bare")


def generate_starter_pages(count: int) -> list[str]:
    return [
        _PageGenerator(random.Random(seed), STYLES[seed % len(STYLES)]).html()
        for seed in range(count)
    ]


class _PageGenerator:
    """Generate a page whose components are identified by tags (semantic), class names (named) or neither (bare)."""

    def __init__(self, rng: random.Random, style: str) -> None:
        self._draw, self._style = rng, style

    def html(self) -> str:
        top = self._some(self._notice(), self._header(), self._menu(), self._advert())
        article = self._article()
        if article.startswith(("<article", "<main")):
            article = (
                self._some(self._stray_prose(), chance=0.15)
                + article
                + self._some(self._stray_prose())
            )
        main_column = (
            self._some(self._menu(), chance=0.2)
            + article
            + self._some(self._advert(), self._comments())
        )
        columns = [self._frame(main_column, "main"), self._some(self._sidebar())]
        middle = self._frame("".join(self._draw.sample(columns, 2)))
        return self._frame(
            top
            + middle
            + self._some(self._form(), self._footer(), self._notice(), self._hidden())
        )

    def _article(self) -> str:
        if self._style != "bare" and self._draw.random() < 0.15:
            return self._loose_article()
        blocks = [self._draw.choice([self._paragraph(), self._block()])]
        blocks += [self._block() for _ in range(self._draw.choice([0, 1, 2, 4, 7, 12]))]
        if self._style != "bare":
            for make_boilerplate in (
                self._advert,
                self._sidebar,
                self._form,
                self._hidden,
                self._notice,
                self._menu,
            ):
                blocks.insert(
                    self._draw.randint(0, len(blocks)),
                    self._some(make_boilerplate(), chance=0.12),
                )
            blocks.append(self._some(self._footer(), self._comments(), chance=0.2))
        body_template = self._draw.choice(
            ["{}", "{}", "<div>{}</div>", '<section class="text">{}</section>']
        )
        heading_templates = ["<h1>{}</h1>"] * 5 + [
            "<h2>{}</h2>",
            "",
            "<header><h1>{}</h1></header>",
        ]
        headline = self._link() if self._draw.random() < 0.2 else self._words(1, 10)
        content = self._draw.choice(heading_templates).format(
            headline
        ) + body_template.format("".join(blocks))
        if self._style == "semantic":
            return self._element(
                self._draw.choice(["article", "article", "main"]), _YES, content
            )
        article = self._element("div", _YES + self._name("content"), content)
        if self._style == "bare" or self._draw.random() > 0.15:
            return article
        return (
            article
            + self._some(self._advert())
            + self._element("div", _YES + self._name("content"), self._block())
        )

    def _loose_article(self) -> str:
        """Generate a headline and paragraphs without a wrapper element."""
        paragraphs = (
            self._words(1, self._draw.choice([3, 80, 80]))
            for _ in range(self._draw.randint(1, 8))
        )
        headline = self._element(
            self._draw.choice(["h1", "h1", "h2"]), _YES, self._words(1, 10)
        )
        return headline + "".join(self._element("p", _YES, text) for text in paragraphs)

    def _stray_prose(self) -> str:
        """Generate boilerplate text that is identifiable only by its position outside the article element."""
        return self._element(
            "div",
            _NO,
            "".join(self._paragraph() for _ in range(self._draw.randint(1, 4))),
        )

    def _block(self) -> str:
        return self._draw.choice(
            [
                *[self._paragraph()] * 6,
                f"<p>{self._words(1, 3)}</p>" * self._draw.randint(1, 3),
                f"{self._paragraph()}<p>{self._link()}</p>",
                f"<div>{self._words(3, 60)}</div>",
                f"<h2>{self._words(1, 6)}</h2>{self._words(0, 40)}",
                f"<blockquote><p>{self._words(5, 30)}</p></blockquote>",
                f"<ul><li>{self._words(1, 12)}<li>{self._words(1, 12)}{self._some(self._link())}</ul>",
                f"<table><tr><th>{self._words(1, 2)}<td>{self._words(1, 8)}</table>",
                f'<p>{self._words(0, 20)}<span class="text">{self._words(1, 9)}</span></p>',
            ]
        )

    def _paragraph(self) -> str:
        return f"<p>{self._words(2, 50)}{self._some(self._link(), chance=0.3)}{self._words(0, 40)}</p>"

    def _header(self) -> str:
        site_name = self._draw.choice([self._link(), self._words(1, 3)])
        title = self._element(
            self._draw.choice(["div", "div", "p", "h2", "h1"]), "", site_name
        )
        return self._part(
            "header", title + self._some(f"<p>{self._words(3, 10)}</p>", self._menu())
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sidebar(self) -> str:
        teaser = self._element(
            self._item_tag(), "", f"<h3>{self._link()}</h3>{self._aside_text()}"
        )
        heading = f"<h3>{self._words(1, 3)}</h3>"
        return self._part(
            "sidebar", self._some(heading, self._aside_text(), teaser, self._links())
        )

    def _comments(self) -> str:
        if self._style == "bare":
            return ""
        posts = (
            self._some(f"<div>{self._link()}</div>") + self._paragraph()
            for _ in range(self._draw.randint(1, 6))
        )
        return self._part(
            "comments",
            "".join(self._element(self._item_tag(), "", post) for post in posts),
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links()) + self._aside_text())

    def _advert(self) -> str:
        return self._part(
            "advert", self._link() if self._style == "bare" else self._aside_text()
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._aside_text() + self._some("<button>OK</button>")
        )

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._some(self._aside_text())}<label>Name</label><input><button>Send</button>",
        )

    def _hidden(self) -> str:
        return self._element(
            self._draw.choice(["div", "p", "span"]), f"{_NO} hidden", self._words(1, 50)
        )

    def _part(self, hint: str, content: str) -> str:
        if self._style == "semantic" and hint in _SEMANTIC_TAGS:
            return self._element(
                _SEMANTIC_TAGS[hint],
                _NO + self._some(self._name(hint), chance=0.2),
                content,
            )
        tags = ["div", "div", "section"] if "<" in content else ["div", "p", "span"]
        return self._element(self._draw.choice(tags), _NO + self._name(hint), content)

    def _frame(self, content: str, semantic_tag: str = "div") -> str:
        """Randomly wrap the content in a container element.

        Real wrappers are often named after another component they contain, and some sites wrap everything in a form.
        """
        tag = (
            semantic_tag
            if self._style == "semantic"
            else self._draw.choice(["div"] * 9 + ["form"])
        )
        misleading_class = self._name("sidebar") * (
            "<h1>" in content or "<main" in content
        )
        class_attribute = self._draw.choice(
            ["", "", self._name("content"), misleading_class]
        )
        return self._draw.choice(
            [content, self._element(tag, class_attribute, content)]
        )

    def _aside_text(self) -> str:
        return self._draw.choice(["{}", "<p>{}</p>"]).format(
            self._words(2, 10 if self._style == "bare" else 50)
        )

    def _item_tag(self) -> str:
        return self._draw.choice(
            ["div", "article" if self._style == "semantic" else "li"]
        )

    def _links(self) -> str:
        links = [self._link() for _ in range(self._draw.randint(1, 5))]
        return self._draw.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 5)}</a>'

    def _name(self, hint: str) -> str:
        return (
            ""
            if self._style == "bare"
            else f' class="{self._draw.choice(HINT_WORDS[hint].split())}"'
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "words " * self._draw.randint(min_words, max_words)

    def _some(self, *parts: str, chance: float = 0.55) -> str:
        return "".join(part for part in parts if self._draw.random() < chance)

    @staticmethod
    def _element(tag: str, attributes: str, content: str) -> str:
        return f"<{tag}{attributes}>{content}</{tag}>"
