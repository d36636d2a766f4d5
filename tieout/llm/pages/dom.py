"""Parse HTML, including malformed markup, into a tree of blocks in linear time and memory."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from tieout.llm.pages.hints import classify_heading, hint_of_names

ROOT, TEXT = "#root", "#text"

# In a labelled page, this attribute is "yes" on the main content and "no" on boilerplate nested within it.
LABEL_ATTRIBUTE = "data-main-text"

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(["div", "section"])
_HEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
_TITLE_TAGS = _HEADING_TAGS | {"tr", "th", "thead", "caption"}
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)


@dataclass
class DomTree:
    """A page's nodes in document order, with parents before children and text nodes as leaves.

    ``texts`` holds a (node index, block index, text) tuple for each text node. Inline elements only become nodes if
    they are controls or their attributes provide a hint or label.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [ROOT])
    hints: list[str | None] = field(default_factory=lambda: [None])
    texts: list[tuple[int, int, str]] = field(default_factory=list)
    link_characters: list[int] = field(default_factory=list)
    marks: dict[int, bool] = field(default_factory=dict)

    def add(self, parent: int, tag: str, hint: str | None = None) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.hints.append(hint)
        return len(self.parents) - 1

    def text_of(self, node_mask: list[bool]) -> str:
        """Join the selected text nodes, separating blocks with a space and collapsing whitespace."""
        parts, previous_block = [], None
        for node, block, text in self.texts:
            if node_mask[node]:
                parts.append(text if block == previous_block else " " + text)
                previous_block = block
        return " ".join("".join(parts).split())


def parse(html: str) -> DomTree:
    """Parse HTML, dropping scripts, styles, comments and the title. Missing end tags are inferred as in a browser."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.write(text)
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.write(parts[-1])
    builder.end_text()
    return builder.tree


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = DomTree()
        self._node, self._block = 0, 0
        self._outer: list[tuple[str, int]] = []
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_links = 0
        self._anchor_is_link = False

    def write(self, text: str) -> None:
        text = _unescape_html(text) if "&" in text else text
        self._pending.append(text)
        if self._open["a"] and self._anchor_is_link:
            self._pending_links += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self._pending.append(" " if tag in ("br", "hr") else "")
            return
        self._close_implied_by(tag)
        hint = label = None
        if attributes or "-" in tag:
            hint, label = _parse_hint_and_label(
                tag, attributes, in_code=self._open["pre"] + self._open["code"] > 0
            )
        if tag == "a":
            self._anchor_is_link = "href" in attributes.lower()
        self._outer.append((tag, self._node))
        self._open[tag] += 1
        if tag in _BLOCK_TAGS or tag in CONTROL_TAGS or hint or label is not None:
            self.end_text(tag in _BLOCK_TAGS)
            self._node = self.tree.add(self._node, tag, hint)
            if label is not None:
                self.tree.marks[self._node] = label
        if tag in CONTROL_TAGS and attributes.endswith("/"):
            self.close(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, node = self._outer.pop()
            self._open[closed_tag] -= 1
            if node != self._node:
                self.end_text(closed_tag in _BLOCK_TAGS)
                self._node = node

    def end_text(self, ends_block: bool = True) -> None:
        if self._pending:
            text = "".join(self._pending)
            if text.isspace():
                ends_block = True
            elif text:
                self.tree.texts.append(
                    (self.tree.add(self._node, TEXT), self._block, text)
                )
                self.tree.link_characters.append(self._pending_links)
                self._name_container(text)
            self._pending, self._pending_links = [], 0
        self._block += ends_block

    def _name_container(self, text: str) -> None:
        """Infer a container's hint from its leading heading, unless it already has one."""
        tree = self.tree
        container = self.tree.parents[self._node]
        is_leading_heading = (
            tree.tags[self._node] in _HEADING_TAGS and container == self._node - 1
        )
        if (
            is_leading_heading
            and tree.tags[container] in _CONTAINER_TAGS
            and tree.hints[container] is None
        ):
            tree.hints[container] = classify_heading(text)

    def _close_implied_by(self, tag: str) -> None:
        if tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self.close("p")
            for sibling in _IMPLIED_END_TAGS.get(tag, ()):
                if self.tree.tags[self._node] == sibling:
                    self.close(sibling)


def _unescape_html(text: str) -> str:
    """Decode character references.

    Long numeric references are first shortened to an equivalent form to avoid Python's digit limit on int parsing.
    """
    return unescape(
        re.sub(r"&#([0-9]{9,})", lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_hint_and_label(
    tag: str, attributes: str, in_code: bool
) -> tuple[str | None, bool | None]:
    """Return an element's hint and label, each None if absent.

    Inside code, names such as "comment" on inline elements denote syntax highlighting and are ignored.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    label = {"yes": True, "no": False}.get(values.get(LABEL_ATTRIBUTE))
    hidden_by_css = "style" in values and re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", values["style"]
    )
    if hidden_by_css or "hidden" in values or values.get("aria-hidden") == "true":
        return "hidden", label
    if in_code and tag not in _BLOCK_TAGS:
        return None, label
    names = [
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    ]
    if "-" in tag:
        names.append(tag)
    # An aria-label longer than two words is a title rather than a structural name.
    if (
        tag in _CONTAINER_TAGS
        and len(aria_words := values.get("aria-label", "").split()) <= 2
    ):
        names += aria_words
    hint = hint_of_names(" ".join(names))
    return None if hint == "header" and tag in _TITLE_TAGS else hint, label
