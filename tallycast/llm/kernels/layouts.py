"""Generate synthetic pages with known main text to train the extractor on layouts without semantic markup.

The features do not depend on word meaning, so placeholder text is sufficient.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa

from tallycast.llm.kernels.dom import CUE_TOKENS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NEUTRAL_NAMES = ("", "", "row", "col", "box", "inner", "wrap", "c7")
_MISLEADING_NAMES = (
    "has-sidebar",
    "comments-open",
    "no-ads",
    "tag-social",
    "with-footer",
)


class SyntheticLayout:
    """A randomly generated page with its ``html`` and ``main_blocks``. The blocks are not in document order."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._uses_tags, self._uses_names = self._chance(0.5), self._chance(0.75)
        self._paragraph_tag = self._random.choice(["p"] * 5 + ["div", ""])
        self.main_blocks: list[str] = []
        self.html = self._body() if self._chance(0.05) else self._page()

    def _page(self) -> str:
        content = (
            self._some(0.2, "menu", "advert", "notice")
            + self._article()
            + self._comments(0.4)
        )
        content += self._some(0.2, "sidebar", "advert", "form")
        if self._chance(0.5):
            content = self._element(
                "main" if self._uses_tags else "div", self._name("content"), content
            )
        cols = [content, self._some(0.5, "sidebar")]
        self._random.shuffle(cols)
        middle = (
            "<table><tr><td>{}<td>{}</table>".format(*cols)
            if self._chance(0.07)
            else self._wrap("".join(cols))
        )
        top = (
            self._some(0.3, "notice")
            + self._some(0.7, "header", "menu")
            + self._some(0.4, "advert")
        )
        return f"<html><body>{self._wrap(top + middle + self._some(0.8, 'footer') + self._some(0.2, 'notice'))}"

    def _article(self) -> str:
        level = self._random.choice([1] * 6 + [2, 0])
        headline = f"<h{level}>{self._main(2, 12)}</h{level}>" if level else ""
        if self._uses_names and self._chance(0.3):
            headline += self._element(
                self._random.choice(["p", "div", "span"]), "byline", self._filler(2, 6)
            )
        if level == 1 and self._uses_tags and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        sections = [self._body() for _ in range(self._random.choice([1, 1, 1, 2, 3]))]
        if self._chance(0.4):
            tag, name = "section" if self._uses_tags else "div", self._name(
                "content"
            ) * self._chance(0.5)
            sections = [self._element(tag, name, section) for section in sections]
        content = (
            headline
            + self._inset(0.3).join(sections)
            + self._inset(0.3)
            + self._comments(0.15 * self._uses_names)
        )
        name = self._name("content") + f" {self._random.choice(_MISLEADING_NAMES)}" * (
            level == 1 and self._chance(0.1)
        )
        return self._element(
            "article" if self._uses_tags and self._chance(0.8) else "div", name, content
        )

    def _body(self) -> str:
        blocks = [self._paragraph()]
        for _ in range(self._count(1, 12) - 1):
            blocks.append(
                self._special_block() if self._chance(0.25) else self._paragraph()
            )
            blocks.append(self._inset(0.07))
        return "".join(blocks)

    def _paragraph(self) -> str:
        words = self._main(*self._random.choice([(1, 20), (15, 200), (15, 200)])).split(
            " "
        )
        if self._chance(0.25):
            start = self._random.randrange(len(words))
            stop = start + self._count(1, 8)
            words[start:stop] = [f"<a>{' '.join(words[start:stop])}</a>"]
        tag, text = self._paragraph_tag, " ".join(words)
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<div></div>"

    def _special_block(self) -> str:
        tag = self._random.choice(
            ["h2", "h2", "h3", "blockquote", "pre", "figcaption", "ul", "ol", "table"]
        )
        if tag in ("ul", "ol"):
            return self._element(
                tag,
                "",
                "".join(f"<li>{self._main(1, 25)}" for _ in range(self._count(2, 5))),
            )
        if tag == "table":
            rows = (
                f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 12)}"
                for _ in range(self._count(1, 4))
            )
            return self._element(tag, "", "".join(rows))
        text = self._main(1, 8) if tag.startswith("h") else self._main(4, 60)
        return self._element(
            tag, "", f"<p>{text}" if tag == "blockquote" and self._chance(0.5) else text
        )

    def _inset(self, probability: float) -> str:
        """Randomly generate in-article boilerplate. Without class or tag cues, link density is the only signal."""
        if not self._chance(probability):
            return ""
        if self._uses_names:
            return self._boilerplate(
                self._random.choice(
                    ["advert", "advert", "sidebar", "byline", "form", "notice"]
                )
            )
        if self._uses_tags:
            return self._boilerplate(
                self._random.choice(["sidebar", "form", "footer", "menu"])
            )
        return self._element("div", "", self._links())

    def _some(self, probability: float, *roles: str) -> str:
        return "".join(
            self._boilerplate(role, self._chance(0.85))
            for role in roles
            if self._chance(probability)
        )

    def _boilerplate(self, role: str, has_class: bool = True) -> str:
        prose = (
            self._filler(3, 10) if role in ("header", "form") else self._filler(5, 70)
        )
        prose = f"<p>{prose}</p>" if self._chance(0.5) else prose
        content = {
            "menu": self._links(),
            "byline": self._links(),
            "header": self._element(
                self._random.choice(["h1", "div"]), "", self._link()
            )
            + prose * self._chance(0.4),
            "sidebar": f"<h3>{self._filler(1, 3)}</h3>{self._links()}"
            + self._teaser() * self._chance(0.5),
            "footer": prose + self._links() * self._chance(0.5),
        }.get(role, prose + self._link() * self._chance(0.4))
        tag = (
            _SEMANTIC_TAGS.get(role, "div")
            if self._uses_tags or role == "form"
            else "div"
        )
        return self._element(tag, self._name(role) * has_class, content)

    def _teaser(self) -> str:
        tag = "article" if self._uses_tags and self._chance(0.4) else "div"
        return self._element(
            tag, "", f"<h4>{self._link()}</h4><p>{self._filler(8, 60)}"
        )

    def _comments(self, probability: float) -> str:
        if not self._chance(probability):
            return ""
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._uses_tags else "div"]
        )
        name = self._name("comment") * self._chance(0.7)
        comments = ""
        for _ in range(self._count(1, 7)):
            author = self._link() if self._chance(0.5) else self._filler(1, 3)
            content = (
                f"<div>{author}</div><p>{self._filler(4, 150)}</p>"
                + self._link() * self._chance(0.4)
            )
            comments += self._element(tag, name, content)
        heading = f"<h2>{self._filler(1, 3)}</h2>" * self._chance(0.7)
        content = (
            heading
            + (f"<ol>{comments}</ol>" if tag == "li" else comments)
            + self._some(0.3, "form")
        )
        return self._element(
            "section" if self._uses_tags else "div", self._name("comment"), content
        )

    def _links(self) -> str:
        links = [self._link() for _ in range(self._count(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self) -> str:
        return f"<a>{self._filler(1, 6)}</a>"

    def _wrap(self, content: str) -> str:
        for _ in range(self._random.choice([0, 0, 1, 2])):
            name = self._random.choice(
                [*_NEUTRAL_NAMES, "content", self._random.choice(_MISLEADING_NAMES)]
            )
            content = self._element(
                "form" if self._chance(0.03) else "div", name, content
            )
        return content

    def _name(self, role: str) -> str:
        return self._random.choice(
            CUE_TOKENS[role].split() if self._uses_names else _NEUTRAL_NAMES
        )

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self._filler(min_words, max_words).upper())
        return self.main_blocks[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        punctuation = self._random.choices(
            ["", ",", "."], [12, 1, 1], k=self._count(min_words, max_words)
        )
        return " ".join("x" * self._random.randint(2, 9) + mark for mark in punctuation)

    def _count(self, low: int, high: int) -> int:
        """Sample an integer from a log-uniform distribution, which favours small values."""
        return round(low * (high / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, class_name: str, content: str) -> str:
        return f'<{tag} class="{class_name}">{content}</{tag}>'


def make_layouts(seeds: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Generate one labelled page per row, using ``id`` as the random seed."""
    for batch in seeds:
        pages = [SyntheticLayout(seed) for seed in batch["id"].to_pylist()]
        yield pa.RecordBatch.from_pylist(
            [{"html": page.html, "main_blocks": page.main_blocks} for page in pages]
        )
