"""Synthetic labelled training pages, generated from common article site layouts.

Pages and their text are randomly generated in three markup styles: semantic elements, descriptive
class names, or neither. This prevents the model from relying on any single type of feature.
"""

from random import Random
from zlib import crc32

MAIN, SKIP = "data-main", "data-skip"

_WORDS = "harbor lantern meadow quietly over the a of and river stone carried morning under".split()
_MARKUP_STYLES = ("semantic", "named", "bare")


def generate_training_pages(count: int = 360, seed: int = 0) -> list[str]:
    """Generate pages where `data-main` marks main text and `data-skip` marks nested boilerplate."""
    rng = Random(seed)
    return [
        _PageGenerator(rng, _MARKUP_STYLES[index % 3]).page() for index in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, markup_style: str):
        self.chance = rng
        self.manner = markup_style

    def page(self) -> str:
        if self.manner != "bare" and self.chance.random() < 0.2:
            return self._flat_page()
        column = self._some(0.3, self._menu) + self._article()
        column += self._some(
            0.4, self._related, self._advert, self._comments, self._form
        )
        if self.manner == "semantic":
            column += self._some(0.3, lambda: f"<div>{self._paragraphs(1, 6)}</div>")
        if self.chance.random() < 0.6:
            column = self._box("main", "main content column", column)
        columns = self.chance.sample([column, self._some(0.6, self._sidebar)], 2)
        if self.chance.random() < 0.2:
            body = (
                f"<table><tr><td>{self._menu()}<td>{columns[0]}<td>{columns[1]}</table>"
            )
        else:
            body = self._wrapped("".join(columns))
        header = self._some(0.6, self._notice, self._masthead, self._menu, self._advert)
        footer = self._some(0.2, self._form, self._advert) + self._some(
            0.9, self._footer
        )
        return f"<html><body>{self._wrapped(header + body + footer)}</body></html>"

    def _flat_page(self) -> str:
        """Generate a page whose main text, if any, has no dedicated container element."""
        header = self._masthead(SKIP) + self._some(
            0.5, self._menu, self._advert, mark=SKIP
        )
        footer = self._some(0.6, self._sidebar, self._footer, mark=SKIP)
        if self.chance.random() < 0.4:
            return header + footer
        text = f"<h1>{self._words(2, 10)}</h1>{self._paragraphs(1, 4)}{self._passage()}"
        return f"<body {MAIN}>{header}{text}{footer}"

    def _article(self) -> str:
        title = self._some(0.75, lambda: f"<h1>{self._words(2, 10)}</h1>")
        if self.chance.random() < 0.3:
            title = self._box(
                "header", "entry-header headline", title + self._paragraphs(0, 1)
            )
        body = "".join(
            self._passage() for _ in range(self.chance.choice([1, 2, 4, 8, 12]))
        )
        if self.chance.random() < 0.4:
            class_name = self.chance.choice(["entry-content", "article-body", "part"])
            parts = [body, self._paragraphs(1, 2)][: self.chance.randint(1, 2)]
            body = "".join(self._box("div", class_name, part) for part in parts)
        if self.manner == "semantic" and self.chance.random() < 0.3:
            body = self._paragraphs(0, 1) + f"<section>{body}</section>"
            body += f"<section>{self._heading()}{self._passage()}</section>{self._paragraphs(0, 1)}"
        boilerplate = self._some(
            0.2, self._related, self._comments, self._footer, mark=SKIP
        )
        if self.chance.random() < 0.15:
            title = title.replace(">", f" {MAIN}>", 1)
            return title + self._box(
                "article", "post story entry", body + boilerplate, MAIN
            )
        return self._box(
            "article", "post story entry", title + body + boilerplate, MAIN
        )

    def _passage(self) -> str:
        cells = f"<td>{self._words(1, 4)}</td><td>{self._words(1, 6)}</td>"
        variants = [
            self._heading(),
            f"<ul>{''.join(f'<li>{self._words(1, 15)}</li>' for _ in range(3))}</ul>",
            f"<blockquote>{self._paragraphs(1, 1)}</blockquote>",
            f"<pre>{self._words(3, 20)}</pre>",
            f"<table><tr>{cells}</tr><tr>{cells}</tr></table>",
            f"<figure><img><figcaption>{self._words(3, 12)}</figcaption></figure>",
            f"<div>{self._words(1, 60)}</div>",
            f"<div>{self._paragraphs(1, 2)}</div>",
            f"<p>{self._link(8)}</p>",
            f"{self._words(5, 40)}<br>",
        ]
        use_variant = self.chance.random() < 0.4
        passage = (
            self.chance.choice(variants) if use_variant else self._paragraphs(1, 1)
        )
        # Without a descriptive class, an inline ad looks like a paragraph and adds no signal.
        boilerplate_builders = [self._related, self._form]
        if self.manner != "bare":
            boilerplate_builders += [self._advert, self._sidebar]
        return passage + self._some(0.06, *boilerplate_builders, mark=SKIP)

    def _masthead(self, mark: str = "") -> str:
        tag = self.chance.choice(["h1", "div", "div", "p"])
        site_name = self.chance.choice([self._link(3), self._words(1, 3)])
        inner_html = (
            f"<{tag}>{site_name}</{tag}>"
            + self._paragraphs(0, 1, 10)
            + self._some(0.5, self._menu)
        )
        return self._box("header", "site-header masthead header top", inner_html, mark)

    def _menu(self, mark: str = "") -> str:
        return self._box("nav", "menu navbar breadcrumbs", self._links(2), mark)

    def _related(self, mark: str = "") -> str:
        inner_html = self._some(0.5, self._heading) + self._links(8)
        return self._box("aside", "related share tags", inner_html, mark)

    def _sidebar(self, mark: str = "") -> str:
        inner_html = self._some(
            0.6, self._heading, lambda: self._links(6)
        ) + self._paragraphs(1, 2, 30)
        return self._box("aside", "sidebar widget", inner_html, mark)

    def _advert(self, mark: str = "") -> str:
        inner_html = self.chance.choice(
            [self._words(3, 30), self._link(10), self._paragraphs(1, 1, 30)]
        )
        return self._box("div", "ad promo sponsored", inner_html, mark)

    def _notice(self, mark: str = "") -> str:
        inner_html = f"<p>We use cookies. {self._words(0, 20)}</p>" + self._some(
            0.5, lambda: "<input>"
        )
        return self._box("div", "cookie-notice consent", inner_html, mark)

    def _form(self, mark: str = "") -> str:
        return f"<form {mark}>{self._paragraphs(0, 1, 20)}<label>{self._words(1, 6)}<input></form>"

    def _comments(self, mark: str = "") -> str:
        def build_comment() -> str:
            author = self._some(0.7, lambda: f"<div>{self._link(2)}</div>")
            return self._box("article", "comment item", author + self._paragraphs(1, 1))

        if mark and self.manner == "bare":
            return ""
        thread = "".join(build_comment() for _ in range(self.chance.randint(1, 6)))
        heading = self._some(0.5, lambda: "<h3>Comments</h3>")
        return self._box("div", "comments", heading + thread, mark)

    def _footer(self, mark: str = "") -> str:
        line = self.chance.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self._words(2, 20)
        )
        return self._box(
            "footer", "footer legal", self._some(0.5, self._menu) + line, mark
        )

    def _box(self, tag: str, class_names: str, inner_html: str, mark: str = "") -> str:
        """Build a container using a semantic `tag`, one of `class_names`, or an opaque class."""
        if self.manner == "semantic" and tag != "div":
            return f"<{tag} {mark}>{inner_html}</{tag}>"
        class_name = (
            f"x{crc32(class_names.encode())}"
            if self.manner == "bare"
            else self._one_of(class_names)
        )
        return f'<div class="{class_name}" {mark}>{inner_html}</div>'

    def _one_of(self, class_names: str) -> str:
        return self.chance.choice(class_names.split())

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self.chance.randint(0, 2)):
            inner_html = self._box(
                "div", "wrap row content page sidebar-layout", inner_html
            )
        return inner_html

    def _some(self, probability: float, *builders, **kwargs: str) -> str:
        return "".join(
            builder(**kwargs)
            for builder in builders
            if self.chance.random() < probability
        )

    def _paragraphs(self, min_count: int, max_count: int, max_words: int = 80) -> str:
        def build_paragraph() -> str:
            text = self._words(1, self.chance.choice([6, max_words, max_words]))
            return f"<p>{text} {self._some(0.2, lambda: self._link(3))}</p>"

        return "".join(
            build_paragraph() for _ in range(self.chance.randint(min_count, max_count))
        )

    def _heading(self) -> str:
        return f"<h2>{self._words(1, 6)}</h2>"

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.chance.randint(2, 4))]
        return self.chance.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _words(self, min_count: int, max_count: int) -> str:
        return " ".join(
            self.chance.choices(_WORDS, k=self.chance.randint(min_count, max_count))
        )
