"""A small synthetic training set for the default block classifier.

Pages combine common components in three markup styles: semantic elements, descriptive class names,
and bare ``div`` elements with no semantic hints. Some mark up their boilerplate but not their
article. Many have misleading markup: the article or one of its sections has a boilerplate-like
name, or a teaser also uses an ``article`` element.
"""

import random
from itertools import count

# Maps each page component to its semantic tag and descriptive class name.
_PARTS = {
    "article": ("article", "post-content"),
    "byline": ("header", "entry-header"),
    "menu": ("nav", "menu"),
    "masthead": ("header", "masthead"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
}
# Names that contain a boilerplate keyword but can label either content or boilerplate.
_AMBIGUOUS_NAMES = ("social-history", "share-prices", "related-ideas", "menu-planning")
_WRAPPERS = (
    '<div class="layout sidebar-left">',
    '<div id="nav-wrap">',
    "<form>",
    *["<div>"] * 9,
)


class _PageBuilder:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._numbers = count()
        self._style = ("semantic", "classes", "bare")[seed % 3]
        self._article_marked = self._style != "bare" and self._random.random() < 0.65
        self.main_blocks: list[str] = []

    def html(self) -> str:
        is_marked = self._style != "bare"
        choice = self._random.choice
        if self._random.random() < 0.1:
            # Generate an HTML fragment: text with minimal surrounding markup.
            tag = choice(["p", "div", "body"])
            return "".join(
                self._line(1, 900, tag, True) for _ in range(choice([1, 1, 1, 2]))
            )

        def make_boilerplate(max_words: int) -> str:
            """Generate a boilerplate block, kept short if there is no markup to identify it."""
            if is_marked:
                return self._line(
                    1, 300, choice(["div", "div", "p", "p", "h1", "h3", "li"])
                )
            return self._line(1, max_words)

        top_parts = [
            self._part("masthead", make_boilerplate(6)),
            self._part("menu", self._links()),
            self._part("notice", make_boilerplate(12)),
            self._part("advert", make_boilerplate(9)),
            self._line(1, 30 if self._article_marked else 5),
        ]
        bottom_parts = [
            self._part("sidebar", self._line(1, 3, "h3") + self._links()),
            (
                self._part(
                    "comments",
                    make_boilerplate(0) + make_boilerplate(0) + make_boilerplate(0),
                )
                if is_marked
                else ""
            ),
            (
                self._line(1, 90, choice(["p", "div"]))
                if self._article_marked
                else self._links()
            ),
            self._ambiguous(make_boilerplate(0)) if self._article_marked else "",
            self._part("footer", make_boilerplate(10)),
        ]
        article = self._article()
        if (
            self._random.random() < 0.3
            and len(" ".join(self.main_blocks).split()) > 150
        ):
            headline = self._line(2, 9, choice(["h2", "h3"]), linked=choice([0, 1]))
            bottom_parts.insert(
                0, f"<article>{headline}{self._line(4, 45, 'p')}</article>"
            )
        # Don't wrap an article with no title or container: it would look just like a long sidebar.
        wrapper = choice(_WRAPPERS) if self._article_marked or "<h1>" in article else ""
        return wrapper + self._some(top_parts) + article + self._some(bottom_parts)

    def _article(self) -> str:
        is_marked = self._article_marked
        rand = self._random.random
        choice = self._random.choice
        outer_title = ""
        body = self._line(1, 30, "h1", main=True) if rand() < 0.9 else ""
        if is_marked and rand() < 0.25:
            body = self._part("byline", body + self._line(2, 9, choice(["p", "div"])))
        elif rand() < 0.15:
            outer_title, body = body, ""
        if is_marked and rand() < 0.25:
            # Generate a short article.
            body += "".join(
                self._line(1, 25, "p", main=True) for _ in range(choice([1, 1, 2, 3]))
            )
            return outer_title + self._part("article", body)
        body += self._line(1 if is_marked else 20, 200, "p", main=True)
        for _ in range(self._random.randrange(9)):
            if rand() < 0.2:
                body += self._line(1, 8, "h2", main=True)
            if rand() < 0.1:
                body += "".join(self._line(1, 20, "li", main=True) for _ in range(3))
            if is_marked and rand() < 0.15:
                body += self._part(
                    "advert", self._line(1, 80, choice(["p", "div", "h3"]))
                )
            if self._style != "bare" and rand() < 0.2:
                body += self._ambiguous(
                    self._section() if rand() < 0.5 else self._widget()
                )
            tag = choice(["p", "p", "p", "p", "div", "blockquote"])
            link_fraction = choice(
                [0, 0, 0, 0.1, 0.3, *([0.6, 1] if is_marked and tag == "p" else [])]
            )
            body += self._line(
                1 if is_marked or tag == "p" else 20, 400, tag, True, link_fraction
            )
        if rand() < 0.15:
            body += self._links()
        return outer_title + (
            self._part("article", body) if is_marked else f"<div>{body}</div>"
        )

    def _section(self) -> str:
        heading = (
            self._line(1, 6, "h2", main=True) if self._random.random() < 0.8 else ""
        )
        word_ranges = [(18, 200), *[(2, 200)] * self._random.randrange(3)]
        return heading + "".join(
            self._line(*word_range, "p", main=True) for word_range in word_ranges
        )

    def _widget(self) -> str:
        label = self._line(1, 12, self._random.choice(["h2", "h3", "p", "div"]))
        return label + (self._links() if self._random.random() < 0.6 else "")

    def _ambiguous(self, inner_html: str) -> str:
        return f'<section id="{self._random.choice(_AMBIGUOUS_NAMES)}">{inner_html}</section>'

    def _some(self, parts: list[str]) -> str:
        return "".join(part for part in parts if self._random.random() < 0.7)

    def _part(self, part: str, inner_html: str) -> str:
        tag, class_name = _PARTS[part]
        if self._style == "semantic":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name if self._style == "classes" else "box"}">{inner_html}</div>'

    def _links(self) -> str:
        entries = range(self._random.randint(3, 6))
        tag, link_fraction = self._random.choice(
            [("li", 1), ("li", 1), ("li", 0.7), ("div", 0.7)]
        )
        return (
            "<ul>"
            + "".join(self._line(1, 12, tag, linked=link_fraction) for _ in entries)
            + "</ul>"
        )

    def _line(
        self, min_words: int, max_words: int, tag="div", main=False, linked: float = 0
    ) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        words = [f"w{next(self._numbers):05}" for _ in range(n_words)]
        if main:
            self.main_blocks.append(" ".join(words))
        n_link_words = round(n_words * linked)
        return f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'


def generate_labelled_pages(seeds: range = range(1_200)) -> list[tuple[str, str]]:
    """Generate one synthetic page per seed as an (HTML, main text) pair."""
    pages = [_PageBuilder(seed) for seed in seeds]
    return [(page.html(), "\n\n".join(page.main_blocks)) for page in pages]
