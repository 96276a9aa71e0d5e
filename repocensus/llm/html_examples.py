"""Generate the small synthetic training set for the default block classifier.

Pages are assembled from common site sections and filled with placeholder words, since the features
ignore what the text says. Each section uses one of three markup styles: a semantic element, a
descriptive class name, or a plain ``div``. For better results on your own crawl, train on labelled
pages from that crawl.
"""

import random

# The semantic element and a typical class name for each page section.
_SECTION_MARKUP = {
    "menu": ("nav", "menu"),
    "masthead": ("header", "site-header"),
    "notice": ('div role="alert"', "cookie-notice"),
    "advert": ('div class="ad"', "advert"),
    "article": ("article", "post"),
    "links": ("aside", "related"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
    "column": ("main", "content"),
}
_MARKUP_STYLES = ("elements", "classes", "plain")


def generate_labelled_pages(
    num_pages: int = 1500, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, with the main text's blocks joined by newlines."""
    rng = random.Random(seed)
    pages = (_PageGenerator(rng) for _ in range(num_pages))
    return [(page.html(), "\n".join(page.main_blocks)) for page in pages]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._chance = rng
        self._style = rng.choice(_MARKUP_STYLES)
        self._texts = 0

    def html(self) -> str:
        if self._one_in(20):
            return self._article()
        if self._one_in(20):
            return self._fragment()
        if self._one_in(8):
            return self._flat()
        header = self._some(
            self._masthead, self._menu, self._menu, self._notice, self._advert
        )
        main_column = self._article() + self._some(
            self._links, self._comments, self._form
        )
        if self._one_in(3):
            main_column = self._part("column", main_column)
        elif self._one_in(4):
            main_column = f"<main>{main_column}</main>"
        columns = [main_column, self._some(self._sidebar, self._advert)]
        self._chance.shuffle(columns)
        footer = self._some(self._footer, self._notice)
        return f"<html><body>{header}{''.join(columns)}{footer}</body></html>"

    def _fragment(self) -> str:
        lengths = self._chance.choices([4, 12, 80], k=self._chance.randint(1, 3))
        return "".join(self._main("p", 1, max_words) for max_words in lengths)

    def _flat(self) -> str:
        """Generate an unnested page, where labels and short paragraphs differ only in context."""

        def generate_links() -> str:
            label = self._some(lambda: f"<p>{self._words(1, 5)}</p>")
            return label + "".join(f"<p>{self._link(1, 6)}</p>" for _ in range(3))

        parts = [self._some(lambda: self._main("h1", 1, 14)), self._main("p", 20, 120)]
        for _ in range(self._chance.randint(0, 4)):
            parts += [
                self._main("p", 1, self._chance.choice([8, 60])),
                self._main("p", 20, 120),
            ]
        return f"<body>{generate_links()}{''.join(parts)}{generate_links()}<p>{self._words(3, 12)}</p></body>"

    def _article(self) -> str:
        """Generate an article, with a main heading or an article tag so that it is identifiable."""
        title_tag = self._chance.choice(["h1", "h1", "h1", "h1", "h2", None])
        parts = [self._main(title_tag, 1, 14)] if title_tag else []
        is_permalink = title_tag == "h1" and self._one_in(10)
        if is_permalink:
            parts = [f'<h1><a href="/">{self.main_blocks[-1]}</a></h1>']
        body_start = len(parts)
        paragraph_tag = "div" if title_tag == "h1" and self._one_in(10) else "p"
        for _ in range(self._chance.choice([1, 2, 3, 5, 8, 14])):
            parts.append(
                self._main(
                    paragraph_tag, *self._chance.choice([(1, 8), (8, 40), (30, 250)])
                )
            )
            if self._one_in(8):
                parts.append(self._main(self._chance.choice(["h2", "h3"]), 1, 9))
            if self._one_in(12):
                parts.append(
                    f"<ul>{''.join(self._main('li', 1, 20) for _ in range(3))}</ul>"
                )
            if self._one_in(12):
                parts.append(
                    self._main(self._chance.choice(["blockquote", "pre"]), 3, 60)
                )
            if self._one_in(30):
                cells = "".join(self._main("td", 1, 6) for _ in range(4))
                parts.append(f"<div><table><tr>{cells}</tr></table></div>")
            if self._one_in(15):
                parts.append(
                    self._chance.choice([self._advert, self._links, self._sharing])()
                )
        if self._one_in(3):
            start = self._chance.randint(body_start, len(parts))
            size = self._chance.randint(1, 4)
            groups = (
                "".join(parts[i : i + size]) for i in range(start, len(parts), size)
            )
            parts[start:] = [f"<section>{group}</section>" for group in groups]
        while self._one_in(4):
            parts[body_start:] = ["<div>", *parts[body_start:], "</div>"]
        if title_tag != "h1" or is_permalink:
            return f"<article>{''.join(parts)}</article>"
        if self._style != "plain" and self._one_in(10):
            return "".join(parts)
        return self._part("article", "".join(parts))

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self._words(min_words, max_words))
        words = self.main_blocks[-1].split()
        if tag == "p" and self._one_in(4):
            num_linked = self._chance.randint(0, len(words) * 2 // 5)
            words[:num_linked] = ['<a href="/">', *words[:num_linked], "</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _masthead(self) -> str:
        name = self._chance.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
            self._link(1, 3)
        )
        return self._part(
            "masthead", name + self._some(lambda: f"<p>{self._words(3, 12)}</p>")
        )

    def _menu(self) -> str:
        return self._part("menu", self._list_of_links(3))

    def _links(self) -> str:
        return self._part(
            "links", f"<h3>{self._words(1, 3)}</h3>{self._list_of_links(12)}"
        )

    def _sharing(self) -> str:
        links = (self._link(1, 2) for _ in range(self._chance.randint(2, 4)))
        return f"<div>{self._words(1, 1)} {' '.join(links)}</div>"

    def _notice(self) -> str:
        return self._part(
            "notice", self._loose(f"{self._aside(8, 45)} {self._link(1, 3)}")
        )

    def _advert(self) -> str:
        text = self._link(3, 15) if self._one_in(3) else self._aside(3, 30)
        return self._part("advert", self._loose(text))

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 3)}</h3><p>{self._aside(10, 60)}</p>"
        return self._part("sidebar", self._some(lambda: about) + self._list_of_links(8))

    def _form(self) -> str:
        label = f"<label>{self._words(1, 3)}<input></label>"
        return self._part("form", f"<form><p>{self._words(4, 25)}</p>{label}</form>")

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._link(1, 3) if self._one_in(2) else self._words(2, 6)
            return f"<div><div>{self._loose(author)}</div><p>{self._aside(3, 80)}</p></div>"

        thread = "".join(generate_comment() for _ in range(self._chance.randint(1, 5)))
        return self._part("comments", f"<h2>{self._words(1, 3)}</h2>{thread}")

    def _footer(self) -> str:
        links = self._some(lambda: self._list_of_links(3))
        return self._part("footer", links + self._loose(self._aside(3, 40)))

    def _part(self, section: str, inner_html: str) -> str:
        element, class_name = _SECTION_MARKUP[section]
        style = self._chance.choice(_MARKUP_STYLES) if self._one_in(16) else self._style
        start_tag = {
            "elements": element,
            "classes": f'div class="{class_name}"',
            "plain": "div",
        }[style]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _list_of_links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._chance.randint(2, 6))]
        if self._one_in(3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._one_in(2) else text

    def _aside(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, usually short but occasionally as long as a full paragraph."""
        return self._words(min_words, 200 if self._one_in(12) else max_words)

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text that is unique within the page, so it identifies its block."""
        self._texts += 1
        return f"text{self._texts}" + " word" * (
            self._chance.randint(min_words, max_words) - 1
        )

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._one_in(2))

    def _one_in(self, n: int) -> bool:
        return self._chance.randrange(n) == 0
