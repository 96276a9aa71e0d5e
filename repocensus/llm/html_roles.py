"""Infer an HTML element's role on the page from its tag and attributes."""

import re
from typing import NamedTuple

NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords in classes, ids, roles and labels that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot "
    "footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Keywords often have a position prefix or layout suffix, as in ``sitefooter`` and ``commentlist``.
_COMPOUND_NAME_PATTERN = re.compile(
    "(?:bottom|global|left|main|page|reader|right|site|sub|top|user)?"
    f"({'|'.join(sorted({*_BOILERPLATE_NAMES, *_CONTENT_NAMES, 'header'}))})"
    "(?:area|bar|block|body|box|by[a-z]+|container|links|list|panel|section|slot|wrap|wrapper)?"
)
# A CMS adds an article's categories and tags as classes, which say nothing about its role.
_TAXONOMY_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|tag|topic)-[\w-]+")
_MAX_LABEL_WORDS = 3

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(NamedTuple):
    """The role implied by an element's markup. Its position in the page may override this."""

    is_furniture: bool
    is_header: bool
    is_content: bool
    unseen: bool


def infer_role(tag: str, attributes: str) -> Role:
    """Infer an element's role from its lowercase ``tag`` and raw ``attributes`` string."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keywords = (
        _extract_role_keywords(attrs)
        if attrs and tag not in ("html", "body")
        else set()
    )
    is_aria_hidden = attrs.get("aria-hidden", "").lower() == "true"
    # An ``entry-header`` belongs to the article, whereas a ``main-header`` belongs to the site.
    has_article_keyword = not _CONTENT_NAMES.isdisjoint(keywords - {"main"})
    return Role(
        is_furniture=tag in _BOILERPLATE_TAGS
        or is_aria_hidden
        or bool(keywords & _BOILERPLATE_NAMES),
        is_header=(tag == "header" or "header" in keywords) and not has_article_keyword,
        is_content=tag in ("article", "main") or bool(keywords & _CONTENT_NAMES),
        unseen=tag in NON_TEXT_TAGS or _is_hidden(attrs),
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _extract_role_keywords(attrs: dict[str, str]) -> set[str]:
    labels = [attrs.get(name, "") for name in ("class", "id", "role")]
    if len(aria_label_words := attrs.get("aria-label", "").split()) <= _MAX_LABEL_WORDS:
        labels += aria_label_words
    parts = _NAME_PART_PATTERN.findall(
        _TAXONOMY_CLASS_PATTERN.sub("", " ".join(labels))
    )
    return {
        match[1]
        for part in parts
        if (match := _COMPOUND_NAME_PATTERN.fullmatch(part.lower()))
    }
