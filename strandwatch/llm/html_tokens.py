"""Tokenize an HTML page into tags and text nodes, each labelled with its page zone."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

# Page zones. FURNITURE is boilerplate outside an article; INSET is boilerplate inside one.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"
INSET = "inset"
WORDS, LINK_WORDS, SPACE, OTHER_TAG = "#words", "#link", "#space", "#other"

# HTML tag names, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
KNOWN_TAGS = BLOCK_TAGS | frozenset(
    "a b button code em head i img input label link meta script span strong style".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav noscript select svg template".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(script|style|title|textarea|iframe)(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?"
    r"|((?:[^<]++|<(?![a-z!?/]))++)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

Token = tuple[str, str, str]


def _resolve_zone(
    parent_zone: str, parent_tag: str, tag: str, attribute_text: str
) -> str:
    attributes = {
        key: value.strip("'\"")
        for key, value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE if parent_zone == ARTICLE else MAIN
    if parent_zone in (FURNITURE, INSET):
        return (
            ARTICLE
            if parent_zone == INSET and parent_tag == "header" and tag == "h1"
            else parent_zone
        )
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    label_words = (
        set(re.split(r"[^a-z]+", label))
        for label in labels
        if tag not in ("html", "body")
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    has_boilerplate_label = any(
        words & BOILERPLATE_KEYWORDS and not words & MODIFIER_KEYWORDS
        for words in label_words
    )
    if tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_label:
        return INSET if parent_zone == ARTICLE else FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articlebody"
        else parent_zone
    )


def tokenize(page: str) -> list[Token]:
    """Return ``(zone, name, text)`` for each tag and text node. Tolerates unclosed elements and truncated pages."""
    tokens = []
    stack = [("", PLAIN)]
    open_counts = Counter()

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag, _ = stack.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for skipped_tag, closing_slash, tag, attributes, text in _MARKUP.findall(page):
        if text:
            text = html.unescape(text)
            tokens.append(
                (
                    stack[-1][1],
                    (
                        SPACE
                        if not text.strip()
                        else LINK_WORDS if open_counts["a"] else WORDS
                    ),
                    text,
                )
            )
        elif tag := (tag or skipped_tag).lower():
            if closing_slash or tag in IMPLICITLY_CLOSED_TAGS and stack[-1][0] == tag:
                close_element(tag)
            elif tag in BLOCK_TAGS and tag != "br":
                close_element("p")
            parent_tag, zone = stack[-1]
            tokens.append((zone, tag if tag in KNOWN_TAGS else OTHER_TAG, ""))
            if not (
                closing_slash
                or skipped_tag
                or tag in VOID_TAGS
                or attributes.endswith("/")
            ):
                may_change_zone = (
                    attributes
                    or tag in BOILERPLATE_TAGS
                    or tag in ("article", "main", "h1")
                )
                stack.append(
                    (
                        tag,
                        (
                            _resolve_zone(zone, parent_tag, tag, attributes)
                            if may_change_zone
                            else zone
                        ),
                    )
                )
                open_counts[tag] += 1
    return tokens


def iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield each block's first and last text token index and its whitespace-normalized text, skipping boilerplate."""
    parts, text_positions = [], []
    for position, (zone, name, text) in enumerate([*tokens, (PLAIN, "html", "")]):
        if name in BLOCK_TAGS:
            if text_positions:
                yield text_positions[0], text_positions[-1], " ".join(
                    "".join(parts).split()
                )
            parts, text_positions = [], []
        elif text and zone not in (FURNITURE, INSET):
            parts.append(text)
            text_positions += [position] * (name != SPACE)
