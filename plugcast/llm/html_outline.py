"""Parse a page's HTML into a tree of layout nodes and their text blocks.

Nodes correspond to layout elements. Text elements such as paragraphs and headings become nodes only if
they have a class or role, or are hidden; otherwise their text belongs to the enclosing node. Unclosed
and unmatched tags are handled leniently, much as in a browser.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Node roles inferred from markup. FURNITURE is boilerplate; so is SUSPECT, unless it wraps the main content.
FURNITURE = "furniture"
SUSPECT = "suspect"
ARTICLE = "article"
MAIN = "main"

_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol section "
    "table td ul".split()
)
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li p pre "
    "summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_GENERIC_LABELS = ("div", "td")
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Class or id keywords that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share side sidebar
    signup social sponsor sponsored subscribe topbar widget""".split()
)
# Class or id keywords that indicate article content.
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Open elements implicitly closed by each start tag. In addition, every block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Unterminated markup matches to the end of the input, which avoids rescanning and keeps tokenization linear.
_TOKEN_RE = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+)>?
    | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Truncate to eight digits, already outside the Unicode range; thousands would exceed ``int``'s digit limit.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A layout node. ``path`` hashes the host and the labels from the root down, giving a site-wide id."""

    path: int
    parent: int
    label: str = ""
    role: str | None = None
    in_article: bool = False
    has_headline: bool = False
    is_one_of_several: bool = False
    chars: int = 0
    link_chars: int = 0
    child_labels: dict[str, int] = field(default_factory=dict)

    @property
    def style(self) -> int:
        """Return a layout fingerprint: a hash of the node's child labels and their counts."""
        return _hash(str(self.child_labels))


class _OpenElement(NamedTuple):
    tag: str
    node: int
    # Stack index of the innermost open block element, which may be this element.
    block: int
    unseen: bool


def parse_outline(
    host: str, html: str | None
) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return the nodes, parents before children, and the ``(node index, text)`` blocks in document order."""
    builder = _OutlineBuilder(host)
    for token in _TOKEN_RE.finditer(html or ""):
        text, _, closing_slash, tag, raw_attributes = token.groups()
        if text:
            builder.add_text(
                unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        elif closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), raw_attributes)
    builder.end_block()
    for node in builder.nodes[1:]:
        sibling_counts = builder.nodes[node.parent].child_labels
        node.is_one_of_several = (
            sibling_counts[node.label] > 1 and node.label not in _GENERIC_LABELS
        )
    return builder.nodes, builder.blocks


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _infer_role(
    tag: str, aria_role: str | None, keywords: set[str], in_article: bool
) -> str | None:
    # A header inside an article contains the title, so it is not boilerplate.
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or (tag == "header" and not in_article)
    ):
        return FURNITURE
    if MAIN in (tag, aria_role):
        return MAIN
    if (
        tag == "form"
        or keywords & _BOILERPLATE_WORDS
        or ("header" in keywords and not in_article)
    ):
        return SUSPECT
    return ARTICLE if ARTICLE in (tag, aria_role) else None


class _OutlineBuilder:
    def __init__(self, host: str):
        self.nodes = [Node(_hash(host), parent=-1)]
        self.blocks = []
        self.pending = []
        self.stack = [_OpenElement("", 0, 0, False)]
        self.open_tags = Counter()
        self.in_link = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _TEXT_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_implied(tag)
            self.end_block()
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and raw_attributes.endswith("/")):
            self.add_text(" " if tag == "br" else "")
            return

        parent = self.stack[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        class_id_words = _NAME_WORD_RE.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        keywords = {word.lower() for word in class_id_words}
        in_article = self.nodes[parent.node].in_article or not keywords.isdisjoint(
            _ARTICLE_WORDS
        )
        role = _infer_role(tag, attributes.get("role"), keywords, in_article)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
        node_index = parent.node
        skip_text = parent.unseen or tag in _HIDDEN_TAGS
        if not is_block:
            is_code = self.open_tags["pre"] or self.open_tags["code"]
            skip_text = (
                skip_text or is_hidden or (role in (FURNITURE, SUSPECT) and not is_code)
            )
        elif tag in _LAYOUT_TAGS or "class" in attributes or role or is_hidden:
            node_index = self._add_node(
                " ".join([tag, *class_id_words]),
                FURNITURE if is_hidden else role,
                in_article,
            )
        self.stack.append(
            _OpenElement(
                tag,
                node_index,
                len(self.stack) if is_block else parent.block,
                skip_text,
            )
        )
        self.open_tags[tag] += 1
        if tag == "a":
            self.in_link = "href" in attributes

    def close(self, tag: str) -> None:
        while self.open_tags[tag] and self._pop() != tag:
            pass

    def add_text(self, text: str) -> None:
        current_element = self.stack[-1]
        if not current_element.unseen:
            self.pending.append(text)
            if self.in_link:
                self.nodes[current_element.node].link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            node = self.nodes[self.stack[-1].node]
            node.chars += len(text)
            node.has_headline |= self.open_tags["h1"] > 0
            self.blocks.append((self.stack[-1].node, text))
        self.pending.clear()

    def _pop(self) -> str:
        if self.stack[-1].block == len(self.stack) - 1:
            self.end_block()
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        self.in_link &= tag != "a"
        return tag

    def _end_implied(self, tag: str) -> None:
        while not self.stack[-1].unseen:
            block_tag = self.stack[self.stack[-1].block].tag
            if block_tag != "p" and block_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self.close(block_tag)

    def _add_node(self, label: str, role: str | None, in_article: bool) -> int:
        parent = self.nodes[self.stack[-1].node]
        ordinal = parent.child_labels[label] = parent.child_labels.get(label, 0) + 1
        in_article = in_article or role in (ARTICLE, MAIN)
        path_hash = _hash(f"{label} {ordinal}", parent.path)
        self.nodes.append(Node(path_hash, self.stack[-1].node, label, role, in_article))
        return len(self.nodes) - 1
