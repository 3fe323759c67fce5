"""A lightweight HTML parser that runs in Python workers.

Spark has no built-in function for finding where a nested element ends, so a single pass over the
tags records each element's range. Attributes and entities are decoded lazily.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from operator import attrgetter

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <(?P<raw>script|style)(?=[\s/>]){_TAG_REST}>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>
    | <!--.*?(?:-->|\Z)
    | <[/!?][^>]*+>?
    | <.*""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_UNQUOTED_LAST_VALUE = re.compile(r"""=\s*+[^\s"'][^\s"'=]*+\Z""")

# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MAX_MATCH_CACHE_SIZE = 10_000


class Selector:
    """Matches elements by tag and, optionally, by attribute presence or value."""

    def __init__(
        self, tag: str, attribute: str | None = None, value: str | None = None
    ):
        self.tag = tag
        self.attribute = attribute
        self.value = value
        # Cache match results, since templated pages repeat the same attribute strings.
        self._verdicts: dict[str, bool] = {}

    def keep(self, elements: list["Element"]) -> list["Element"]:
        if self.attribute is None:
            return elements
        match_cache = self._verdicts
        if len(match_cache) > _MAX_MATCH_CACHE_SIZE:
            match_cache.clear()
        for source in {element.source for element in elements}.difference(match_cache):
            match_cache[source] = self._accepts(
                _parse_attribute(source, self.attribute)
            )
        return [element for element in elements if match_cache[element.source]]

    def _accepts(self, actual: str | None) -> bool:
        if actual is None or self.value is None:
            return actual is not None
        return (
            self.value in actual.split()
            if self.attribute == "class"
            else self.value == actual
        )


class Element:
    """An HTML element, with end-exclusive index ranges for its descendants and text nodes."""

    __slots__ = ("tag", "source", "parent", "number", "end", "first_piece", "end_piece")

    def __init__(
        self, tag: str, source: str, parent: int, number: int, first_piece: int
    ):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.number, self.end = number, number + 1
        self.first_piece = self.end_piece = first_piece

    def attribute(self, name: str) -> str | None:
        return _parse_attribute(self.source, name)


class Page:
    """An end tag closes all that is open inside its element; stray end tags are ignored."""

    def __init__(self, html: str):
        self.root = Element("", "", -1, 0, 0)
        self._pieces = text_nodes = []
        self._by_tag = by_tag = defaultdict(list)
        self._matches = {}
        stack = [self.root]
        open_tags = defaultdict(int)
        count = 1
        for text, _, tag, source in _TOKEN.findall(html):
            if text:
                text_nodes.append(text)
            elif tag.startswith("/"):
                tag = tag[1:].lower()
                depth = open_tags[tag]
                while depth and open_tags[tag] == depth:
                    element = stack.pop()
                    element.end, element.end_piece = count, len(text_nodes)
                    open_tags[element.tag] -= 1
            elif tag:
                tag = tag.lower()
                element = Element(tag, source, stack[-1].number, count, len(text_nodes))
                by_tag[tag].append(element)
                count += 1
                is_self_closing = source.endswith(
                    "/"
                ) and not _UNQUOTED_LAST_VALUE.search(source)
                if tag not in _VOID_TAGS and not is_self_closing:
                    stack.append(element)
                    open_tags[tag] += 1
        for element in stack:
            element.end, element.end_piece = count, len(text_nodes)

    def within(self, scope: Element, selector: Selector) -> list[Element]:
        """Return the descendants of `scope` that match `selector`, in document order."""
        matches = self._matches.get(selector)
        if matches is None:
            matches = self._matches[selector] = selector.keep(
                self._by_tag[selector.tag]
            )
        return (
            matches
            if scope is self.root or not matches
            else _filter_descendants(scope, matches)
        )

    def descendants(self, scope: Element) -> list[Element]:
        if scope.end == scope.number + 1:
            return []
        return [
            element
            for elements in self._by_tag.values()
            for element in _filter_descendants(scope, elements)
        ]

    def next_sibling(self, element: Element, tag: str) -> Element | None:
        candidates = self._by_tag[tag]
        for index in range(
            bisect_left(candidates, element.end, key=_number), len(candidates)
        ):
            if candidates[index].parent == element.parent:
                return candidates[index]
        return None

    def pieces(self, element: Element) -> list[str]:
        """Return the text nodes inside `element`, with entities decoded."""
        return [
            _decode_entities(node)
            for node in self._pieces[element.first_piece : element.end_piece]
        ]


_number = attrgetter("number")


def _filter_descendants(scope: Element, elements: list[Element]) -> list[Element]:
    start = bisect_left(elements, scope.number + 1, key=_number)
    return elements[start : bisect_left(elements, scope.end, start, key=_number)]


def _parse_attribute(source: str, name: str) -> str | None:
    if name in source.lower():
        for (
            attribute_name,
            double_quoted,
            single_quoted,
            unquoted,
        ) in _ATTRIBUTE.findall(source):
            if attribute_name.lower() == name:
                return _decode_entities(double_quoted or single_quoted or unquoted)
    return None


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds the `int` conversion limit.
        return text
