"""Extract text and attributes from an HTML column using CSS-like selector paths.

    select_html("html", title=text("h1"), links=select_all("ul#menu a", url=attribute("", "href")))

returns a struct column and parses each page once. A path is a sequence of `tag`, `tag#id`,
`tag.class`, `tag[attribute]` or `tag[attribute=value]` steps. Each step searches within the first
match of the previous step, and an empty path selects the current element. Missing values are null.
Layout fallbacks and value cleaning are left to regular column expressions.
"""

import re
import sys
from collections.abc import Callable
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from shelfpulse.functions import markup
from shelfpulse.functions.columns import ColumnOrName
from shelfpulse.functions.markup import Element, Page, Selector

# Pickle both modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SELECTOR_STEP_PATTERN = re.compile(
    r"(\w+)(?:#([\w-]+)|\.([\w-]+)|\[([\w-]+)(?:=([\w-]+))?\])?"
)


class Field(NamedTuple):
    """A function that reads a value from an HTML element, paired with its Spark data type."""

    data_type: DataType
    read: Callable[[Page, Element], Any]


def select_html(html: ColumnOrName, **fields: Field) -> Column:
    """Extract `fields` from each page into a struct; null HTML is treated as an empty page."""
    struct_field = _build_struct_field(fields)
    arrow_type = to_arrow_type(struct_field.data_type)

    def read_pages(pages: pa.Array) -> pa.Array:
        parsed = (Page(source.as_py() or "") for source in pages)
        return pa.array(
            [struct_field.read(page, page.root) for page in parsed], arrow_type
        )

    # Marked nondeterministic only to prevent predicate pushdown from duplicating the UDF call.
    return arrow_udf(read_pages, struct_field.data_type).asNondeterministic()(html)


def text(path: str = "") -> Field:
    """Extract an element's full text, trimmed."""
    return _first(path, lambda page, element: "".join(page.pieces(element)).strip())


def joined_text(path: str, separator: str) -> Field:
    """Join an element's trimmed, non-empty text nodes with `separator`."""

    def read(page: Page, element: Element) -> str:
        return separator.join(filter(None, map(str.strip, page.pieces(element))))

    return _first(path, read)


def sole_text(path: str = "") -> Field:
    """Extract an element's text if its only content is a single text node, at any depth."""

    def read(page: Page, element: Element) -> str | None:
        text_nodes = page.pieces(element)
        is_sole_text = len(text_nodes) == 1 and all(
            map(page.pieces, page.descendants(element))
        )
        return text_nodes[0] if is_sole_text else None

    return _first(path, read)


def sibling_text(tag: str) -> Field:
    """Extract the trimmed text of the current element's next sibling with the given `tag`."""
    read_text = text().read

    def read(page: Page, element: Element) -> str | None:
        sibling = page.next_sibling(element, tag)
        return sibling and read_text(page, sibling)

    return Field(StringType(), read)


def attribute(path: str, name: str) -> Field:
    return _first(path, lambda _, element: element.attribute(name))


def is_inside(path: str) -> Field:
    """Check whether the current element is inside the first match of `path` from the page root."""
    find = _compile_path(path)

    def read(page: Page, element: Element) -> bool:
        matches = find(page, page.root)
        return bool(matches) and matches[0].number < element.number < matches[0].end

    return Field(BooleanType(), read)


def count(path: str) -> Field:
    """Count the matches of the path's last step."""
    find = _compile_path(path)
    return Field(IntegerType(), lambda page, scope: len(find(page, scope)))


def select_all(path: str, **fields: Field) -> Field:
    """Extract an array with one struct of `fields` per match of the path's last step."""
    find = _compile_path(path)
    struct_field = _build_struct_field(fields)
    return Field(
        ArrayType(struct_field.data_type),
        lambda page, scope: [
            struct_field.read(page, element) for element in find(page, scope)
        ],
    )


def _build_struct_field(fields: dict[str, Field]) -> Field:
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        lambda page, scope: tuple(
            [field.read(page, scope) for field in fields.values()]
        ),
    )


def _first(path: str, read_element: Callable[[Page, Element], str | None]) -> Field:
    find = _compile_path(path)

    def read(page: Page, scope: Element) -> str | None:
        matches = find(page, scope)
        return read_element(page, matches[0]) if matches else None

    return Field(StringType(), read if path else read_element)


def _compile_path(path: str) -> Callable[[Page, Element], list[Element]]:
    selectors = [_parse_selector(step) for step in path.split()]

    def find(page: Page, scope: Element) -> list[Element]:
        matches = [scope]
        for selector in selectors:
            matches = matches and page.within(matches[0], selector)
        return matches

    return find


@cache
def _parse_selector(step: str) -> Selector:
    match = _SELECTOR_STEP_PATTERN.fullmatch(step)
    if not match:
        raise ValueError(f"Unsupported selector: {step}")
    tag, element_id, css_class, name, value = match.groups()
    if element_id:
        return Selector(tag, "id", element_id)
    return (
        Selector(tag, "class", css_class) if css_class else Selector(tag, name, value)
    )
