"""Slow reference implementation of page extraction using the stdlib HTML parser and XPath."""

import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from shelfpulse.extract.reviews import DATE_PATTERNS, PLACE_PATTERNS
from shelfpulse.settings import SITE_URL
from tests.awkward import NAME_CLASS
from tests.support import read_stored_rows

NA = "N/A"
NUMBER_PATTERN = r"([0-9]+\.?[0-9]*)"
ORIGINAL_REVIEW_XPATH = "span[@class-cr-original-review-content]"
ICON_XPATH = "span[@class-a-icon-alt]"


class _HtmlTreeParser(HTMLParser):
    """Build a tree with text nodes as `piece` elements and classes as `class-<name>` attributes."""

    def __init__(self):
        super().__init__()
        self.open = [Element("root")]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        attributes |= {
            f"class-{name}": "" for name in attributes.get("class", "").split()
        }
        element = SubElement(self.open[-1], tag, attributes)
        self.in_text = False
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        self.open = self.open[: max(depths, default=None)]
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.in_text:
            self.open[-1][-1].text += data
        elif self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "piece").text = data
            self.in_text = True


def parse_html(html: str | None) -> Element:
    parser = _HtmlTreeParser()
    parser.feed(html or "")
    parser.close()
    return parser.open[0]


def find_all(node: Element, *xpaths: str) -> list[Element]:
    matches = [node]
    for xpath in xpaths:
        matches = matches[0].findall(f".//{xpath}") if matches else []
    return matches


def find_first_text(node: Element, *xpaths: str) -> list[str]:
    """Return the text of the first match as a list, so that fallbacks can be concatenated."""
    return ["".join(match.itertext()).strip() for match in find_all(node, *xpaths)[:1]]


def pieces(node: Element, sep: str, *xpaths: str) -> list[str]:
    matches = find_all(node, *xpaths)[:1]
    return [
        sep.join(text.strip() for text in match.itertext() if text.strip())
        for match in matches
    ]


def values(node: Element, attribute: str, *xpaths: str) -> list[str]:
    return [
        match.get(attribute)
        for match in find_all(node, *xpaths)[:1]
        if match.get(attribute)
    ]


def extract_matches(pattern: str, candidates: list[str]) -> list[str]:
    return [
        match.strip()
        for text in candidates
        for match in re.findall(pattern, text, re.I)[:1]
    ]


def first(candidates: list[str], default: str | None = NA) -> str | None:
    return next(iter(candidates), default)


def read_distinct_pages(folder: str, table: str) -> list[dict]:
    pages = {page["page_id"]: page for page in read_stored_rows(folder, table)}
    return [pages[page_id] for page_id in sorted(pages)]


def list_items(html: str | None) -> list[dict]:
    return [
        {
            "asin": first(
                [div.get("data-asin") for div in find_all(item, "div[@data-asin]")]
            ),
            "product_name": first(pieces(item, "", f"div[@class-{NAME_CLASS}]")),
            "product_url": first(
                [
                    SITE_URL + link
                    for link in values(item, "href", "a[@class-a-link-normal]")
                ]
            ),
            "image_url": first(values(item, "src", "img")),
        }
        for item in find_all(parse_html(html), "div[@id='gridItemRoot']")
    ]


def next_url(html: str | None) -> str | None:
    links = values(parse_html(html), "href", "li[@class-a-last]", "a")
    return first([SITE_URL + link for link in links], None)


def product(html: str | None) -> dict:
    page = parse_html(html)
    fraction = first(find_first_text(page, "span[@class-a-price-fraction]"), "")
    byline_brands = [
        re.sub(
            "Visit the|Store" if "Visit the" in byline else "Brand:", "", byline
        ).strip()
        for byline in find_first_text(page, "a[@id='bylineInfo']")
    ]
    labels = [
        text
        for icon in find_all(page, ICON_XPATH)
        for text in _get_single_text_node(icon)
    ]
    ratings = (
        find_first_text(page, "i[@data-hook='average-star-rating']", ICON_XPATH)
        + find_first_text(page, "span[@data-hook='rating-out-of-text']")
        + [
            label
            for label in labels
            if extract_matches("stars|[0-9].*estrellas", [label])
        ][:1]
    )
    review_counts = find_first_text(page, "span[@data-hook='total-review-count']")
    review_counts += find_first_text(page, "a[@id='acrCustomerReviewLink']")
    overview_brands = find_first_text(page, "tr[@class-po-brand]", "td[@class-a-span9]")
    shares = [
        _share(bar) for bar in find_all(page, "ul[@id='histogramTable']", "li")
    ] + ["0%"] * 5
    histogram_keys = [
        f"{word}_star" for word in ("five", "four", "three", "two", "one")
    ]
    return {
        "price": first(
            [
                whole + fraction
                for whole in find_first_text(page, "span[@class-a-price-whole]")
            ]
        ),
        "brand": first(
            _get_adjacent_cell_text(page, "Brand") + overview_brands + byline_brands
        ),
        "rating": first(extract_matches(NUMBER_PATTERN, ratings)),
        "total_reviews": first(extract_matches("[0-9,.]+", review_counts)),
        "star_histogram": dict(zip(histogram_keys, shares)),
        "reviews": _parse_reviews(page),
    }


def extract_page_asin(html: str) -> str:
    page = parse_html(html)
    rows = find_all(page, "table[@id='productDetails_detailBullets_sections1']", "tr")
    cells = [
        cell
        for row in rows
        if "ASIN" in first(find_first_text(row, "th"))
        for cell in find_first_text(row, "td")
    ]
    return first(_get_adjacent_cell_text(page, "ASIN") + cells)


def price(text: str) -> Decimal | None:
    cleaned = "".join(character for character in text if character in "0123456789.,")
    head, comma, tail = cleaned.rpartition(",")
    has_decimal_comma = comma and "." not in tail and ("." in head or len(tail) == 2)
    normalized = cleaned.translate(
        str.maketrans({",": ".", ".": ""} if has_decimal_comma else {",": ""})
    )
    if not normalized.replace(".", "", 1).isdigit() or Decimal(normalized) >= Decimal(
        "99999999.995"
    ):
        return None
    return Decimal(normalized).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _get_single_text_node(element: Element) -> list[str]:
    if element.tag == "piece":
        return [element.text]
    return _get_single_text_node(element[0]) if len(element) == 1 else []


def _get_adjacent_cell_text(page: Element, label: str) -> list[str]:
    siblings = {
        child: list(parent)[i + 1 :]
        for parent in page.iter()
        for i, child in enumerate(parent)
    }
    headers = [
        header
        for header in find_all(page, "th")
        if label in first(_get_single_text_node(header))
    ]
    cells = [
        cell for header in headers[:1] for cell in siblings[header] if cell.tag == "td"
    ]
    return [text for cell in cells for text in find_first_text(cell)]


def _share(bar: Element) -> str:
    percentages = [
        f"{value}%"
        for value in values(bar, "aria-valuenow", "div[@role='progressbar']")
    ]
    return first(
        percentages + extract_matches("[0-9]+%", find_first_text(bar, "a")), "0%"
    )


def _parse_reviews(page: Element) -> list[dict]:
    def find_reviews_with_id(*xpaths: str) -> list[Element]:
        return [
            item
            for item in find_all(page, *xpaths, "li[@data-hook='review']")
            if item.get("id")
        ]

    review_items = find_reviews_with_id("ul[@id='cm-cr-dp-review-list']")
    review_items += find_reviews_with_id("ul[@id='cm-cr-global-review-list']")
    reviews_by_id = {}
    for item in review_items or find_reviews_with_id():
        reviews_by_id.setdefault(item.get("id"), _parse_review(item))
    return list(reviews_by_id.values())


def _parse_review(item: Element) -> dict:
    date_line = find_first_text(item, "span[@data-hook='review-date']")
    title_xpath = "a[@data-hook='review-title']"
    body_xpath = "span[@data-hook='review-body']"
    spans = [
        span
        for span in find_all(item, title_xpath, "span")
        if "class-a-icon-alt" not in span.attrib
    ]
    titles = [text for span in spans for text in find_first_text(span) if text]
    titles = [text for text in titles if not extract_matches("stars|estrellas", [text])]
    body_paths = [
        (body_xpath, ORIGINAL_REVIEW_XPATH),
        (body_xpath, "div[@class-reviewText]"),
        (body_xpath,),
    ]
    return {
        "review_id": item.get("id"),
        "stars": first(
            extract_matches(
                NUMBER_PATTERN,
                find_first_text(item, "i[@data-hook='review-star-rating']", ICON_XPATH),
            )
        ),
        "date": first(
            [
                match
                for pattern in DATE_PATTERNS
                for match in extract_matches(pattern, date_line)
            ]
        ),
        "location": first(
            [
                match
                for pattern in PLACE_PATTERNS
                for match in extract_matches(pattern, date_line)
            ]
        ),
        "title": first(
            find_first_text(item, title_xpath, ORIGINAL_REVIEW_XPATH) + titles
        ),
        "text": first(
            [text for xpaths in body_paths for text in pieces(item, " ", *xpaths)]
        ),
        "verified_purchase": bool(
            find_all(item, "span[@data-hook='avp-badge-linkless']")
        ),
        "helpful_count": first(
            find_first_text(item, "span[@data-hook='helpful-vote-statement']"), ""
        ),
    }
