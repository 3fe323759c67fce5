"""Generate small random tables with many ties, duplicates, nulls and boundary values.

All products, reviews, error messages and malformed markup here are synthetic test data.
"""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from shelfpulse.settings import AS_OF, LOADED_AT, SITE_URL

KNOWN_ASINS = [*(f"P{index}" for index in range(14)), "p1", "Ünï", "\uffee", "😀"]
ASINS = [*KNOWN_ASINS, *["P0"] * 8, " P1", "stray"]
CATEGORIES = ["audio", "audio", "Audio", "jardín/outdoor", ""]
BRANDS = [None, "", "Acme", "Acme", "ACME", "\u200eAcme", "Bolt"]
COUNTRIES = [None, "", "Mexico", "México", "MEXICO", "Spain", "Japan", "Chile", "Peru"]
PRODUCT_NAMES = ["Lamp, red, 2 m", "Lamp", ", nameless", " ", "N/A", "軽量, small"]
PRICES = [
    None,
    None,
    *map(
        Decimal, "0 0.01 9 9.99 10 10 11.10 25 999.99 1000 1000.01 99999999.99".split()
    ),
]
TIMES_OF_DAY = [
    time(0),
    time(2, 30),
    time(2, 30, 0, 1),
    time(2, 31),
    time(18),
    time(23, 59, 59, 999999),
]
DAYS = [date(2025, 12, 31), date(2026, 2, 1), date(2026, 3, 8)]
DAYS += [date(2026, 3, 24) + timedelta(days) for days in (0, 1, 5, 6, 7, 8, 9, 12)]

PRICE_TEXTS = [
    *(
        None,
        "",
        "N/A",
        " ",
        "See cart",
        ",",
        ".",
        "0",
        "0.004",
        "0.005",
        ".5",
        "5.",
        "19.99",
    ),
    *(
        "US$1,234.56",
        "1.234,56\xa0€",
        "1,234",
        "12,50",
        "1,234,56",
        "1.234",
        "1.2.3",
        "1.2,3",
    ),
    *("$10.00 - $20.00", "99999999.99", "99999999.995", "9" * 45, "007.50"),
]
RATING_TEXTS = [
    None,
    "",
    "N/A",
    "4.4 out of 5",
    "4,4 de 5",
    "3.",
    "4.445",
    "9.995",
    "12",
    "new",
]
COUNT_TEXTS = [None, "", "N/A", "35,231", "1.2K", ",", "12", "2147483647", "2147483648"]
STAR_TEXTS = [
    None,
    "N/A",
    "nan",
    "",
    "4,0",
    "4.",
    "0",
    "2.5",
    "3.5",
    "4.5",
    "5.0",
    "7",
    "-1",
]
DATE_TEXTS = [
    *(None, "", "N/A", "4 de enero de 2026", "4 DE MARZO DE 2026", "January 4, 2026"),
    *(
        "on May\xa0 4 2026",
        "01/04/2026",
        "4 de foo de 2026, march 5, 2026",
        "4 January 2026",
    ),
    *(
        "Jan 4, 2026",
        "31 de febrero de 2026",
        "20/13/2026",
        "February 29, 2024",
        "1/1/0000",
    ),
    *("ámay 4, 2026", "Foo 1, 2026 or May 2, 2026", "123/4/20267", "May 0, 2026"),
]
FAILURES = [
    *[(None, None)] * 10,
    *((None, "blocked"), ("connection", "reset"), ("timeout", None), ("other", None)),
    *(
        ("other", "HTTP 503"),
        ("other", "could not GENERATE"),
        ("", "odd"),
        ("Timeout", "slow"),
    ),
]

NAME_CLASS = "_cDEzb_p13n-sc-css-line-clamp-3_g3dy1"
DATE_LINES = [
    "Reviewed in the United States on January 4, 2026",
    "Calificado en El Salvador el 4 de enero de 2026",
    "REVISADO EN México EL 31 de febrero de 2026",
    "Reviewed in Lebanon on May 1, 2026",
    "Bought in&nbsp;Peru&nbsp;on 1/2/2026",
    "on\nthe\n4 de märz de 2026",
    "März 4, 2026",
    "",
]
HTML_FRAGMENTS = [
    '<span class="a-price-whole">1,234<span>.</span></span>',
    "<SPAN CLASS='big a-price-whole'> 12, </SPAN>",
    '<span class="a-price-whole"></span>',
    "<span class=a-price-whole>0.</span>",
    '<span class="a-price-fraction">&nbsp;00 </span>',
    '<span class="a-price-fraction">56</span>',
    '<span class="a-price-whole-not">1</span>',
    '<!-- <span class="a-price-whole">6</span> -->',
    "<script>x = '<span class=\"a-price-whole\">7</span>';</script>",
    "<table><tr><th> Brand </th><td> A&AMP;B </td></tr><tr><th>ASIN</th><td>P0</td></tr></table>",
    "<table><tr><th>Brand Name</th></tr><tr><th>Brand</th><td>second</td></tr></table>",
    "<table><tr><th>Brand</th><td></td><th><b>ASIN</b> no.</th><td>x</td></tr></table>",
    "<tr><th><img>Brand</th><td>logo</td><th><b>Brand</b></th><td>bold</td></tr>",
    """<table id=productDetails_detailBullets_sections1><tr><th><i>ASIN</i>?</th></tr>
    <tr><th><b>ASIN</b> code</th><td> P1 </td></tr></table>""",
    '<tr class="po-brand"><td class="a-span3">Maker</td><td class="a-span9">&lrm;Bolt</td></tr>',
    '<a id="bylineInfo">Visit the Storehouse Store</a>',
    '<a id="bylineInfo">Brand:&nbsp;Acme Store</a>',
    '<i data-hook="average-star-rating"><span class="a-icon-alt">4,4 de 5</span></i>',
    '<i data-hook="average-star-rating"><span class="a-icon-alt">none yet</span></i>',
    '<span data-hook="rating-out-of-text">12 out of 5</span>',
    '<span class="a-icon-alt">estrellas: 2</span><span class="a-icon-alt">3.5 ESTRELLAS</span>',
    '<span class="a-icon-alt">no Stars</span>',
    '<span data-hook="total-review-count">1.2K ratings</span>',
    '<span data-hook="total-review-count">many</span><a id=acrCustomerReviewLink>3,449</a>',
    """<ul id="histogramTable"><li><div role="progressbar" aria-valuenow="7.5"></div>
    </li><li><div role=progressbar aria-valuenow=""></div><a>4 star <b>18%</b></a></li>
    <li><a>3 star</a></li></ul>""",
    "<p>1 < 2 &unknown; </b>",
]


class _RandomDataGenerator(Random):
    def moment(self, days: list[date] = DAYS) -> datetime:
        return datetime.combine(self.choice(days), self.choice(TIMES_OF_DAY))

    def rarely(self, rare_value, default, probability: float = 0.1):
        return rare_value if self.random() < probability else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 5


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {
        "category_lists": [
            {
                "list_id": list_id,
                "category": category,
                "list_path": f"/top/{list_id}?a=1&pg=0",
            }
            for list_id, category in enumerate([*CATEGORIES, "never listed"])
        ],
        "list_pages": rng.with_copies(_make_list_pages(rng)),
        "product_pages": rng.with_copies(
            [_make_product_page(rng, 3 * n) for n in range(150)]
        ),
        "scraped_products": rng.with_copies(
            [_make_scrape(rng, 7 * n) for n in range(260)]
        ),
        "best_sellers": [_make_list_row(rng, 9000 * n) for n in range(400)],
        "product_details": [_make_detail(rng, n) for n in range(260)],
        "products": [_make_product(rng, asin) for asin in [*KNOWN_ASINS, "unseen"]],
        "product_rank_history": [_make_rank(rng, n) for n in range(260)],
        "price_history": _make_prices(rng),
        "reviews": _make_reviews(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_product(rng: _RandomDataGenerator, asin: str) -> dict:
    day_before = AS_OF - timedelta(days=1)
    last_scrape_times = [
        None,
        day_before,
        day_before - timedelta(microseconds=1),
        rng.moment(),
    ]
    return {
        "asin": asin,
        "product_name": rng.choice(PRODUCT_NAMES),
        "product_url": rng.choice(["", "N/A", f"{SITE_URL}/dp/{asin}"]),
        "category": rng.choice(CATEGORIES),
        "has_details": rng.random() < 0.6,
        "has_price_history": rng.random() < 0.5,
        "last_details_scrape": rng.choice(last_scrape_times),
        "last_price_scrape": rng.choice(last_scrape_times),
        "created_at": rng.moment(),
        "updated_at": rng.moment(),
    }


def _make_list_row(rng: _RandomDataGenerator, row_id: int) -> dict:
    day_index = row_id // 9000 * len(DAYS) // 400
    scraped_at = rng.moment(DAYS[max(0, day_index - 2) : day_index + 2])
    return {
        "id": row_id,
        "category": rng.choice(CATEGORIES),
        "rank_position": rng.randint(1, 20),
        "asin": rng.rarely("", rng.choice([*ASINS, "x" * 21]), 0.02),
        "product_name": rng.rarely(
            rng.choice([None, ""]), rng.choice(PRODUCT_NAMES), 0.03
        ),
        "product_url": rng.choice([None, "N/A", f"/dp/{row_id}"]),
        "scraped_at": rng.rarely(rng.choice([None, LOADED_AT]), scraped_at, 0.02),
    }


def _make_detail(rng: _RandomDataGenerator, row_id: int) -> dict:
    shares = {
        f"{stars}_star": rng.choice(["0%", "7.5%", "20%"]) for stars in (1, 5, 3, 2, 4)
    }
    distributions = [
        *[json.dumps(shares), json.dumps(shares | {"extra": [1]})] * 5,
        *(
            json.dumps(shares | {"3_star": malformed})
            for malformed in ("n/a%", "5.%", 5, None, "5%\n")
        ),
        *(json.dumps(dict.fromkeys(shares, "0%")), json.dumps([shares]), str(shares)),
        *(None, "", "{}", json.dumps(shares)[:-1], json.dumps(shares) + " x"),
    ]
    return {
        "id": row_id,
        "asin": rng.choice(ASINS[2:]),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
        "avg_rating": rng.choice([None, Decimal("4.40"), Decimal("3.10"), Decimal(5)]),
        "total_reviews": rng.choice([None, 0, 3, 3, 120, 2**31 - 1]),
        "rating_distribution": rng.choice(distributions),
        "scraped_at": rng.rarely(None, rng.moment()),
    }


def _make_rank(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        "id": row_id,
        "asin": rng.choice(ASINS),
        "category": rng.rarely("tiny", rng.choice(CATEGORIES), 0.01),
        "rank_position": rng.choice([1, 2, 2, 9, 10, 11, 40, 100]),
        "has_price_this_date": rng.random() < 0.5,
        "price_on_date": rng.choice(PRICES),
        "scraped_at": rng.moment(DAYS[:-3]),
    }


def _make_prices(rng: _RandomDataGenerator) -> list[dict]:
    keys = rng.sample(
        [(asin, day) for asin in dict.fromkeys(ASINS) for day in DAYS], 130
    )
    return [
        {
            "id": row_id,
            "asin": asin,
            "price_date": day,
            "price": rng.choice(PRICES),
            "source": rng.choice([None, "import", "product_page"]),
            "inserted_at": rng.moment(),
        }
        for row_id, (asin, day) in enumerate(keys)
    ]


def _make_reviews(rng: _RandomDataGenerator) -> list[dict]:
    keys = [(rng.choice(ASINS[3:]), f"R{rng.randrange(900)}") for _ in range(140)]
    keys += [("P0", "R1"), ("P0", "R2"), ("P3", ""), ("P4", ""), ("P0", "r" * 51)]
    return [
        {
            "id": row_id,
            "asin": asin,
            "review_id": review_id,
            "rating": rng.choice([None, 0, 1, 2, 3, 4, 5, 6]),
            "review_date": rng.rarely(None, rng.choice(DAYS)),
            "country": rng.rarely("c" * 101, rng.choice(COUNTRIES), 0.02),
            "title": rng.choice([None, "", "Great", "Malo"]),
            "review_text": rng.choice([None, "", " ", "works 🙂", "壊れた"]),
            "verified_purchase": rng.choice([None, True, False]),
            "helpful_count": None,
            "scraped_at": rng.rarely(None, rng.moment()),
        }
        for row_id, (asin, review_id) in enumerate(dict.fromkeys(keys))
    ]


def _make_scrape(rng: _RandomDataGenerator, scrape_id: int) -> dict:
    error_kind, error_message = rng.choice(FAILURES)
    reviews = [
        rng.rarely(None, _make_scraped_review(rng), 0.03)
        for _ in range(rng.randrange(5))
    ]
    is_sparse = rng.random() < 0.25
    return {
        "scrape_id": scrape_id,
        "run_id": rng.randrange(4),
        "asin": rng.choice(ASINS),
        "scraped_at": rng.moment([DAYS[0], DAYS[2], *DAYS[-5:]]),
        "error_kind": error_kind,
        "error_message": error_message,
        "price": rng.choice(PRICE_TEXTS[: 3 if is_sparse else None]),
        "brand": rng.choice([None, "", "N/A", "Acme"]),
        "rating": rng.choice(RATING_TEXTS[: 3 if is_sparse else None]),
        "total_reviews": rng.choice(COUNT_TEXTS[: 4 if is_sparse else None]),
        "star_histogram": rng.rarely(None, {"five_star": "70%", "four_star": "30%"}),
        "reviews": rng.rarely(None, reviews),
    }


def _make_scraped_review(rng: _RandomDataGenerator) -> dict:
    return {
        "review_id": rng.choice(
            [None, "", "😀" * 50, "r" * 51, "R1", "R2", "R3", "R4", "r1"]
        ),
        "stars": rng.choice(STAR_TEXTS),
        "date": rng.choice(DATE_TEXTS),
        "location": rng.choice([*COUNTRIES, "N/A", "é" * 100, "c" * 101]),
        "title": rng.choice([None, "", "N/A", "Fine"]),
        "text": rng.choice([None, "", "N/A", f"edit {rng.randrange(99)}"]),
        "verified_purchase": rng.choice([None, True, False]),
        "helpful_count": rng.choice([None, "", "N/A", "2 readers"]),
    }


def _make_list_pages(rng: _RandomDataGenerator) -> list[dict]:
    runs = [(rng.choice([0, 1, 2, 3, 4, 99]), rng.moment(DAYS[-5:])) for _ in range(24)]
    pages = []
    for list_id, started_at in runs:
        num_pages = rng.choice([1, 1, 2, 3, 4, 9])
        for page_index in [*range(num_pages), *rng.rarely([0, 1], [], 0.3)]:
            next_page = rng.rarely(rng.randrange(num_pages + 1), page_index + 1)
            link = f'<a href="/top/{list_id}?a=1&amp;pg={next_page}">Next</a>'
            link = (
                rng.choice(["", '<a href="">', link])
                if page_index == num_pages - 1
                else link
            )
            items = "".join(_make_list_item_html(rng) for _ in range(rng.randrange(4)))
            html = f'<div>{items}</div><ul><li class="off a-last">{link}</li></ul>'
            url = f"{SITE_URL}/top/{list_id}?a=1&pg={page_index}"
            html = rng.rarely(None, html, 0.04)
            pages.append(
                {"list_id": list_id, "started_at": started_at, "url": url, "html": html}
            )
    rng.shuffle(pages)
    return [page | {"page_id": 20_000 * index} for index, page in enumerate(pages)]


def _make_list_item_html(rng: _RandomDataGenerator) -> str:
    asin = rng.rarely(
        rng.choice(["", "N/A", "x" * 20, "x" * 21]), rng.choice(ASINS), 0.15
    )
    name = rng.choice(
        ["Lamp, red", " A &amp; <b>B</b>&nbsp;\n", "Fan", "Mug", "", " N/A "]
    )
    parts = [
        rng.rarely("<div>", f'<div data-asin="{asin}">'),
        rng.choice(
            [
                '<a class="x a-link-normal" href="/dp?a=1&amp;b">',
                "<a class=a-link-normal>",
                "",
            ]
        ),
        rng.choice(
            ["<img src=a/b.jpg>", '<IMG SRC="" />', '<img data-src="c.jpg">', ""]
        ),
        rng.rarely("", f'<div class="{NAME_CLASS} wide">{name}</div>'),
    ]
    opening_tag = rng.choice(
        ['<div id="gridItemRoot">', "<DIV title='a > b' ID=gridItemRoot>"]
    )
    item = f"{opening_tag}{''.join(parts)}</div></div>"
    return rng.rarely(f"<!-- {item} -->", item, 0.05)


def _make_product_page(rng: _RandomDataGenerator, page_id: int) -> dict:
    error_kind, error_message = rng.rarely(rng.choice(FAILURES), (None, None), 0.4)
    parts = rng.sample(HTML_FRAGMENTS, rng.randrange(12))
    for element_id in rng.sample(
        ["cm-cr-dp-review-list", "cm-cr-global-review-list", "other"], 2
    ):
        reviews = "".join(_make_review_html(rng) for _ in range(rng.randrange(4)))
        parts.insert(
            rng.randint(0, len(parts)), f'<ul id="{element_id}">{reviews}</ul>'
        )
    html = "".join(parts)
    truncated_html = html[: len(html) * 2 // 3].rpartition("</li>")[0]
    return {
        "page_id": page_id,
        "asin": rng.choice(ASINS),
        "url": f"{SITE_URL}/dp/{page_id}",
        "fetched_at": rng.moment(DAYS[-5:]),
        "error_kind": error_kind,
        "error_message": error_message,
        "html": rng.rarely(rng.choice([None, truncated_html]), html, 0.15),
    }


def _make_review_html(rng: _RandomDataGenerator) -> str:
    original_content = '<span class="cr-original-review-content"> Útil <br> sí </span>'
    icon = (
        '<i data-hook="review-star-rating"><span class="a-icon-alt">4.0 de 5</span></i>'
    )
    titles = [
        icon + "<span> </span><span>Solid</span>",
        f"<span>Useful</span>{original_content}",
        "<span>3 Stars</span>",
    ]
    bodies = [
        f"translated {original_content}",
        '<div class="reviewText a">One<br>\n two </div>More',
        " x &lt; y ",
        "",
    ]
    parts = [
        f'<a data-hook="review-title">{rng.choice(titles)}</a>',
        f'<span data-hook="review-date"> {rng.choice(DATE_LINES)} </span>',
        f'<span data-hook="review-body">{rng.choice(bodies)}</span>',
        '<span data-hook="avp-badge-linkless"></span>',
        '<span data-hook="helpful-vote-statement"> 2 readers </span>',
    ]
    id_attribute = rng.choice(
        ["", 'id=""', "id=R1", "id=R2", "id='R3'", 'id="r1"', 'id="R9"']
    )
    content = "".join(rng.sample(parts, rng.randint(2, 5)))
    return f'<li {id_attribute} data-hook="review">{content}</li>'
