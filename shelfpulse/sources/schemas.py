"""Schemas of the warehouse and landing tables."""

from dataclasses import dataclass

LAYERS = (
    "landing",
    "raw",
    "core",
    "analytics",
    "exploration",
    "models",
    "quarantine",
    "reports",
)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    `columns` is the schema as DDL; derived tables omit it and use their DataFrame's schema.
    `monthly_by` names a date or timestamp column for partitioning by calendar month, and
    `split_by` names a string column for partitioning by value.
    """

    layer: str
    name: str
    columns: str | None = None
    monthly_by: str | None = None
    split_by: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"


CATEGORY_LISTS = Table(
    "landing",
    "category_lists",
    "list_id bigint, category string, list_path string",
)
LIST_PAGES = Table(
    "landing",
    "list_pages",
    "page_id bigint, list_id bigint, started_at timestamp_ntz, url string, html string",
)
PRODUCT_PAGES = Table(
    "landing",
    "product_pages",
    """page_id bigint, asin string, url string, fetched_at timestamp_ntz, error_kind string,
    error_message string, html string""",
)
SCRAPED_PRODUCTS = Table(
    "landing",
    "scraped_products",
    """scrape_id bigint, run_id bigint, asin string, scraped_at timestamp_ntz, error_kind string,
    error_message string, price string, brand string, rating string, total_reviews string,
    star_histogram struct<five_star: string, four_star: string, three_star: string,
        two_star: string, one_star: string>,
    reviews array<struct<review_id: string, stars: string, date: string, location: string,
        title: string, text: string, verified_purchase: boolean, helpful_count: string>>""",
)
PRODUCT_SALES = Table(
    "landing",
    "product_sales",
    "id bigint, asin string, sale_date date, units_sold int, reported_at timestamp_ntz",
)

BEST_SELLERS = Table(
    "raw",
    "best_sellers",
    """id bigint, category string, rank_position int, asin string, product_name string,
    product_url string, scraped_at timestamp_ntz""",
)
PRODUCT_DETAILS = Table(
    "raw",
    "product_details",
    """id bigint, asin string, brand string, price decimal(10,2), avg_rating decimal(3,2),
    total_reviews int, rating_distribution string, scraped_at timestamp_ntz""",
    monthly_by="scraped_at",
)
REVIEWS = Table(
    "raw",
    "reviews",
    """id bigint, asin string, review_id string, rating int, review_date date, country string,
    title string, review_text string, verified_purchase boolean, helpful_count string,
    scraped_at timestamp_ntz""",
)
PRICE_HISTORY = Table(
    "raw",
    "price_history",
    """id bigint, asin string, price_date date, price decimal(10,2), source string,
    inserted_at timestamp_ntz""",
    monthly_by="price_date",
)

PRODUCTS = Table(
    "core",
    "products",
    """asin string, product_name string, product_url string, category string, has_details boolean,
    has_price_history boolean, last_details_scrape timestamp_ntz, last_price_scrape timestamp_ntz,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
)
RANK_HISTORY = Table(
    "core",
    "product_rank_history",
    """id bigint, asin string, category string, rank_position int, has_price_this_date boolean,
    price_on_date decimal(10,2), scraped_at timestamp_ntz""",
    monthly_by="scraped_at",
)

LANDED_TABLES = (
    CATEGORY_LISTS,
    LIST_PAGES,
    PRODUCT_PAGES,
    SCRAPED_PRODUCTS,
    PRODUCT_SALES,
)
STORED_TABLES = (
    BEST_SELLERS,
    PRODUCT_DETAILS,
    REVIEWS,
    PRICE_HISTORY,
    PRODUCTS,
    RANK_HISTORY,
)
