"""Map scraped brand and country spellings to canonical names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    upper,
    when,
)

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import NOT_FOUND, normalize_whitespace, normalize_unicode
from shelfpulse.operators.joins import salted_join
from shelfpulse.sources.schemas import PRODUCT_DETAILS, REVIEWS, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, publish, read_table

BRAND_NAMES = Table("analytics", "brand_names")
COUNTRY_NAMES = Table("analytics", "country_names")

# Known review countries, each as a canonical name followed by its pipe-delimited aliases.
KNOWN_COUNTRIES = (
    "United States|Estados Unidos",
    "United Kingdom|Reino Unido",
    "Spain|España",
    "Germany|Alemania",
    "France|Francia",
    "Italy|Italia",
    "Japan|Japón",
    "Brazil|Brasil",
    "Türkiye|Turquía|Turkey",
    "Lebanon|Líbano",
    "Mexico",
    "Canada",
    "India",
    "Australia",
    "El Salvador",
    "Israel",
)


def brand_name_canonical(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each brand spelling to its most common form, with product counts.

    Matching normalizes case, whitespace and invisible format characters. Spellings that differ in
    accents, punctuation or words are treated as separate brands.
    """
    details = read_table(spark, source, PRODUCT_DETAILS)
    mapping = brand_names(details)
    brand_products = details.select("brand", "asin").distinct()
    product_counts = (
        salted_join(brand_products, mapping.dropna(), ["brand"], salt="asin")
        .groupBy("canonical_brand")
        .agg(*named_exprs(brand_products="count(DISTINCT asin)"))
    )
    mapping_with_counts = mapping.join(product_counts, "canonical_brand", "left")
    mapping_with_counts = mapping_with_counts.select(*mapping.columns, "brand_products")
    return publish(source, output_dir, BRAND_NAMES, mapping_with_counts)


def country_name_canonical(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    countries: Sequence[str] = KNOWN_COUNTRIES,
) -> DataFrame:
    """Write the mapping from each country spelling to its canonical name, with review counts.

    Each entry in `countries` has the form `name|alias|...`. Matching ignores case, accents and a
    leading "the". Unknown countries fall back to their normalized lowercase name.
    """
    mapping = country_names(read_table(spark, source, REVIEWS), countries)
    total_reviews = F.sum("review_count").over(Window.partitionBy("canonical_country"))
    mapping_with_counts = mapping.withColumn(
        "country_reviews", when(isnotnull("canonical_country"), total_reviews)
    )
    return publish(source, output_dir, COUNTRY_NAMES, mapping_with_counts)


def brand_names(details: DataFrame) -> DataFrame:
    """Return each distinct `brand` with its `canonical_brand` and `detail_rows` count.

    `canonical_brand` is null for blank or placeholder values.
    """
    cleaned_brand = normalize_whitespace(
        normalize_unicode(regexp_replace("brand", r"\p{Cf}", ""), "NFC")
    )
    most_common_form = "max(struct(form_rows, clean)) OVER (PARTITION BY folded)"
    return materialize(
        details.where("brand IS NOT NULL")
        .groupBy("brand")
        .agg(*named_exprs(detail_rows="count(*)"))
        .withColumn("clean", cleaned_brand)
        .withColumn("folded", upper("clean"))
        .select(
            "*",
            *named_exprs(
                form_rows="sum(detail_rows) OVER (PARTITION BY folded, clean)"
            ),
        )
        .select("*", *named_exprs(usual=most_common_form))
        .select(
            "brand",
            *named_exprs(
                canonical_brand=f"if(folded IN ('', '{NOT_FOUND}'), NULL, usual.clean)"
            ),
            "detail_rows",
        )
    )


def country_names(
    reviews: DataFrame, countries: Sequence[str] = KNOWN_COUNTRIES
) -> DataFrame:
    """Return each distinct `country` with its `canonical_country`, `is_known` and `review_count`."""
    alias_lookup = (
        reviews.sparkSession.range(1)
        .select(explode(lit(list(countries)).cast("array<string>")).alias("names"))
        .selectExpr(
            "split_part(names, '|', 1) AS name",
            "explode(split(names, '[|]')) AS country",
        )
        .withColumn("plain", _normalize_country())
        .groupBy("plain")
        .agg(*named_exprs(name="min(name)"))
    )
    fallback = f"if(plain IN ('', lower('{NOT_FOUND}')), NULL, plain)"
    return (
        reviews.where("country IS NOT NULL")
        .groupBy("country")
        .agg(*named_exprs(review_count="count(*)"))
        .withColumn("plain", _normalize_country())
        .join(broadcast(alias_lookup), "plain", "left")
        .select(
            "country",
            *named_exprs(
                canonical_country=f"coalesce(name, {fallback})",
                is_known="name IS NOT NULL",
            ),
            "review_count",
        )
    )


def _normalize_country() -> Column:
    unaccented = regexp_replace(
        normalize_unicode(lower("country"), "NFD"), r"[\p{Mn}\p{Cf}]", ""
    )
    return regexp_replace(normalize_whitespace(unaccented), r"\Athe ", "")
