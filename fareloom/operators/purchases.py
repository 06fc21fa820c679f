"""Unnest the purchases and products of visits. They are matched within each row, so no join is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from fareloom.functions.arrays import element_or_default, positions_of
from fareloom.functions.bookings import split_purchase_key
from fareloom.functions.dates import epoch

# Maps each product field to its source array column and the default for out-of-bounds positions.
PRODUCT_FIELDS = {
    "brand": ("products_brand", ""),
    "category": ("products_category1", ""),
    "product_group": ("products_category2", ""),
    "product_id": ("products_id", ""),
    "product_name": ("products_name", ""),
    "price": ("products_price", 0.0),
    "quantity": ("products_quantity", 0),
    "fare_variant": ("products_variant", ""),
}


def explode_purchases(visits_df: DataFrame) -> DataFrame:
    """Explode visits into one row per listed purchase, keeping the visit columns.

    `purchase_id` becomes a scalar id and `purchase_no` is its 1-based position. `is_repeat` flags an id that
    appears earlier in the same visit.
    """
    purchase_no = col("purchase_no")
    return (
        visits_df.withColumnRenamed("purchase_id", "_ids")
        .select("*", posexplode("_ids").alias("_index", "purchase_id"))
        .withColumn("purchase_no", col("_index") + 1)
        .withColumns(
            {
                **split_purchase_key("purchase_id")._asdict(),
                "is_repeat": array_position("_ids", col("purchase_id")) < purchase_no,
                "affiliation": element_or_default(
                    "purchase_affiliation", purchase_no, ""
                ),
                "quantity": element_or_default(
                    "purchase_product_quantity", purchase_no, 0
                ),
                "revenue": element_or_default("purchase_revenue", purchase_no, 0.0),
                "purchased_at": element_or_default(
                    "purchase_date_time", purchase_no, epoch()
                ),
            }
        )
        .drop("_ids", "_index")
    )


def get_product_positions() -> Column:
    """Return the positions of the products that reference the purchase in an `explode_purchases` row."""
    return positions_of("products_purchase_id", col("purchase_id"))


def has_products() -> Column:
    """Check whether any product references the purchase in an `explode_purchases` row."""
    return array_contains("products_purchase_id", col("purchase_id"))


def filter_has_pnr(purchases_df: DataFrame) -> DataFrame:
    """Keep the purchases whose id contains a booking code (PNR)."""
    return purchases_df.filter(col("pnr") != "")


def get_timestamped_purchases(visits_df: DataFrame) -> DataFrame:
    """Return the listed purchases that have a purchase timestamp."""
    return explode_purchases(visits_df).filter(
        col("purchase_no") <= size("purchase_date_time")
    )


def deduplicate_purchases(purchases_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-empty purchase id, taking `columns` from its first occurrence.

    Duplicate visits tie with identical values, so they do not need to be removed first.
    """
    first_values = min_by(struct(*columns), struct("visit_id", "purchase_no"))
    keyed_df = purchases_df.filter(col("purchase_id") != "")
    return (
        keyed_df.groupBy("purchase_id")
        .agg(first_values.alias("_first"))
        .select("purchase_id", "_first.*")
    )


def explode_products(visits_df: DataFrame) -> DataFrame:
    """Explode visits into one row per product, keeping the visit columns.

    `purchase_id` becomes the id that the product references, and `purchase_no` is the first position of that id
    in the visit's purchase list, or null if it is not listed there.
    """
    product_no = col("product_no")
    purchase_position = array_position("_ids", col("purchase_id")).cast("int")
    fields = {
        name: element_or_default(array, product_no, default)
        for name, (array, default) in PRODUCT_FIELDS.items()
    }
    return (
        visits_df.withColumnRenamed("purchase_id", "_ids")
        .select("*", posexplode("products_purchase_id").alias("_index", "purchase_id"))
        .withColumn("product_no", col("_index") + 1)
        .withColumns(
            {"purchase_no": when(purchase_position > 0, purchase_position), **fields}
        )
        .drop("_ids", "_index")
    )


def match_products(visits_df: DataFrame) -> DataFrame:
    """Return the products that match a purchase in the same visit, with that purchase's timestamp."""
    matched_df = explode_products(visits_df).filter(col("purchase_no").isNotNull())
    purchased_at = element_or_default("purchase_date_time", col("purchase_no"), epoch())
    return matched_df.withColumn("purchased_at", purchased_at)
