"""Product-list jobs.

Products arrive as CSV text (product, category, price).  A price reads as a
number when its text, trimmed of surrounding spaces, is a plain decimal
(null, ``N/A`` and ``1,299`` do not).  The ranking orders by that number by
default; ``text_order`` orders the price text itself, for lists whose
prices are meant as text, where ``80`` ranks above ``1200``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import read_decimal
from rivulet.operators.ranking import rank_with_running_stats, top_k, top_k_per_group
from rivulet.plans.common import read_table_file
from rivulet.schemas import struct
from rivulet.sinks.tables import write_files
from rivulet.sources.readers import read_csv

RANKED_NUMERIC = struct(
    ("product", T.StringType()), ("category", T.StringType()), ("price", T.DoubleType()),
    ("price_rank", T.IntegerType()), ("min_price", T.DoubleType()), ("max_price", T.DoubleType()),
    ("avg_price", T.DoubleType()),
)
RANKED_TEXT = struct(
    ("product", T.StringType()), ("category", T.StringType()), ("price", T.StringType()),
    ("price_rank", T.IntegerType()), ("min_price", T.StringType()), ("max_price", T.StringType()),
    ("avg_price", T.DoubleType()),
)


def price_number(price: str | Column = "price") -> Column:
    return read_decimal(price, trim=True)


def rank_products(products: DataFrame, text_order: bool = False) -> DataFrame:
    """Rank within category by price descending, with running min, max and mean.

    ``min_price`` and ``avg_price`` cover the category's prices at or above
    the row's own, ties included; ``max_price`` is the category's top price.
    """
    if text_order:
        df = products.withColumn("_num", price_number())
        ranked = rank_with_running_stats(df, ["category"], "price", rank="price_rank", min_of="price",
                                         max_of="price", avg_of="_num",
                                         names=("min_price", "max_price", "avg_price"))
        return ranked.select(*RANKED_TEXT.fieldNames())
    df = products.withColumn("price", price_number())
    ranked = rank_with_running_stats(df, ["category"], "price", rank="price_rank", min_of="price",
                                     max_of="price", avg_of="price",
                                     names=("min_price", "max_price", "avg_price"))
    return ranked.select(*RANKED_NUMERIC.fieldNames())


def rank_products_csv(spark: SparkSession, path: str, out: str, text_order: bool = False) -> DataFrame:
    """Read the product CSV (all text), rank it and replace the ``out`` CSV folder.

    Returns the written result read back with its declared types.
    """
    ranked = rank_products(read_csv(spark, path), text_order)
    write_files(ranked, out, "csv", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    schema = RANKED_TEXT if text_order else RANKED_NUMERIC
    return (spark.read.schema(schema).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out))


def category_price_stats(products: DataFrame) -> DataFrame:
    p = products.withColumn("_num", price_number())
    return p.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("_num").alias("priced"),
        F.min("_num").alias("min_price"),
        F.max("_num").alias("max_price"),
        F.avg("_num").alias("avg_price"),
    )


def top_priced_products(products: DataFrame, k: int = 20) -> DataFrame:
    p = products.select("product", "category", price_number().alias("price"))
    return top_k(p, "price", k)


def category_top_products(products: DataFrame, k: int = 3) -> DataFrame:
    p = products.select("product", "category", price_number().alias("price"))
    return top_k_per_group(p, ["category"], "price", k, rank="price_rank").select(
        "product", "category", "price", F.col("price_rank").cast("int")
    )


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def category_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_stats(read_table_file(spark, data_dir, "products"))


def top_priced_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_priced_products(read_table_file(spark, data_dir, "products"))


def category_top3_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_top_products(read_table_file(spark, data_dir, "products"), 3)


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``products``.

PRICED_PRODUCTS_SQL = r"""
WITH priced AS (
  SELECT product, category, price AS price_text,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
  FROM products
)
"""

CATEGORY_PRICE_STATS_SQL = PRICED_PRODUCTS_SQL + """
SELECT category, COUNT(*) AS products, COUNT(price) AS priced, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(price) AS avg_price
FROM priced GROUP BY category
"""

# Ranks among equal prices are free; the statement fixes them arbitrarily.
PRODUCT_RANKING_SQL = PRICED_PRODUCTS_SQL + """
SELECT product, category, price,
       CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank,
       MIN(price) OVER w AS min_price, MAX(price) OVER w AS max_price, AVG(price) OVER w AS avg_price
FROM priced
WINDOW w AS (PARTITION BY category ORDER BY price DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRODUCT_RANKING_TEXT_ORDER_SQL = PRICED_PRODUCTS_SQL + """
SELECT product, category, price_text AS price,
       CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY price_text COLLATE "binary" DESC NULLS LAST) AS INTEGER)
         AS price_rank,
       MIN(price_text) OVER w AS min_price, MAX(price_text) OVER w AS max_price, AVG(price) OVER w AS avg_price
FROM priced
WINDOW w AS (PARTITION BY category ORDER BY price_text COLLATE "binary" DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
