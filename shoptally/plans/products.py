"""Jobs that analyze product reach and relationships between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import audiences, baskets, co_views, paths, sketches
from shoptally.sources.tables import read_table, read_tables


def approx_product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and estimate distinct viewers per product."""
    return sketches.product_viewers(read_table(spark, data_dir, "view_events"))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products with at least 1% of a day's views) using bounded memory."""
    return sketches.heavy_products(read_table(spark, data_dir, "view_events"))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose viewer sets have high Jaccard similarity."""
    return audiences.similar_products(read_table(spark, data_dir, "view_events"))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten other products most often viewed in the same session."""
    return co_views.co_viewed_products(read_table(spark, data_dir, "view_events"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products purchased in the same order."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, "purchase_events"))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of browsing paths."""
    return paths.product_pagerank(read_table(spark, data_dir, "view_events"))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a browsing path from each product ends in a purchase."""
    return paths.purchase_reach(
        *read_tables(spark, data_dir, "view_events", "purchase_events")
    )
