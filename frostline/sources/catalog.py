"""The product catalog: one RFID tag and a name per product id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = "Product_id BIGINT, Rfid_id STRING, Product_name STRING"


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalog rows with values unchanged (case, padding and Unicode form kept).

    ``fmt='json'`` reads the catalog document as the producer keeps it, a JSON
    array of objects; the declared schema avoids inference.
    """
    reader = spark.read.schema(CATALOG_SCHEMA).format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", "true")
    return reader.load(path).select("Product_id", "Rfid_id", "Product_name")


# The catalog rows as stored (DuckDB, for tests).
CATALOG_SQL = """SELECT Product_id, Rfid_id, Product_name FROM product_catalog"""
