"""Export of the stored catalog as headed CSV that reads back to exactly the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.sources.tables import read_csv_dump, write_csv


def export_catalog_csv(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write ``catalog`` as headed CSV files under ``path`` and return the rows read back.

    Fields with commas, quotes or line breaks are quoted with doubled quotes, blanks are kept,
    NULL is an empty field and empty text a quoted empty field, so every value, including
    CR LF line breaks and Unicode, reads back as itself.
    """
    write_csv(catalog, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in catalog.columns])
    return read_csv_dump(spark, path, schema)
