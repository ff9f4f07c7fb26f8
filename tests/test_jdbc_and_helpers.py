"""JDBC statement building and small merge helpers (no database is contacted)."""

import pytest
from feedloom.operators.merge import complete_rows, project_to_target, rows_with_null_keys
from feedloom.sources.jdbc import merge_sql, quote_ident, redact


def test_merge_sql_updates_and_inserts():
    sql = merge_sql("public.products", "products_staging_1", ["sku", "name"], ["sku", "name", "description"])
    assert sql == (
        'MERGE INTO "public"."products" t USING "products_staging_1" s ON (t."sku" = s."sku" AND t."name" = s."name")'
        ' WHEN MATCHED THEN UPDATE SET "description" = s."description"'
        ' WHEN NOT MATCHED THEN INSERT ("sku", "name", "description") VALUES (s."sku", s."name", s."description")'
    )


def test_identifiers_are_quoted():
    assert quote_ident('we"ird') == '"we""ird"'


def test_redact_hides_credentials():
    # Made-up connection strings for the test.
    assert "secret" not in redact("jdbc:postgresql://db:5432/shop?user=u&password=secret")
    assert "secret" not in redact("jdbc:postgresql://u:secret@db/shop")


def test_projection_and_filters(spark):
    df = spark.createDataFrame([("a", "x", None, 1), (None, None, "d", 2)], "sku string, name string, description string, extra int")
    assert project_to_target(df, ["name", "sku"]).columns == ["name", "sku"]
    with pytest.raises(ValueError):
        project_to_target(df, ["missing"])
    assert rows_with_null_keys(df).count() == 1
    assert complete_rows(df).count() == 0
