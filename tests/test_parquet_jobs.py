"""Parquet folders become tables that keep every value."""

from decimal import Decimal

import pytest

from csvtide.plans.ingest_jobs import fresh_catalog
from csvtide.plans.parquet_jobs import publish_parquet_folders


def test_published_folder_keeps_values_and_leaves_no_mount(spark, tmp_path):
    rows = [(1, Decimal("0.50"), "b", -0.0), (1, Decimal("0.50"), "b", 0.0), (2, Decimal("-12.00"), "", None), (None, None, None, 1.5)]
    folder = str(tmp_path / "prices")
    spark.createDataFrame(rows, "id smallint, price decimal(18,2), note string, rate double").write.parquet(folder)
    catalog, _ = fresh_catalog(spark, "parquet-test")
    before = {t.name for t in spark.catalog.listTables()}
    found = [tuple(r) for r in publish_parquet_folders(spark, catalog, {"prices": folder}).orderBy("position").collect()]
    assert found == [
        ("prices", 1, "id", "int", 4, 3, 2, None, None),
        ("prices", 2, "price", "string", 4, 3, 2, "-12.00", "0.50"),
        ("prices", 3, "note", "string", 4, 3, 2, "", "b"),
        ("prices", 4, "rate", "double", 4, 3, 2, None, None),
    ]
    assert spark.table(catalog.identifier("mounted.prices")).count() == 4
    with pytest.raises(Exception, match="(?i)exist"):
        publish_parquet_folders(spark, catalog, {"prices": folder})
    assert {t.name for t in spark.catalog.listTables()} == before
    assert spark.read.parquet(folder).count() == 4
