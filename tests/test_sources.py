"""Schema checks, loaders with quarantine, CSV reading and staging."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.session import new_folder, path_exists
from shelfwise.sources import ingest
from shelfwise.sources.staging import release, stage
from shelfwise.sources.tables import RAW_SCHEMAS, SchemaMismatch, check_schema, read_table


def test_every_table_reads_with_its_schema(spark, data_dir):
    for name in RAW_SCHEMAS:
        df = read_table(spark, f"{data_dir}/sf0.001", name)
        assert [f.name for f in df.schema.fields] == RAW_SCHEMAS[name].names


def test_schema_mismatch_fails_without_writing(spark, scratch):
    wrong = spark.createDataFrame([(1, "a")], "store_id string, store_name string")
    with pytest.raises(SchemaMismatch) as err:
        ingest.ingest_as_is(wrong, "toy_stores", scratch)
    assert "store_id is string" in str(err.value) and "missing column store_city" in str(err.value)
    assert not os.path.exists(f"{scratch}/toy_stores")


def test_check_schema_drops_extra_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, "x")], "store_id bigint, product_id bigint, stock_on_hand int, extra string")
    assert check_schema(df, RAW_SCHEMAS["stock_levels"], "stock_levels").columns == [
        "store_id", "product_id", "stock_on_hand"
    ]


def test_product_quarantine_round_trip(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "toy_products")
    result = ingest.ingest_toy_products(raw, scratch)
    quarantine = spark.read.parquet(result.quarantine_path)
    assert result.table.count() + quarantine.count() == raw.count()
    ids = result.table.select("product_id").union(quarantine.select("product_id"))
    assert ids.distinct().count() == raw.count()
    assert quarantine.where(F.col("failed_column").isNull()).count() == 0
    # The text amounts are known to hold an unreadable cost and an unreadable price.
    assert set(r.failed_column for r in quarantine.collect()) == {"product_cost", "product_price"}


def test_csv_ingest(spark, scratch):
    path = f"{scratch}/stores.csv"
    with open(path, "w") as handle:
        handle.write("store_id,store_name,store_city,store_location,store_open_date\n")
        handle.write("1,Made-up Store,Some City,Downtown,1992-09-18\n")
    row = ingest.ingest_csv(spark, path, "toy_stores", f"{scratch}/out").table.first()
    assert row.store_id == 1 and str(row.store_open_date) == "1992-09-18"


def test_csv_columns_match_by_name_and_bad_values_are_kept_aside(spark, scratch):
    path = f"{scratch}/stock.csv"
    with open(path, "w") as handle:
        # Made-up rows; the second has a figure that is no number.
        handle.write("Product_ID,Store_ID,Stock_On_Hand\n7,1,5\n8,1,many\n9,1,\n")
    result = ingest.ingest_csv(spark, path, "stock_levels", f"{scratch}/out")
    assert sorted(map(tuple, result.table.collect())) == [(1, 7, 5), (1, 9, None)]
    aside = spark.read.parquet(result.quarantine_path).collect()
    assert [(r.stock_on_hand, r.failed_column) for r in aside] == [("many", "stock_on_hand")]
    with pytest.raises(ValueError, match="store_name"):
        ingest.ingest_csv(spark, path, "toy_stores", f"{scratch}/none")


def _chain_files(folder, **changed):
    """The chain's four files, made up, with some of them replaced."""
    texts = {
        "products": 'Product_ID,Product_Name,Product_Category,Product_Cost,Product_Price\n'
                    '1,"Kite, ""big""\nred",,"$1,000.50 ",$2.00\n2,"",Toys,N/A,\n3,Yoyo,"",,$3.00\n',
        "stores": "Store_ID,Store_Name,Store_City,Store_Location,Store_Open_Date\n1, One ,Alba,Downtown,2001-02-03\n",
        "inventory": "Product_ID,Store_ID,Stock_On_Hand\n7,1,5\n8,1,many\n9,1\n10,1,\n",
        "sales": "Sale_ID,Date,Store_ID,Product_ID,Units\n1,2022-01-02,1,7,3\n2,soon,1,7,3\n",
    } | changed
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w") as handle:
            handle.write(text)
    return {name: f"{folder}/{name}.csv" for name in texts}


def test_chain_files_load_with_counts(spark, scratch):
    counts = ingest.load_chain_csv(spark, _chain_files(scratch), f"{scratch}/out").collect()
    assert sorted(map(tuple, counts)) == [("inventory", 4, 2, 2), ("products", 3, 2, 1), ("sales", 2, 1, 1), ("stores", 1, 1, 0)]
    products = spark.read.parquet(f"{scratch}/out/toy_products").orderBy("product_id").collect()
    # A quoted empty text stays one; an unquoted empty field is null.
    assert [(r.product_name, r.product_category, r.product_cost and float(r.product_cost)) for r in products] == [
        ('Kite, "big"\nred', None, 1000.5), ("Yoyo", "", None),
    ]
    assert spark.read.parquet(f"{scratch}/out/toy_stores").first().store_name == " One "
    assert str(spark.read.parquet(f"{scratch}/out/toy_sales").first().sale_date) == "2022-01-02"
    aside = spark.read.parquet(f"{scratch}/out/stock_levels_quarantine").collect()
    assert {r.product_id: r.failed_column for r in aside} == {"8": "stock_on_hand", "9": "number of fields"}


def test_a_missing_column_fails_before_anything_is_written(spark, scratch):
    paths = _chain_files(scratch, sales="Sale_ID,Date,Store_ID,Units\n1,2022-01-02,1,3\n")
    with pytest.raises(ValueError, match="product_id"):
        ingest.load_chain_csv(spark, paths, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_files_of_one_folder_must_agree_on_the_header(spark, scratch):
    os.makedirs(f"{scratch}/stock")
    for i, header in enumerate(["Store_ID,Product_ID,Stock_On_Hand", "Product_ID,Store_ID,Stock_On_Hand"]):
        with open(f"{scratch}/stock/{i}.csv", "w") as handle:
            handle.write(f"{header}\n1,2,3\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest.ingest_csv(spark, f"{scratch}/stock", "stock_levels", f"{scratch}/out")


def test_stage_and_release(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    staged = stage(df, "numbers_for_test")
    assert sorted(r.n for r in spark.table("numbers_for_test").collect()) == [0, 1, 2, 3, 4]
    folder = staged.inputFiles()[0].rsplit("/", 1)[0]
    release(staged)
    assert not path_exists(spark, folder)
    assert "numbers_for_test" not in [t.name for t in spark.catalog.listTables()]


def test_releasing_an_older_table_keeps_the_newer_view(spark):
    older, newer = stage(spark.range(2), "shared_name"), stage(spark.range(3), "shared_name")
    release(older)
    assert spark.table("shared_name").count() == 3
    release(newer)
    assert "shared_name" not in [t.name for t in spark.catalog.listTables()]


def test_new_folders_are_distinct(spark):
    assert new_folder(spark, "x") != new_folder(spark, "x")
