"""Tests for CSV ingestion, CSV export and the CLI."""

import csv
import shutil

import pytest

from tests.support import make_df, rows
from tillhouse.cli import main
from tillhouse.plans.sql import statement
from tillhouse.sources.delivery import read_csv_folder

# Synthetic input files with one deliberately malformed line.
INPUT_CSV_FILES = {
    "customers.csv": 'customer_id,name,email\r\n1,"Lee, Ada",ada@example.com\r\n',
    "products.csv": "product_id,name,price\n1,Mouse,10.5\n2,Desk,2000",
    "orders_1.csv": "order_id,customer_id,order_date\n1,1,2024-05-01\n",
    "orders_2.csv": "﻿order_id,customer_id\n2,1\n",
    "order_items.csv": "order_id,product_id,quantity\n1,1,2\n1,1,1\n2,2,1\n2,two,1\n",
    "notes.txt": "not part of the delivery\nat all\n",
}


def read_records(export, name):
    with open(f"{export.root}/{name}.csv", newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.fixture
def csv_folder(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name, text in INPUT_CSV_FILES.items():
        (input_dir / name).write_bytes(text.encode())
    return str(input_dir)


@pytest.fixture(scope="module")
def warehouse_root(spark, rough_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop")
    staging_dir = str(base_dir / "staging")
    warehouse_dir = str(base_dir / "warehouse")
    assert main(["stage", rough_dir, staging_dir, "--prefix", "src_"]) == 0
    assert main(["load", staging_dir, warehouse_dir]) == 0
    return warehouse_dir


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    line_counts = {"orders_a.csv": 900, "orders_b.csv": 30, "orders_c.csv": 20}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, count + 1)))

    assert rows(read_csv_folder(spark, str(tmp_path))) == [
        ("orders", name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]


def test_part_files_use_file_name_from_partition_directory(spark, root):
    file_name = "lot/1 a+b%20=?.csv"
    column_types = dict.fromkeys(["entity", "file_name", "text"], "string")
    part_df = make_df(spark, column_types, [("orders", file_name, "")])
    for _ in range(2):
        part_df.write.mode("append").partitionBy("entity", "file_name").text(root)

    assert rows(read_csv_folder(spark, root)) == [("orders", file_name, 1, "")] * 2
