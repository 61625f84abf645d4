"""Sources and sinks on files the tests write: exact text, reruns, failures."""

from __future__ import annotations

import dataclasses
import glob
import json
import os

import pyarrow as pa
import pytest
import small_month
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.operators.quality import MissingFieldError
from tillroll.plans import daily_job, sales
from tillroll.sinks import delivery
from tillroll.sinks import files as sinks
from tillroll.sources import files as sources


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def order(order_id, customer, channel, created, status, items):
    return {
        "order_id": order_id,
        "customer_id": customer,
        "channel": channel,
        "created_at": created,
        "payment_status": status,
        "items": [{"sku": s, "qty": q, "unit_price": p} for s, q, p in items],
    }


def write_small_month(folder: str, with_second_day: bool = True) -> None:
    """The made-up month as export and order files."""
    tables = {"customers": ("customer_id,city,is_active", small_month.CUSTOMERS), "refunds": ("order_id,amount,created_at", small_month.REFUNDS)}
    for name, (header, rows) in tables.items():
        write(f"{folder}/{name}.csv", "\n".join([header, *map(",".join, rows)]) + "\n")
    for name, orders in small_month.ORDERS.items():
        if with_second_day or name == small_month.FIRST_FILE:
            write(f"{folder}/{name}", json.dumps([order(*record) for record in orders], indent=2))


def part_text(folder: str) -> str:
    parts = sorted(glob.glob(f"{folder}/part-*"))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_csv_keeps_text_empty_and_null(spark, scratch):
    # Made-up export rows: a quoted empty city, a missing city, a separator and a tab.
    write(f"{scratch}/customers.csv", 'customer_id,city,is_active\nA,"",1\nB,, true\t\nC,"Saint-Jean, Nord",T\n')
    rows = sources.scan_csv(spark, f"{scratch}/customers.csv", sources.CUSTOMER_COLUMNS).collect()
    assert [tuple(r) for r in rows] == [("A", "", "1"), ("B", None, " true\t"), ("C", "Saint-Jean, Nord", "T")]
    with pytest.raises(PySparkException):
        sources.scan_csv(spark, f"{scratch}/missing.csv", sources.CUSTOMER_COLUMNS).collect()


def test_daily_files_keep_file_and_position(spark, scratch):
    write_small_month(scratch)
    write(f"{scratch}/orders_2025-04-01.json", "[]")
    rows = sources.scan_daily_order_files(spark, scratch).orderBy("source_file", "record_pos").collect()
    expected = [(o[0], name, place) for name, orders in small_month.ORDERS.items() for place, o in enumerate(orders)]
    assert [(r.order_id, r.source_file, r.record_pos) for r in rows] == expected
    assert [i["unit_price"] for i in rows[3]["items"]] == ["1.20", "-1.20"]


def test_daily_files_fail_when_missing_or_broken(spark, scratch):
    with pytest.raises(PySparkException):
        sources.scan_daily_order_files(spark, f"{scratch}/none").collect()
    # Deliberately truncated JSON, made up for the test.
    write(f"{scratch}/broken/orders_2025-03-01.json", '[{"order_id": "O1", "items": [')
    with pytest.raises(Exception):
        sources.scan_daily_order_files(spark, f"{scratch}/broken").collect()


def test_daily_files_are_read_record_by_record():
    """Records leave as soon as their lines are read, so no task holds a day's file."""
    read = []

    def lines():
        for number in range(3):
            read.append(number)
            line = ("[" if number == 0 else "") + '{"order_id": "O%d"}' % number + ("]" if number == 2 else ",")
            yield pa.RecordBatch.from_arrays([pa.array(["/a"]), pa.array(["a"]), pa.array([line])], ["file_path", "file_name", "line"])

    records = sources._cut_records(lines())
    assert next(records).to_pylist() == [{"source_file": "a", "record_pos": 0, "record": '{"order_id": "O0"}'}]
    assert read == [0]
    assert [row["record_pos"] for batch in records for row in batch.to_pylist()] == [1, 2]


@pytest.mark.parametrize("indent", [None, 2])
def test_daily_files_keep_text_with_brackets_and_numbers(spark, scratch, indent):
    # Made-up records: brackets and quotes within texts, prices as numbers, a field that no one asked for.
    odd = order('O"}]', "{[,,", "it's", None, "paid", [("s", 2, 1.5)]) | {"more": [[{"a": "}"}]]}
    text = json.dumps([odd, {}], indent=indent).replace("1.5", "1.50")
    write(f"{scratch}/orders_2025-03-01.json", text)
    first, second = sources.scan_daily_order_files(spark, scratch).orderBy("record_pos").collect()
    assert first[:5] == ('O"}]', "{[,,", "it's", None, "paid") and first["items"] == [("s", "2", "1.50")]
    assert second[:6] == (None,) * 6 and second.record_pos == 1


def test_daily_files_fail_when_more_follows_the_first_value(spark, scratch):
    # Deliberately not an array, made up for the test: reading only the first record would lose the other.
    write(f"{scratch}/orders_2025-03-01.json", '{"order_id": "O1"}\n{"order_id": "O2"}\n')
    with pytest.raises(PySparkException):
        sources.scan_daily_order_files(spark, scratch).collect()


def test_summary_csv_text(spark, scratch):
    report = spark.createDataFrame(
        [
            ("2025-03-09", 'Le "Port"', "store", 1, 1, 1, 8.0, 0.0, 8.0),
            ("2025-03-08", "Saint\nMalo", "phone", 4, 3, 9, 71.25, -1.25, 70.0),
            (None, "Saint;Jean", None, 2, 1, 3, 1.5, None, 1.5),
        ],
        "date string, city string, channel string, orders_count bigint, unique_customers bigint, "
        "items_sold bigint, gross_revenue_eur double, refunds_eur double, net_revenue_eur double",
    )
    path = f"{scratch}/summary"
    sinks.write_csv_export(report, path, **daily_job.csv_layout())
    assert part_text(path) == (
        "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur\n"
        ';"Saint;Jean";;2;1;3;1.50;;1.50\n'
        '2025-03-08;"Saint\nMalo";phone;4;3;9;71.25;-1.25;70.00\n'
        '2025-03-09;"Le ""Port""";store;1;1;1;8.00;0.00;8.00\n'
    )
    back = sinks.read_csv_export(spark, path, sales.DAILY_COLUMNS).collect()
    assert {r.city for r in back} == {"Saint;Jean", "Saint\nMalo", 'Le "Port"'}


def test_by_day_files_and_rerun(spark, scratch):
    cols = "date string, city string, channel string, orders_count bigint, unique_customers bigint, " \
           "items_sold bigint, gross_revenue_eur double, refunds_eur double, net_revenue_eur double"
    rows = [("2025-03-01", "A", "x", 1, 1, 1, 1.0, 0.0, 1.0), ("2025-03-02", "B", "y", 1, 1, 1, 2.0, 0.0, 2.0),
            (None, "C", "z", 1, 1, 1, 3.0, 0.0, 3.0)]
    folder = f"{scratch}/out"
    write(f"{folder}/notes.csv", "kept by someone else")

    def export(number: int, run_id: str) -> list[str]:
        staged = delivery.stage_days(spark.createDataFrame(rows[:number], cols), folder, run_id, **daily_job.csv_layout())
        delivery.deliver(spark, folder, staged, delivery.DAY_FILE, run_id)
        return sorted(name for name in os.listdir(folder) if name[0] not in "._")

    assert export(3, "one") == ["daily_summary_20250301.csv", "daily_summary_20250302.csv", "notes.csv"]
    assert open(f"{folder}/daily_summary_20250301.csv").read().splitlines()[1] == "2025-03-01;A;x;1;1;1;1.00;0.00;1.00"
    assert export(1, "two") == ["daily_summary_20250301.csv", "notes.csv"]
    assert sorted(name for name in os.listdir(f"{folder}/_earlier/two") if name[0] != ".") == ["daily_summary_20250301.csv", "daily_summary_20250302.csv"]
    back = sinks.read_csv_by_day(spark, delivery.day_files(spark, folder), sales.DAILY_COLUMNS).collect()
    assert [(r.day_token, r.date) for r in back] == [("20250301", "2025-03-01")]
    assert export(0, "three") == ["notes.csv"]
    assert sinks.read_csv_by_day(spark, delivery.day_files(spark, folder), sales.DAILY_COLUMNS).count() == 0


def test_tables_replace_and_exist_when_empty(spark, scratch):
    empty = spark.createDataFrame([], "order_id string, items_sold bigint, gross_revenue_eur double")
    sinks.publish_table(empty, scratch, "orders_clean")
    back = sinks.read_table(spark, scratch, "orders_clean")
    assert back.count() == 0 and back.schema == empty.schema
    full = spark.createDataFrame([("O1", 2, 20.0)], empty.schema)
    sinks.publish_table(full, scratch, "orders_clean")
    sinks.publish_table(full, scratch, "orders_clean")
    assert [tuple(r) for r in sinks.read_table(spark, scratch, "orders_clean").collect()] == [("O1", 2, 20.0)]


def test_text_lines_round_trip_and_refuse_existing(spark, scratch):
    lines = spark.createDataFrame([("a line",), ("",), ("  \t ",), ("é « »",)], "value string")
    folder = f"{scratch}/text"
    sinks.write_text_lines(lines, folder)
    assert os.path.exists(f"{folder}/_SUCCESS")
    assert sorted(r.value for r in sources.scan_text(spark, folder).collect()) == sorted(r.value for r in lines.collect())
    with pytest.raises(PySparkException):
        sinks.write_text_lines(lines, folder)


def test_rejects_round_trip_types(spark, scratch):
    lines = sales.order_item_lines(
        spark.createDataFrame(
            [("O", None, "web", "x", "paid", [("", "2", "-1.5")], "f", 3)], sources.ORDERS_SCHEMA
        )
    )
    path = f"{scratch}/rejects"
    sinks.write_rejects(sales.publish_lines(sales.rejected_lines(lines)), path)
    assert open(glob.glob(f"{path}/part-*")[0]).read().splitlines()[0].startswith("order_id;customer_id;channel")
    row = sinks.read_rejects(spark, path).first()
    assert (row.customer_id, row.item_sku, row.item_qty, row.item_unit_price, row.record_pos) == (None, "", 2, -1.5, 3)


def seen(folder: str) -> list[str]:
    return sorted(name for name in os.listdir(folder) if name[0] not in "._")


def test_sales_job_end_to_end_and_rerun(spark, scratch):
    inputs, out, target = f"{scratch}/in", f"{scratch}/out", f"{scratch}/tables"
    write_small_month(inputs)
    spark.sql("CREATE SCHEMA IF NOT EXISTS month_end")
    settings = daily_job.SalesJobSettings(input_dir=inputs, output_dir=out, table_target=target, catalog_schema="month_end")
    result = daily_job.run_sales_job(spark, settings)
    assert open(result.summary_csv_path).read() == (
        "date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur\n"
        "2025-03-14;Brest;marketplace;1;1;1;55.50;-5.00;50.50\n"
        "2025-03-14;Nantes;phone;1;1;3;12.75;0.00;12.75\n"
        "2025-03-15;Nantes;phone;1;1;5;6.00;0.00;6.00\n"
    )
    rejects = sinks.read_rejects(spark, result.rejects_path).collect()
    assert [(r.order_id, r.item_sku) for r in rejects] == [("B-204", "VOID")]
    assert sinks.read_table(spark, target, "orders_clean").count() == 3
    days = ["daily_summary_20250314.csv", "daily_summary_20250315.csv"]
    assert seen(out) == [*days, "daily_summary_all.csv", "rejects_items.csv"]
    found = delivery.delivered(spark, out, "month_end").collect()
    rows = {"daily_summary_20250314.csv": 2, "daily_summary_20250315.csv": 1, "daily_summary_all.csv": 3, "rejects_items.csv": 1}
    assert sorted(map(tuple, found)) == [*(("file", *row) for row in rows.items()), ("table", "daily_city_sales", 3), ("table", "orders_clean", 3)]
    # A rerun without the second day leaves nothing that only that day produced.
    fewer = f"{scratch}/in-fewer"
    write_small_month(fewer, with_second_day=False)
    again = daily_job.run_sales_job(spark, dataclasses.replace(settings, input_dir=fewer))
    assert sinks.read_table(spark, target, "daily_city_sales").count() == 2
    assert spark.read.table("month_end.daily_city_sales").count() == 2
    assert seen(out) == [days[0], "daily_summary_all.csv", "rejects_items.csv"]
    assert again.day_csv_paths == [f"{out}/{days[0]}"]
    assert sinks.read_rejects(spark, again.rejects_path).count() == 0
    assert {tuple(r)[2] for r in delivery.delivered(spark, out, "month_end").where("kind = 'table'").collect()} == {2}


def test_sales_job_keeps_its_orders_on_disk(spark, scratch, monkeypatch):
    write_small_month(f"{scratch}/in")
    levels, cached = [], daily_job.cached
    monkeypatch.setattr(daily_job, "cached", lambda df, level: levels.append(level) or cached(df, level))
    daily_job.run_sales_job(spark, daily_job.SalesJobSettings(f"{scratch}/in", f"{scratch}/out", f"{scratch}/tables"))
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]


def test_day_files_add_up(spark, scratch):
    write_small_month(f"{scratch}/in")
    result = daily_job.run_sales_job(spark, daily_job.SalesJobSettings(f"{scratch}/in", f"{scratch}/out", f"{scratch}/tables"))
    summary = {tuple(r) for r in sinks.read_csv_export(spark, result.summary_csv_path, sales.DAILY_COLUMNS).collect()}
    by_day = sinks.read_csv_by_day(spark, result.day_csv_paths, sales.DAILY_COLUMNS).collect()
    assert {tuple(r)[1:] for r in by_day} == {row for row in summary if row[0] != ""}
    assert all(r.day_token == r.date.replace("-", "") for r in by_day)


def test_sales_job_fails_before_writing_without_item_fields(spark, scratch):
    inputs = f"{scratch}/in"
    write_small_month(inputs, with_second_day=False)
    write(f"{inputs}/{small_month.FIRST_FILE}", json.dumps([{"order_id": "O1", "items": [{"sku": "a"}]}]))
    settings = daily_job.SalesJobSettings(input_dir=inputs, output_dir=f"{scratch}/out", table_target=f"{scratch}/t")
    with pytest.raises(MissingFieldError):
        daily_job.run_sales_job(spark, settings)
    assert not os.path.exists(f"{scratch}/out") and not os.path.exists(f"{scratch}/t")


def test_sales_job_fails_without_exports(spark, scratch):
    inputs = f"{scratch}/in"
    write_small_month(inputs)
    write(f"{scratch}/no-refunds/{small_month.FIRST_FILE}", open(f"{inputs}/{small_month.FIRST_FILE}").read())
    write(f"{scratch}/no-refunds/customers.csv", open(f"{inputs}/customers.csv").read())
    inputs = f"{scratch}/no-refunds"
    settings = daily_job.SalesJobSettings(input_dir=inputs, output_dir=f"{scratch}/out", table_target=f"{scratch}/t")
    with pytest.raises(PySparkException):
        daily_job.run_sales_job(spark, settings)


def test_inferred_csv_types(spark, scratch):
    write(f"{scratch}/refunds.csv", "order_id,amount,created_at\nZ-81,-7.15,2025-04-11\nZ-82,unknown,2025-04-19\nZ-83,-30,2025-04-20\n")
    df = sources.scan_csv_inferred(spark, f"{scratch}/refunds.csv")
    got = [(r.column_name, r.data_type) for r in sources.schema_table(df, "refunds.csv").collect()]
    assert got == [("order_id", "STRING"), ("amount", "STRING"), ("created_at", "DATE")]
    write(f"{scratch}/n.csv", "a,b,c\n1,2.5,true\n3,4,FALSE\n")
    types = [f.dataType.simpleString() for f in sources.scan_csv_inferred(spark, f"{scratch}/n.csv").schema.fields]
    assert types == ["int", "double", "boolean"]


def test_lines_parse_quoted_prices(spark):
    orders = spark.createDataFrame(
        [("O", "C", "web", "2025-03-01", "paid", [("s", "3", "20.0"), ("t", "1", "error")], "f", 0)],
        sources.ORDERS_SCHEMA,
    )
    prices = [float(r[sales.PRICE]) for r in sales.order_item_lines(orders).orderBy("item_pos").collect()]
    assert prices == [20.0, 0.0]
    assert sales.order_item_lines(orders).where(F.col("item_pos") == 1).first().item_qty == 1


def test_single_json_array_file(spark, scratch):
    write_small_month(scratch, with_second_day=False)
    rows = sources.scan_json_array(spark, f"{scratch}/{small_month.FIRST_FILE}").collect()
    assert [r.order_id for r in rows] == ["B-201", "B-202", "B-203"]
    assert rows[0]["items"][0]["qty"] == "3"
    # Deliberately broken JSON, made up for the test.
    write(f"{scratch}/bad.json", '[{"order_id": ')
    with pytest.raises(Exception):
        sources.scan_json_array(spark, f"{scratch}/bad.json").collect()


def test_catalog_table_replace_and_read_by_name(spark, scratch):
    rows = spark.createDataFrame([("O1", 2, 20.0)], "order_id string, items_sold bigint, gross_revenue_eur double")
    first = sinks.publish_catalog_table(rows, "orders_clean_catalog", scratch)
    sinks.publish_catalog_table(rows.union(rows), "orders_clean_catalog", scratch)
    assert sources.scan_parquet_table(spark, "orders_clean_catalog").count() == 2
    assert os.path.exists(f"{first}/_SUCCESS")  # the earlier version is kept, not deleted
    with pytest.raises(ValueError, match="other columns"):
        sinks.publish_catalog_table(rows.drop("items_sold"), "orders_clean_catalog", scratch)
    assert sources.scan_parquet_table(spark, "orders_clean_catalog").count() == 2
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError):
        sinks.publish_catalog_table(rows, "managed_elsewhere", scratch)
