"""Streams over files the tests write, compared with the batch job, across restarts."""

from __future__ import annotations

import json
import os
import shutil

from tillroll.plans import sales, words
from tillroll.sources import files as sources
from tillroll.streaming import sales as streams

from stored_tables import as_rows


def write(path: str, text: str, mtime: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def rec(order_id, customer, created, status, items):
    return {"order_id": order_id, "customer_id": customer, "channel": "web", "created_at": created,
            "payment_status": status, "items": [{"sku": s, "qty": q, "unit_price": p} for s, q, p in items]}


# Order records made up for the test. Day 3 re-sends O1 with an earlier time,
# so the stored first line must change; day 2 holds a late record created on day 1.
DAYS = {
    "orders_2025-03-01.json": [rec("O1", "C1", "2025-03-01 12:00:00", "paid", [("a", "1", "10"), ("n", "1", "-1")]),
                               rec(None, "C2", "2025-03-01 08:00:00", "PAID", [("b", "2", "5")])],
    "orders_2025-03-02.json": [rec("O2", "C2", "2025-03-01 23:00:00", "paid", [("c", "1", "7")]),
                               rec("O3", "C9", "2025-03-02 10:00:00", "paid", [("d", "1", "-3")])],
    "orders_2025-03-03.json": [rec("O1", "C1", "2025-03-01 09:00:00", "paid", [("e", "4", "2.5")])],
}


def deliver(folder: str, names: list[str]) -> None:
    for i, name in enumerate(names):
        write(f"{folder}/{name}", json.dumps(DAYS[name]), 1_700_000_000 + 60 * sorted(DAYS).index(name))


def batch_orders(spark, folder):
    return sources.scan_daily_order_files(spark, folder, "orders_*.json")


def test_quarantine_and_dedup_survive_a_restart(spark, scratch):
    watched = f"{scratch}/in"
    deliver(watched, ["orders_2025-03-01.json"])
    streams.run_rejected_items(spark, watched, f"{scratch}/rej", f"{scratch}/ck1", files_per_batch=1)
    streams.run_order_dedup(spark, watched, f"{scratch}/dedup", f"{scratch}/ck2", files_per_batch=1)
    deliver(watched, ["orders_2025-03-02.json", "orders_2025-03-03.json"])
    for _ in range(2):  # the second run finds nothing new and must change nothing
        streams.run_rejected_items(spark, watched, f"{scratch}/rej", f"{scratch}/ck1", files_per_batch=1)
        streams.run_order_dedup(spark, watched, f"{scratch}/dedup", f"{scratch}/ck2", files_per_batch=1)
    orders = batch_orders(spark, watched)
    lines = sales.order_item_lines(sales.paid_orders(orders))
    expected_rejects = sales.publish_lines(sales.rejected_lines(lines))
    assert as_rows(streams.read_rejected_items(spark, f"{scratch}/rej").collect()) == as_rows(expected_rejects.collect())
    expected_first = sales.publish_lines(sales.first_line_per_order(sales.kept_lines(lines)))
    got = streams.read_order_dedup(spark, f"{scratch}/dedup")
    assert as_rows(got.collect()) == as_rows(expected_first.collect())
    assert {r.order_id: r.item_sku for r in got.collect()}["O1"] == "e"


def test_daily_report_stream_matches_batch(spark, scratch):
    customers = spark.createDataFrame([("C1", "Paris", "1"), ("C2", "Lyon", "yes")], "customer_id string, city string, is_active string")
    refunds = spark.createDataFrame([("O1", "-1.00", None)], "order_id string, amount string, created_at string")
    watched = f"{scratch}/in"
    deliver(watched, ["orders_2025-03-01.json", "orders_2025-03-02.json"])
    streams.run_daily_city_sales(spark, watched, customers, refunds, f"{scratch}/out", f"{scratch}/ck", 1)
    deliver(watched, ["orders_2025-03-03.json"])
    streams.run_daily_city_sales(spark, watched, customers, refunds, f"{scratch}/out", f"{scratch}/ck", 1)
    expected = sales.daily_city_sales(batch_orders(spark, watched), customers, refunds)
    got = streams.read_daily_city_sales(spark, f"{scratch}/out")
    assert as_rows(got.collect()) == as_rows(expected.collect())
    o1 = [r for r in got.collect() if r.city == "Paris"][0]
    assert (o1.items_sold, o1.gross_revenue_eur, o1.net_revenue_eur) == (4, 10.0, 9.0)


def test_refund_and_word_streams_count_each_row_once(spark, scratch):
    refunds_in, text_in = f"{scratch}/refunds", f"{scratch}/text"
    write(f"{refunds_in}/a.csv", "order_id,amount,created_at\nO1,-1.5,2025-03-01\nO1,-1.5,2025-03-01\n", 1_700_000_000)
    write(f"{text_in}/a.txt", "L'été est là\n\nLampe, lampe!\n", 1_700_000_000)
    streams.run_refund_totals(spark, refunds_in, f"{scratch}/rt", f"{scratch}/ck1", 1)
    streams.run_word_count(spark, text_in, f"{scratch}/wc", f"{scratch}/ck2", 1)
    write(f"{refunds_in}/b.csv", "order_id,amount,created_at\nO1,error,\n,-2,2025-03-02\n", 1_700_000_060)
    write(f"{text_in}/b.txt", "lampe\n", 1_700_000_060)
    for _ in range(2):
        streams.run_refund_totals(spark, refunds_in, f"{scratch}/rt", f"{scratch}/ck1", 1)
        streams.run_word_count(spark, text_in, f"{scratch}/wc", f"{scratch}/ck2", 1)
    totals = {r.order_id: (r.refunds_eur, r.refund_rows) for r in streams.read_refund_totals(spark, f"{scratch}/rt").collect()}
    assert totals == {"O1": (-3.0, 3), None: (-2.0, 1)}
    counts = {r.word: r["count"] for r in streams.read_word_count(spark, f"{scratch}/wc").collect()}
    batch = words.word_count_normalized(spark.read.text(text_in))
    assert counts == {r.word: r["count"] for r in batch.collect()}
    assert counts["lampe"] == 3


def without_last_commit(checkpoint: str, copy: str) -> str:
    """A checkpoint as a crash leaves it when a batch's output is stored but not yet recorded."""
    last = max((name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()), key=int)
    return shutil.copytree(checkpoint, copy, ignore=lambda folder, _: [last, f".{last}.crc"] if folder.endswith("/commits") else [])


def test_streams_continue_after_a_crash_and_with_a_new_checkpoint(spark, scratch):
    text_in, refunds_in, orders_in = f"{scratch}/text", f"{scratch}/refunds", f"{scratch}/orders"
    write(f"{text_in}/a.txt", "owl fox\nfox\n", 1_700_000_000)
    write(f"{refunds_in}/a.csv", "order_id,amount,created_at\nO7,-2.25,2025-03-04\n", 1_700_000_000)
    deliver(orders_in, ["orders_2025-03-01.json"])

    def run(checkpoint):
        streams.run_word_count(spark, text_in, f"{scratch}/wc", f"{checkpoint}-words", 1)
        streams.run_refund_totals(spark, refunds_in, f"{scratch}/rt", f"{checkpoint}-refunds", 1)
        streams.run_order_dedup(spark, orders_in, f"{scratch}/od", f"{checkpoint}-orders", 1)

    def check():
        counts = {r.word: r["count"] for r in streams.read_word_count(spark, f"{scratch}/wc").collect()}
        assert counts == {r.word: r["count"] for r in words.word_count_normalized(spark.read.text(text_in)).collect()}
        totals = [(r.order_id, r.refunds_eur) for r in streams.read_refund_totals(spark, f"{scratch}/rt").collect()]
        assert totals == [("O7", -2.25 * len(os.listdir(refunds_in)))]
        lines = sales.order_item_lines(sales.paid_orders(batch_orders(spark, orders_in)))
        first = sales.publish_lines(sales.first_line_per_order(sales.kept_lines(lines)))
        assert as_rows(streams.read_order_dedup(spark, f"{scratch}/od").collect()) == as_rows(first.collect())

    run(f"{scratch}/ck")
    check()
    for kind in ("words", "refunds", "orders"):
        without_last_commit(f"{scratch}/ck-{kind}", f"{scratch}/crashed-{kind}")
    write(f"{text_in}/b.txt", "fox hen\n", 1_700_000_060)
    write(f"{refunds_in}/b.csv", "order_id,amount,created_at\nO7,-2.25,2025-03-05\n", 1_700_000_060)
    deliver(orders_in, ["orders_2025-03-03.json"])
    run(f"{scratch}/crashed")
    check()
    run(f"{scratch}/new")
    check()


def test_a_date_that_loses_its_only_order_leaves_the_report(spark, scratch):
    customers = spark.createDataFrame([("C1", "Paris", "1")], "customer_id string, city string, is_active string")
    refunds = spark.createDataFrame([], "order_id string, amount string, created_at string")
    watched = f"{scratch}/in"
    sent = [("orders_2025-04-02.json", "2025-04-02"), ("orders_2025-04-03.json", "2025-04-01 07:00:00"), ("orders_2025-04-04.json", "2025-04-04")]
    for place, (name, created) in enumerate(sent):
        records = [rec("O5", "C1", created, "paid", [("a", "1", "3")]), rec(f"N{place}", "C8", created, "paid", [("a", "1", "3")])]
        write(f"{watched}/{name}", json.dumps(records), 1_700_000_000 + 60 * place)
        streams.run_daily_city_sales(spark, watched, customers, refunds, f"{scratch}/out", f"{scratch}/ck", 1)
    assert [(r.date, r.orders_count) for r in streams.read_daily_city_sales(spark, f"{scratch}/out").collect()] == [("2025-04-01", 1)]


def test_state_is_kept_on_disk_and_the_session_stays_as_it_was(spark, scratch):
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store, "")
    deliver(f"{scratch}/in", ["orders_2025-03-01.json"])
    streams.run_order_dedup(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1)
    with open(f"{scratch}/ck/offsets/0", encoding="utf-8") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(store, "") == before
