"""Test that streaming jobs match batch results regardless of arrival order or crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import rough_shop
from tests.support import assert_same_rows, make_df, sort_rows, rows, run_sql
from tests.test_load import MAY
from tillhouse.plans import streams
from tillhouse.plans.sql import statement
from tillhouse.schemas import ORDER_FEED, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.replay import stream_table
from tillhouse.sources.store import read_release
from tillhouse.streaming import landing, live_reports, matching, pair_ranking, upserts
from tillhouse.streaming.batches import run_available_now


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's input directory and returns its stream."""

    def append_and_stream(table, records):
        input_dir = str(tmp_path / f"{table.name}-inbox")
        make_df(spark, table.types, records).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return stream_table(spark, input_dir, table)

    return append_and_stream


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_feed_landing",
        "stream_fact_upsert",
        "stream_dim_product_upsert",
        "stream_warehouse_run",
        "stream_daily_sales",
        "stream_hourly_category_activity",
        "stream_transformed_sales",
        "stream_top_product_pairs",
    ],
)
@pytest.mark.usefixtures("many_tasks")
def test_stream_matches_batch_with_late_and_duplicate_events(
    spark, rough_dir, deliver, monkeypatch, name
):
    def replay_out_of_order(archive, table, arrival):
        records = [tuple(row) for row in archive.collect()]
        return (deliver(table, records[start::3]) for start in range(3))

    monkeypatch.setattr(streams, "replay_table", replay_out_of_order)
    _, expected = run_sql(rough_dir, statement(name))
    assert_same_rows(
        rows(getattr(streams, name)(spark, rough_dir)), sort_rows(expected)
    )


def test_sink_rejects_mismatched_checkpoint(deliver, root, tmp_path):
    writer = landing.land_feed(
        deliver(ORDER_FEED, rough_shop.tables()["order_feed"]), root
    )
    run_available_now(writer)
    with pytest.raises(StreamingQueryException, match="not built with this checkpoint"):
        run_available_now(
            writer.option("checkpointLocation", str(tmp_path / "another"))
        )


def test_invalid_events_are_quarantined_once(spark, deliver, root):
    tables = rough_shop.tables()
    events = tables["order_feed"]
    product_ids = {product[0] for product in tables["next_products"]}
    products_df = make_df(spark, PRODUCTS.types, tables["next_products"])
    for _ in range(2):
        stream = deliver(ORDER_FEED, events)
        run_available_now(upserts.upsert_facts(stream, root, products_df))

    quarantined_df = read_release(spark, root).read(upserts.EVENT_QUARANTINE)
    invalid_ids = {
        (event[0],)
        for event in events
        if event[4] is None or event[5] not in product_ids
    }
    assert rows(quarantined_df, "event_id") == sorted(invalid_ids)


def test_unmatched_lines_are_buffered_until_order_arrives(spark, deliver, root):
    products_df = make_df(spark, PRODUCTS.types, [(7, "Hub", 2)])

    def process_batch(orders, lines):
        input_streams = deliver(ORDERS, orders), deliver(ORDER_ITEMS, lines)
        run_available_now(matching.match_sales(*input_streams, root, products_df))
        return rows(matching.read_matched_sales(read_release(spark, root)))

    first_sale = (1, None, 7, None, 8, 4)
    second_sale = (2, 5, 7, None, 4, 2)
    assert process_batch([], [(1, 7, 3), (2, 7, 1)]) == []
    assert process_batch([(1, None, None)], [(1, 7, 1), (2, 7, 1)]) == [first_sale]
    assert process_batch([(1, 9, None), (2, 5, None)], []) == [first_sale, second_sale]


@pytest.mark.parametrize(
    "job",
    [
        upserts.upsert_facts,
        live_reports.track_daily_sales,
        live_reports.track_hourly_activity,
    ],
)
def test_batch_with_old_and_new_keys_avoids_full_table_scan(
    spark, deliver, root, event_log, job
):
    products_df = make_df(spark, PRODUCTS.types, [(7, "Hub", 2)])
    event_time = datetime(2024, 6, 1, 12)

    def deliver_events(first_id, orders):
        events = [
            (first_id + n, event_time, n << 10, None, MAY, 7, first_id) for n in orders
        ]
        return deliver(ORDER_FEED, events)

    run_available_now(job(deliver_events(0, range(4_000)), root, products_df))
    corrections_stream = deliver_events(5_000, [0, 4_000])
    with event_log.recording():
        run_available_now(job(corrections_stream, root, products_df))

    assert 0 < event_log.rows_scanned() < 400


def test_baskets_are_recounted_only_when_untracked_product_could_enter_top_pairs(
    spark, deliver, root, monkeypatch
):
    recount_calls = []
    real_recount = pair_ranking._recount
    monkeypatch.setattr(
        pair_ranking,
        "_recount",
        lambda *args: recount_calls.append(1) or real_recount(*args),
    )

    def process_batch(orders, products):
        events = [
            (0, None, order, None, None, item, 1)
            for order in orders
            for item in products
        ]
        run_available_now(
            pair_ranking.track_top_pairs(
                deliver(ORDER_FEED, events), root, n=1, watch=2
            )
        )
        return rows(pair_ranking.read_top_pairs(read_release(spark, root))), len(
            recount_calls
        )

    assert process_batch(range(3), [1, 2]) == ([(1, 2, 3)], 1)
    assert process_batch([2, 3], [1, 8]) == ([(1, 2, 3)], 1)
    assert process_batch([2, 3], [2]) == ([(1, 2, 4)], 1)
    assert process_batch(range(10, 15), [8, 9]) == ([(8, 9, 5)], 2)
