"""Test the execution cost of the streaming daily sales report."""

from datetime import datetime

from tests.support import make_df, rows
from tests.test_load import JUNE, MAY
from tillhouse.schemas import ORDER_FEED, PRODUCTS
from tillhouse.sources.replay import stream_table
from tillhouse.sources.store import read_release
from tillhouse.streaming.batches import run_available_now
from tillhouse.streaming.live_reports import read_daily_sales, track_daily_sales


def test_corrections_are_applied_without_python_udfs(spark, tmp_path, root, event_log):
    input_dir = str(tmp_path / "inbox")
    event_time = datetime(2024, 6, 1, 12)
    products_df = make_df(spark, PRODUCTS.types, [(7, "Hub", 2)])
    with event_log.recording():
        for event in [
            (1, event_time, 5, None, MAY, 7, 1),
            (2, event_time, 5, None, JUNE, 7, 3),
        ]:
            make_df(spark, ORDER_FEED.types, [event]).write.mode("append").parquet(
                input_dir
            )
            run_available_now(
                track_daily_sales(
                    stream_table(spark, input_dir, ORDER_FEED), root, products_df
                )
            )

    assert rows(read_daily_sales(read_release(spark, root))) == [(JUNE, 6, 3)]
    assert not [
        name for name in event_log.operators() if "Pandas" in name or "Python" in name
    ]
