"""Fixtures for measuring shuffle volume, with broadcast joins disabled to simulate large tables."""

from datetime import date

import pytest

from tests.support import make_extract
from tillhouse.warehouse.load import WarehouseLoad


@pytest.fixture(autouse=True)
def nothing_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def measure(event_log):
    """Provide a function that runs a job and returns its result and shuffled row count."""

    def measure_shuffle(job):
        with event_log.recording():
            result = job()
        return result, sum(map(sum, event_log.shuffled_rows_by_stage()))

    return measure_shuffle


@pytest.fixture(scope="session")
def history(spark):
    """Return 4,000 orders for the same five products: the last ten in 2024, the rest in 2023."""
    return make_extract(
        spark,
        customers=[(n, None, None) for n in range(8)],
        products=[
            (n, name, 2)
            for n, name in enumerate(["Hub", "Mouse", "Desk", "SSD", "Lamp"])
        ],
        orders=[(n, n % 8, date(2023 + (n >= 3_990), 5, 1)) for n in range(4_000)],
        order_items=[(n // 5, n % 5, 1) for n in range(20_000)],
    )


@pytest.fixture(scope="session")
def correction(spark):
    """Return an extract that updates order 7 with one changed, one unchanged and one new line."""
    return make_extract(
        spark,
        products=[(0, "Hub", 2), (1, "Mouse", 2), (9, "Chair", 5)],
        orders=[(7, 7, date(2023, 5, 1))],
        order_items=[(7, 0, 3), (7, 1, 1), (7, 9, 1)],
    )


@pytest.fixture(scope="session")
def loaded(spark, history, tmp_path_factory):
    """Return the first release of a warehouse loaded with lookup tables enabled."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    return WarehouseLoad(spark, history, root, lookups=True).run()
