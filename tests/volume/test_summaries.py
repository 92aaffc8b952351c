"""Tests for intermediate writes when building a stored summary."""

from unittest.mock import Mock

from tests.support import rows
from tillhouse.warehouse import summaries
from tillhouse.warehouse.mart import ExtractMart


def test_initial_load_does_not_materialize_facts(correction, root, monkeypatch):
    materialize_spy = Mock(wraps=summaries.materialize)
    monkeypatch.setattr(summaries, "materialize", materialize_spy)

    release = summaries.refresh_monthly_product_sales(
        ExtractMart(correction).facts(), root
    )

    summary = summaries.MONTHLY_PRODUCT_SALES.read(release)
    assert rows(summary, "product_id", "revenue") == [(0, 6), (1, 2), (9, 5)]
    materialize_spy.assert_not_called()
