"""Tests for the bitmap filter used to prune pair counts."""

from tests.support import make_df, rows
from tillhouse.operators.sieve import BITMAP_SLOTS, BitmapFilter


def test_bitmap_filter_passes_only_members_and_slot_collisions(spark):
    member_ids = [-(2**63), -1, 0, 63, 64, 511, 512, 2**63 - 1]
    colliding_ids = [BITMAP_SLOTS + 64]
    other_ids = [-2, 1, 62, 65, 513, None]
    bitmap_filter = BitmapFilter(
        make_df(spark, "id", [(n,) for n in [*member_ids, 0, None]]), "id"
    )
    probe_df = make_df(
        spark, "id", [(n,) for n in member_ids + colliding_ids + other_ids]
    )

    assert rows(bitmap_filter.passed(probe_df)) == [
        (n,) for n in sorted(member_ids + colliding_ids)
    ]
    assert rows(bitmap_filter.stopped(probe_df)) == [(n,) for n in other_ids]
