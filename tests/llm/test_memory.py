"""Test that memory is released between pipeline steps."""

import sys

from tillhouse.llm import frames


def test_store_releases_off_heap_memory(spark, monkeypatch):
    trimmed, release = [], frames.release_memory
    monkeypatch.setattr(
        frames, "release_memory", lambda session: trimmed.append(release(session))
    )

    assert frames.store(spark.range(3)).count() == 3
    assert trimmed == [True] or (trimmed and sys.platform != "linux")
