"""Test table publishing and scratch directory management."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import make_df, rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.schemas import BlockPartitioning, Table
from tillhouse.scratch import materialize, scratch_folder, scratch_scope
from tillhouse.session import run_in_parallel, apply_runtime_defaults
from tillhouse.sources.store import (
    ConcurrentPublishError,
    open_draft,
    publish_tables,
    read_release,
)

SCORES = Table(
    "scores",
    {"id": "bigint", "score": "int"},
    key=("id",),
    blocks=BlockPartitioning("id", 7),
    summed="score",
)


def publish(spark, root, records):
    draft = open_draft(spark, root)
    draft.merge(SCORES, make_df(spark, "id score", records))
    return draft.publish()


def test_unwritten_table_is_empty_with_declared_schema(spark, root):
    scores_df = read_release(spark, root).read(SCORES)
    assert scores_df.dtypes == list(SCORES.types.items())
    assert scores_df.isEmpty()


def test_draft_is_invisible_to_readers_until_published(spark, root):
    first_release = publish(spark, root, [(1, 1)])
    draft = open_draft(spark, root)
    draft.replace(SCORES, make_df(spark, "id score", [(2, 2)]))
    assert rows(read_release(spark, root).read(SCORES)) == [(1, 1)]

    draft.publish()

    assert rows(read_release(spark, root).read(SCORES)) == [(2, 2)]
    assert rows(read_release(spark, root, first_release.number).read(SCORES)) == [
        (1, 1)
    ]


def test_concurrent_publish_rejects_stale_draft(spark, root):
    stale_draft = open_draft(spark, root)
    publish(spark, root, [(1, 1)])
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish()
    assert rows(read_release(spark, root).read(SCORES)) == [(1, 1)]


def test_merge_rewrites_only_partitions_with_changed_keys(spark, root):
    before = publish(spark, root, [(n, 0) for n in range(800)])
    after = publish(spark, root, [(5, 1), (900, 1)])

    assert (len(before.paths("scores")), len(after.paths("scores"))) == (7, 8)
    assert len(set(before.paths("scores")) - set(after.paths("scores"))) == 1
    assert rows(after.read(SCORES)) == [
        (n, int(n in (5, 900))) for n in [*range(800), 900]
    ]
    assert (after.row_count(SCORES), after.total(SCORES)) == (801, 2)


def test_lookup_of_old_and_new_keys_prunes_other_partitions(spark, root):
    release = publish(spark, root, [(n, 0) for n in range(-128, 800)])
    for matched_df in (
        release.matching(SCORES, make_df(spark, "id", [(-1,), (799,)])),
        release.fetch(SCORES, [-1, 799]),
    ):
        assert rows(matched_df, "id") == [(-1,), (799,)]
        assert len(matched_df.inputFiles()) == 2


def test_manifest_size_is_independent_of_file_count_and_id_range(spark, root):
    session = spark.newSession()
    session.conf.set("spark.tillhouse.maxPartitions", "3")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    sparse_records = [(n**9, None) for n in range(60)]

    release = publish(session, root, sparse_records)

    assert len(release.read(SCORES).inputFiles()) >= 30
    assert len(release.paths("scores")) == 3 and release.total(SCORES) is None
    assert Path(root, "_releases", "0000000001.json").stat().st_size < 600
    # The partition layout is stored with the table, so later session settings don't affect it.
    assert publish(spark, root, [(59**9, 1)]).row_count(SCORES) == 60


def test_widened_column_accepts_larger_values_and_preserves_existing_rows(spark, root):
    draft = open_draft(spark, publish(spark, root, [(1, 1)]).root)
    draft.widen(SCORES, score="bigint")
    draft.publish()
    assert rows(publish(spark, root, [(999, 2**40)]).read(SCORES)) == [
        (1, 1),
        (999, 2**40),
    ]


def test_small_table_stays_in_one_file(spark, root):
    small_table = replace(SCORES, small=True, blocks=None)
    draft = open_draft(spark, root)
    for n in range(3):
        draft.append(small_table, make_df(spark, "id score", [(n, n)]))
    assert (len(draft.paths(small_table.name)), draft.row_count(small_table)) == (1, 3)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_is_rejected_regardless_of_ansi_mode(spark, configure, root, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(ConstraintViolation, match="2147483648"):
        publish(spark, root, [(1, 2**31 - 1), (2, 2**31)])


def test_republishing_preserves_existing_files(spark, root):
    publish_tables(root, ids=make_df(spark, "id", [(1,)]))
    existing_files = set(Path(root).rglob("*"))

    assert rows(publish_tables(root, ids=make_df(spark, "id", [(2,)]))["ids"]) == [(2,)]
    assert existing_files < set(Path(root).rglob("*"))


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        open_draft(spark, str(tmp_path / "shop[1]"))


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert scratch_folder(session, "step").startswith(f"{tmp_path}/")


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)

    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(Mock(sparkContext=context, conf={}), "step")


def test_runtime_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(conf_key, "9")
    assert apply_runtime_defaults(session).conf.get(conf_key) == "9"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
