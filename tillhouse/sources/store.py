"""Versioned sets of Parquet tables that are published atomically.

A job writes new partition folders alongside the existing ones, then commits a numbered manifest
listing the current folder of every partition. Readers use the latest manifest, so they never see
the output of a failed or running job. Nothing is overwritten or deleted.

    <root>/_releases/0000000002.json
    <root>/<table>/<write id>/part=17/*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.frames import empty_frame
from tillhouse.operators.lanes import TaskPartitioner
from tillhouse.operators.merge import upsert
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.schemas import Table
from tillhouse.scratch import materialize
from tillhouse.sources.files import FileSystem

Combine = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# These settings are read on the first write of a partitioned table and are then fixed for it.
MAX_PARTITIONS_SETTING = "spark.tillhouse.maxPartitions"
BLOCK_BITS_SETTING = "spark.tillhouse.blockBits.{column}"

# Skip dictionary encoding: ids and amounts are high-cardinality, so the codes would not compress.
FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Patching adds files to a partition, so small or often patched ones are fully re-sorted instead.
_MIN_ROWS_TO_PATCH = 10_000
_MAX_PATCHES = 4


class ConcurrentPublishError(RuntimeError):
    """Another job published after this one started, so this job must be retried."""


class PendingUpsert(NamedTuple):
    """A prepared upsert: the `changed` rows, their counts, and a `store` callback to write them."""

    changed: DataFrame
    inserted: int
    updated: int
    store: Callable[[], None]


@dataclass
class Release:
    """A snapshot of the tables under `root`. Release 0 is the state before the first publish.

    `partitions` maps each table and partition to its `folder`, row count (`rows`), `total` of the
    table's summed column, and number of `patches` since the last full sort. `layouts` holds the
    block bits and partition count of partitioned tables, and `widened` the columns that are wider
    than declared. `notes` holds job progress, such as the last batch applied, and is committed
    atomically with the tables.
    """

    spark: SparkSession
    root: str
    number: int = 0
    partitions: dict[str, dict[str, dict[str, Any]]] = field(default_factory=dict)
    layouts: dict[str, list[int]] = field(default_factory=dict)
    widened: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def row_counts(self) -> dict[str, int]:
        return {name: self.row_count(Table(name, {})) for name in self.partitions}

    def paths(self, name: str) -> list[str]:
        return [
            f"{self.root}/{part['folder']}"
            for part in self.partitions.get(name, {}).values()
        ]

    def row_count(self, table: Table) -> int:
        return sum(part["rows"] for part in self._parts(table).values())

    def total(self, table: Table) -> Decimal | None:
        """Return the sum of the `summed` column from metadata, or None if it has no values."""
        totals = [
            Decimal(part["total"])
            for part in self._parts(table).values()
            if part["total"]
        ]
        return sum(totals) if totals else None

    def is_empty(self, table: Table) -> bool:
        return not self._parts(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table. One that was never written is empty and has its declared schema."""
        return self._read(table, self._parts(table))

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table, as of this release, as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def fetch(self, table: Table, ids: Collection[int]) -> DataFrame:
        """Look up rows by a small set of ids in the table's partitioning column."""
        bits, num_partitions = self._layout(table)
        pruned_df = self._read(
            table, {str((id_ >> bits) % num_partitions) for id_ in ids}
        )
        return pruned_df.where(F.col(table.blocks.column).isin(list(ids)))

    def matching(
        self, table: Table, df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join the stored rows to `df` on the columns `on`, or the table key by default."""
        if self.is_empty(table):
            return self.read(table)
        on = list(on or table.key)
        stored_df = self._read(table, self._near(table, df))
        if table.blocks and table.blocks.column in on:
            stored_df = BitmapFilter(df, table.blocks.column).passed(stored_df)
        return stored_df.join(df.select(*on), on, "left_semi")

    def around(self, table: Table, df: DataFrame) -> DataFrame:
        """Return stored rows whose partitioning id is in `df`. May include false positives."""
        return BitmapFilter(df, table.blocks.column).passed(
            self._read(table, self._near(table, df))
        )

    def lanes(self, table: Table, df: DataFrame) -> TaskPartitioner:
        """Build a partitioner for `df` and the stored rows in its partitions, reading only keys."""
        partition_col = self._partition_of(table)
        stored_parts = self._parts(table)
        sizes = {
            part_id: count + stored_parts.get(str(part_id), {}).get("rows", 0)
            for part_id, count in df.groupBy(partition_col).count().collect()
        }
        stored_keys = self._read(table, [str(part_id) for part_id in sizes]).select(
            *table.key
        )
        return TaskPartitioner(
            df.select(*table.key).union(stored_keys), table.key, partition_col, sizes
        )

    def _parts(self, table: Table) -> dict[str, dict[str, Any]]:
        return self.partitions.get(table.name, {})

    def _types(self, table: Table) -> dict[str, str]:
        return {**table.types, **self.widened.get(table.name, {})}

    def _layout(self, table: Table) -> list[int]:
        if table.name in self.layouts:
            return self.layouts[table.name]
        get_conf = self.spark.conf.get
        bits = get_conf(
            BLOCK_BITS_SETTING.format(column=table.blocks.column),
            str(table.blocks.bits),
        )
        return [int(bits), int(get_conf(MAX_PARTITIONS_SETTING, "1024"))]

    def _partition_of(self, table: Table) -> Column:
        bits, num_partitions = self._layout(table)
        return F.expr(
            f"int(pmod(shiftright(bigint(nvl({table.blocks.column}, 0)), {bits}), {num_partitions}))"
        )

    def _near(self, table: Table, df: DataFrame) -> Collection[str]:
        """Return the ids of the partitions that rows of `df` map to, whether or not they exist."""
        if not table.blocks:
            return list(self._parts(table))
        return [
            str(part_id)
            for (part_id,) in df.select(self._partition_of(table)).distinct().collect()
        ]

    def _read(self, table: Table, part_ids: Collection[str]) -> DataFrame:
        parts = self._parts(table)
        types = self._types(table)
        folders = [
            f"{self.root}/{parts[part_id]['folder']}"
            for part_id in part_ids
            if part_id in parts
        ]
        if not folders:
            return empty_frame(self.spark, types)
        return self.spark.read.schema(Table(table.name, types).ddl).parquet(*folders)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others cannot see until `publish`.

    A value that overflows its column type raises `ConstraintViolation`. Different tables of one
    draft may be written from different threads.
    """

    def widen(self, table: Table, **types: str) -> None:
        """Widen column types from this release on. Existing Parquet data is upcast on read."""
        self.widened.setdefault(table.name, {}).update(types)

    def replace(self, table: Table, df: DataFrame, in_lanes: bool = False) -> None:
        """Overwrite the table. `in_lanes` skips the rebalance if `df` is partitioned by `lanes`."""
        self._write(table, df, instead_of=self._parts(table), in_lanes=in_lanes)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, as a new partition unless the table is small or partitioned by id."""
        df = df.select(*table.columns)
        if table.small or table.blocks:
            self.rewrite(table, df, df.unionByName)
        else:
            self._write(table, df, instead_of=())

    def merge(
        self, table: Table, changes: DataFrame, combine: Combine = upsert
    ) -> None:
        """Write `combine(stored, changes, key)`. `changes` is evaluated at least twice."""
        self.rewrite(
            table, changes, lambda stored_df: combine(stored_df, changes, table.key)
        )

    def compare(
        self, table: Table, incoming: DataFrame, keys: DataFrame
    ) -> PendingUpsert:
        """Prepare an upsert that shuffles `incoming` and the stored rows with its ids only once.

        The table must be partitioned by its first key column, an integer id. `keys` should be cheap
        to read and must contain every key in `incoming`.
        """
        partitioner = self.lanes(table, keys)
        storage_schema = self._stored_as(table)
        pruned_df = self._read(table, [str(part_id) for part_id in partitioner.parts])
        candidates_df = _cast_to_schema(
            BitmapFilter(keys, table.key[0]).passed(pruned_df), storage_schema
        )
        merged_df = materialize(
            partitioner.upsert(
                candidates_df, _cast_to_schema(incoming, storage_schema)
            ),
            **FILE_OPTIONS,
        )
        changed_df = merged_df.where("action IN ('inserted', 'updated')")
        counts_df = changed_df.groupBy(self._partition_of(table).alias("part")).agg(
            F.expr("count_if(action = 'inserted') AS inserted"),
            F.expr("count_if(action = 'updated') AS updated"),
            F.expr("count_if(_overflows) AS overflows"),
        )
        part_counts = counts_df.collect()
        if any(row.overflows for row in part_counts):
            constraints.require_no_violations(
                constraints.find_type_violations(incoming, storage_schema)
            )
        return PendingUpsert(
            changed_df.select(*table.columns),
            inserted=sum(row.inserted for row in part_counts),
            updated=sum(row.updated for row in part_counts),
            store=partial(
                self._write_merged,
                table,
                merged_df,
                {str(row.part) for row in part_counts},
            ),
        )

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to by applying `transform` to their rows.

        Every row `transform` returns must belong to these partitions. The others are unchanged.
        """
        part_ids = () if self.is_empty(table) else self._near(table, affected_df)
        if part_ids or self.is_empty(table):
            self._write(
                table, transform(self._read(table, part_ids)), instead_of=part_ids
            )

    def patch(
        self,
        table: Table,
        keys: DataFrame,
        written: DataFrame,
        affected_df: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching `keys` and insert `written`, whose keys must all be in `keys`.

        The table must be partitioned, with an integer id as its first key column. Stored rows with
        other ids are copied to the new folders without a shuffle. If `keys` does not identify the
        partitions of all deleted and inserted rows, `affected_df` must.
        """

        def apply_patch(candidates_df: DataFrame) -> DataFrame:
            retained_df = candidates_df.join(keys, list(table.key), "left_anti")
            return written.select(*table.columns).unionByName(retained_df)

        self._patch(
            table, keys, keys if affected_df is None else affected_df, apply_patch
        )

    def amend(
        self, table: Table, changes: DataFrame, combine: Combine = upsert
    ) -> None:
        """Like `merge`, but as a `patch`: most stored rows with other ids bypass `combine`."""
        if self.is_empty(table):
            self.merge(table, changes, combine)
        else:
            self._patch(
                table, changes, changes, lambda df: combine(df, changes, table.key)
            )

    def save(self, label: str) -> None:
        """Checkpoint the draft for `open_draft(..., resume=label)` without publishing it."""
        self._record(_saved_draft_path(self.root, self.number, label))

    def publish(self) -> Release:
        """Atomically commit all tables of this draft, making them visible to readers."""
        try:
            self._record(_release_path(self.root, self.number))
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"release {self.number} of {self.root} exists already"
            ) from exc
        return read_release(self.spark, self.root, self.number)

    def _record(self, path: str) -> None:
        manifest = {
            name: getattr(self, name)
            for name in ("partitions", "layouts", "widened", "notes")
        }
        FileSystem(self.spark, self.root).create_text(
            path, json.dumps(manifest, indent=1)
        )

    def _stored_as(self, table: Table) -> Table:
        return Table(table.name, self._types(table))

    def _next_patches(self, table: Table, part_ids: Collection[str]) -> dict[str, int]:
        """Return the next patch number for each of `part_ids` that is eligible for patching."""
        return {
            part_id: part.get("patches", 0) + 1
            for part_id, part in self._parts(table).items()
            if part_id in part_ids
            and part["rows"] >= _MIN_ROWS_TO_PATCH
            and part.get("patches", 0) < _MAX_PATCHES
        }

    def _note_patches(self, table: Table, patch_counts: dict[str, int]) -> None:
        for part_id in patch_counts.keys() & self._parts(table).keys():
            self._parts(table)[part_id]["patches"] = patch_counts[part_id]

    def _patch(
        self,
        table: Table,
        keys: DataFrame,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        part_ids = self._near(table, affected_df)
        if not part_ids:
            return
        patch_counts = self._next_patches(table, part_ids)
        candidates_df = self._read(table, set(part_ids).difference(patch_counts))
        passthrough_df = None
        if patch_counts:
            id_filter = BitmapFilter(keys, table.key[0])
            patchable_df = self._read(table, patch_counts)
            candidates_df = candidates_df.unionByName(id_filter.passed(patchable_df))
            passthrough_df = id_filter.stopped(patchable_df)
        self._write(table, transform(candidates_df), part_ids, passthrough_df)
        self._note_patches(table, patch_counts)

    def _write_merged(
        self, table: Table, merged_df: DataFrame, part_ids: set[str]
    ) -> None:
        """Rewrite partitions, with `merged_df` replacing rows that match a bitmap of its ids."""
        if not part_ids:
            return
        id_filter = BitmapFilter(merged_df, table.key[0])
        patch_counts = self._next_patches(table, part_ids)

        def build_partition_rows(selected_ids: set[str]) -> DataFrame:
            selected_df = merged_df.where(
                self._partition_of(table).isin(
                    [int(part_id) for part_id in selected_ids]
                )
            )
            return selected_df.select(*table.columns).unionByName(
                id_filter.stopped(self._read(table, selected_ids))
            )

        parts_to_sort = part_ids.intersection(self._parts(table)).difference(
            patch_counts
        )
        self._write(
            table,
            build_partition_rows(parts_to_sort),
            part_ids,
            build_partition_rows(part_ids - parts_to_sort),
        )
        self._note_patches(table, patch_counts)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        instead_of: Collection[str],
        passthrough_df: DataFrame | None = None,
        in_lanes: bool = False,
    ) -> None:
        """Write `df` to new folders that replace the partitions listed in `instead_of`.

        `passthrough_df` holds additional rows that are already ordered and skip the shuffle and sort.
        """
        df = df.select(*table.columns)
        storage_schema = self._stored_as(table)
        # Cast before the shuffle, since the storage types are narrower.
        typed_df = _cast_to_schema(df, storage_schema)
        if table.blocks:
            self.layouts[table.name] = self._layout(table)
            part = self._partition_of(table).alias("part")
            with_part_df = typed_df.select("*", part)
            # Rebalancing coalesces small partitions into one task and splits large ones over many.
            balanced_df = (
                with_part_df if in_lanes else with_part_df.hint("rebalance", "part")
            )
            output_df = balanced_df.sortWithinPartitions(
                "part", table.blocks.column, *table.key
            )
            if passthrough_df is not None:
                output_df = output_df.unionByName(
                    passthrough_df.select("*", part), allowMissingColumns=True
                )
        else:
            output_df = typed_df.coalesce(1) if table.small else typed_df
        stats_exprs = [
            F.expr("count(*) AS rows"),
            F.expr(f"string(sum({table.summed or 'NULL'})) AS total"),
        ]
        overflow_count = F.count_if("_overflows").alias("overflows")

        observation, write_id = Observation(), uuid4().hex
        folder = f"{table.name}/{write_id}"
        observed_df = output_df.observe(observation, overflow_count, *stats_exprs).drop(
            "_overflows"
        )
        observed_df.write.options(**FILE_OPTIONS).parquet(
            f"{self.root}/{folder}", partitionBy="part" if table.blocks else None
        )
        metrics = dict(observation.get)
        if metrics.pop("overflows"):
            constraints.require_no_violations(
                constraints.find_type_violations(df, storage_schema)
            )

        parts = {
            part_id: part
            for part_id, part in self._parts(table).items()
            if part_id not in instead_of
        }
        if metrics["rows"] and table.blocks:
            written = self.spark.read.schema(observed_df.schema).parquet(
                f"{self.root}/{folder}"
            )
            for part, count, total in (
                written.groupBy("part").agg(*stats_exprs).collect()
            ):
                parts[str(part)] = {
                    "folder": f"{folder}/part={part}",
                    "rows": count,
                    "total": total,
                }
        elif metrics["rows"]:
            parts[write_id] = {"folder": folder, **metrics}
        self.partitions[table.name] = parts


def read_release(spark: SparkSession, root: str, number: int | None = None) -> Release:
    """Read the release with the given number under `root`, or the latest by default."""
    file_system = FileSystem(spark, root)
    if number is None:
        latest_file = file_system.last_name(f"{root}/_releases/*.json")
        number = int(latest_file.removesuffix(".json")) if latest_file else 0
    manifest = (
        json.loads(file_system.read_text(_release_path(root, number))) if number else {}
    )
    return Release(spark, root, number, **manifest)


def open_draft(spark: SparkSession, root: str, resume: str | None = None) -> Draft:
    """Open a draft from the latest release, or restore one saved as `resume` since that release."""
    latest = read_release(spark, root)
    number = latest.number + 1
    if resume is not None:
        file_system = FileSystem(spark, root)
        draft_path = _saved_draft_path(root, number, resume)
        if file_system.exists(draft_path):
            return Draft(
                spark, root, number, **json.loads(file_system.read_text(draft_path))
            )
    return Draft(**vars(latest) | {"number": number})


def publish_tables(root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish DataFrames as named tables, replacing any earlier versions, and read them back."""
    schemas = {name: Table(name, dict(df.dtypes)) for name, df in tables.items()}
    draft = open_draft(next(iter(tables.values())).sparkSession, root)
    for name, df in tables.items():
        draft.replace(schemas[name], df)
    release = draft.publish()
    return {name: release.read(table) for name, table in schemas.items()}


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast `df` to the table's types, setting `_overflows` on rows where a value does not fit."""
    return df.select(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in table.types.items()
        ),
        constraints.overflows(df, table.types).alias("_overflows"),
    )


def _release_path(root: str, number: int) -> str:
    return f"{root}/_releases/{number:010d}.json"


def _saved_draft_path(root: str, number: int, label: str) -> str:
    return f"{root}/_drafts/{number:010d}-{quote(label, safe='')}.json"
