"""Parquet tables with exactly-once batch appends and upserts.

A batch is written to ``TABLE/batch=ID`` and becomes visible once the commit log lists its ID, so
write cost scales with batch size rather than table size. A read is a partition-pruned Parquet scan
of the listed batches, plus a ``groupBy`` for keyed tables (merge-on-read). ``compact`` rewrites
that result as a single new batch.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from upliftspark.errors import InputError
from upliftspark.functions.sql import Constant, aggregate, literal, is_in, with_columns
from upliftspark.runtime import (
    collect_bounded,
    map_concurrently,
    create_small_dataframe,
)
from upliftspark.sources import files
from upliftspark.sources.ledger import CommitLog

logger = logging.getLogger(__name__)

BATCH_PREFIX = "batch="

# Per-batch metadata file. Holds the merge rules and schema, even if there are no Parquet files.
DESCRIPTION_FILE = "_table.json"

# Partitioning arguments for a ``Table`` whose rows are looked up by member.
MEMBER_BUCKET_PARTITIONING = {
    "partition_by": "bucket",
    "partition_value": "pmod(hash(member_id), 32)",
}


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``merge`` maps each column not in ``keys`` to the aggregate that combines rows with the same
    key. The aggregate must be commutative and associative.

    ``partition_by`` names either an existing column or a hidden partition column computed from the
    ``partition_value`` expression. For snapshot tables, only the latest batch is read.
    """

    name: str
    partition_by: str | None = None
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    partition_value: str | None = None
    is_snapshot: bool = False

    def merged(self, df: DataFrame) -> DataFrame:
        return aggregate(df, *self.keys, **self.merge) if self.keys else df

    def with_partition(self, df: DataFrame) -> DataFrame:
        derived_columns = (
            {self.partition_by: self.partition_value} if self.partition_value else {}
        )
        return with_columns(df, **derived_columns)


NAMED_BATCHES = Table("named_batches")


class Store:
    """The tables in one folder. Changes across all tables become visible atomically on ``commit``.

    ``version`` is the number of batches committed so far.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._ledger = CommitLog(spark, folder)
        if "tables" in self._ledger.entry:
            raise InputError(
                f"{folder} has its tables in another layout; build it anew"
            )
        self.version: int = self._ledger.entry.get("version", 0)
        self._batches: list[str] = self._ledger.entry.get("batches", [])
        self._applied: dict[str, int] = self._ledger.entry.get("applied", {})
        self._settings: str | None = self._ledger.entry.get("settings")
        self._pending = self._ledger.fresh_name()

    def has_table(self, table: Table) -> bool:
        """Return whether the table exists.

        Raises ``InputError`` if it is partitioned differently, since lookups would miss rows.
        """
        folders = self.folders(table)
        if (
            folders
            and self._description(folders[-1])[0].partition_by != table.partition_by
        ):
            raise InputError(
                f"{self.folder} has {table.name} in another layout; build it anew"
            )
        return bool(folders)

    def has_applied(self, stream_name: str, batch_id: int) -> bool:
        """Return whether batch ``batch_id`` of the named stream is already committed."""
        return self._applied.get(stream_name, -1) >= batch_id

    def change_settings(self, settings: object) -> bool:
        """Record the processing settings and return whether earlier rows used different ones."""
        previous, self._settings = self._settings, repr(settings)
        return previous not in (None, self._settings)

    def folders(self, table: Table) -> list[str]:
        """List the table's batch folders, oldest first, including the uncommitted batch."""
        existing = set(files.list_folder(self.spark, f"{self.folder}/{table.name}"))
        batches = [
            batch
            for batch in (*self._batches, self._pending)
            if BATCH_PREFIX + batch in existing
        ]
        return [
            self._path(table, batch)
            for batch in batches[-1 if table.is_snapshot else 0 :]
        ]

    def read(
        self, table: Table, partitions: Iterable[Constant] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the partition values in ``partitions``."""
        return table.merged(self._scan(table, partitions))

    def look_up(self, table: Table, batch_df: DataFrame, *keys: str) -> DataFrame:
        """Return the table's rows that match ``batch_df`` on the join ``keys``.

        The keys must determine the partition. Only the batch's partitions are read, and only the
        matching rows are merged. ``batch_df`` is evaluated twice.
        """
        partitions_df = (
            table.with_partition(batch_df).select(table.partition_by).distinct()
        )
        partitions = [
            value
            for (value,) in collect_bounded(partitions_df, "The partitions of a batch")
        ]
        df = self._scan(table, partitions)
        return table.merged(
            df.join(batch_df.select(*keys), list(keys), "semi").select(df.columns)
        )

    def as_committed(self) -> Store:
        """Return a view of the store that excludes uncommitted changes."""
        return Store(self.spark, self.folder)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to the table's pending batch and read it back to avoid recomputation.

        Rebalancing splits large partitions across tasks and avoids a file per task for small ones.
        """
        self.has_table(table)
        path = self._path(table, self._pending)
        partition_columns = []
        if table.partition_by:
            partition_columns = [table.partition_by]
            df = table.with_partition(df).hint("rebalance", table.partition_by)
        df.write.parquet(path, partitionBy=partition_columns)
        metadata = json.dumps([asdict(table), df.schema.jsonValue()])
        files.create_text_atomically(self.spark, f"{path}/{DESCRIPTION_FILE}", metadata)
        return self._scan(table, folders=[path])

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Merge ``df`` by key and append it. Rows with existing keys are merged on read."""
        return self.append(table, table.merged(df))

    def commit(self, stream_name: str | None = None, batch_id: int = 0) -> None:
        if stream_name is not None:
            self._applied[stream_name] = batch_id
        self.version += 1
        self._record([*self._batches, self._pending])

    def compact(self) -> None:
        """Rewrite each table as one batch, reducing the file count without changing its data."""
        map_concurrently(
            self.spark,
            lambda table: self.append(table, self.read(table)),
            self._tables(),
        )
        self._record([self._pending])

    def stale_batches(self) -> list[str]:
        """List the folders of compacted, superseded or failed batches, which are no longer read."""
        stale = []
        for table in self._tables():
            names = files.list_folder(self.spark, f"{self.folder}/{table.name}")
            finished = filter(
                self._ledger.is_settled,
                (name.removeprefix(BATCH_PREFIX) for name in names),
            )
            stale += {self._path(table, batch) for batch in finished} - set(
                self.folders(table)
            )
        return sorted(stale)

    def _scan(
        self,
        table: Table,
        partitions: Iterable[Constant] | None = None,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        if not (folders or self.has_table(table)):
            raise InputError(f"{self.folder} has no table {table.name}")
        folders = folders or self.folders(table)
        _, schema = self._description(folders[-1])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table.name}"
        )
        df = reader.parquet(*folders).select(schema.names)
        if partitions is not None:
            df = df.filter(is_in(table.partition_by, partitions))
        return df.drop(table.partition_by) if table.partition_value else df

    def _tables(self) -> list[Table]:
        table_folders = (
            self.folders(Table(name))
            for name in files.list_folder(self.spark, self.folder)
        )
        return [
            self._description(folders[-1])[0] for folders in table_folders if folders
        ]

    def _description(self, folder: str) -> tuple[Table, StructType]:
        table, schema = json.loads(
            files.read_text(self.spark, f"{folder}/{DESCRIPTION_FILE}")
        )
        return Table(**table), StructType.fromJson(schema)

    def _path(self, table: Table, batch: str) -> str:
        return f"{self.folder}/{table.name}/{BATCH_PREFIX}{batch}"

    def _record(self, batches: list[str]) -> None:
        entry = {
            "version": self.version,
            "applied": self._applied,
            "settings": self._settings,
        }
        self._ledger.add(entry | {"batches": batches})
        self._batches, self._pending = batches, self._ledger.fresh_name()


BatchHandler = Callable[[Store, DataFrame], None]


def apply_stream_batch(
    df: DataFrame,
    folder: str,
    handler: BatchHandler,
    stream_name: str,
    batch_id: int = 0,
) -> bool:
    """Apply and commit a stream's batch using ``handler``. Return False if already committed."""
    store = Store(df.sparkSession, folder)
    if store.has_applied(stream_name, batch_id):
        return False
    handler(store, df)
    store.commit(stream_name, batch_id)
    return True


def apply_named_batch(
    df: DataFrame, folder: str, handler: BatchHandler, batch_name: str
) -> bool:
    """Like ``apply_stream_batch``, but for named batches that may arrive in any order.

    An order-independent checksum is stored with the name. Reusing a name with different rows raises
    ``InputError``: skipping would lose the new rows, and applying would duplicate the old ones.
    """
    store = Store(df.sparkSession, folder)
    checksum_sql = "sum(CAST(xxhash64(*) AS DECIMAL(38)))"
    (fingerprint,) = aggregate(
        df, contents=f"concat_ws(':', count(*), {checksum_sql})"
    ).first()
    name_filter = f"name = {literal(batch_name)}"
    existing = (
        store.has_table(NAMED_BATCHES)
        and store.read(NAMED_BATCHES).filter(name_filter).first()
    )
    if existing and existing.contents != fingerprint:
        raise InputError(
            f"Batch {batch_name} was applied with other rows; send new ones apart"
        )
    if existing:
        logger.info("Skipped batch %s, which %s holds already", batch_name, folder)
        return False
    handler(store, df)
    record = create_small_dataframe(
        store.spark, [(batch_name, fingerprint)], "name string, contents string"
    )
    store.append(NAMED_BATCHES, record)
    store.commit()
    return True
