"""A Parquet table with one row per key, maintained by batch upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from wardlake.sinks.tables import create_empty_df
from wardlake.storage import Folder

# Up to this many shards, each task writes its own file per shard. Above it, rebalance to avoid too many small files.
SMALL_SHARD_COUNT = 16
# Path patterns for a keyed table's commits and shards. The capture group in each is the table path.
COMMIT_FILE_PATTERN = r"^(.+)/commits/\d{12}\.json\z"
SHARD_FOLDER_PATTERN = r"(.+)/data/\d{12}-[0-9a-f]{32}/shard=\d+"


@dataclass(frozen=True)
class KeyedTable:
    """A sharded table in which a merge rewrites only the shards affected by the batch.

    ``locality`` is an integer expression derived only from the key and shared by keys that tend to change together,
    such as an ID range or a week. A merge writes to a new directory, then adds a commit file that maps each shard to
    its location. Readers see the previous snapshot until that file exists, so a merge is safe to interrupt.
    """

    spark: SparkSession
    path: str
    schema: StructType
    locality: Column
    shards: int = 1024

    def _last_commit(self) -> tuple[int, dict[str, str]]:
        """Return the latest commit number and its shard-to-directory mapping."""
        folder = Folder(self.path)
        if not (commits := folder.names("commits")):
            return -1, {}
        return int(commits[-1].removesuffix(".json")), json.loads(
            folder.read(f"commits/{commits[-1]}")
        )

    def shard_folders(self) -> dict[str, str]:
        """Return each shard's current directory, which changes whenever a merge rewrites the shard."""
        return self._last_commit()[1]

    @property
    def shard(self) -> Column:
        return (
            pmod(zeroifnull(self.locality), lit(self.shards)).cast("int").alias("shard")
        )

    def shards_of(self, df: DataFrame) -> list[int]:
        return [row.shard for row in df.select(self.shard).distinct().collect()]

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the given shards."""
        _, shard_dirs = self._last_commit()
        paths = [
            f"{self.path}/data/{directory}/shard={shard}"
            for shard, directory in shard_dirs.items()
            if shards is None or int(shard) in shards
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def merge(
        self,
        batch_df: DataFrame,
        reduce_by_key: Callable[[DataFrame], DataFrame],
        batch_no: int | None = None,
    ) -> None:
        """Upsert a batch. ``reduce_by_key`` reduces the union of existing and new rows to one row per key."""
        affected_shards = self.shards_of(batch_df)
        self.replace(
            affected_shards,
            reduce_by_key(self.read(affected_shards).unionByName(batch_df)),
            batch_no,
        )

    def replace(
        self, shards: Collection[int], df: DataFrame, batch_no: int | None = None
    ) -> None:
        """Overwrite the given shards with ``df``.

        An already committed batch number is a no-op, which makes replays idempotent even for sums.
        """
        last_commit_no, shard_dirs = self._last_commit()
        commit_no = last_commit_no + 1 if batch_no is None else batch_no
        if commit_no <= last_commit_no or not shards:
            return
        target_dir = f"{commit_no:012d}-{uuid.uuid4().hex}"
        sharded_df = df.select(*self.schema.names, self.shard)
        if len(shards) > SMALL_SHARD_COUNT:
            sharded_df = sharded_df.hint("rebalance", "shard")
        sharded_df.write.partitionBy("shard").parquet(f"{self.path}/data/{target_dir}")
        shard_dirs = {
            shard: directory
            for shard, directory in shard_dirs.items()
            if int(shard) not in shards
        }
        shard_dirs |= {
            name.removeprefix("shard="): target_dir
            for name in Folder(self.path).names(f"data/{target_dir}")
        }
        Folder(self.path).write(
            f"commits/{commit_no:012d}.json", json.dumps(shard_dirs).encode()
        )
