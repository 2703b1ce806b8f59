"""A shared, persistent blacklist of manually listed users and users detected by jobs.

Manual entries are Parquet files placed in the blacklist folder. Each detecting job writes its own
table inside that folder to avoid write conflicts, and every job configured with the folder reads
all entries. User IDs are matched as exact strings, and blocks never expire.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.ads import drop_blocked
from shoptrail.sinks.batch_tables import MergeTable
from shoptrail.sources.schemas import BLOCKED_USERS
from shoptrail.sources.tables import validate_stored_schema
from shoptrail.storage import Folder
from shoptrail.streaming.ad_job import ClickFilterResult

# The leading underscore makes Spark skip the per-job tables when reading the parent folder.
_DETECTED = "_caught"


class Blacklist:
    """Blocked users from ``folder`` and an optional read-only ``seed`` list, reloaded on every use.

    Files may be added at any time. Deleting a file while a batch is reading it fails that batch,
    which is then replayed on restart.
    """

    def __init__(self, folder: Folder, seed: Folder | None = None):
        self._folder = folder
        self._kept_lists = [folder, seed.required()] if seed else [folder.required()]
        for source in filter(Folder.exists, self._kept_lists):
            if source.read(BLOCKED_USERS.ddl).inputFiles():
                validate_stored_schema(source.spark, source.path, BLOCKED_USERS)

    def admit(self, clicks: DataFrame, batch_id: int) -> ClickFilterResult:
        return ClickFilterResult(drop_blocked(clicks, self.users()))

    def users(self, except_from: Folder | None = None) -> DataFrame:
        """Return blocked user IDs, excluding entries written by the job in ``except_from``.

        The result may contain duplicates.
        """
        return self._entries(except_from).select("user_id")

    def read(self) -> DataFrame:
        """Return one row per blocked user. ``is_new`` marks users who are not manually listed."""
        return (
            self._entries().groupBy("user_id").agg(F.bool_and("is_new").alias("is_new"))
        )

    def catches_of(self, job_folder: Folder) -> MergeTable:
        """Return the table where the given job records detected users and their block times."""
        if self._folder.exists() and self._folder.is_file():
            raise NotADirectoryError(
                f"No user can be added to the file {self._folder.path}."
            )
        return self._catches(_job_name(job_folder)).allowing_gaps()

    def _catches(self, job_name: str) -> MergeTable:
        schema = "user_id string, blocked_from bigint"
        return MergeTable(
            self._folder / _DETECTED / job_name, schema, {"blocked_from": F.min}
        )

    def _entries(self, except_from: Folder | None = None) -> DataFrame:
        jobs = set((self._folder / _DETECTED).names()) - {
            except_from and _job_name(except_from)
        }
        manual_dfs = [source.read(BLOCKED_USERS.ddl) for source in self._kept_lists]
        detected_dfs = [
            self._catches(name).read(combined=False) for name in sorted(jobs)
        ]
        flagged_dfs = [
            df.select("user_id", F.lit(is_new).alias("is_new"))
            for dfs, is_new in [(manual_dfs, False), (detected_dfs, True)]
            for df in dfs
        ]
        return reduce(DataFrame.union, flagged_dfs)


def _job_name(job_folder: Folder) -> str:
    return (
        "job-" + hashlib.sha256(job_folder.qualified().path.encode()).hexdigest()[:16]
    )
