"""Erase closed accounts from the stored log and record a receipt of what was deleted.

An account is closed if its id is in the log but not in the user table. All its rows are deleted,
along with the guest rows of every session it appeared in, across all dates. Rows of users in the
user table are retained.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.columns import sum_if
from shoptrail.functions.times import date_partition_key
from shoptrail.operators.actions import has_session
from shoptrail.runtime import materialize, release_materialized
from shoptrail.schemas import DATE_KEY, NO_ID
from shoptrail.sources import sinks
from shoptrail.sources.batch_tables import AppendTable, PartitionedTable

logger = logging.getLogger(__name__)

MAX_BROADCAST_TRACES = 1_000_000

_RECEIPT_SCHEMA = "erasure string, date string, erased_rows bigint, account_rows bigint, guest_rows bigint"


class StoredLog:
    """The raw log at ``path``, partitioned by date, with erasure metadata under ``records``.

    Guest rows can be linked to an account only while its rows exist. An erasure therefore covers
    all dates at once, and once it is committed, any later run completes it before starting another.
    """

    def __init__(self, spark: SparkSession, path: str, records: str):
        sinks.require_partitioned(spark, path, DATE_KEY)
        schema = schemas.SCHEMAS[schemas.LOG_TABLE].toDDL()
        self._log = PartitionedTable(
            spark, records, schema, DATE_KEY, date_partition_key(), rows_path=path
        )
        self._receipts = AppendTable(spark, f"{records}/receipts", _RECEIPT_SCHEMA)

    def store(self, log: DataFrame) -> None:
        """Write raw ``log`` rows unchanged, overwriting the partitions for their dates."""
        self._log.resume()
        with sinks.unsorted(
            log.withColumn(DATE_KEY, date_partition_key())
        ) as keyed_log:
            sinks.replace_partitions(keyed_log, self._log.rows_path, DATE_KEY)

    def read(self) -> DataFrame:
        """Return the currently stored rows."""
        return self._log.read()

    def receipts(self) -> DataFrame:
        """Return the deleted row counts per ``date`` for each committed ``erasure``."""
        return self._receipts.read().filter(F.col("erasure").isin(self._log.batches()))

    def erase_closed_accounts(self, users: DataFrame) -> DataFrame:
        """Erase all accounts that are not in ``users``, and return the erasure receipt.

        A single scan of three columns finds the rows to delete. Only the affected partitions are
        rewritten, and they are shuffled only if there are too many erasure keys to broadcast.
        """
        self._log.resume()
        erasure_id = uuid.uuid4().hex
        visits = materialize(
            self.read().groupBy("date", "user_id", "session_id").count()
        )
        keys = materialize(_find_erasure_keys(visits, users))
        self._receipts.append(
            erasure_id,
            _build_receipt(_join_erasure_keys(visits, keys, "semi"), erasure_id),
        )
        receipt = self._receipts.read_batch(erasure_id)
        if dates := self._log.partitions_of(receipt):
            can_broadcast = keys.count() <= MAX_BROADCAST_TRACES
            retained = _join_erasure_keys(
                self._log.read(dates),
                F.broadcast(keys) if can_broadcast else keys,
                "anti",
            )
            self._log.replace(erasure_id, retained, dates, mixed=not can_broadcast)
        release_materialized(visits, keys)
        for folder in self._log.leftovers():
            logger.warning(
                "A stopped erasure left copies of log rows in %s. Remove it.", folder
            )
        return receipt


def _with_erasure_key(rows: DataFrame) -> DataFrame:
    """Add the ``trace`` join key: the session id for guest rows, otherwise an empty string."""
    is_guest_session = (F.col("user_id") == NO_ID) & has_session()
    return rows.withColumn(
        "trace", F.when(is_guest_session, F.col("session_id")).otherwise("")
    )


def _find_erasure_keys(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``trace``) keys of the rows to delete."""
    closed_visits = visits.filter(F.col("user_id") != NO_ID).join(
        users, "user_id", "anti"
    )
    account_keys = closed_visits.select("user_id", F.lit("").alias("trace"))
    guest_visits = visits.filter((F.col("user_id") == NO_ID) & has_session())
    linked_guest_visits = guest_visits.join(
        closed_visits.select("session_id"), "session_id", "semi"
    )
    return account_keys.union(
        linked_guest_visits.select("user_id", "session_id")
    ).distinct()


def _join_erasure_keys(rows: DataFrame, erasure_keys: DataFrame, how: str) -> DataFrame:
    return (
        _with_erasure_key(rows)
        .join(erasure_keys, ["user_id", "trace"], how)
        .select(rows.columns)
    )


def _build_receipt(erased_visits: DataFrame, erasure_id: str) -> DataFrame:
    is_guest = F.col("user_id") == NO_ID
    return erased_visits.groupBy("date").agg(
        F.lit(erasure_id).alias("erasure"),
        F.sum("count").alias("erased_rows"),
        sum_if(~is_guest, "count").alias("account_rows"),
        sum_if(is_guest, "count").alias("guest_rows"),
    )
