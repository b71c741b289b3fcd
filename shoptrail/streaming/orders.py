"""A streaming job that raises an alert for each order line not paid by its deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MINUTE, epoch_seconds, add_seconds
from shoptrail.operators.actions import normalize_actions, user_rows
from shoptrail.operators.purchases import (
    USER_PRODUCT_KEYS,
    match_payments,
    order_ledger,
)
from shoptrail.runtime import cached
from shoptrail.sources.batch_tables import AppendTable, DailyTable
from shoptrail.streaming.base import MicroBatchJob

_ORDER_LINE_KEYS = ["user_id", "order_time", "product_id"]


class UnpaidOrders(MicroBatchJob):
    """Maintain a table of the order lines not paid within ``grace_seconds``.

    The watermark is the maximum event time seen. A line is evaluated when the watermark reaches its
    deadline, and again on each event for its user and product, so a late-arriving payment event
    clears its alert.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, grace_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self._grace = grace_seconds
        self._clock = AppendTable(spark, f"{folder}/clock", "second bigint")
        self._ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            "user_id bigint, product_id bigint, action_time timestamp_ntz, ordered boolean, "
            "paid boolean, second bigint",
        )
        self._alerts = DailyTable(
            spark,
            f"{folder}/alerts",
            "user_id bigint, order_time timestamp_ntz, product_id bigint, deadline timestamp_ntz",
            _ORDER_LINE_KEYS,
            "order_time",
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return user_rows(normalize_actions(log)).select(
            "user_id",
            "action_time",
            "click_product_id",
            "order_product_ids",
            "pay_product_ids",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ts = epoch_seconds("action_time")
        min_ts, max_ts = batch_df.agg(F.min(ts), F.max(ts)).first()
        if min_ts is None:
            return
        watermark_row = self._clock.read_latest(before=batch_id).first()
        old_watermark = watermark_row.second if watermark_row else min_ts
        watermark = max(old_watermark, max_ts)
        self._ledger.append(
            batch_id, order_ledger(batch_df).withColumn("second", ts), reach=max_ts
        )

        recent_df = self._ledger_since(min(min_ts, old_watermark) - self._grace)
        affected_df = self._ledger.read_batch(batch_id).union(
            self._ledger_since(old_watermark - self._grace)
        )
        lines_df = match_payments(
            recent_df.join(affected_df, USER_PRODUCT_KEYS, "left_semi"), self._grace
        )
        self._judge(lines_df, watermark, batch_id)
        watermark_df = self.spark.range(watermark, watermark + 1, numPartitions=1).toDF(
            "second"
        )
        self._clock.append(batch_id, watermark_df)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _judge(self, lines_df: DataFrame, watermark: int, batch_id: int) -> None:
        overdue_df = (
            lines_df.withColumn("deadline", add_seconds("order_time", self._grace))
            .filter(F.isnull("pay_time") & (epoch_seconds("deadline") <= watermark))
            .distinct()
        )
        paid_df = lines_df.filter(F.isnotnull("pay_time"))
        with cached(lines_df):
            resolved_df = self._alerts.read_days_of(paid_df).join(
                paid_df, _ORDER_LINE_KEYS, "left_semi"
            )
            self._alerts.upsert(batch_id, overdue_df, delete=resolved_df)

    def _ledger_since(self, start_ts: int) -> DataFrame:
        return self._ledger.read_reaching(start_ts).filter(F.col("second") >= start_ts)
