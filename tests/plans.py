"""Helpers for inspecting executed physical plans and their runtime metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def iter_executed_nodes(df: DataFrame) -> Iterator:
    """Execute ``df`` and yield every node of the final plan after adaptive query execution."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def get_executed_stages(spark: SparkSession, query: StreamingQuery) -> list:
    """Return Spark's status store entries for the stages a streaming query has executed."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = map(
        context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [stage for stage in stages if stage.numCompleteTasks()]
