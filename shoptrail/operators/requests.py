"""Parse and validate report requests with JSON-encoded parameters."""

import itertools
import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import parse_json_fields, null_if_empty, split_list
from shoptrail.functions.times import parse_day
from shoptrail.params import Audience, DateRange, Task

logger = logging.getLogger(__name__)

# The keys of a request's JSON object.
PARAMETER_KEYS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)

VALID = "ok"
VALIDATION_ERRORS = {
    "bad_json": "the parameters aren't a JSON object",
    "bad_date": "startDate or endDate isn't a real yyyy-MM-dd day",
    "bad_number": "an age, a category id or a page id isn't 1 to 9 digits",
    "short_flow": "the page flow has only one page",
}

TASKS_PER_PASS = 32


class InvalidTask(ValueError):
    """Raised when a report request's parameters fail validation."""


def _is_invalid_integer(text: Column) -> Column:
    return ~text.rlike(r"\A[0-9]{1,9}\z")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation ``status`` and, if it is 'ok', its typed parameters.

    Keys may be unquoted, and unknown keys are ignored. Missing, null and empty values are treated
    as unset. An invalid request gets the first applicable status in ``VALIDATION_ERRORS``.
    """
    raw_params = F.col("given")
    parsed_df = requests.select(
        "task_id",
        parse_json_fields("task_param", PARAMETER_KEYS, unquoted_keys=True).alias(
            "given"
        ),
    )
    start_date = parse_day("given.startDate")
    end_date = parse_day("given.endDate")
    start_age = null_if_empty(raw_params["startAge"])
    end_age = null_if_empty(raw_params["endAge"])
    category_ids = split_list(raw_params["categoryIds"])
    page_flow = split_list(raw_params["targetPageFlow"])

    numeric_fields = F.concat(F.array(start_age, end_age), category_ids, page_flow)
    status = (
        F.when(raw_params.isNull(), "bad_json")
        .when(start_date.isNull() | end_date.isNull(), "bad_date")
        .when(F.exists(numeric_fields, _is_invalid_integer), "bad_number")
        .when(F.size(page_flow) == 1, "short_flow")
        .otherwise(VALID)
    )
    typed_params = {
        "start_date": start_date,
        "end_date": end_date,
        "start_age": F.when(end_age.isNotNull(), start_age.try_cast("int")),
        "end_age": F.when(start_age.isNotNull(), end_age.try_cast("int")),
        "professionals": split_list(raw_params["professionals"]),
        "cities": split_list(raw_params["cities"]),
        "sex": null_if_empty(raw_params["sex"]),
        "keywords": split_list(raw_params["keywords"]),
        "category_ids": category_ids.try_cast("array<bigint>"),
        "page_flow": page_flow.try_cast("array<bigint>"),
    }
    is_valid = F.col("status") == VALID
    return parsed_df.withColumn("status", status).select(
        "task_id",
        "status",
        *[F.when(is_valid, value).alias(name) for name, value in typed_params.items()],
    )


def _to_task(row: Row) -> Task:
    audience = Audience(
        start_age=row.start_age,
        end_age=row.end_age,
        professionals=tuple(row.professionals),
        cities=tuple(row.cities),
        sex=row.sex,
        keywords=tuple(row.keywords),
        category_ids=tuple(row.category_ids),
    )
    return Task(DateRange(row.start_date, row.end_date), audience, tuple(row.page_flow))


def parse_task(spark: SparkSession, text: str) -> Task:
    """Parse a single request's JSON parameters using the rules of :func:`validate_requests`."""
    request_df = spark.range(1).select(
        F.col("id").alias("task_id"), F.lit(text).alias("task_param")
    )
    row = validate_requests(request_df).first()
    if row.status != VALID:
        raise InvalidTask(f"Invalid task parameters: {VALIDATION_ERRORS[row.status]}.")
    return _to_task(row)


def valid_task_batches(
    requests: DataFrame, batch_size: int = TASKS_PER_PASS
) -> Iterator[dict[int, Task]]:
    """Yield batches of up to ``batch_size`` valid tasks keyed by id, logging invalid requests.

    Requests are sorted by date to limit how much of the log each batch scans. At least one batch
    is always yielded, though it may be empty.
    """

    def iter_valid_tasks() -> Iterator[tuple[int, Task]]:
        sorted_df = validate_requests(requests).orderBy(
            "start_date", "end_date", "task_id"
        )
        for row in sorted_df.toLocalIterator():
            if row.status == VALID:
                yield row.task_id, _to_task(row)
            else:
                reason = VALIDATION_ERRORS[row.status]
                logger.warning(
                    "Skipping task %d (%s): %s.", row.task_id, row.status, reason
                )

    tasks = iter_valid_tasks()
    yield dict(itertools.islice(tasks, batch_size))
    while batch := dict(itertools.islice(tasks, batch_size)):
        yield batch
