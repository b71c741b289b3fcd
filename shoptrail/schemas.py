"""Names and declared schemas of the shop's input tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOG_TABLE = "user_visit_action"
USERS_TABLE = "user_info"
PRODUCTS_TABLE = "product_info"
CITIES_TABLE = "city_info"
TASKS_TABLE = "analysis_task"

# Sentinel for a missing id in the log, e.g. a guest user, no click or an unknown city.
NO_ID = -1

# Partition column of a date-partitioned raw log. The date column itself stays in the data files.
DATE_KEY = "date_key"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    LOG_TABLE: _schema(
        date=StringType(),
        user_id=LongType(),
        session_id=StringType(),
        page_id=LongType(),
        action_time=StringType(),
        search_keyword=StringType(),
        click_category_id=LongType(),
        click_product_id=LongType(),
        order_category_ids=StringType(),
        order_product_ids=StringType(),
        pay_category_ids=StringType(),
        pay_product_ids=StringType(),
        city_id=LongType(),
    ),
    USERS_TABLE: _schema(
        user_id=LongType(),
        username=StringType(),
        name=StringType(),
        age=IntegerType(),
        professional=StringType(),
        city=StringType(),
        sex=StringType(),
    ),
    PRODUCTS_TABLE: _schema(
        product_id=LongType(), product_name=StringType(), extend_info=StringType()
    ),
    CITIES_TABLE: _schema(
        city_id=LongType(), city_name=StringType(), area=StringType()
    ),
    TASKS_TABLE: _schema(task_id=LongType(), task_param=StringType()),
}

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# A resent row is logged under a later date, so the date is excluded from the deduplication key.
ACTION_DEDUP_KEYS = tuple(
    name for name in SCHEMAS[LOG_TABLE].fieldNames() if name != "date"
)
