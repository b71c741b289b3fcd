"""Standard parameters for the built-in analyses."""

from datetime import date

from shoptrail.params import Audience, DateRange, Task

DATES = DateRange(date(2019, 8, 1), date(2019, 9, 30))

# Home, results, product, cart, order, payment, receipt.
PAGE_FLOW = (1, 2, 3, 4, 5, 6, 7)

AUDIENCE = Audience(start_age=20, end_age=50)
TASK = Task(DATES, AUDIENCE, PAGE_FLOW)

# Over two months, the default sample size of 100 would give almost every hour a zero quota.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# Campaign audience filters.
PROFESSIONALS = ("clerk", "student", "engineer", "teacher", "shop keeper")
CITIES = ("Velmorra", "Oskadrin", "Thurlevo", "Brenvakko", "Port Zelumi")
SEX = "female"
KEYWORDS = ("ledreve", "tithozor", "zilelzi", "棠屿棠绮")
CATEGORY_IDS = (22, 44, 62, 67)

RUN_ID = "nightly"
WEEKLY_RUN_ID = "week_2019-09-02"
SECOND_LOAD_START = date(2019, 9, 16)

SPLIT_TEST_START = date(2019, 9, 2)
SPLIT_TEST_DAYS = 28
SPLIT_TEST_SALT = 42

# Holdout start dates. Data on or after the date is excluded from training.
THREE_WEEK_HOLDOUT = date(2019, 9, 16)
TWO_WEEK_HOLDOUT = date(2019, 9, 23)
ONE_WEEK_HOLDOUT = date(2019, 9, 30)
