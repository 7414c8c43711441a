"""Small hand-made tables with known answers (all values are made up for the tests)."""

import datetime as dt

from shiftcost import schemas

D = dt.date

# employe_id, branch_id, salary. Employees 1 and 2 share a salary in branch 10;
# employee 6 has no salary; employee 99 is not on the roster.
EMPLOYEES = [
    (1, 10, 6000), (2, 10, 6000), (3, 10, 9000), (4, 20, 8000), (5, 30, 5000), (6, 20, None), (7, 20, 7000),
]

# timesheet_id, employee_id, date, checkin, checkout
TIMESHEETS = [
    (1, 1, D(2020, 1, 6), "08:50:00", "17:20:00"),   # 8.5 h exact, 9 boundaries
    (2, 1, D(2020, 1, 7), "08:15:00", "17:30:00"),   # 9.25 h exact, 9 boundaries
    (3, 1, D(2020, 1, 8), "12:00:00", None),         # checkout filled with 18:00
    (4, 1, D(2020, 1, 9), "12:30:00", None),         # checkout filled with 08:00 next day
    (5, 2, D(2020, 1, 6), None, "09:00:00"),         # checkin filled with 00:00
    (6, 2, D(2020, 1, 7), None, "09:30:00"),         # checkin filled with 09:00
    (7, 2, D(2020, 1, 31), "22:00:00", "06:00:00"),  # overnight, stays in January
    (8, 3, D(2020, 1, 6), "10:00:00", "10:00:00"),   # equal punches, zero hours
    (9, 4, D(2020, 1, 6), "09:00:00", None),         # open duplicate: exact drops it
    (10, 4, D(2020, 1, 6), "09:00:00", "16:00:00"),  # its complete twin
    (11, 4, D(2020, 1, 7), "09:00:00", "17:00:00"),  # three copies of one punch pair
    (12, 4, D(2020, 1, 7), "09:00:00", "17:00:00"),
    (13, 4, D(2020, 1, 7), "09:00:00", "17:00:00"),
    (14, 4, D(2020, 1, 8), "08:00:00", "12:00:00"),  # split shift
    (15, 4, D(2020, 1, 8), "13:00:00", "18:00:00"),
    (16, 5, D(2020, 1, 6), None, None),              # both punches missing
    (17, 6, D(2020, 1, 6), "09:00:00", "17:00:00"),  # employee without salary
    (18, 99, D(2020, 1, 6), "09:00:00", "17:00:00"),  # unknown employee
    (19, 1, D(2019, 12, 31), "09:00:00", "17:00:00"),  # another year and month
]

EXACT_RESULT = [
    (2019, 12, 10, 8.0, 6000, 750.0),
    (2020, 1, 10, 60.75, 15000, 15000 / 60.75),
    (2020, 1, 20, 32.0, 8000, 250.0),
    (2020, 1, 30, 0.0, 5000, 0.0),
]

HOURLY_RESULT = [
    (2019, 12, 10, 750.0),
    (2020, 1, 10, 15000 / 61),
    (2020, 1, 20, 8000 / 29),
    (2020, 1, 30, None),
    (2020, 1, None, None),
]


def timesheets_df(spark, rows=TIMESHEETS):
    full = [(r[0], r[1], r[2], r[3], r[4], dt.datetime(2020, 2, 1), "kiosk", None) for r in rows]
    return spark.createDataFrame(full, schemas.TIMESHEETS)


def employees_df(spark, rows=EMPLOYEES):
    full = [(r[0], r[1], r[2], f"name {r[0]}", "clerk", D(2019, 1, 1), dt.datetime(2019, 1, 1)) for r in rows]
    return spark.createDataFrame(full, schemas.EMPLOYEES)
