"""Synthetic edge-case rows that are appended to the sample tables."""

from datetime import UTC, datetime

from tests.support import make_sale

NEW_ITEM = 901
UNKNOWN_ITEM = 902
UNDATED_ITEM = 903
FLAT_ITEM = 904

# Deliberately malformed or unusually formatted date strings.
DATES = [
    "5.1.2013",
    " 05.01.2013  ",
    "29.02.2012",
    "29.02.2013",
    "31.04.2013",
    "00.01.2013",
    "05.01.13",
    "005.01.2013",
    "05.01.20130",
    "05.01.2013\n",
    "\t05.01.2013",
    "05.01.2013 10:00",
    "+5.01.2013",
    "٠٥.٠١.٢٠١٣",
    "05.10.1582",
    "2013-01-05",
    "",
    None,
]

SALES = [
    *((date_str, 0, 1, 7, 10.0, 1.0) for date_str in DATES),
    *(
        make_sale(32, 2, 7, price, 1.0)
        for price in (None, 0.0, -1.0, -0.5, 300000.0, 300000.01)
    ),
    *(make_sale(31, 3, 7, 25.0, units) for units in (None, 0.0, -45.0)),
    *[make_sale(30, 4, 7, 9.99, 2.0)] * 40,
    *(make_sale(month_block, 1, 7, 12.0, 3.0) for month_block in (-1, 34, 35)),
    *(make_sale(month_block, 1, FLAT_ITEM, 0.1, 3.0) for month_block in range(34)),
    make_sale(33, 1, NEW_ITEM, 500.0, 30.0),
    make_sale(20, 1, UNKNOWN_ITEM, 1e7, 1.0),
    make_sale(21, 1, UNKNOWN_ITEM, 40.0, -2.0),
    make_sale(32, 999, 7, -0.5, 4.0),
    (None, 32, 1, UNDATED_ITEM, 70.0, 5.0),
]

PAIRS = [(1, 7), (1, 7), (2, 7), (3, 7), (4, 7), (999, 7), (998, NEW_ITEM)]
PAIRS += [(1, item_id) for item_id in (NEW_ITEM, UNKNOWN_ITEM, UNDATED_ITEM, FLAT_ITEM)]

# Deliberately malformed CSV lines, mixed with a few that are unusual but valid.
SALES_LINES = [
    "\ufeffdate,date_block_num,shop_id,item_id,item_price,item_cnt_day",
    '" 5.1.2013 ",0,"1" , 007,-1,NA\r',
    '05.01.2013,0,1,7,"",""',
    "05.01.2013,0,1,7,1.5,1\r\r",
    '05.01.2013,0," 1",7,1.5,1',
    '05.01.2013,0,""1"",7,1.5,1',
    '05.01.2013,0,1,7,",1',
    "05.01.2013,2147483647,1,9223372036854775807,1.5,1",
    "05.01.2013,2147483648,1,7,1.5,1",
    "05.01.2013,0,1,9223372036854775808,1.5,1",
    "05.01.2013,-1,1,7,1.5,1",
    *(
        f"05.01.2013,0,1,7,{price},1"
        for price in ("1e3", ".5", "5.", "+5", "na", "NaN", "٣")
    ),
    "05.01.2013,0,1,7,1.5,1\n",
    "\t",
    " \r",
    None,
]

CATALOG_LINES = [
    "item_name,item_id,item_category_id",
    '"Город ""А"", 5",1,2\r',
    '"",2,""',
    ' spaced \\ # ,"3","4"',
    '"""",4,',
    '"' + 'long, ""name"" ' * 5000 + '",5,6',
    '"unclosed,6,7',
    'inner"quote,7,8',
    '"closed" ,8,9',
    'name,"9,9",1',
    'name,9,"1,1"',
    "name, 10,1",
    "name,,1",
    "name,11",
    "name,12,1,",
    "name,13,9223372036854775808",
    "   ",
    "\r",
]


def make_utc_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in October 2015."""
    return datetime(2015, 10, day, hour, minute, tzinfo=UTC)


def _lines(lines: list[str | None]) -> list[tuple]:
    return [
        (10**9 + line_number, "odd.csv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


EDGE_CASE_ROWS = {
    "daily_sales": SALES,
    "forecast_requests": [(10**9 + i, *pair) for i, pair in enumerate(PAIRS)],
    "item_catalog": [
        (NEW_ITEM, 'line\nbreak, "quoted"', None),
        (UNDATED_ITEM, "", 777),
        (FLAT_ITEM, None, 0),
    ],
    "shops": [(998, "back`tick. and dot")],
    "submission_template": [
        (10**9, 0.0),
        (10**9 + 1, 20.0),
        (10**9 + 2, 20.5),
        (-1, None),
        (-1, None),
    ],
    "sales_csv_lines": _lines(SALES_LINES),
    "catalog_csv_lines": _lines(CATALOG_LINES),
    "sales_feed": [
        *[(10**9, make_utc_timestamp(16, 23, 59), *make_sale(33, 1, 7, 10.0, 50.0))]
        * 3,
        (10**9 + 1, make_utc_timestamp(17), *make_sale(33, 1, 7, 10.0, -50.0)),
        (10**9 + 2, None, *make_sale(33, 1, UNKNOWN_ITEM, None, -1.0)),
        (10**9 + 3, make_utc_timestamp(1), *make_sale(5, 1, NEW_ITEM, 20.0, None)),
    ],
    "sales_corrections": [
        (10**9, make_utc_timestamp(2), "replace", "5.1.2013", 40, 1, 7, None, None),
        (10**9 + 1, make_utc_timestamp(1), "void", "05.01.2013", 0, 1, 7, None, None),
        (10**9 + 2, make_utc_timestamp(3), "review", "05.01.2013", 0, 1, 7, 1.0, 1.0),
        (10**9 + 3, make_utc_timestamp(1), "replace", *make_sale(30, 4, 7, 1.0, 1.0)),
        (10**9 + 4, make_utc_timestamp(1), " VOID ", *make_sale(30, 4, 7, None, None)),
        (10**9 + 5, make_utc_timestamp(1), "void", *make_sale(35, 1, 7, None, None)),
    ],
}
