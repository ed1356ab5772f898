"""Column names and business constants shared by all jobs.

A *block* is a month index counted from ``ORIGIN_DATE``. A *pair* is a shop-item combination. *Units* are the
quantity sold; negative units are returns. The *target month* is the block that a feature row is used to predict.
"""

from datetime import date

SHOP_COL = "shop_id"
ITEM_COL = "item_id"
CATEGORY_COL = "item_category_id"
REQUEST_COL = "request_id"
BLOCK_COL = "date_block_num"
TARGET_MONTH_COL = "target_month"
DATE_COL = "sale_date"
PRICE_COL = "item_price"
DAILY_UNITS_COL = "item_cnt_day"
MONTHLY_UNITS_COL = "item_cnt_month"
SHOP_ITEM_KEYS = [SHOP_COL, ITEM_COL]

# Calendar: the first day of block 0, the last block with sales, and the block to forecast.
ORIGIN_DATE = date(2013, 1, 1)
LAST_BLOCK = 33
FORECAST_BLOCK = LAST_BLOCK + 1

# Upper bound on monthly units in labels. Published forecasts are clipped to [0, UNITS_CAP].
UNITS_CAP = 20.0

# Invalid prices: the point-of-sale sentinel for "unknown", and anything above the maximum.
UNKNOWN_PRICE = -1.0
MAX_VALID_PRICE = 300000.0
