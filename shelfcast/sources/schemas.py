"""Declared schemas of the input tables."""

SALE_FIELDS = (
    "sale_date string, date_block_num int, shop_id bigint, item_id bigint, "
    "item_price double, item_cnt_day double"
)
LINE_FIELDS = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "daily_sales": SALE_FIELDS,
    "forecast_requests": "request_id bigint, shop_id bigint, item_id bigint",
    "item_catalog": "item_id bigint, item_name string, item_category_id bigint",
    "item_categories": "item_category_id bigint, item_category_name string",
    "shops": "shop_id bigint, shop_name string",
    "submission_template": "request_id bigint, item_cnt_month double",
    "sales_csv_lines": LINE_FIELDS,
    "catalog_csv_lines": LINE_FIELDS,
    "sales_feed": f"report_id bigint, sent_at timestamp, {SALE_FIELDS}",
    "sales_corrections": f"correction_id bigint, issued_at timestamp, change_kind string, {SALE_FIELDS}",
}

# Tables required for reporting and forecasting.
CORE_TABLES = (
    "daily_sales",
    "forecast_requests",
    "item_catalog",
    "item_categories",
    "shops",
    "submission_template",
)

# Key columns that must be non-null and unique so that joins on them do not fan out.
UNIQUE_KEYS = {
    "forecast_requests": "request_id",
    "item_catalog": "item_id",
    "item_categories": "item_category_id",
    "shops": "shop_id",
}
