"""Test reports, profiles and audits on a dataset small enough to verify by hand or with NumPy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelfcast.cli import discover_jobs
from tests.support import make_dataset, collect_sorted_rows

SALES = [
    ("07.01.2013", 0, 1, 10, 4.0, 2.0),
    ("07.01.2013", 0, 1, 10, 4.0, 2.0),
    ("8.1.2013", 2, 1, 10, 6.0, -1.0),
    ("09.01.2013", 0, 1, 10, -1.0, 5.0),
    ("07.09.2015", 32, 2, 20, 10.0, 6.0),
    ("06.10.2015", 33, 2, 20, 8.0, 30.0),
    ("31.02.2015", 33, 2, 20, 9.0, None),
    ("07.10.2015", 33, 1, 20, 50.0, 3.0),
    ("08.10.2015", 33, 1, 20, None, 1.0),
    ("07.01.2014", 12, 9, 99, 900.0, 7.0),
]
# For the nine sales of catalog items: calendar-month unit totals, non-null prices and rows kept by price trimming.
MONTH_UNITS = np.array([8.0, 8, 8, 8, 6, 30, 0, 4, 4])
PRICES = np.array([row[4] for row in SALES[:8]])
TRIMMED_SALES_INDICES = [0, 1, 2, 4, 5, 6]

# Some of these CSV lines are intentionally malformed.
CATALOG_LINES = [
    "header",
    '"Kite, ""red""",5,\r',
    "ball,6,2",
    '"open,7,2',
    "pen,x,2",
    "",
]
SALES_LINES = [
    "header",
    "1.1.2013,0,1,9999999999999999999,2.5,NA",
    '2.1.2013," 1",x,2,3,',
    "too,short",
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = make_dataset(
        tmp_path_factory.mktemp("worked"),
        daily_sales=SALES,
        item_catalog=[(10, "kite", 1), (20, "ball", 3), (30, "pen", None)],
        item_categories=[(1, "toys"), (3, "sports")],
        shops=[(1, "north"), (2, "south")],
        forecast_requests=[(4, 1, 10), (2, 1, 10), (3, 2, 20), (5, 8, 88)],
        submission_template=[(2, 20.0), (3, 1.0), (3, 1.0), (4, 20.5), (7, None)],
        catalog_csv_lines=[
            (line_no, "c.csv", line_no, text)
            for line_no, text in enumerate(CATALOG_LINES, 1)
        ],
        sales_csv_lines=[
            (line_no, "s.csv", line_no, text)
            for line_no, text in enumerate(SALES_LINES, 1)
        ],
    )
    return lambda name: discover_jobs()[name](spark, data_dir)


EXPECTED_EXACT_ROWS = {
    "trim_extreme_prices": sorted(SALES[index] for index in TRIMMED_SALES_INDICES),
    "clean_model_sales": [
        *[(date(2013, 1, 7), 0, 1, 10, 4, 2, 8, 0, 2)] * 2,
        (date(2013, 1, 8), 2, 1, 10, 6, -1, 0, 0, 0),
        (date(2014, 1, 7), 12, 9, 99, 900, 7, 6300, 0, 7),
        (date(2015, 9, 7), 32, 2, 20, 10, 6, 60, 0, 6),
        (date(2015, 10, 6), 33, 2, 20, 8, 30, 240, 0, 30),
        (date(2015, 10, 7), 33, 1, 20, 50, 3, 150, 0, 3),
        (date(2015, 10, 8), 33, 1, 20, 0, 1, 0, 0, 1),
        (None, 33, 2, 20, 9, 0, 0, 1, None),
    ],
    "calendar_level_counts": [
        *(
            ("month", *level)
            for level in [("1", 1, 4), ("10", 3, 3), ("9", 2, 1), ("NA", None, 1)]
        ),
        *(
            ("weekday", *level)
            for level in [("Monday", 1, 3), ("NA", None, 1), ("Thursday", 2, 1)]
        ),
        *(("weekday", *level) for level in [("Tuesday", 3, 2), ("Wednesday", 4, 2)]),
        *(
            ("year", *level)
            for level in [("2013", 1, 4), ("2015", 2, 4), ("NA", None, 1)]
        ),
    ],
    "units_by_shop": [(1, 3, 2), (2, 36, 1)],
    "revenue_by_category": [(1, 10, 2), (3, 300, 1)],
    "units_by_month_day": [(1, 7, 4), (1, 8, -1), (9, 7, 6), (10, 6, 30)],
    "units_by_year_month": [(2013, 1, 3, 3), (2015, 9, 6, 36), (2015, 10, 30, 36)],
    "units_by_weekday": [("Monday", 10, 2), ("Tuesday", 29, 1)],
    "distinct_entity_counts": [(6, 2, 2, 2, 2, 4)],
    "item_life_cycle": [(3, 0, 1, 1, 6, 1, 1), (3, 1, 1, 1, 30, 1, 5)],
    "pair_series_frame": [
        (1, 10, date(2013, 1, 1), 4, False),
        (1, 10, date(2013, 2, 1), 0, False),
        (1, 10, date(2013, 3, 1), -1, False),
        (1, 10, date(2013, 4, 1), None, True),
        (2, 20, date(2015, 9, 1), 6, False),
        (2, 20, date(2015, 10, 1), 30, False),
        (2, 20, date(2015, 11, 1), None, True),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_EXACT_ROWS)
def test_job_returns_expected_rows(run, name):
    assert collect_sorted_rows(run(name)) == EXPECTED_EXACT_ROWS[name]


def test_enrichment_uses_sale_date_instead_of_date_block(run):
    rows = collect_sorted_rows(run("enrich_daily_sales"))
    assert (date(2013, 1, 8), 2, 1, 10, 6, -1, 1, 2013, 1, 8, "Tuesday", 8) in rows
    assert (None, 33, 2, 20, 9, None, 3, None, None, None, None, 0) in rows
    assert sorted(row[-1] for row in rows) == sorted(MONTH_UNITS)


def test_invalid_date_counts_as_five_missing_cells(run):
    rows = run("missing_cell_profile").collect()
    null_counts = {row.column_name: row.n_missing for row in rows if row.n_missing}
    assert null_counts == dict.fromkeys(
        ["sale_date", "year", "month", "day", "weekday", "item_price", "item_cnt_day"],
        1,
    )
    assert [(row.n_rows, row.total_missing) for row in rows] == [(9, 7)] * 12


def test_summaries_skip_nulls_and_interpolate_quartiles(run):
    stats = {row[0]: row[1:] for row in collect_sorted_rows(run("column_summary"))}
    assert stats["item_price"] == pytest.approx((8, -1, 4, 7, 11.25, 9.25, 50))
    assert stats["item_cnt_day"] == pytest.approx((8, -1, 1.75, 2.5, 6, 5.25, 30))
    assert stats["item_cnt_month"] == pytest.approx((9, 0, 4, 8, 76 / 9, 8, 30))
    assert stats["day"] == pytest.approx((8, 6, 7, 7, 7.375, 8, 9))


def test_input_profile_covers_all_pairs_and_correlates_only_with_known_labels(run):
    stats = {
        row[:2]: row[2:] for row in collect_sorted_rows(run("model_input_profile"))
    }
    assert stats[33, "last_sales1_3_mean"] == pytest.approx(
        (0, 2 / 3, 2, (4 / 3) ** 0.5, 1)
    )
    assert stats[34, "last_sales1_3_mean"] == pytest.approx((0, 4, 12, 48**0.5, None))
    assert stats[33, "month"] == (8, 8, 8, 0, None)


def test_panel_has_placeholder_for_each_empty_month(run):
    rows = collect_sorted_rows(run("build_sales_panel"))
    assert len(rows) == 6 + 3 * 35 - 4
    assert (2, 1, 10, 2, False, date(2013, 1, 8), 6, -1, 0, "north", "kite", 1) in rows
    assert (5, 8, 88, 34, True, *[None] * 7) in rows


def test_cleaning_variants_differ_in_months_with_outlier_or_return(run):
    expected_by_block = {
        0: (1, 4, 9, 16, 16),
        2: (1, -1, 0, 0, 0),
        32: (0, 6, 6, 60, 60),
        33: (0, 20, 20, 240, 240),
    }
    assert collect_sorted_rows(run("cleaning_variant_impact")) == [
        (block, *expected_by_block.get(block, [0] * 5)) for block in range(34)
    ]


def test_shop_category_series_has_each_sales_month_at_every_grain(run):
    monthly_totals = {
        (1, 1): [(0, 4, 16, 1), (2, -1, -6, 1)],
        (2, 3): [(32, 6, 60, 1), (33, 30, 240, 1)],
    }
    expected = set()
    for (shop, category), values in monthly_totals.items():
        grains = [
            ("total", None, None),
            ("shop", shop, None),
            ("category", None, category),
        ]
        expected |= {
            (*grain, *month)
            for grain in [*grains, ("shop_category", shop, category)]
            for month in values
        }
    assert set(collect_sorted_rows(run("shop_category_series"))) == expected


def assert_density_matches(curve, values):
    q1, q3 = np.quantile(values, [0.25, 0.75])
    bandwidth = 0.9 * min(values.std(ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 512)
    density = (
        np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        curve.sort_values("point")[["x", "density"]].T, [x, density], atol=1e-14
    )


def test_densities_match_gaussian_kde(run):
    price_curves = run("price_density").toPandas()
    assert_density_matches(price_curves[price_curves.stage == "all"], PRICES)
    assert_density_matches(
        price_curves[price_curves.stage == "trimmed"], PRICES[TRIMMED_SALES_INDICES]
    )
    assert_density_matches(run("monthly_units_density").toPandas(), MONTH_UNITS)


def test_correlations(run):
    sales_pdf = pd.DataFrame(
        [row[1:5] for row in SALES[:9]],
        columns=["date_block_num", "shop_id", "item_id", "item_price"],
    )
    sales_pdf = sales_pdf.assign(
        item_cnt_month=MONTH_UNITS,
        item_category_id=sales_pdf.item_id.map({10: 1, 20: 3}),
    ).iloc[TRIMMED_SALES_INDICES]
    expected = sorted(
        (a, b, 6, pytest.approx(r)) for (a, b), r in sales_pdf.corr().stack().items()
    )
    assert collect_sorted_rows(run("correlation_matrix")) == expected


def test_distribution_shapes(run):
    samples = [
        MONTH_UNITS,
        PRICES,
        MONTH_UNITS[TRIMMED_SALES_INDICES],
        PRICES[TRIMMED_SALES_INDICES],
    ]
    for row, values in zip(
        collect_sorted_rows(run("distribution_shape")), samples, strict=True
    ):
        z = (values - values.mean()) / values.std()
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            (z**3).mean(),
            (z**4).mean() - 3,
        )
        assert row[2:] == pytest.approx(expected)


def test_variance_by_factor(run):
    # The trimmed monthly units are 8, 8, 8, 6, 30 and 0, with a mean of 10 and a total sum of squares of 528.
    factor_stats = {
        "item_category_id": (2, 24),
        "item_id": (2, 24),
        "month": (4, 528),
        "shop_id": (2, 24),
    }
    factor_stats |= {"weekday": (3, 64 / 3 + 162 + 100), "year": (3, 240)}
    expected = [
        (name, n, 6, pytest.approx(ss_between), pytest.approx(ss_between / 528))
        for name, (n, ss_between) in factor_stats.items()
    ]
    assert collect_sorted_rows(run("sales_variance_by_factor")) == expected


def test_baseline_errors_in_last_month(run):
    # Only one of the three pairs has sales in the last month. Its label is 20, so the label variance is 400 / 3.
    def compute_metrics(error):
        return pytest.approx(error / np.sqrt(3)), pytest.approx(1 - error**2 / 400)

    errors = {"last_month": 14, "last_year": 20, "three_month_mean": 18}
    backtest_df = run("baseline_backtest").where("target_month = 33")
    assert collect_sorted_rows(backtest_df) == [
        (33, method, 3, *compute_metrics(error)) for method, error in errors.items()
    ]
    no_error = (1, 0, 0, None)
    with_error = (1, 18, 18, None)
    assert collect_sorted_rows(run("baseline_error_breakdown")) == [
        ("all", None, 3, 6, *compute_metrics(18)),
        *(
            ("category", group, *values)
            for group, values in [(1, no_error), (3, with_error), (None, no_error)]
        ),
        *(
            ("shop", group, *values)
            for group, values in [(1, no_error), (2, with_error), (8, no_error)]
        ),
    ]
