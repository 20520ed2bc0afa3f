import itertools
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import make_sale, make_sales_df, values
from tillbook.models.discount_status import (
    discount_recheck,
    holdout_error,
    score_discount_status,
)
from tillbook.models.fixed_effects import adjusted_discount_effect
from tillbook.models.regression import category_revenue_forecast, price_demand_fit
from tillbook.models.segmentation import NotConvergedError, customer_segments
from tillbook.settings import HOLDOUT_START
from tillbook.sources.datasets import sales_ledger


def order(transaction_id, customer, item, discounted, quantity=1, price=5.0):
    status = "Yes" if discounted else "No"
    return make_sale(
        transaction_id,
        price,
        quantity,
        customer_id=f"C{customer}",
        item=f"I{item}",
        discount_applied=status,
    )


class TestAdjustedDiscountEffect:
    @staticmethod
    def assert_agrees_with_dense_least_squares(spark, rows):
        labeled_rows = [row for row in rows if row["discount_applied"] != "Unknown"]
        is_discounted = np.array(
            [row["discount_applied"] == "Yes" for row in labeled_rows]
        )
        design = [is_discounted]
        for keys in (["customer_id"], ["item", "category"]):
            levels = [tuple(row[key] for key in keys) for row in labeled_rows]
            design += [
                [row_level == level for row_level in levels] for level in set(levels)
            ]
        for outcome, order_count, raw_diff, adjusted_diff in values(
            adjusted_discount_effect(make_sales_df(spark, rows))
        ):
            y = np.array([row[outcome] for row in labeled_rows], float)
            assert order_count == len(labeled_rows)
            assert raw_diff == pytest.approx(
                y[is_discounted].mean() - y[~is_discounted].mean(), abs=1e-12
            )
            assert adjusted_diff == pytest.approx(
                np.linalg.lstsq(np.array(design, float).T, y)[0][0], rel=1e-9, abs=1e-10
            )

    def test_handles_confounding_with_disconnected_components_and_singletons(
        self, spark
    ):
        rng = random.Random(5)
        rows = [
            order("loner", "alone", "unique", True),
            make_sale("unknown", discount_applied="Unknown"),
        ]
        for n in range(600):
            component_offset = n % 2 * 100
            customer = 0 if n % 3 == 0 else rng.randrange(25)
            item = rng.randrange(12)
            discounted = rng.random() < (customer + item) / 40
            quantity = 1 + customer // 5 + 2 * discounted + rng.randrange(3)
            rows.append(
                order(
                    n,
                    component_offset + customer,
                    component_offset + item,
                    discounted,
                    quantity,
                    price=1.5 + item,
                )
            )
        self.assert_agrees_with_dense_least_squares(spark, rows)

    def test_converges_on_sparse_customer_item_cycle(self, spark):
        rows = [
            order(f"{c}-{s}", c, (c + s) % 8, s and c < 3, 1 + (c * 7 + s) % 5)
            for c in range(8)
            for s in (0, 1)
        ]
        self.assert_agrees_with_dense_least_squares(spark, rows)

    def test_effect_is_zero_for_constant_outcome(self, spark, either_join):
        rows = [order(n, n % 3, n % 2, n % 5 == 0, price=0.1) for n in range(120)]
        self.assert_agrees_with_dense_least_squares(spark, rows)

    @pytest.mark.parametrize("explained_by", ["customer", "item"])
    def test_effect_is_null_when_discount_is_collinear_with_fixed_effects(
        self, spark, explained_by
    ):
        pairs = [{"customer": n % 5, "item": n % 3} for n in range(23)]
        rows = [
            order(n, *pair.values(), pair[explained_by] == 1, 1 + n % 4)
            for n, pair in enumerate(pairs)
        ]
        for row in adjusted_discount_effect(make_sales_df(spark, rows)).collect():
            assert row.raw_difference is not None and row.adjusted_difference is None


class TestCustomerSegments:
    @staticmethod
    def points_and_segments(segments_df):
        rows = segments_df.collect()
        points = np.array(
            [
                [math.log(row.orders), math.log(row.avg_order_value), row.idle_days]
                for row in rows
            ]
        )
        return (points - points.mean(axis=0)) / points.std(axis=0), np.array(
            [row.segment for row in rows]
        )

    @staticmethod
    def cost(points, segments):
        return sum(
            ((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum()
            for s in set(segments)
        )

    def test_assigns_customers_to_nearest_centroid(self, spark, data_root):
        sales_df = sales_ledger(spark, str(data_root / "sf0.01"))
        points, segments = self.points_and_segments(customer_segments(sales_df))
        assert len(points) == sales_df.select("customer_id").distinct().count()
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        nearest_segments = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_segments == segments).mean() >= 0.99
        assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)

    def test_raises_when_fit_does_not_converge(self, spark, data_root):
        with pytest.raises(NotConvergedError):
            customer_segments(
                sales_ledger(spark, str(data_root / "sf0.01")),
                starts=1,
                max_iterations=2,
            )

    def test_clustering_cost_is_near_global_optimum(self, spark):
        rng = random.Random(6)
        rows = [
            make_sale(
                f"{c}-{n}",
                rng.randrange(1, 300),
                day=f"2024-0{rng.randrange(1, 10)}-01",
                customer_id=f"C{c}",
            )
            for c in range(8)
            for n in range(1 + c * c % 7)
        ]
        points, segments = self.points_and_segments(
            customer_segments(make_sales_df(spark, rows))
        )
        optimal_cost = min(
            self.cost(points, np.array([0, *labels]))
            for labels in itertools.product(range(4), repeat=7)
        )
        assert self.cost(points, segments) <= 1.25 * optimal_cost

    @pytest.mark.parametrize(
        ("prices", "segments"),
        [([5] * 60 + [5.01, 6, 900], 4), ([5, 5, 9], 2), ([5, 5], 1)],
    )
    def test_segment_count_matches_distinct_feature_vectors(
        self, spark, prices, segments
    ):
        rows = [
            make_sale(n, price, customer_id=f"C{n}") for n, price in enumerate(prices)
        ]
        assert {
            row.segment
            for row in customer_segments(make_sales_df(spark, rows)).collect()
        } == set(range(segments))


class TestDiscountStatus:
    def test_outperforms_baseline_without_holdout_label_leakage(self, spark, data_root):
        sales_df = sales_ledger(spark, str(data_root / "sf0.01"))
        scored_df = score_discount_status(sales_df, HOLDOUT_START)
        metrics = holdout_error(scored_df).first()
        assert metrics.model_error < metrics.baseline_error

        status = col("discount_applied")
        is_holdout = (col("transaction_date") >= HOLDOUT_START) & (status != "Unknown")
        relabeled_df = sales_df.withColumn(
            "discount_applied", when(is_holdout, "Yes").otherwise(status)
        )
        relabeled_scores = dict(
            values(
                score_discount_status(relabeled_df, HOLDOUT_START),
                "transaction_id",
                "p_yes",
            )
        )
        assert dict(values(scored_df, "transaction_id", "p_yes")) == pytest.approx(
            relabeled_scores, abs=1e-9
        )
        assert (
            len(relabeled_scores)
            == sales_df.filter(is_holdout | (status == "Unknown")).count()
        )

    @pytest.mark.parametrize("training", [["Yes", "No", "No"], ["No"], []])
    def test_returns_probabilities_with_unseen_values_and_minimal_training_data(
        self, spark, training
    ):
        rows = [
            make_sale(n, day="2023-05-01", discount_applied=status)
            for n, status in enumerate(training)
        ]
        rows += [
            make_sale("u", discount_applied="Unknown"),
            make_sale("h", category="New", customer_id="New", location="New"),
        ]
        sales_df = make_sales_df(spark, rows)
        scored_rows = values(
            score_discount_status(sales_df, HOLDOUT_START),
            "transaction_id",
            "role",
            "p_yes",
        )
        assert [row[:2] for row in scored_rows] == [("h", "holdout"), ("u", "unknown")]
        assert all(0 <= row[2] <= 1 for row in scored_rows)

    def test_unknown_orders_are_probability_weighted_in_both_groups(self, spark):
        rows = [
            make_sale(1, 10, discount_applied="Yes"),
            make_sale(2, 5),
            make_sale(3, 40, discount_applied="Unknown"),
        ]
        scored_df = make_sales_df(spark, rows[2:]).withColumns(
            {"role": lit("unknown"), "p_yes": lit(0.25)}
        )
        assert values(discount_recheck(make_sales_df(spark, rows), scored_df)) == [
            pytest.approx(("apportioned", 1.25, 16, 1.75, 20, -20)),
            ("stated", 1, 10, 1, 5, 100),
        ]


class TestForecast:
    def test_matches_dense_least_squares_with_missing_months(self, spark):
        rng = random.Random(7)
        months = [
            (year, month) for year in (2022, 2023, 2024) for month in range(1, 13)
        ][4:]
        revenue = {
            "Food": [rng.randrange(1, 900) for _ in months],
            "Late": [
                rng.randrange(1, 900) if t > 9 and t % 4 else 0
                for t in range(len(months))
            ],
        }
        rows = [
            make_sale("future", 10**6, day="2025-01-02"),
            make_sale("new", day="2025-01-02", category="New"),
        ]
        for category, series in revenue.items():
            for (year, month), amount in zip(months, series):
                rows += [
                    make_sale(
                        len(rows),
                        amount,
                        day=f"{year}-{month:02}-15",
                        category=category,
                    )
                ] * bool(amount)
        result = values(
            category_revenue_forecast(make_sales_df(spark, rows), date(2025, 1, 1))
        )

        design = np.array(
            [[t, *np.eye(12)[month - 1]] for t, (_, month) in enumerate(months)]
        )
        expected = []
        for category, series in revenue.items():
            coefficients = np.linalg.lstsq(design, np.array(series, float))[0]
            rmse = math.sqrt(((design @ coefficients - series) ** 2).mean())
            for month in range(1, 13):
                forecast = (
                    coefficients[0] * (len(months) + month - 1) + coefficients[month]
                )
                expected.append(
                    pytest.approx(
                        (category, f"2025-{month:02}", forecast, coefficients[0], rmse)
                    )
                )
        assert result == expected

    @pytest.mark.parametrize(
        ("first_day", "rows"), [("2023-01-31", 12), ("2023-02-01", 0)]
    )
    def test_requires_two_years_of_history(self, spark, first_day, rows):
        assert (
            category_revenue_forecast(
                make_sales_df(spark, [make_sale(1, day=first_day)]), date(2025, 1, 1)
            ).count()
            == rows
        )


def test_demand_fit_recovers_exact_power_law_and_returns_nulls_for_degenerate_data(
    spark,
):
    rows = [
        make_sale(f"a{price}", price, 64 // price, category="Exact")
        for price in (1, 2, 4, 8)
    ]
    rows += [make_sale(f"b{n}", 0.7, n, category="One price") for n in (1, 2, 3)]
    rows += [make_sale(f"c{n}", n, 3, category="One quantity") for n in (1, 2, 3)]
    assert values(price_demand_fit(make_sales_df(spark, rows))) == [
        pytest.approx(("Exact", 4, -1, math.log(64), 1)),
        ("One price", 3, None, None, None),
        pytest.approx(("One quantity", 3, 0, math.log(3), None)),
    ]
