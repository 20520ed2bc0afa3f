import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import frame, make_sale, make_sales_df, values
from tillbook.operators import checks, columns, dedup, lookups, metrics
from tillbook.operators.constraints import check_contract
from tillbook.operators.joins import KeyedBatch, Lookup, lookup_join
from tillbook.operators.running import running_totals
from tillbook.session import setting
from tillbook.sources.sales_table import SALES_CONTRACT


class TestColumns:
    def test_normalizes_headers(self, spark):
        df = spark.range(1).select("id", "id").toDF("\ufeff Price Per Unit ", "ITEM")
        assert columns.normalize_columns(df).columns == ["price_per_unit", "item"]

    def test_rejects_colliding_headers(self, spark):
        with pytest.raises(ValueError, match="total_spent"):
            columns.normalize_columns(
                spark.range(1).select("id", "id").toDF("Total Spent", "total_spent")
            )

    def test_solve_product_imputes_only_when_one_value_is_null(self, spark):
        cases = [
            ((5.0, 3.0, None), (5, 3, 15)),
            ((5.0, None, 10.0), (5, 2, 10)),
            ((None, 4.0, 10.0), (2.5, 4, 10)),
            ((5.0, 2.0, 99.0), (5, 2, 99)),
            ((5.0, None, None), (5, None, None)),
            ((None, 0.0, 10.0), (None, 0, 10)),
            ((1e200, 1e200, None), (1e200, 1e200, None)),
        ]
        df = frame(
            spark,
            [(n, *inputs) for n, (inputs, _) in enumerate(cases)],
            "n int, a double, b double, c double",
        )
        imputed_df = columns.solve_product(df, "a", "b", "c")
        assert values(imputed_df) == [
            (n, *expected) for n, (_, expected) in enumerate(cases)
        ]
        assert values(columns.drop_unrecoverable(imputed_df, "abc"), "n") == [
            (0,),
            (1,),
            (2,),
            (3,),
        ]

    def test_quantities_round_half_to_even_and_do_not_overflow(self, spark):
        df = frame(spark, [(2.5,), (3.5,), (-0.4,), (1e30,)], "q double")
        assert values(columns.finalize_numbers(df, ["q"], [])) == [
            (0,),
            (2,),
            (4,),
            (None,),
        ]

    def test_excluding_labels_keeps_nulls(self, spark):
        df = frame(spark, [("Yes",), ("Unknown",), (None,)], "label string")
        assert values(columns.exclude_labels(df, "label", ["Unknown"])) == [
            ("Yes",),
            (None,),
        ]


class TestRepeats:
    ROWS = [
        (1, "a", None),
        (2, "a", "x"),
        (3, "a", None),
        (4, "a ", "y"),
        (5, None, "p"),
        (6, None, "q"),
    ]

    @pytest.fixture
    def df(self, spark):
        return frame(spark, self.ROWS, "n long, key string, value string")

    def test_counts_exact_duplicates_with_null_safe_equality(self, df):
        assert values(dedup.dedup_rows(df, "n"), "n", "copies") == [
            (1, 2),
            (2, 1),
            (4, 1),
            (5, 1),
            (6, 1),
        ]

    def test_dedup_by_key_keeps_first_row_even_if_incomplete(self, df):
        deduped_df = dedup.dedup_by_key(df, ["key"], "n")
        assert values(deduped_df) == [(1, "a", None), (4, "a ", "y"), (5, None, "p")]
        assert values(dedup.dedup_by_key(deduped_df, ["key"], "n")) == values(
            deduped_df
        )

    def test_flags_all_rows_with_duplicate_keys(self, df, either_join):
        flagged_df = dedup.flag_duplicate_keys(df, "key", "shared")
        assert values(flagged_df, "n", "shared") == [
            (1, True),
            (2, True),
            (3, True),
            (4, False),
            (5, False),
            (6, False),
        ]

    def test_filter_unique_keys_drops_duplicate_and_null_keys(self, df):
        assert values(dedup.filter_unique_keys(df, "key")) == [(4, "a ", "y")]


class TestJoins:
    def test_lookup_join_returns_each_row_once_with_matching_value(
        self, spark, either_join
    ):
        keys = ["hot"] * 200 + [None] * 100 + [f"k{n % 150}" for n in range(300)]
        value_by_key = {"hot": 0, **{f"k{n}": n for n in range(100)}}
        lookup = Lookup.measured(
            frame(spark, [*value_by_key.items(), (None, -1)], "key string, value int"),
            ["key"],
        )
        joined_df = lookup_join(
            frame(spark, enumerate(keys), "n int, key string"), lookup
        )
        assert values(joined_df, "n", "value") == [
            (n, value_by_key.get(key)) for n, key in enumerate(keys)
        ]

    def test_rejects_mismatched_join_key_types(self, spark):
        with pytest.raises(TypeError, match="same types"):
            lookup_join(
                spark.range(1),
                Lookup(spark.range(1).selectExpr("int(id) AS id"), ["id"]),
            )

    def test_keyed_batch_splits_matched_and_unmatched_rows(self, spark, either_join):
        target_df = spark.range(95, 100).selectExpr("id", "-id AS value")
        batch = KeyedBatch(spark.range(97, 103, 2), "id")
        assert values(batch.matches_in(target_df), "id") == [(97,), (99,)]
        assert values(batch.others_in(target_df), "id") == [(95,), (96,), (98,)]
        assert values(batch.beside(target_df)) == [(97, -97), (99, -99), (101, None)]
        assert values(batch.absent_from(target_df)) == [(101,)]

    def test_nearly_equal_prices_share_join_key(self, spark, either_join):
        rows = [
            (1, 0.1, "first"),
            (2, 0.3 / 3, "second"),
            (3, 0.10001, None),
            (4, 0.1001, None),
            (5, None, None),
        ]
        df = frame(spark, rows, "n int, price double, item string")
        lookup_df = lookups.build_lookup(df, ["price"], "item", "n")
        assert values(lookup_df) == [(0.1, "first", 1, 2)]
        filled_df = lookups.fill_by_composite_key(
            df, Lookup.measured(lookup_df, ["price"]), "item"
        )
        assert values(filled_df) == [*rows[:2], (3, 0.10001, "first"), *rows[3:]]


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randrange(-5, 20))
        for n in range(600)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        df = frame(spark, rows, "team string, n int, points int")
        result = values(
            running_totals(df, ["team"], [desc("n")], {"points": col("points")}).drop(
                "team", "points"
            )
        )
    assert result == [
        (
            n,
            sum(p for t, m, p in rows if t == team and m >= n),
            sum(p for t, _, p in rows if t == team),
        )
        for team, n, _ in rows
    ]


class TestMetrics:
    @pytest.mark.parametrize("few_groups", [True, False])
    def test_share_of_total_returns_percentages(self, spark, few_groups):
        df = frame(spark, [("a", 1), ("b", 3)], "key string, n long")
        assert values(
            metrics.share_of_total(df, "n", "pct", few_groups=few_groups)
        ) == [("a", 1, 25), ("b", 3, 75)]

    def test_period_growth_handles_missing_periods_and_zero_baseline(self, spark):
        df = frame(spark, [(2020, 0), (2021, 100), (2023, 150)], "year int, n long")
        assert values(metrics.period_growth(df, "year", "n")) == [
            (2020, 0, None, None),
            (2021, 100, 2020, None),
            (2023, 150, 2021, 50),
        ]

    @pytest.mark.parametrize(
        ("last", "grain", "before", "kept"),
        [
            (date(2024, 12, 31), "year", None, 3),
            (date(2024, 12, 30), "year", None, 1),
            (date(2024, 12, 30), "month", None, 2),
            (date(2024, 12, 31), "year", date(2024, 7, 1), 1),
        ],
    )
    def test_drops_only_incomplete_final_period(self, spark, last, grain, before, kept):
        df = frame(
            spark, [(date(2023, 12, 15),), (date(2024, 6, 1),), (last,)], "day date"
        )
        assert metrics.filter_complete_periods(df, "day", grain, before).count() == kept


class TestChecks:
    def test_null_condition_counts_as_violation(self, spark):
        df = frame(spark, [(1,), (-2,), (None,), (20,)], "n int")
        rules = {"small": col("n") < 10, "positive": col("n") > 0}
        assert values(checks.check_rules(df, rules)) == [
            ("positive", 4, 2),
            ("small", 4, 2),
        ]
        validation_result = checks.validate_rows(df, rules)
        assert values(validation_result.passed) == [(1,)]
        assert values(validation_result.failed) == [
            (-2, "positive"),
            (20, "small"),
            (None, "positive,small"),
        ]

    def test_raise_on_findings_includes_violations_in_error_message(self, spark):
        keys_df = frame(spark, [("a",), ("a",), ("b",), (None,)], "key string")
        assert values(checks.check_unique(keys_df, ["key"])) == [("a", 2), (None, 1)]
        checks.raise_on_findings(
            checks.check_unique(keys_df.filter("key = 'b'"), ["key"]), "bad keys"
        )
        with pytest.raises(checks.DataQualityError, match="bad keys.*'a'"):
            checks.raise_on_findings(checks.check_unique(keys_df, ["key"]), "bad keys")

    @pytest.mark.parametrize(
        ("target", "reconciled"),
        [([0.2, 0.1], True), ([0.1, 0.21], False), ([0.3], False), ([], False)],
    )
    def test_reconciliation_requires_matching_row_count_and_revenue(
        self, spark, target, reconciled
    ):
        source_df, target_df = (
            frame(spark, [(total,) for total in totals], "total double")
            for totals in ([0.1, 0.2], target)
        )
        assert (
            checks.reconcile_load(source_df, target_df, "total").first().reconciled
            is reconciled
        )

    def test_missing_value_violates_only_required_rule(self, spark):
        rows = [
            make_sale(1),
            make_sale("N/A"),
            make_sale("N/A", discount_applied=""),
            make_sale(2, discount_applied="yes"),
            make_sale(2, total_spent=None),
            make_sale(3, price_per_unit=float("nan")),
            make_sale(4, quantity=0),
        ]
        violation_counts = Counter(
            dict(
                values(
                    check_contract(make_sales_df(spark, rows), SALES_CONTRACT),
                    "rule",
                    "violations",
                )
            )
        )
        assert violation_counts == {
            "required:transaction_id": 2,
            "required:discount_applied": 1,
            "required:total_spent": 1,
            "required:price_per_unit": 1,
            "allowed:discount_applied": 1,
            "unique:transaction_id": 2,
            "positive:quantity": 1,
            "positive:total_spent": 1,
        }

    def test_check_contract_raises_on_schema_mismatch(self, spark):
        invalid_df = (
            make_sales_df(spark, []).drop("item").withColumn("quantity", lit(1.0))
        )
        with pytest.raises(
            checks.DataQualityError,
            match="item is absent.*quantity is double, not bigint",
        ):
            check_contract(invalid_df, SALES_CONTRACT)
