import random
from datetime import datetime
from itertools import groupby, zip_longest

from tests.support import (
    get_file_mtimes,
    frame,
    make_message,
    make_message_df,
    make_sale,
    make_sales_df,
    values,
)
from tillbook.operators.versions import number_versions
from tillbook.plans.history import SaleHistory
from tillbook.session import setting


def noon(day: int) -> datetime:
    return datetime(2024, 4, day, 12)


def test_version_numbers_continue_across_partitions_of_skewed_key(spark):
    rng = random.Random(0)
    rows = [
        (
            "hot" if n % 5 else f"k{n % 35}",
            n,
            n // 150 % 2 or rng.randrange(10) // 9,
            -n,
        )
        for n in range(900)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        change_points = [
            next(group)[1] for _, group in groupby(key_rows, lambda row: row[2])
        ]
        intervals = enumerate(zip_longest(change_points, change_points[1:]), 1)
        expected += [
            (key, n, version, next_n and -next_n) for version, (n, next_n) in intervals
        ]
    df = frame(spark, rows, "k string, n int, s int, t int")
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", 24
    ):
        assert (
            values(
                number_versions(df, "k", "n", ["s"], "t"), "k", "n", "version", "next_t"
            )
            == expected
        )


def test_late_arriving_message_creates_version_for_previously_skipped_message(
    spark, tmp_path
):
    unchanged, changed, reverted = (
        make_message(n, "a", quantity=q, sent=f"2024-04-0{n}")
        for n, q in [(1, 1), (2, 2), (3, 1)]
    )
    history = SaleHistory(spark, tmp_path)
    history.start_from(make_sales_df(spark, [make_sale("a"), make_sale("b")]))
    history.apply(
        make_message_df(
            spark, [unchanged, reverted, reverted, make_message(4, "a", item="N/A")]
        )
    )
    assert history.versions.read().count() == 2

    late_df = make_message_df(spark, [changed, make_message(5, "c", sent="2024-04-05")])
    history.apply(late_df)
    assert values(
        history.versions.read(),
        "transaction_id",
        "version",
        "quantity",
        "valid_from",
        "valid_to",
    ) == [
        ("a", 1, 1, None, noon(2)),
        ("a", 2, 2, noon(2), noon(3)),
        ("a", 3, 1, noon(3), None),
        ("b", 1, 1, None, None),
        ("c", 1, 1, noon(5), None),
    ]
    assert values(history.sales_as_of(noon(2))) == [
        tuple(row.values()) for row in (make_sale("a", quantity=2), make_sale("b"))
    ]
    assert values(history.quarantine.read(), "message_id", "reasons") == [
        (4, "required_text")
    ]

    mtimes_before_replay = get_file_mtimes(tmp_path)
    history.apply(late_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
