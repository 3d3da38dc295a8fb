"""Tests for incremental loads of snapshots, current tables and ledgers, including failures and late-arriving data."""

import pytest

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.plans.feeds import current, snapshots
from hearthgrid.plans.feeds.current import CURRENT, FIRST_SEEN, load_current
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.feeds.snapshots import (
    REJECTED,
    SNAPSHOTS,
    RejectedRecordError,
    write_snapshots,
)
from hearthgrid.plans.feeds.validation import REFUSED, quarantine_reasons
from hearthgrid.plans.history.ledgers import (
    get_load_revisions,
    merge_price_history,
    upsert_master,
)
from hearthgrid.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import make_dataframe, append_table_file, march, rental, sale

# Loads run on the 1st, 2nd, 4th and 5th. Rental 2 is missing on the 2nd; rental 3 has conflicting rows on the 4th.
RENTALS = [
    rental(listing_id, day)
    for listing_id in (1, 2, 3)
    for day in (1, 2, 4, 5)
    if (listing_id, day) != (2, 2)
]
RENTALS += [rental(3, 4, price="1")]


def read_first_seen_days(warehouse: Warehouse) -> dict[str, int]:
    return {
        row.rental_id: row.first_seen_dt.day
        for row in warehouse.read(CURRENT).collect()
    }


def test_processed_days_are_skipped_unless_forced(spark, warehouse):
    initial_records = [sale(1, 1), sale(2, 2, property_type="Vacant Land")]
    full_df = make_dataframe(
        spark, SALE.table, [*initial_records, sale(3, 1), sale(4, 2), sale(5, 3)]
    )

    assert write_snapshots(
        warehouse, SALE, make_dataframe(spark, SALE.table, initial_records)
    ) == [march(1), march(2)]
    restarted = Warehouse(spark, warehouse.root)
    assert write_snapshots(restarted, SALE, full_df) == [march(3)]
    assert write_snapshots(restarted, SALE, full_df) == []
    assert {row.mls_id for row in restarted.read(SNAPSHOTS).collect()} == {1, 5}
    assert write_snapshots(restarted, SALE, full_df, [march(2)], force=True) == [
        march(2)
    ]
    assert {row.mls_id for row in restarted.read(SNAPSHOTS).collect()} == {1, 4, 5}


def test_malformed_records_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    raw_df = make_dataframe(
        spark,
        SALE.table,
        [sale(1), sale(2, sizeinterior="large", priceunformattedvalue="ask")],
    )

    with pytest.raises(RejectedRecordError, match="bad_price"):
        write_snapshots(warehouse, SALE, raw_df, strict=True)
    assert not Warehouse(spark, warehouse.root).days(SNAPSHOTS)

    write_snapshots(warehouse, SALE, raw_df)
    (record,) = warehouse.read(REJECTED).collect()
    assert (record.building.sizeinterior, record.reasons) == (
        "large",
        "bad_sq_feet_in,bad_price",
    )


def test_failed_backfill_keeps_committed_days(spark, warehouse, monkeypatch):
    monkeypatch.setattr(snapshots, "DAYS_PER_COMMIT", 2)
    raw_df = make_dataframe(
        spark, SALE.table, [sale(1, 1), sale(1, 2), sale(1, 3, sizeinterior="large")]
    )

    with pytest.raises(RejectedRecordError):
        write_snapshots(warehouse, SALE, raw_df, strict=True)

    assert write_snapshots(Warehouse(spark, warehouse.root), SALE, raw_df) == [march(3)]


def test_sale_load_overwrites_table_and_quarantines_conflicts(spark, warehouse):
    records = [sale(1, 1), sale(2, 1), sale(2, 2), sale(2, 2, bedrooms="1"), sale(3, 2)]
    write_snapshots(warehouse, SALE, make_dataframe(spark, SALE.table, records))

    assert load_current(warehouse, SALE, march(1)) == 2
    assert load_current(warehouse, SALE) == 1

    assert [row.mls_id for row in warehouse.read(CURRENT).collect()] == [3]
    quarantined = {
        (row.bedrooms, row.reasons) for row in warehouse.read(REFUSED).collect()
    }
    assert quarantined == {(1, "duplicate_id"), (4, "duplicate_id")}
    with pytest.raises(LookupError):
        load_current(warehouse, SALE, march(3))


def test_quarantined_rows_are_counted_per_reason(spark, tables):
    sales = [
        sale(1, sizeinterior="large", bathroomtotal="x"),
        sale(2, sizeinterior="large"),
        sale(None, 9),
        sale(3),
    ]
    rentals = [rental(1), rental(1, price="1", smoking="x" * 21), rental(2), rental(2)]

    counts_df = quarantine_reasons(
        spark, tables(sale_listings=sales, rental_listings=rentals)
    )

    assert_same_rows(
        counts_df.collect(),
        [
            ("sale", march(10), "rejected", "bad_sq_feet_in", 2, 1),
            ("sale", march(10), "rejected", "bad_bathrooms", 1, 0),
            ("sale", march(9), "refused", "null_id", 1, 1),
            ("rental", march(10), "refused", "duplicate_id", 2, 1),
            ("rental", march(10), "refused", "too_long", 1, 0),
        ],
    )


def test_first_seen_dates_carry_forward_and_are_recomputed_after_backfill(
    spark, warehouse, monkeypatch
):
    write_snapshots(warehouse, RENTAL, make_dataframe(spark, RENTAL.table, RENTALS))
    for day in (1, 2, 4):
        load_current(warehouse, RENTAL, march(day))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(current, "quarantine_refused", lambda *_: 1 / 0)
        load_current(warehouse, RENTAL)
    assert read_first_seen_days(Warehouse(spark, warehouse.root)) == {
        "1_0": 1,
        "2_0": 4,
    }

    for _ in range(2):
        load_current(warehouse, RENTAL)
        assert read_first_seen_days(warehouse) == {"1_0": 1, "2_0": 4, "3_0": 5}

    original_partition = warehouse.days(FIRST_SEEN)[march(1)]
    write_snapshots(
        warehouse,
        RENTAL,
        make_dataframe(spark, RENTAL.table, [*RENTALS, rental(2, 2)]),
        [march(2)],
        force=True,
    )
    load_current(warehouse, RENTAL)
    assert read_first_seen_days(warehouse) == {"1_0": 1, "2_0": 1, "3_0": 5}
    assert warehouse.days(FIRST_SEEN)[march(1)] == original_partition


@pytest.fixture
def repriced(tables) -> str:
    prices = {
        1: ["5", "5", "4", "4"],
        2: ["5", "gone", "5", "5"],
        3: [None, None, "5", None],
        4: ["gone", "5", "5", "gone"],
    }
    days = (1, 2, 4, 5)
    rows = [
        sale(mls_id, day, priceunformattedvalue=price)
        for mls_id in prices
        for day, price in zip(days, prices[mls_id])
    ]
    return tables(sale_listings=rows)


def test_price_history_and_master_merge_late_arriving_day_and_page(
    spark, warehouse, tables
):
    def append_and_merge(*records: tuple) -> tuple[list, list]:
        append_table_file(
            data_dir,
            SALE.table,
            [
                sale(mls_id, day, priceunformattedvalue=price)
                for mls_id, day, price in records
            ],
        )
        sales = Listings(spark, data_dir, SALE)
        merge_args = (
            Warehouse(spark, warehouse.root),
            sales.accepted(),
            get_load_revisions(sales.raw),
        )
        history = merge_price_history(*merge_args).selectExpr(
            "mls_id", "day(valid_from)", "day(valid_to)", "price"
        )
        master = upsert_master(*merge_args).select(
            "mls_id", "days_seen", "lowest_price", "is_active"
        )
        return sorted(history.collect()), sorted(master.collect())

    data_dir = tables()
    append_and_merge((1, 1, "5"), (1, 3, "5"), (2, 1, "7"), (2, 3, "7"))

    history, master = append_and_merge((1, 2, "4"))
    assert history == [
        (1, 1, 2, 5),
        (1, 2, 3, 4),
        (1, 3, None, 5),
        (2, 1, 2, 7),
        (2, 3, None, 7),
    ]
    assert master == [(1, 3, 4, True), (2, 2, 7, True)]

    # The late page fills listing 2's gap, adds listing 3 and conflicts with listing 1, invalidating it for that day.
    history, master = append_and_merge((2, 2, "7"), (3, 2, "9"), (1, 2, "6"))
    assert history == [(1, 1, 2, 5), (1, 3, None, 5), (2, 1, None, 7), (3, 2, 3, 9)]
    assert master == [(1, 2, 5, True), (2, 3, 7, True), (3, 1, 9, False)]
