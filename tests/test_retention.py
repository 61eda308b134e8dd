from datetime import date, datetime

import pytest

from reelworks.operators import retention
from reelworks.plans.retention import ReferentialIntegrityError, erase_dormant_accounts
from reelworks.plans.retention_sql import DORMANT_USERS, ERASED_ACCOUNTS
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows
from tests.samples import create_df

EXPIRED_TIMESTAMP = datetime(2023, 9, 30, 23, 59, 59)


@pytest.fixture
def accounts(export):
    def make_subscriber(user_id: str, card_ids: str, device_ids: str) -> dict:
        nested_fields = {
            "cards": [{"card_id": card_id} for card_id in card_ids],
            "devices": [{"device_id": device_id} for device_id in device_ids],
        }
        return {"user_id": user_id, "default_card_id": "a"} | nested_fields

    due_subscriber = make_subscriber("due", "b", "") | {
        "due_on": date(2023, 10, 1),
        "default_card_id": "c",
    }
    export.add(
        "subscribers",
        make_subscriber("gone", "aabcd", "xy"),
        make_subscriber("never", "a", ""),
        due_subscriber,
    )
    export.add(
        "payments", *[{"user_id": "gone", "paid_on": EXPIRED_TIMESTAMP.date()}] * 2
    )
    export.add("payments", {"user_id": "stranger", "card_id": "d"})
    export.add("reviews", {"user_id": "gone"}, {"user_id": "due"})
    connection_key = {"device_id": "x", "conn_ts": EXPIRED_TIMESTAMP}
    export.add(
        "connections",
        connection_key | {"user_id": "gone"},
        {"device_id": "y", "user_id": "stranger"},
    )
    export.add("viewings", connection_key, connection_key, {"device_id": "x"})
    return export


def test_erasure_deletes_only_dormant_accounts_and_is_idempotent(
    spark, data, output, checked_writes
):
    assert_matches_sql(
        erase_dormant_accounts(spark, data, output), data, ERASED_ACCOUNTS
    )
    warehouse = Warehouse(spark, data, output)
    for table_name in ("payments", "reviews", "connections"):
        assert_matches_sql(
            warehouse[table_name],
            data,
            f"SELECT DISTINCT * FROM {table_name} WHERE user_id NOT IN ({DORMANT_USERS})",
        )
    dormant_join_clause = f"(FROM connections WHERE user_id IN ({DORMANT_USERS})) USING (conn_ts, device_id)"
    assert_matches_sql(
        warehouse["viewings"],
        data,
        f"SELECT DISTINCT * FROM viewings ANTI JOIN {dormant_join_clause}",
    )

    assert_matches_sql(
        erase_dormant_accounts(spark, data, output), data, ERASED_ACCOUNTS
    )
    assert Warehouse(spark, data, output).folders("viewings") == warehouse.folders(
        "viewings"
    )


def test_shared_cards_and_devices_are_retained_while_referenced(
    spark, accounts, output
):
    with Warehouse(spark, accounts.path, output).commit() as commit:
        commit.replace(
            "recommendations", create_df("user_id string", ("gone",), ("due",))
        )
    erased_df = erase_dormant_accounts(spark, accounts.path, output)
    assert rows(erased_df) == [("gone", 1, 1, 1, 1, 1, 1), ("never", 0, 0, 0, 0, 1, 0)]
    warehouse = Warehouse(spark, accounts.path, output)
    assert rows(warehouse["cards"], "card_id") == [("b",), ("c",), ("d",)]
    assert rows(warehouse["devices"], "device_id") == [("y",)]
    for table_name in ("subscribers", "card_holders", "recommendations"):
        assert rows(warehouse[table_name], "user_id") == [("due",)]
    assert warehouse["viewings"].count() == 1

    assert rows(erase_dormant_accounts(spark, accounts.path, output, "2023-10-02")) == [
        ("due", 0, 1, 0, 0, 1, 0)
    ]
    assert Warehouse(spark, accounts.path, output)["payments_due"].count() == 0


def test_erasure_violating_referential_integrity_is_not_committed(
    spark, accounts, output, monkeypatch
):
    original_erasure_marks = retention.erasure_marks
    invalid_marks = {"cards": create_df("card_id string", ("a",), ("d",))}
    monkeypatch.setattr(
        retention,
        "erasure_marks",
        lambda *args: original_erasure_marks(*args) | invalid_marks,
    )
    with pytest.raises(ReferentialIntegrityError, match="^payments.card_id$"):
        erase_dormant_accounts(spark, accounts.path, output)
    assert "subscribers" not in Warehouse(spark, accounts.path, output)
