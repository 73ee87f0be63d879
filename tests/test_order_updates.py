"""Tests for upserting synthetic order batches, including failures at commit time."""

import pytest

from martwright.cli import main
from martwright.jobs.order_updates import current_orders, upsert_order_batch
from martwright.sources import versioned
from martwright.sources.filesystem import publish_file, read_file
from martwright.sources.warehouse import Warehouse
from tests.support import rows_of, table, write_file

LARGE_ORDER_ID = 1 << 16


def deliver(spark, orders_table, batch_id, quantities):
    rows = [
        {"order_id": order_id, "quantity": quantity}
        for order_id, quantity in quantities.items()
    ]
    upsert_order_batch(orders_table, table(spark, "shop_orders", rows), batch_id)


def collect_quantities(orders):
    return rows_of(orders.select("order_id", "quantity"))


def test_failed_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("storage went away")

    orders_table = current_orders(spark, str(tmp_path / "orders"))
    deliver(spark, orders_table, 1, {1: 10, LARGE_ORDER_ID: 20})
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(versioned, "publish_file", fail_publish)
        deliver(spark, orders_table, 2, {1: 11, 2: 30, LARGE_ORDER_ID: 21})
    assert collect_quantities(orders_table.read()) == [(1, 10), (LARGE_ORDER_ID, 20)]

    deliver(spark, orders_table, 3, {1: 12})
    assert collect_quantities(orders_table.read()) == [(1, 12), (LARGE_ORDER_ID, 20)]
    deliver(spark, orders_table, 2, {1: 11, 2: 30, LARGE_ORDER_ID: 21})
    assert collect_quantities(orders_table.read()) == [
        (1, 12),
        (2, 30),
        (LARGE_ORDER_ID, 21),
    ]


def test_snapshot_is_isolated_from_next_upsert(spark, tmp_path):
    orders_table = current_orders(spark, str(tmp_path / "orders [all]"))
    deliver(spark, orders_table, 1, {})
    assert collect_quantities(orders_table.read()) == []
    deliver(spark, orders_table, 2, {None: 1})
    snapshot = orders_table.read()
    deliver(spark, orders_table, 3, {None: 2})
    assert (collect_quantities(snapshot), collect_quantities(orders_table.read())) == (
        [(None, 1)],
        [(None, 2)],
    )


def test_merge_orders_command_exports_only_current_rows(spark, tmp_path):
    table_dir = str(tmp_path / "orders")
    export_dir = str(tmp_path / "export")
    deliver(spark, current_orders(spark, table_dir), 1, {1: 10, 2: 20})
    update_path = write_file(tmp_path / "update.csv", "order_id,quantity\n1,11\n")
    main(
        [
            "merge-orders",
            update_path,
            table_dir,
            "--delivery",
            "2",
            "--save-in",
            export_dir,
        ],
        spark,
    )
    assert collect_quantities(Warehouse(spark, export_dir).read("current_orders")) == [
        (1, 11),
        (2, 20),
    ]


def test_publish_file_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "versions" / "1")
    publish_file(spark, path, b"first")
    with pytest.raises(FileExistsError):
        publish_file(spark, path, b"second")
    assert read_file(spark, path) == b"first"
