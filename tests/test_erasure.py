"""Test customer erasure against hand-computed expected tables. All people and records are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse.model.progress import Progress
from meterhouse.parallel import run_concurrently
from meterhouse.plans.layers.erasure import (
    FOLDERS_TO_PURGE,
    PENDING_IDS,
    erase_closed_accounts,
    erase_customers,
)
from meterhouse.plans.layers.refresh import build_layers
from meterhouse.plans.layers.staging import REJECTED_RECORDS
from meterhouse.plans.quality.validation import QUARANTINE, validate_staging
from meterhouse.sources.warehouse import MAIN_LAYERS, Warehouse
from tests.building import (
    device,
    create_dataframe,
    reading,
    room,
    stopped_before_publishing,
    write_source,
)
from tests.comparing import assert_rows_equal, assert_results_equal, collect_rows

NOON = "2026-01-01T12:00:00Z"


def customer(customer_id, status):
    return customer_id, "Sam", "Example", None, "Plus", "2024-01-01", status


def property_row(property_id, customer_id):
    return property_id, customer_id, "Home", "Flat", None, "Leeds", "LS1 1AA"


RETAINED_ROWS = {
    "stg_customers": [
        customer("C1", "Closed"),
        customer("C1", None),
        customer("C2", "closed"),
        customer(None, "Closed"),
    ],
    "stg_properties": [
        property_row("P1", "C1"),
        property_row("P1", "C1"),
        property_row("P2", None),
        property_row("P3", " gone-customer"),
    ],
    "stg_rooms": [room("R1", "P1", area="wide"), room("R2", None)],
    "stg_devices": [device("D1", "R1"), device(None, "R1"), device("gone-room", None)],
    "stg_invoices": [
        ("I1", "C1", None, None, "5", "Late"),
        ("I2", None, None, None, "5", "Late"),
    ],
    "stg_telemetry_readings": [
        reading("D1", NOON),
        reading("D1", NOON),
        reading(None, NOON),
    ],
    "stg_device_alert_logs": [("A1", "D1", NOON, "E1", "Info", None)],
}
ERASED_ROWS = {
    "stg_customers": [customer("gone-customer", "Closed")] * 2,
    "stg_properties": [
        property_row("gone-home", "gone-customer"),
        property_row("gone-home", "C1"),
        property_row(None, "gone-customer"),
    ],
    "stg_rooms": [
        room("gone-room", "gone-home", area="wide"),
        room("gone-room", "P1"),
        room(None, "gone-home"),
    ],
    "stg_devices": [
        device("gone-device", "gone-room"),
        device("gone-device", "R1"),
        device(None, "gone-room", "hub"),
    ],
    "stg_invoices": [("I1", "gone-customer", None, None, "5", "Late")],
    "stg_telemetry_readings": [
        reading("gone-device", NOON),
        reading("gone-device", "never"),
    ],
    "stg_device_alert_logs": [(None, "gone-device", NOON, "E1", "Info", None)],
}
MALFORMED_RECORDS = [
    'r1,gone-device,"2026',
    '{"device_id": "gone-device", "time',
    "r2,not-gone-device,,,,,",
]


def read_warehouse_tables(warehouse):
    names = warehouse.table_names(MAIN_LAYERS)
    tables = run_concurrently(
        warehouse.spark, [warehouse.read(name).toArrow for name in names]
    )
    return dict(zip(names, tables, strict=True))


@pytest.fixture(scope="module")
def erased(spark, tmp_path_factory):
    """Interrupt erasure after parent rows are deleted and rerun it. Return the warehouse, prior tables and report."""
    base_dir = tmp_path_factory.mktemp("erasure")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    source = write_source(
        base_dir / "source",
        **{name: RETAINED_ROWS[name] + ERASED_ROWS[name] for name in RETAINED_ROWS}
    )
    build_layers(spark, source, warehouse.root.path)
    validate_staging(spark, warehouse.root.path)
    warehouse.table(REJECTED_RECORDS).replace(
        create_dataframe(
            spark, "record string", [(record,) for record in MALFORMED_RECORDS]
        )
    )
    tables_before = read_warehouse_tables(warehouse)
    with stopped_before_publishing("core.telemetry_readings"):
        erase_closed_accounts(spark, warehouse.root.path)
    assert_rows_equal(
        warehouse.staged("customers").read(), RETAINED_ROWS["stg_customers"]
    )
    return warehouse, tables_before, erase_closed_accounts(spark, warehouse.root.path)


def test_every_layer_matches_rebuild_from_retained_rows(
    spark, erased, warehouse, tmp_path
):
    erased_warehouse, tables_before, report_df = erased
    build_layers(
        spark, write_source(tmp_path / "source", **RETAINED_ROWS), warehouse.root.path
    )
    tables_after = read_warehouse_tables(erased_warehouse)
    rebuilt_tables = read_warehouse_tables(warehouse)
    assert len(rebuilt_tables) == 21
    for name, expected in rebuilt_tables.items():
        assert_results_equal(tables_after[name], expected)
    assert_rows_equal(
        report_df,
        [
            (*name.split("."), len(tables_before[name]), len(table))
            for name, table in rebuilt_tables.items()
        ],
    )


def test_removes_only_erased_records_from_quarantine_tables(erased):
    warehouse, *_ = erased
    assert_rows_equal(
        warehouse.read(QUARANTINE).selectExpr("get_json_object(record, '$.room_id')"),
        [("R1",)],
    )
    assert_rows_equal(warehouse.read(REJECTED_RECORDS), [(MALFORMED_RECORDS[-1],)])


def test_purge_list_covers_every_file_containing_erased_rows(erased):
    warehouse, *_ = erased
    purge_dirs = {
        Path(folder) for _, folder in collect_rows(warehouse.read(FOLDERS_TO_PURGE))
    }
    assert Path(warehouse.facts().path_of(1)) in purge_dirs
    purge_dirs.add(Path(warehouse.table(PENDING_IDS).folder.path))
    for path in Path(warehouse.root.path).rglob("*.parquet"):
        if purge_dirs.isdisjoint(path.parents):
            values = {
                str(value)
                for row in collect_rows(pq.ParquetFile(path).read())
                for value in row
            }
            assert values.isdisjoint(
                {"gone-customer", "gone-home", "gone-device", *MALFORMED_RECORDS[:2]}
            ), path
    for table in map(warehouse.open, warehouse.table_names(MAIN_LAYERS)):
        assert purge_dirs.isdisjoint(
            Path(table.path_of(part.version)) for part in table.parts()
        )


def test_repeated_erasure_skips_table_writes_and_keeps_facts_incremental(spark, erased):
    warehouse, *_ = erased
    writes_before = {
        name: warehouse.open(name).writes()
        for name in warehouse.table_names(MAIN_LAYERS)
    }
    report_df = erase_customers(
        warehouse,
        create_dataframe(spark, "customer_id string", [("gone-customer",), (None,)]),
    )
    assert report_df.where("rows_before = rows_after").count() == 21
    assert writes_before == {
        name: warehouse.open(name).writes() for name in writes_before
    }
    assert Progress.of_readings(warehouse).descends_from(Progress.of_facts(warehouse))
