"""Test landing file ingestion against Python's CSV and JSON parsers. Corrupted files are synthetic."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meterhouse.definitions import build_definition_query
from meterhouse.errors import MissingInputError, RejectedDataError
from meterhouse.plans.layers import staging
from meterhouse.plans.layers.migration import carry_extra_columns
from meterhouse.plans.layers.refresh import refresh_warehouse
from meterhouse.plans.quality.deliveries import landing_schema_drift
from meterhouse.schemas import TABLE_COLUMNS, READINGS, staged_name
from meterhouse.sources import listing
from meterhouse.sources.landing import MANIFEST
from tests import plain
from tests.building import write_files, write_source
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    collect_rows,
    run_sql,
)

TABLE_BY_FILE_NAME = {file_name: table for table, file_name in MANIFEST.items()}

EDGE_CASE_FILES = [
    (
        "rooms.csv",
        '\ufeff\r\nroom_name,"room_id", extra\r\n"a ""b"",\r\n\r\nc",007,"NA"\r\n\r\n5" pipe\r\n""\r\n',
    ),
    ("rooms.csv", 'room_id,room_name\nR1,"' + 'long ""text"", ' * 8000 + '"'),
    ("rooms.csv", "room_id,room_id\nR1,R2\n"),
    ("rooms.csv", "room_id\nR1,\n"),
    ("rooms.csv", 'room_id\nR1\n"R2""\n'),
    ("rooms.csv", "\ufeff\n"),
    ("rooms.csv", ""),
    ("Rooms.CSV", "room_id\nR1\n"),
    (
        "telemetry_readings.json",
        '[{"metric_value": 1.50, "Device_id": "D1", "reading_id": null}, {}, {"x": [{}]}]',
    ),
    (
        "telemetry_readings.json",
        '[{"reading_id": "first", "reading_id": "l\\u00e4st", "metric_value": false}]',
    ),
    ("telemetry_readings.json", '[{"reading_id": "whole"}, {"reading_id": "cut'),
    ("telemetry_readings.json", '[{"reading_id": "r"}] []'),
    ("telemetry_readings.json", '{"reading_id": "r"}'),
    (
        "telemetry_readings.json",
        '[{"metric\\u005fvalue": 1.50, "version": 2.0, "": [1.50, 1e3]}, {"a.b%": null}]',
    ),
    (
        "device_alert_logs.json",
        f'[{{"{"k" * 60_000}": 1, "error_code": {"9" * 1200}}}]',
    ),
    ("device_alert_logs.json", "[]"),
    ("device_alert_logs.json", "[{}]"),
]


def read_reference_records(file_name, content):
    """Return the column names and expected staged records of a file in the manifest, or None if parsing fails."""
    if file_name.endswith(".csv"):
        return plain.parse_csv_file(content)
    items = plain.parse_json_file(content)
    if items is None:
        return None
    columns = TABLE_COLUMNS[TABLE_BY_FILE_NAME[file_name]]
    records = [{name: str(item.get(name)) for name in columns} for item in items]
    return {key for item in items for key in item}, records


@pytest.fixture(scope="module")
def files(sample_data):
    rng = random.Random(5)
    tokens = ["a", "b", " c", ",", ",", '"', '"', '""', "\n", "\r\n", "NA"]
    fuzzed_files = [
        (
            "devices.csv",
            "x,y,z\n" * rng.randint(0, 1) + "".join(rng.choices(tokens, k=9)),
        )
        for _ in range(600)
    ]
    synthetic_files = [
        (-index, f"odd{index}", *file)
        for index, file in enumerate(EDGE_CASE_FILES + fuzzed_files, 1)
    ]
    return (
        collect_rows(pq.read_table(sample_data / "sf0.01" / "landing_files.parquet"))
        + synthetic_files
    )


@pytest.fixture(scope="module")
def readable(files):
    parsed_files = [
        (*file[:3], read_reference_records(*file[2:]))
        for file in files
        if file[2] in TABLE_BY_FILE_NAME
    ]
    return [(*file[:3], *file[3]) for file in parsed_files if file[3]]


@pytest.fixture(scope="module")
def staged(readable):
    tables = {staged_name(table): [] for table in TABLE_COLUMNS}
    for _, _, name, _, records in readable:
        tables[staged_name(TABLE_BY_FILE_NAME[name])] += [
            tuple(map(record.get, TABLE_COLUMNS[TABLE_BY_FILE_NAME[name]]))
            for record in records
        ]
    return tables


@pytest.fixture(scope="module")
def source(files, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("landing"), landing_files=files)


def test_staged_csv_fields_match_reference(spark, source, readable):
    expected = [
        (
            file_id,
            staged_name(TABLE_BY_FILE_NAME[name]),
            record_number,
            column,
            record.get(column),
        )
        for file_id, _, name, header, records in readable
        for record_number, record in enumerate(records, 1)
        for column in header
        if name.endswith(".csv")
    ]
    assert_rows_equal(staging.stage_csv_records(spark, source), expected)


def test_staged_json_readings_match_reference(
    spark, source, readable, staged, warehouse
):
    expected = [
        (file_id, record_number, *record.values())
        for file_id, _, name, _, records in readable
        for record_number, record in enumerate(records, 1)
        if name == MANIFEST[READINGS]
    ]
    assert_rows_equal(
        staging.stage_json_readings(spark, source, warehouse.root.path), expected
    )
    assert_rows_equal(
        warehouse.staged(READINGS).read(), staged["stg_telemetry_readings"]
    )


def test_schema_drift_reports_extra_and_missing_columns(spark, source, readable):
    expected = [
        (file_id, folder, name, column, "extra" if column in header else "missing")
        for file_id, folder, name, header, records in readable
        for column in set(header) ^ set(TABLE_COLUMNS[TABLE_BY_FILE_NAME[name]])
        if records or name.endswith(".csv")
    ]
    assert_rows_equal(landing_schema_drift(spark, source), expected)


def test_ingest_reports_every_file_and_stages_readable_files(
    spark, source, files, readable, staged, warehouse
):
    outcomes = {
        (folder, name): ("missing", 0)
        for _, folder, _, _ in files
        for name in TABLE_BY_FILE_NAME
    }
    outcomes |= {
        (folder, name): ("unreadable", 0)
        for _, folder, name, _ in files
        if name in TABLE_BY_FILE_NAME
    }
    outcomes |= {
        (folder, name): ("loaded", len(records))
        for _, folder, name, _, records in readable
    }
    expected = [
        (folder, staged_name(TABLE_BY_FILE_NAME[name]), *outcome)
        for (folder, name), outcome in outcomes.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            staging.ingest_raw_files(spark, source, warehouse.root.path), expected
        )
    for name, rows in staged.items():
        assert_rows_equal(warehouse.read(f"staging.{name}"), rows)


def test_refresh_builds_facts_from_landing_files(spark, source, staged, tmp_path):
    expected = run_sql(
        write_source(tmp_path, **staged),
        build_definition_query("fact_telemetry_hourly"),
    )
    assert expected.num_rows > 0
    assert_results_equal(refresh_warehouse(spark, source), expected)


def test_extra_columns_propagate_to_core_only_on_request(
    spark, source, files, readable, staged, warehouse
):
    content_by_file_id = {file[0]: file[3] for file in files}
    extra_columns = defaultdict(set)
    expected_counts = Counter()
    for _, _, name, header, _ in readable:
        extra_columns[name] |= set(header) - set(
            TABLE_COLUMNS[TABLE_BY_FILE_NAME[name]]
        )
    for file_id, _, name, header, records in readable:
        table = TABLE_BY_FILE_NAME[name]
        is_json = name.endswith(".json")
        for record, raw_record in zip(
            records,
            plain.parse_json_file(content_by_file_id[file_id]) if is_json else records,
            strict=True,
        ):
            for column in extra_columns[name]:
                value = (
                    str(raw_record.get(column))
                    if is_json and column in header
                    else raw_record.get(column)
                )
                expected_counts[
                    table, column, record.get(TABLE_COLUMNS[table][0]), value
                ] += 1
    assert_rows_equal(
        carry_extra_columns(spark, source, warehouse.root.path),
        [(*row, count) for row, count in expected_counts.items()],
    )
    assert {"%44evice_id", "x", "version%", "%", "a%2eb%25"} < set(
        warehouse.core(READINGS).read().columns
    )
    assert_rows_equal(
        warehouse.staged(READINGS).read().select(*TABLE_COLUMNS[READINGS]),
        staged["stg_telemetry_readings"],
    )


def test_ingest_from_folders_of_raw_files(spark, warehouse, tmp_path):
    files = {
        "site 1+%/rooms.csv": b"room_id\r\nR1\r\n",
        "site 1+%/devices.csv": b"",
        "deep/er/rooms.csv": b"room_id\nR\xff\n",
        "_b/rooms.csv": b"room_id\nR2",
        "_b/.c/rooms.csv": b"room_id\nR3",
        "deep/er/notes.txt": b"ignored",
    }
    staging.ingest_raw_files(
        spark, write_files(tmp_path / "in", files), warehouse.root.path
    )
    assert_rows_equal(
        warehouse.read(staging.DELIVERY_LOG).where("status != 'missing'"),
        [
            (f"{tmp_path}/in/site 1+%", "stg_rooms", "loaded", 1, None),
            (f"{tmp_path}/in/site 1+%", "stg_devices", "unreadable", 0, "no header"),
            (f"{tmp_path}/in/_b", "stg_rooms", "loaded", 1, None),
            (f"{tmp_path}/in/_b/.c", "stg_rooms", "loaded", 1, None),
            (f"{tmp_path}/in/deep/er", "stg_rooms", "unreadable", 0, "not UTF-8 text"),
        ],
    )


def test_missing_file_preserves_its_table_and_strict_failure_preserves_all(
    spark, warehouse, tmp_path
):
    def ingest(batch_name, files, **options):
        staging.ingest_raw_files(
            spark,
            write_files(tmp_path / batch_name, files),
            warehouse.root.path,
            **options,
        )

    def get_staged_ids():
        return [
            row[0]
            for table in ("rooms", "devices")
            for row in collect_rows(warehouse.staged(table).read())
        ]

    ingest("first", {"rooms.csv": b"room_id\nR1", "devices.csv": b"device_id\nD1"})
    ingest("second", {"rooms.csv": b"room_id\n \t\nR2"})
    assert get_staged_ids() == ["R2", "D1"]
    with pytest.raises(RejectedDataError):
        ingest(
            "third",
            {"rooms.csv": b"room_id\nR3", "devices.csv": b'device_id\n"D'},
            strict=True,
        )
    assert get_staged_ids() == ["R2", "D1"]
    assert_rows_equal(
        warehouse.read(staging.DELIVERY_LOG).select("reason").dropna(),
        [("unclosed quote",)],
    )


def test_oversized_file_raises_error_suggesting_bulk_loader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "MAX_FILE_BYTES", 5)
    with pytest.raises(RejectedDataError, match="ingest_exports"):
        staging.ingest_raw_files(
            spark, write_files(tmp_path, {"rooms.csv": b"room_id\nR1"})
        )


def test_missing_source_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        staging.ingest_raw_files(spark, str(tmp_path / "nowhere"))
