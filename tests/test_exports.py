"""Test bulk export ingestion against a character-by-character reference parser. Corrupted files are synthetic."""

import gzip
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meterhouse.errors import RejectedDataError
from meterhouse.functions.csv_text import MISSING_VALUE_TOKENS
from meterhouse.functions.dates import DateFormat
from meterhouse.plans.layers import staging
from meterhouse.plans.layers.core import PARSE_ERROR_COUNTS
from meterhouse.plans.layers.migration import migrate_legacy_exports
from meterhouse.schemas import TABLE_COLUMNS, READINGS, staged_name
from meterhouse.sources.exports import (
    cast_columns_to_string,
    read_csv_export,
    read_json_export,
)
from tests import plain
from tests.building import write_files, create_dataframe, settings, write_source
from tests.comparing import assert_rows_equal, at, collect_rows


def parse_csv_record(lines, start_index):
    """Parse the CSV record at `start_index`. Return its fields (None if truncated) and the next line index."""
    fields, state, is_multiline = [""], "start", False
    for line_index in range(start_index, len(lines)):
        for character in lines[line_index]:
            if state == "quoted":
                state = "closed" if character == '"' else state
                fields[-1] += character * (character != '"')
            elif character == '"' and state != "plain":
                fields[-1] += character * (state == "closed")
                state = "quoted"
            elif character == ",":
                fields = [*fields, ""]
                state = "start"
                is_multiline = False
            elif is_multiline:
                return None, start_index + 1
            else:
                fields[-1], state = fields[-1] + character, "plain"
        if state != "quoted":
            return fields, line_index + 1
        fields[-1], is_multiline = fields[-1] + "\n", True
    return None, start_index + 1


def parse_export_records(file_name, lines):
    """Parse an export into one dictionary per record, with None for each rejected record."""
    lines = [lines[0].removeprefix("\ufeff"), *lines[1:]]
    if file_name.endswith(".jsonl"):
        objects = [plain.json_object(line) for line in lines if line.strip(" \t")]
        return [
            (
                item
                if item is None
                else defaultdict(lambda: "None", {k: str(v) for k, v in item.items()})
            )
            for item in objects
        ]
    records, line_index = [], 0
    while line_index < len(lines):
        if not lines[line_index].strip(" \t"):
            line_index += 1
            continue
        fields, line_index = parse_csv_record(lines, line_index)
        records.append(fields)
    header = records[0] if records else None
    if header is None or len(set(header)) < len(header):
        return [None] * len(records)
    record_pairs = [
        fields and len(fields) <= len(header) and zip(header, fields, strict=False)
        for fields in records[1:]
    ]
    return [
        (
            defaultdict(
                type(None), {k: v for k, v in pairs if v not in MISSING_VALUE_TOKENS}
            )
            if pairs
            else None
        )
        for pairs in record_pairs
    ]


def test_every_record_is_staged_or_rejected(spark, sample_data, warehouse, tmp_path):
    rng = random.Random(9)
    lines = collect_rows(pq.read_table(sample_data / "sf0.01" / "export_lines.parquet"))
    tokens = ["a", " ", ",", ",", '"', '"', '"', '""', '","', "\r", "NA"]
    for file_index in range(150):
        fuzzed_lines = [
            "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(25)
        ]
        csv_lines = ["\ufeffroom_name,room_id,extra,floor_number"] * (
            file_index % 8 > 0
        ) + fuzzed_lines
        lines += [
            (10**9 + i * 20_000 + file_index, f"odd{file_index}", "rooms.csv", text)
            for i, text in enumerate(csv_lines)
        ]

    lines_by_file = defaultdict(list)
    expected_rows = defaultdict(list)
    rejected_counts = Counter()
    for _, folder, file_name, line in sorted(lines):
        lines_by_file[folder, file_name].append(line)
    for (_, file_name), file_lines in lines_by_file.items():
        table, _, extension = file_name.partition(".")
        for record in (
            parse_export_records(file_name, file_lines)
            if table in TABLE_COLUMNS and extension in ("csv", "jsonl")
            else []
        ):
            rejected_counts[table] += record is None
            expected_rows[table] += (
                []
                if record is None
                else [tuple(record[column] for column in TABLE_COLUMNS[table])]
            )

    counts_df = staging.ingest_exports(
        spark, write_source(tmp_path, export_lines=lines), warehouse.root.path
    )
    for table, rows in expected_rows.items():
        assert_rows_equal(warehouse.staged(table).read(), rows)
    assert_rows_equal(
        counts_df,
        [
            (staged_name(table), len(rows), rejected_counts[table])
            for table, rows in expected_rows.items()
        ],
    )
    assert warehouse.read(staging.REJECTED_RECORDS).count() == rejected_counts.total()


def test_csv_export_handles_partition_boundaries_inside_quoted_fields(spark, tmp_path):
    multiline_records = b"".join(
        b'%d,"a\nb,\r\n\nc"\r\n' % record_id for record_id in range(200)
    )
    folder = write_files(
        tmp_path,
        {
            "a.csv": b'id,note.text\r\n007,"x ""q"""\r\n 8 ,NA\r\nshort\n\r\n'
            + multiline_records
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        df = read_csv_export(spark, folder)
    assert df.columns == ["id", "note.text"]
    assert_rows_equal(
        df,
        [
            ("007", 'x "q"'),
            (" 8 ", None),
            ("short", None),
            *((str(n), "a\nb,\n\nc") for n in range(200)),
        ],
    )
    with pytest.raises(RejectedDataError, match="longer than the header"):
        read_csv_export(spark, write_files(tmp_path, {"b.csv": b"id\n1,240"}))


def test_json_export_supports_arrays_and_json_lines(spark, tmp_path):
    array_dir = write_files(
        tmp_path / "arrays", {"a.json": b'[{"b": 3.10, "a": null},\n{"a": "x"}]'}
    )
    jsonl_dir = write_files(
        tmp_path / "lines", {"a.json": b'{"b": 3.10, "a": null}\n{"a": "x"}'}
    )
    assert_rows_equal(
        read_json_export(spark, array_dir, arrays=True), [(None, "3.10"), ("x", None)]
    )
    assert_rows_equal(
        read_json_export(spark, jsonl_dir, ["b", "a"]), [("3.10", None), (None, "x")]
    )


def test_exports_overwrite_only_their_target_tables(spark, warehouse, tmp_path, caplog):
    files = {
        "telemetry_readings.jsonl/part-1": b'{"reading_id": "r1", "metric_value": 1.50}\n',
        "telemetry_readings.jsonl.gz": gzip.compress(
            b'{"reading_id": "r2", "metric_value": null}\n'
        ),
        "telemetry_readings.json": b'[{"reading_id": "r3", "metric_value": "3"}]',
        "rooms.csv": ",".join(reversed(TABLE_COLUMNS["rooms"])).encode()
        + b"\nZ1,90,NA,Hall,P1,R1\nZ1,1,240,0,Hall,P1,R2\n",
        "devices.xlsx": b"",
    }
    source = write_files(tmp_path / "in", files)
    with pytest.raises(RejectedDataError):
        staging.ingest_exports(spark, source, warehouse.root.path, strict=True)
    assert warehouse.table_names() == [staging.REJECTED_RECORDS]
    assert_rows_equal(
        staging.ingest_exports(spark, source, warehouse.root.path),
        [("stg_telemetry_readings", 3, 0), ("stg_rooms", 1, 1)],
    )
    assert_rows_equal(
        warehouse.staged("rooms").read(), [("R1", "P1", "Hall", None, "90", "Z1")]
    )
    readings_df = warehouse.staged(READINGS).read()
    assert_rows_equal(
        readings_df.select("reading_id", "metric_value"),
        [("r1", "1.50"), ("r2", "None"), ("r3", "3")],
    )
    assert_rows_equal(
        warehouse.read(staging.REJECTED_RECORDS).select("record"),
        [("Z1,1,240,0,Hall,P1,R2",)],
    )
    assert "devices.xlsx" in caplog.text


def test_casts_all_columns_to_string(spark):
    df = create_dataframe(spark, "count long, flag boolean", [(1, None)])
    assert_rows_equal(cast_columns_to_string(df), [("1", None)])
    assert_rows_equal(cast_columns_to_string(df, "None"), [("1", "None")])


DATE_CASES = {
    "03/04/2021": ("mixed", "2021-04-03"),
    " 2021/4/03 9:05\xa0": ("year_first", "2021-04-03 09:05"),
    "3 APRIL 2021": ("day_name", "2021-04-03"),
    "dec 31, 2021 23:59:59": ("name_day", "2021-12-31 23:59:59"),
    "29.2.2024": ("dotted", "2024-02-29"),
    **dict.fromkeys(
        [
            "29.02.2023",
            "3 Sept 2021",
            "Apr 2021",
            "3  Apr 2021",
            "Apr 3 2021",
            "04.23.2021",
            "2021/4/3 24:00",
        ]
    ),
}


def test_legacy_dates_are_parsed_with_first_matching_format(spark, warehouse, tmp_path):
    customer_lines = [
        "customer_id,signup_date",
        *(f'C1,"{text}"' for text in [*DATE_CASES, *DATE_CASES, "NA"]),
    ]
    lines = [
        (line_index, "old", "customers.csv", line)
        for line_index, line in enumerate(customer_lines)
    ]
    lines.append(
        (-1, "old", "firmware_releases.jsonl", '{"release_date": "3.4.2021 10:00"}')
    )
    source = write_source(tmp_path, export_lines=lines)
    root = warehouse.root.path
    with pytest.raises(RejectedDataError):
        migrate_legacy_exports(spark, source, root, strict=True)
    assert warehouse.table_names(["core"]) == []

    expected = {
        text: (parsed[0], at(parsed[1])) if parsed else (None, None)
        for text, parsed in DATE_CASES.items()
    }
    assert_rows_equal(
        migrate_legacy_exports(spark, source, root),
        [
            *(
                ("customers", "signup_date", text, *parsed, 2)
                for text, parsed in expected.items()
            ),
            ("customers", "signup_date", None, None, None, 1),
            (
                "firmware_releases",
                "release_date",
                "3.4.2021 10:00",
                "dotted",
                at("2021-04-03"),
                1,
            ),
        ],
    )
    assert len(warehouse.table_names(["staging", "core"])) == 18
    assert_rows_equal(
        warehouse.read("core.customers").select("signup_date"),
        [(None,), *[parsed[1:] for parsed in expected.values()] * 2],
    )
    parse_errors_df = (
        warehouse.read(PARSE_ERROR_COUNTS)
        .where("fault_count > 0")
        .select("column_name", "fault_count")
    )
    assert_rows_equal(parse_errors_df, [("signup_date", 14), ("is_critical_patch", 1)])


def test_date_format_requires_year_month_and_day():
    with pytest.raises(ValueError, match="needs one each"):
        DateFormat("monthly", "MMM yyyy")
