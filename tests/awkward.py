"""Seeded generator for a small device fleet dataset full of edge cases.

All data is synthetic, including personal details and corrupted values. IDs are sampled from small
pools to produce duplicate, conflicting and orphaned keys. One device sends a third of the rows (skew).
Timestamps use coarse intervals, so they tie and fall exactly on hour, window and tariff boundaries.
"""

import json
import random
from datetime import date, datetime, timedelta

from meterhouse.schemas import TABLE_COLUMNS, READINGS

# One day before the DST transition to British Summer Time.
START = datetime(2026, 3, 28)
SPAN_MINUTES = 3 * 24 * 60

POSTCODES = [
    "QV1A 2BD",
    " qv1a2bd",
    "X1 1AA",
    "x1\xa01aa\t",
    "ZZ99 9ZZ",
    "Q1 2A_",
    "X1",
    " ",
    None,
]
BAD_TIMES = [
    None,
    "None",
    "",
    "10:30",
    "2026-02-30T00:00:00Z",
    "2026-03-28Z",
    "2026-03-28T24:00:00Z",
    "28/03/2026",
]
BAD_NUMBERS = [None, "None", "", "NaN", "1,5", "2f", "1e999", "0x1p3", "."]
FLAGS = ["true", "TRUE", "True", "False", " true", "yes", None]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, excluding the landed files."""
    generator = _RandomRowGenerator(seed)
    return {
        "stg_customers": generator.rows(14, generator.customer),
        "stg_properties": generator.rows(22, generator.property),
        "stg_rooms": generator.rows(36, generator.room),
        "stg_devices": [
            ("D0", "R1", "F1", "hub", None, None, "Online"),
            *generator.rows(40, generator.device),
        ],
        "stg_firmware_releases": generator.rows(12, generator.release),
        "stg_invoices": generator.rows(150, generator.invoice),
        "stg_utility_tariffs": generator.rows(40, generator.tariff),
        "stg_telemetry_readings": generator.shuffled(
            generator.rows(5000, generator.reading) + _stuck_sensor_readings()
        ),
        "stg_device_alert_logs": generator.alert_log(300),
        "telemetry_feed": [generator.message(i) for i in range(600)],
        "device_changes": generator.with_copies(
            [generator.change(i) for i in range(160)]
        ),
    }


def _stuck_sensor_readings() -> list[tuple]:
    """Generate runs of nine, ten and more equal temperatures within an hour, across hours and across a gap."""
    values = (
        ["1"] * 3
        + ["2", "2.0"] * 6
        + ["3"] * 9
        + ["0", "-0"] * 5
        + ["4"] * 150
        + ["5"]
        + ["4"] * 10
    )
    timestamps = [
        START + timedelta(minutes=i + 300 * (i > 100)) for i in range(len(values))
    ]
    return [
        (None, "D99", f"{ts}Z", "Temperature", value, None)
        for ts, value in zip(timestamps, values, strict=True)
    ]


class _RandomRowGenerator(random.Random):
    def rows(self, count, row_factory):
        return self.with_copies([row_factory() for _ in range(count)])

    def with_copies(self, rows):
        return self.shuffled(rows + self.sample(rows, len(rows) // 10))

    def shuffled(self, rows):
        return self.sample(rows, len(rows))

    def mostly(self, default, alternatives, probability=0.07):
        return self.choice(alternatives) if self.random() < probability else default

    def id(self, prefix, pool_size):
        return self.mostly(
            f"{prefix}{self.randrange(pool_size)}",
            [None, "None", "", f"{prefix}1 ", f"{prefix.lower()}1"],
        )

    def sender(self):
        return "D0" if self.random() < 1 / 3 else self.id("D", 24)

    def time(self, step_minutes=5):
        jitter = timedelta(microseconds=self.mostly(0, [-1, 1, 250_000]))
        return (
            START
            + timedelta(minutes=self.randrange(0, SPAN_MINUTES, step_minutes))
            + jitter
        )

    def instant(self, ts):
        format_variants = [
            f"{ts}",
            f" {ts}Z\t",
            f"{(ts + timedelta(minutes=90)).isoformat()}+01:30",
        ]
        return self.mostly(
            self.mostly(f"{ts.isoformat()}Z", format_variants, 0.3), BAD_TIMES, 0.04
        )

    def mixed_date(self, day):
        text = day.strftime(
            self.choice(
                ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y 7:05", " %Y-%m-%dT23:59:59.5 "]
            )
        )
        return self.mostly(text, [None, "31/02/2026", "08:04", "2026-03-01T00:00:00Z"])

    def number(self, low, high, places):
        value = round(self.uniform(low, high), places)
        return self.mostly(f"{value}", [f" {value}\xa0", f"{value}e0", *BAD_NUMBERS])

    def customer(self):
        names = ["\tMARY ANN ", "o'NEIL", "ÉLOÏSE", "вера", "\u3000", None]
        return (
            self.id("C", 8),
            self.choice(names),
            self.choice(names),
            self.choice([" Someone@Mail.example", "", None]),
            self.choice(["Plus", "plus", "Trade", None]),
            self.mixed_date(self.choice([date(1905, 4, 3), date(2024, 4, 23)])),
            self.choice(["Open", "Closed", None]),
        )

    def property(self):
        return (
            self.id("P", 14),
            self.id("C", 9),
            self.choice([' The "Nook"\n', None]),
            self.choice(["Flat", "Shop", None]),
            "1 High Street,\nrear",
            self.mostly("Ashby", ["Øby", None], 0.2),
            self.choice(POSTCODES),
        )

    def room(self):
        floor = self.choice([" -1", "+02", "G", "1.5", None])
        area = self.mostly("120", ["0", "-5", "1,240", None], 0.2)
        return (
            self.id("R", 20),
            self.id("P", 15),
            "Hall",
            floor,
            area,
            self.mostly("Z1", ["Z2", None], 0.2),
        )

    def device(self):
        mac_address = self.choice(
            [
                f"02:AA:{self.randrange(20)}",
                f" 02-aa-{self.randrange(20)}",
                "02-00-00-00-00-00",
                " ",
            ]
        )
        return (
            self.id("D", 26),
            self.id("R", 21),
            self.id("F", 9),
            self.choice(["hub", "plug", None]),
            mac_address,
            self.choice([f"sn{self.randrange(40)}\t", "02:AA:1", None, ""]),
            self.choice(["Online", "Retired", None]),
        )

    def release(self):
        release_date = self.choice(
            [date(2024, 12, 31), date(2025, 1, 13), date(2025, 6, 14)]
        )
        return (
            self.id("F", 8),
            f"1.{self.randrange(3)}",
            "board",
            self.mixed_date(release_date),
            self.choice(FLAGS),
        )

    def invoice(self):
        start = START.date() + timedelta(
            days=self.choice([-400, -70, -40, -39, -10, 0, 1, 2, 3, 20])
        )
        end = start + timedelta(days=self.choice([-2, 0, 1, 29, 29, 42]))
        status = self.choice(["Settled", " SETTLED", "Late", "", None])
        return (
            self.id("B", 140),
            self.id("C", 9),
            *map(self.mixed_date, (start, end)),
            self.number(-5, 90, 2),
            status,
        )

    def tariff(self):
        start = self.instant(self.time(self.choice([30, 1440])))
        return (
            self.id("T", 30),
            self.choice(POSTCODES),
            self.number(0, 1, 3),
            self.choice(FLAGS),
            start,
        )

    def reading(self, event_time=None):
        metric, value, units = self.choice(
            [
                (
                    "Temperature",
                    self.number(-3, 25, 3),
                    ["Celsius", " fahrenheit", "kWh"],
                ),
                (
                    "Power_Usage",
                    self.mostly(self.number(-0.1, 1, 5), ["40"], 0.01),
                    ["kWh", "KWH ", "Wh", "Celsius"],
                ),
                (
                    "Motion_Detected",
                    self.choice(["1", "1.0", "0", "-1", None]),
                    ["flag"],
                ),
            ]
        )
        metric = self.mostly(
            metric, [f" {metric}\xa0", metric.lower(), "Humidity", None], 0.1
        )
        event_time = event_time or self.mostly(
            self.time(), [datetime(2026, 2, 1)], 0.001
        )
        return (
            self.id("M", 6000),
            self.sender(),
            self.instant(event_time),
            metric,
            value,
            self.choice([*units, None]),
        )

    def alert_log(self, count):
        rows = []
        for _ in range(count):
            raised_at = self.time()
            severity = self.choice(["Critical", "CRITICAL ", "Info", "None", None])
            alert = (
                self.id("A", 250),
                self.sender(),
                self.instant(raised_at),
                self.choice(["E1", "E2", None]),
                severity,
            )
            for _ in range(self.choice([1, 1, 2, 3])):
                resolved_at = self.instant(
                    raised_at + timedelta(minutes=self.choice([-90, 0, 5, 30, 60, 200]))
                )
                rows.append(
                    (
                        *alert,
                        self.mostly(resolved_at, ["None", "", None, "pending"], 0.1),
                    )
                )
        return self.with_copies(rows)

    def message(self, sequence_number):
        received_at = START + timedelta(minutes=self.randrange(0, 605, 10))
        event_time = received_at - timedelta(
            minutes=self.choice([-600, -1, 0, 10, 60, 120, 150, 180, 2000])
        )
        fields = dict(
            zip(TABLE_COLUMNS[READINGS], self.reading(event_time), strict=True)
        )
        fields |= {
            "reading_id": self.id("M", 300),
            "radio": {"device_id": "other", "hops": [1, 2]},
        }
        fields["metric_value"] = self.choice([fields["metric_value"], 0.125])
        payload = json.dumps(
            {key: value for key, value in fields.items() if self.random() > 0.02}
        )
        malformed_payloads = [
            None,
            "",
            "ping",
            "[]",
            "{}",
            "null",
            payload[:-9],
            f"{payload} x",
            f"[{payload}]",
        ]
        return sequence_number, received_at, self.mostly(payload, malformed_payloads)

    def change(self, sequence_number):
        cdc_fields = (
            sequence_number,
            self.time(90),
            self.choice(["upsert", "upsert", "DELETE", "delete"]),
            self.sender() or "D1",
        )
        if cdc_fields[2] == "delete":
            return *cdc_fields, *[None] * 6
        return (
            *cdc_fields,
            self.choice(["R1", "R1", "R77", None]),
            "F1",
            "hub",
            " 02:ab",
            "sn1 ",
            "Online",
        )
