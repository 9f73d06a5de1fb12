"""Test column expressions against Python reference implementations. All corrupted input is synthetic."""

import random
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterhouse.functions import clock, dates, exact, json_text, parsing, text
from meterhouse.model.star import fact_key_text
from tests import building, plain
from tests.building import create_dataframe
from tests.comparing import at, collect_rows


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [
        result
        for (result,) in collect_rows(df.coalesce(1).select(column_fn(F.col("value"))))
    ]


def generate_mutations(originals, alphabet, count=6000):
    """Return the original strings plus `count` copies with up to three characters inserted, replaced or removed."""
    rng = random.Random(7)
    results = list(originals)
    for _ in range(count):
        mutated = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(mutated))
            mutated = (
                mutated[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + mutated[index + rng.randint(0, 1) :]
            )
        results.append(mutated)
    return results


def assert_matches_reference(spark, column_fn, reference_fn, values):
    results = zip(
        values,
        apply_column_function(spark, column_fn, values),
        map(reference_fn, values),
        strict=True,
    )
    assert [
        (value, actual, expected)
        for value, actual, expected in results
        if actual != expected
    ] == []


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITESPACE + "aB'-ßéÉΣОǆİ😀\u200b" * 3, max_size=8), min_size=60
    )
)
def test_string_normalization_matches_python_on_unicode(spark, values):
    assert_matches_reference(
        spark, text.strip_capitalize, lambda value: value.strip().capitalize(), values
    )
    assert_matches_reference(
        spark, text.strip_upper, lambda value: value.strip().upper(), values
    )
    assert_matches_reference(
        spark, text.strip_lower, lambda value: value.strip().lower(), values
    )


def test_capitalizes_only_first_letter_of_names(spark):
    names = ["\tMARY ANN ", "o'NEIL", "ΟΣ", " ", None]
    assert apply_column_function(spark, text.strip_capitalize, names) == [
        "Mary ann",
        "O'neil",
        "Ος",
        "",
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_reference(spark, ansi):
    originals = [
        " -7",
        "+01",
        "9223372036854775807",
        "-9223372036854775808",
        ".5",
        "5.",
        "1.25e3",
        "1e308",
        "0x1p3",
    ]
    values = generate_mutations(
        [*originals, "NaN", "Infinity", "9" * 400, "0." + "3" * 400],
        "0159+-.eEdf_, \t\xa0\x00٣",
    )
    with building.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_matches_reference(spark, parsing.read_integer, plain.integer, values)
        assert_matches_reference(spark, parsing.read_number, plain.number, values)


@pytest.mark.parametrize(
    ("ansi", "zone"), [("true", "UTC"), ("false", "UTC"), ("true", "America/St_Johns")]
)
def test_timestamp_and_mixed_date_parsing_matches_reference(spark, ansi, zone):
    originals = [
        *(
            "2026-03-08T02:30:59Z",
            "2024-02-29 23:59:09.123456Z",
            "2026-11-01T01:30:00.5Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2026-03-04T01:00:00+02:00",
            "2026-03-04 01:00-23:59",
            "2026-03-04T01:00-00:30",
            "2026-03-04T01:00Z",
        ),
        *("2026-03-04T01:00:00.1+01Z", "2026-3-4T1:1:1+1:00Z", "2026-3-4T1:1:1.0:00Z"),
        *(
            "1582-10-10",
            "1905-01-01 00:00:00",
            "03/04/2021 09:00",
            "04/23/2021 9:00:07",
            "1/2/2023",
            "10:30",
        ),
    ]
    values = generate_mutations(originals, "01269+-:./TZN \n\xa0", 40_000)
    with building.settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    ):
        assert_matches_reference(spark, parsing.read_instant, plain.instant, values)
        assert_matches_reference(
            spark, parsing.read_utc_clock_time, plain.instant, values
        )
        assert_matches_reference(
            spark, parsing.read_mixed_date, plain.mixed_date, values
        )


def test_slash_dates_are_day_first_where_possible(spark):
    parsed_dates = apply_column_function(
        spark,
        dates.read_day,
        ["03/04/2021 09:00", "04/23/2021", "2021-03-04", "31/02/2021", None],
    )
    assert parsed_dates == [
        date(2021, 4, 3),
        date(2021, 4, 23),
        date(2021, 3, 4),
        None,
        None,
    ]


def test_boolean_parsing_accepts_only_true_and_false(spark):
    flags = apply_column_function(
        spark,
        parsing.read_flag,
        ["TRUE", "False", " true", "true\n", "yes", "1", "falſe", None],
    )
    assert flags == [True, False, *[None] * 6]


def test_strict_parsing_accepts_valid_values_and_null(spark):
    assert apply_column_function(
        spark,
        lambda column: parsing.parse_strict(parsing.read_integer, column),
        [" -7", None],
    ) == [-7, None]


@pytest.mark.parametrize("value", ["1.5", "x", None])
def test_strict_parsing_raises_on_invalid_or_missing_required_value(spark, value):
    with pytest.raises(Exception, match="unreadable value"):
        apply_column_function(
            spark,
            lambda column: parsing.parse_strict(
                parsing.read_integer, column, required=True
            ),
            [value],
        )


def test_datetime_parts_use_utc(spark):
    timestamps = [
        at("2024-01-07 00:59:59.999999"),
        at("2024-01-06 23:00"),
        at("1969-12-31 23:30"),
        None,
    ]

    def extract(column_fn):
        return apply_column_function(spark, column_fn, timestamps, "timestamp")

    assert extract(clock.hour_start) == [
        at("2024-01-07 00:00"),
        at("2024-01-06 23:00"),
        at("1969-12-31 23:00"),
        None,
    ]
    assert extract(clock.utc_day) == [
        date(2024, 1, 7),
        date(2024, 1, 6),
        date(1969, 12, 31),
        None,
    ]
    assert extract(clock.hour_of_day) == [0, 23, 23, None]
    assert extract(clock.day_of_week) == [0, 6, 3, None]
    assert extract(lambda timestamp: fact_key_text(F.lit("D1"), timestamp))[::3] == [
        "D1_2024-01-07 00:00:00+00",
        None,
    ]


def test_doubles_round_by_their_decimal_representation(spark):
    values = [
        1.005,
        -1.005,
        2.675,
        -0.001,
        0.004999999999999,
        12345678901.235,
        1e308,
        None,
    ]
    rounded = apply_column_function(
        spark, lambda column: exact.round_half_away(column, 2), values, "double"
    )
    assert list(map(repr, rounded)) == list(
        map(repr, [1.01, -1.01, 2.68, 0.0, 0.0, 12345678901.24, 1e308, None])
    )


def test_rounded_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [
            Decimal(rng.randrange(-bound, bound) * 5).scaleb(-scale)
            for _ in range(rng.randint(1, 4))
        ]
        for bound, scale in [(9, 3), (10**4, 3), (10**4, 5), (10**12, 5), (10**9, 9)]
        * 600
    ]
    groups += building.generate_rounding_ties() + [
        [Decimal("0.00005"), Decimal(epsilon)] for epsilon in ("1e-27", "-1e-27")
    ]
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    sums = {name: F.sum(part) for name, part in exact.parts(F.col("value")).items()}
    results = create_dataframe(spark, "number int, value double", rows).groupBy(
        "number"
    )
    results = results.agg(
        exact.rounded_mean(sums, F.count("*"), 2),
        exact.rounded_sum(sums, 4),
        exact.rounded_sum(sums, 4, 7),
    )

    def round_half_up(value, step):
        return float(value.quantize(Decimal(step), ROUND_HALF_UP))

    assert sorted(collect_rows(results)) == [
        (
            group_id,
            round_half_up(sum(group) / len(group), "0.01"),
            *(round_half_up(sum(group) * factor, "0.0001") for factor in (1, 7)),
        )
        for group_id, group in enumerate(groups)
    ]


def test_mean_of_finite_values_does_not_overflow(spark):
    rows = [
        (group_id, value)
        for group_id, value in enumerate([1e308, -sys.float_info.max, None])
        for _ in range(3)
    ]
    sums = {name: F.sum(part) for name, part in exact.parts(F.col("value")).items()}
    means_df = (
        create_dataframe(spark, "number int, value double", rows)
        .groupBy("number")
        .agg(exact.rounded_mean(sums, F.count("value"), 2))
    )
    assert sorted(collect_rows(means_df)) == [
        (0, 1e308),
        (1, -sys.float_info.max),
        (2, None),
    ]


def test_mean_of_billions_of_values_rounds_exactly(spark):
    count = 3 * 10**9

    def compute_mean(delta):
        sums = {name: part * count for name, part in exact.parts(F.lit(20.495)).items()}
        return exact.rounded_mean(sums | {"attos": delta}, F.lit(count), 2)

    assert apply_column_function(spark, compute_mean, [0, -1], "long") == [20.5, 20.49]


JSON_OBJECTS = [
    '{"a": 1.50, "b": "x\\"b\\": 1,\\u00e9\\n"}',
    '{"b":-0,"other":{"a":[1,{"b":2}]},"a":1E+3 }',
    ' {"a": 1, "b": true, "a": null}\n',
    '{"a": 1e999, "b": 123456789012345678901234567890}',
    "{}",
    '{"\\u0061": 1.50, "b": [1.50, 1e3, {"a" : 1.50, "\\u00e9 ]": "🙂 \\/"}, [ ], null]}',
    '{"a": "[1, 2]", "b": {"b": "x"}, "": ""}',
]
LARGE_JSON_OBJECTS = [
    f'{{"a": {"9" * 1200}, "other": 1.{"0" * 1200}}}',
    f'{{"{"k" * 60_000}": 1, "b": 1.0}}',
    f'{{"{"k" * 60_000}": 1, "b": 01}}',
    f'{{"other": {"[" * 1100}{"]" * 1100}, "a": {"[ " * 1100}{"]" * 1100}}}',
]
JSON_MUTATION_ALPHABET = "{}[]\",:\\ 01.e-\t'x"


def extract_fields(item):
    return None if item is None else {key: item.get(key) for key in "ab"}


def test_json_object_parsing_is_strict_and_preserves_raw_values(spark):
    invalid_objects = [
        '{"a": NaN}',
        '{"a": 1}]}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}],"pair":[{}',
        "null",
        "[{}]",
        '""',
        "",
    ]
    values = (
        generate_mutations(JSON_OBJECTS + invalid_objects, JSON_MUTATION_ALPHABET)
        + LARGE_JSON_OBJECTS
    )

    def get_expected(value):
        return extract_fields(plain.json_object(value))

    assert_matches_reference(
        spark,
        lambda column: json_text.parse_json_line(column, ["a", "b"]),
        get_expected,
        values,
    )
    assert_matches_reference(
        spark,
        lambda column: json_text.parse_json_object(
            column, ["a", "b"], verbatim=["a", "b"]
        ),
        get_expected,
        values,
    )


def test_json_array_parsing_is_all_or_nothing(spark):
    arrays = [
        f"[{', '.join(JSON_OBJECTS)}]",
        f"[{JSON_OBJECTS[0]}]",
        "[ ]",
        "[{}, null]",
        "[{}, 1]",
        "[[{}]]",
        '[""]',
        "{}",
    ]
    values = generate_mutations(arrays, JSON_MUTATION_ALPHABET) + [
        f"[{{}}, {item}]" for item in LARGE_JSON_OBJECTS
    ]

    def get_expected(value):
        items = plain.parse_json_file(value)
        return None if items is None else [extract_fields(item) for item in items]

    assert_matches_reference(
        spark,
        lambda column: json_text.parse_json_objects(column, ["a", "b"]),
        get_expected,
        values,
    )


def test_extracts_all_distinct_json_keys(spark):
    values = [
        f"[{item}, {JSON_OBJECTS[0]}]"
        for item in JSON_OBJECTS + LARGE_JSON_OBJECTS
        if plain.json_object(item) is not None
    ]

    def get_expected(value):
        return list(
            dict.fromkeys(key for item in plain.parse_json_file(value) for key in item)
        )

    assert_matches_reference(spark, json_text.keys_of_objects, get_expected, values)
