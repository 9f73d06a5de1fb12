"""Parse export records from numbered lines, for files of any size.

Input rows have `folder`, `file_name`, `line`, and a `line_id` that increases within each file. No task
loads a whole file into memory. Malformed records are retained, with the error in `problem`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import csv_text
from meterhouse.functions.json_text import parse_json_line
from meterhouse.functions.text import null_if_in
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import with_pushdown_barrier
from meterhouse.operators.running import (
    RunningAggregate,
    over_following,
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.schemas import JSON_NULL_TEXT
from meterhouse.sources.scratch import materialize

FILE_KEY = ("folder", "file_name")

_LINES_PER_SLICE = 1 << 16


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into data records with their starting `line_id`, raw `record`, `fields` and `header`.

    A truncated record contains only its first line, and parsing resumes on the next line. `problem` is
    set if a record is truncated, has more fields than the header, or is in a file with no valid header.
    Missing-value tokens become null.
    """
    records = materialize(_assemble_csv_records(materialize(_strip_bom(lines))))
    first_records = records.groupBy(*FILE_KEY).agg(
        F.min(F.struct("line_id", "record", "is_cut_off")).alias("first")
    )
    column_names = csv_text.split_fields(F.col("first.record"))
    is_valid_header = ~F.col("first.is_cut_off") & (
        F.size(F.array_distinct(column_names)) == F.size(column_names)
    )
    headers = first_records.select(
        *FILE_KEY,
        F.col("first.line_id").alias("header_id"),
        F.when(is_valid_header, column_names).alias("header"),
    )

    data_rows = skew_join(records, materialize(headers), FILE_KEY).where(
        "line_id > header_id OR header IS NULL"
    )
    data_rows = with_pushdown_barrier(
        data_rows.withColumn("fields", csv_text.split_fields(F.col("record"))), "fields"
    )
    parse_error = (
        F.when(F.col("header").isNull(), "no usable header")
        .when(F.col("is_cut_off"), "cut off inside quotes")
        .when(F.size("fields") > F.size("header"), "record longer than the header")
    )
    fields = F.transform(
        "fields", lambda field: null_if_in(field, csv_text.MISSING_VALUE_TOKENS)
    )
    return data_rows.select(
        *FILE_KEY,
        "line_id",
        "record",
        "header",
        fields.alias("fields"),
        parse_error.alias("problem"),
    )


def parse_json_records(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse each non-blank line as a JSON `record`, extracting `keys` into `fields` or setting `problem` if invalid."""
    records = _strip_bom(lines).where(~_is_blank()).withColumnRenamed("line", "record")
    parsed = with_pushdown_barrier(
        records.withColumn("object", parse_json_line(F.col("record"), keys)), "object"
    )
    fields = F.array(
        *(F.coalesce(F.col("object")[key], F.lit(JSON_NULL_TEXT)) for key in keys)
    )
    parse_error = F.when(F.col("object").isNull(), "not one valid JSON object")
    return parsed.select(
        *FILE_KEY,
        "line_id",
        "record",
        fields.alias("fields"),
        parse_error.alias("problem"),
    )


def _strip_bom(lines: DataFrame) -> DataFrame:
    """Remove the byte order mark, if any, from the first line of each file."""
    has_bom = F.col("line").startswith("\ufeff")
    first_lines = lines.groupBy(*FILE_KEY).agg(
        F.min("line_id").alias("first_id"), F.min_by(has_bom, "line_id").alias("marked")
    )
    lines = skew_join(lines, materialize(first_lines.where("marked")), FILE_KEY, "left")
    line = F.when(
        F.col("line_id") == F.col("first_id"), F.substr("line", F.lit(2))
    ).otherwise(F.col("line"))
    return lines.select(*FILE_KEY, "line_id", line.alias("line"))


def _assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per CSV `record`, with its starting `line_id` and an `is_cut_off` flag."""
    spans = _find_multiline_spans(lines).select(
        *FILE_KEY, "line_id", F.struct("line_id", "last_id").alias("span")
    )
    lines_and_spans = lines.unionByName(
        materialize(spans), allowMissingColumns=True
    ).withColumn("is_line", F.isnull("span"))
    tagged_lines = _with_running_aggregates_by_file(
        lines_and_spans,
        "is_line",
        latest=over_preceding_and_current(F.max, F.col("span")),
    ).where("is_line")
    is_multiline = F.coalesce(F.col("line_id") <= F.col("latest.last_id"), F.lit(False))

    single_line_records = tagged_lines.where(
        ~is_multiline & ~_is_blank()
    ).withColumnRenamed("line", "record")
    single_line_records = single_line_records.select(
        *FILE_KEY,
        "line_id",
        "record",
        csv_text.has_unclosed_quote(F.col("record")).alias("is_cut_off"),
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"], "\n"
    )
    multiline_records = (
        tagged_lines.where(is_multiline)
        .groupBy(*FILE_KEY, "latest")
        .agg(record_text.alias("record"))
    )
    return single_line_records.union(
        multiline_records.select(*FILE_KEY, "latest.line_id", "record", F.lit(False))
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the first (`line_id`) and last (`last_id`) line of each multiline record.

    Only lines with quotes affect the parser state. Outside a record, a line opens one if it ends inside
    quotes that a later line closes properly. Inside a record, a line may terminate it. A line that can
    do only one of these resets the state to a known value; one that can do both toggles it. Each line's
    state therefore follows from the last reset and the number of toggles since, both running aggregates.
    """
    line = F.col("line")
    ends_span = F.col("stops")
    opens_span = F.col("opens")
    quoted_lines = lines.where(line.contains('"')).select(
        *FILE_KEY,
        "line_id",
        csv_text.has_unclosed_quote(line).alias("is_unclosed"),
        csv_text.has_text_after_closing_quote(line).alias("breaks_off"),
        (
            csv_text.has_text_after_closing_quote(line)
            | ~csv_text.has_unclosed_quote(F.concat(F.lit('"'), line))
        ).alias("stops"),
    )
    lookahead = _with_running_aggregates_by_file(
        quoted_lines,
        stop=over_following(
            F.min, F.when(ends_span, F.struct("line_id", "breaks_off"))
        ),
    )
    lookahead = materialize(
        lookahead.withColumn(
            "opens", F.col("is_unclosed") & F.col("stop.breaks_off").eqNullSafe(False)
        )
    )
    toggle_counts = materialize(
        _with_running_aggregates_by_file(
            lookahead,
            flips=over_preceding_and_current(
                F.sum, (opens_span & ends_span).cast("int")
            ),
        )
    )

    state_reset = F.when(
        opens_span != ends_span,
        F.struct("line_id", (F.col("flips") + opens_span.cast("int")).alias("parity")),
    )
    states = _with_running_aggregates_by_file(
        toggle_counts, settled=over_preceding_and_current(F.max, state_reset)
    )
    ends_in_quotes = (F.col("flips") + F.coalesce("settled.parity", F.lit(0))) % 2 == 1
    records = states.where(ends_in_quotes).groupBy(
        *FILE_KEY, F.col("stop.line_id").alias("last_id")
    )
    return records.agg(F.min("line_id").alias("line_id"))


def _with_running_aggregates_by_file(
    df: DataFrame, *tiebreakers: str, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        df,
        FILE_KEY,
        ["line_id", *tiebreakers],
        F.floor(F.col("line_id") / _LINES_PER_SLICE),
        **aggregates,
    )


def _is_blank() -> Column:
    return F.col("line").rlike(r"\A[ \t]*+\z")
