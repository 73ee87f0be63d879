"""A splittable CSV parser that reads even a single large file in parallel, with the same grammar at any size.

* Lines end in LF, CRLF or CR. Empty lines are skipped, and each file's first record is its header.
* A field that starts with a quote extends to its closing quote, may span lines, and is read
  verbatim. In any other field a quote is a literal character.
* If no well-formed record starts on a line, only that line is treated as a malformed record.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. Each
line containing a quote is therefore tagged with a ``letter`` encoding its state transition in both
cases. Only the relevant transitions are then grouped to find multiline record boundaries.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    instr,
    lag,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from martwright.functions.labels import first_match
from martwright.sources.filesystem import read_first_bytes
from martwright.sources.scratch import Store, materialize

UNCLOSED_QUOTE = "unclosed quote"
TEXT_AFTER_QUOTE = "text after a closing quote"
SURPLUS_FIELDS = "surplus fields"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+|)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_FIELD_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'

# Transitions for a line that starts inside a quoted field: "s" stays inside a field, "c" completes the
# record, and "f" fails to parse. Uppercase means the line has an unclosed quote when parsed as a new record.
_MULTILINE_RECORD_PATTERN = "[SCF](S*)[cC]"

_FIRST_LINE_PATTERN = re.compile(r"[\r\n]*([^\r\n]*)(\r?\n?)")
_PEEK_BYTES = 1 << 16


@dataclass(frozen=True)
class Records:
    """Parsed CSV input: the source ``files``, their distinct ``headers``, and ``rows`` with one row per record.

    Each row has its source ``file``, that file's ``header``, the raw ``record``, the parsed ``fields``, an
    ``is_header`` flag, and a ``problem`` that is null for valid records. A record with too few fields is valid.
    """

    files: list[str]
    headers: list[list[str]]
    rows: DataFrame

    @property
    def names(self) -> list[str]:
        """The distinct column names across all headers, verbatim and in order of first appearance."""
        return list(dict.fromkeys(name for header in self.headers for name in header))


def read_records(
    spark: SparkSession, paths: str | Sequence[str], store: Store = materialize
) -> Records:
    """Read CSV records from files or directories.

    A first pass checks whether all files share a header and have one record per line. If not, the lines
    are numbered and materialized with ``store``, because Spark may split the files differently on each read.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    paths = [paths] if isinstance(paths, str) else list(paths)
    text_df = reader.text(paths, lineSep="\n")
    files = sorted(text_df.inputFiles())
    first_bytes = read_first_bytes(spark, files[0], _PEEK_BYTES) if files else b""
    header, line_ending = _FIRST_LINE_PATTERN.match(
        first_bytes.decode("utf-8-sig", "replace")
    ).groups()
    # The separator only determines input split boundaries. Lines are then split on the other separator too.
    lines = (
        _lines(reader.text(paths, lineSep="\r"), "\r")
        if line_ending == "\r"
        else _lines(text_df, "\n")
    )

    has_shared_header, has_simple_layout = (
        _inspect_layout(lines, header)
        if re.fullmatch(_RECORD_PATTERN, header)
        else (False, False)
    )
    if has_shared_header and has_simple_layout:
        records = lines.filter(col("record") != "").withColumn(
            "is_header", col("record") == header
        )
    else:
        records = _merge_multiline_records(_numbered(lines, store), store)
    if has_shared_header:
        # A literal header lets Spark constant-fold each column's index at planning time.
        names = next(csv.reader([header]))
        return Records(
            files,
            [names],
            _parse_records(
                records.withColumn("header", lit(names).cast("array<string>"))
            ),
        )

    headers = store(
        records.filter("is_header").select(
            "file", _split_fields(col("record")).alias("header")
        )
    )
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file").alias("file"))
        .select("file", "header")
        .collect()
    )
    return Records(
        files,
        [names for _, names in sorted(distinct_headers)],
        _parse_records(records.join(headers, "file")),
    )


def _lines(text_df: DataFrame, separator: str) -> DataFrame:
    """Split text into one row per line. ``line`` keeps the line ending and ``record`` omits it."""
    line = concat("value", lit(separator))
    is_single_line = instr("value", "\n" if separator == "\r" else "\r").isin(
        0, length("value")
    )
    lines = when(is_single_line, array(line)).otherwise(
        split(line, r"(?<=\n)|(?<=\r)(?!\n)")
    )
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        explode(lines).alias("line"),
    ).withColumn("record", _strip_line_ending("line"))


def _inspect_layout(lines: DataFrame, header: str) -> tuple[bool, bool]:
    """Return whether all files start with ``header``, and whether all contain it once with no unclosed quotes."""
    record = col("record")
    per_file = (
        lines.filter(record != "")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file")
    )
    per_file = per_file.agg(
        min_by(record == header, when(col("block") == 0, col("place"))).alias(
            "starts_right"
        ),
        (
            (count_if(record == header) == 1) & ~bool_or(_has_unclosed_quote(record))
        ).alias("is_plain"),
    )
    return tuple(
        per_file.selectExpr(
            "count_if(starts_right IS NOT TRUE) = 0", "count_if(NOT is_plain) = 0"
        ).first()
    )


def _numbered(lines: DataFrame, store: Store) -> DataFrame:
    """Add each line's transition ``letter``, its ``line_no`` within the file, and an ``is_header`` flag."""
    record = col("record")
    continuation = concat(lit('"'), "record")
    in_quote_transition = first_match(
        {
            "s": _has_unclosed_quote(continuation),
            "c": _matches(continuation, _RECORD_PATTERN),
        },
        "f",
    )
    transition = when(_has_unclosed_quote(record), upper(in_quote_transition)).when(
        record.contains('"'), in_quote_transition
    )
    line_metadata = {
        "place": monotonically_increasing_id(),
        "letter": transition,
        "is_filled": record != "",
    }
    tagged_lines = store(lines.withColumns(line_metadata).drop("record"))

    file_window = Window.partitionBy("file")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = tagged_lines.groupBy("file", "block").agg(
        (zeroifnull(F.sum(count("*")).over(preceding_blocks)) - F.min("place")).alias(
            "shift"
        ),
        F.min(when(col("is_filled"), col("place"))).alias("first_filled"),
    )
    block_offsets = block_offsets.withColumn(
        "header_no", F.min(col("first_filled") + col("shift")).over(file_window)
    )
    line_no = col("place") + col("shift")
    lines_with_offsets = tagged_lines.join(store(block_offsets), ["file", "block"])
    return lines_with_offsets.withColumns(
        {"line_no": line_no, "is_header": line_no == col("header_no")}
    )


def _merge_multiline_records(numbered_lines: DataFrame, store: Store) -> DataFrame:
    """Merge lines into records (``file``, ``record``, ``is_header``). Only lines of multiline records are shuffled."""
    multiline_index = store(_find_multiline_record_lines(numbered_lines))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    multiline_records = (
        numbered_lines.join(multiline_index, ["file", "line_no"])
        .groupBy("file", "first_line")
        .agg(
            array_join(sorted_lines, "").alias("line"),
            bool_or("is_header").alias("is_header"),
        )
        .drop("first_line")
    )
    single_line_records = (
        numbered_lines.filter("is_filled")
        .join(multiline_index, ["file", "line_no"], "left_anti")
        .select(multiline_records.columns)
    )
    return single_line_records.union(multiline_records).select(
        "file", _strip_line_ending("line").alias("record"), "is_header"
    )


def _find_multiline_record_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return each ``line_no`` that belongs to a multiline record, with the record's ``first_line``.

    A record cannot continue into a line that fails to parse, or past one that leaves no field open. These lines
    split the transitions into independently matched segments. Only segments at block boundaries are matched per file.
    """
    transition = col("letter")
    block_window = Window.partitionBy("file", "block")
    ordered_window = block_window.orderBy("line_no")
    is_record_start = coalesce(
        lag(transition).over(ordered_window).isin("c", "f"), lit(False)
    )
    transitions = numbered_lines.filter(transition != "s").select(
        "file", "block", "line_no", "letter", is_record_start.alias("is_fresh")
    )
    transitions = transitions.withColumn(
        "stretch", count_if(col("is_fresh") | (transition == "F")).over(ordered_window)
    )
    # The line after a block's first segment may terminate it, so add a lowercase copy to that segment's group.
    ends_first_segment = (col("stretch") == 1) & (transition == "F")
    is_boundary_segment = (col("stretch") == 0) | (
        col("stretch") == F.max("stretch").over(block_window)
    )
    group_key = when(~is_boundary_segment, struct("block", "stretch"))
    keyed_transitions = transitions.select(
        "file", "line_no", "letter", "is_fresh", "stretch", group_key.alias("group")
    )
    terminators = (
        keyed_transitions.filter(ends_first_segment & col("group").isNotNull())
        .withColumn("letter", lit("f"))
        .drop("group")
    )
    keyed_transitions = keyed_transitions.filter(
        ~(col("is_fresh") & transition.isin("c", "f"))
    ).unionByName(terminators, True)

    sorted_transitions = sort_array(collect_list(struct("line_no", "letter"))).alias(
        "marks"
    )
    markers = regexp_replace(
        array_join("marks.letter", ""), _MULTILINE_RECORD_PATTERN, "<$1>"
    )
    line_markers = arrays_zip(
        col("marks.line_no").alias("line_no"), split(markers, "").alias("sign")
    )

    def get_marked_line_numbers(marker: str) -> Column:
        return F.filter("signed", lambda entry: entry["sign"] == marker)["line_no"]

    bounds = arrays_zip(get_marked_line_numbers("<"), get_marked_line_numbers(">"))
    segments = (
        keyed_transitions.groupBy("file", "group")
        .agg(sorted_transitions)
        .select("file", line_markers.alias("signed"))
    )
    records = segments.select("file", inline(bounds).alias("first_line", "last_line"))
    return records.select(
        "file",
        "first_line",
        explode(sequence("first_line", "last_line")).alias("line_no"),
    )


def _parse_records(records: DataFrame) -> DataFrame:
    record = col("record")
    is_malformed = record.contains('"') & ~_matches(record, _RECORD_PATTERN)
    problem = when(
        is_malformed,
        when(_has_unclosed_quote(record), UNCLOSED_QUOTE).otherwise(TEXT_AFTER_QUOTE),
    )
    problem = problem.when(size("fields") > size("header"), SURPLUS_FIELDS)
    # Wrap the split in ``explode`` so it is evaluated once, not in every downstream filter and projection.
    parsed = records.select(
        "file",
        "header",
        "record",
        "is_header",
        explode(array(_split_fields(record))).alias("fields"),
    )
    return parsed.withColumn("problem", problem)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), content).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf'\G("{_QUOTED_CONTENT_PATTERN}"|[^,]*+),'), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & _matches(line, _UNCLOSED_FIELD_PATTERN)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _strip_line_ending(column_name: str) -> Column:
    return rtrim(column_name, lit("\r\n"))
