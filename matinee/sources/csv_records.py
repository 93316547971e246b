"""Splittable reader for CSV files with multiline fields.

Spark's built-in reader assigns such a file to a single task, since a task that starts mid-file
cannot know whether it is inside quotes. However, every quote toggles that state. The file is
therefore read as plain lines, each chunk counts its records for both possible starting states, and
a prefix sum over the chunks' quote counts selects the correct one (Ge et al. 2019). Only the lines
of multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from matinee.scratch import materialize
from matinee.sources.files import Location

CHUNK_KEYS = ["file", "chunk"]
# Matches a quoted field (embedded quotes doubled) or an unquoted field, plus its trailing comma.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'


def read_fields(source: Location, schema: Mapping[str, str]) -> DataFrame:
    """Return each record's ``number`` and typed ``fields``. Headers must match ``schema``.

    An unquoted empty field is null, while a quoted one is the empty string. A header mismatch, a
    wrong field count, an unparseable value or an unclosed quote fails the job.
    """
    terminated_record = concat("record", lit(","))
    tokenized = read_records(source).withColumn(
        "raw",
        explode(array(regexp_extract_all(terminated_record, lit(_FIELD_PATTERN)))),
    )
    texts = [_unquote(get("raw", i)) for i in range(len(schema))]
    values = [
        text.try_cast(data_type) for text, data_type in zip(texts, schema.values())
    ]

    is_valid = (size("raw") == len(schema)) & (array_join("raw", ",") == col("record"))
    for name, text, value in zip(schema, texts, values):
        is_parseable = value.isNotNull() | text.isNull() | (text == "")
        is_valid &= when(col("is_header"), lower(text) == name.lower()).otherwise(
            is_parseable
        )
    error_message = format_string(
        "Malformed record in %s: %s", "file", left("record", lit(200))
    )
    is_data = when(is_valid, ~col("is_header")).otherwise(raise_error(error_message))
    fields = struct(*[value.alias(name) for name, value in zip(schema, values)])
    return tokenized.filter(is_data).select("number", fields.alias("fields"))


def read_records(source: Location) -> DataFrame:
    """Return ``file, is_header, number, record``, with each record's line terminator stripped.

    Records are numbered from 1, in file name order. Headers and blank lines are not counted.
    """
    lines = materialize(_count_records_in_chunks(source))
    starts_in_quotes = col("starts_inside")
    has_odd_quotes = col("odd")
    record_number = col("n_before") + when(starts_in_quotes, col("n_odd")).otherwise(
        col("n_even")
    )
    numbered_lines = lines.join(_compute_chunk_states(lines), CHUNK_KEYS).withColumn(
        "number", record_number
    )

    record_keys = ["file", "is_header", "number"]
    is_single_line = (col("flipped") == starts_in_quotes) & ~has_odd_quotes
    sorted_lines = sort_array(collect_list(struct("chunk", "at", "line")))["line"]
    multiline_records = (
        numbered_lines.filter(~is_single_line)
        .groupBy(record_keys)
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        numbered_lines.filter(is_single_line & ~_is_blank())
        .select(*record_keys, "line")
        .union(multiline_records)
        .select(*record_keys, regexp_replace("line", r"\r\z", "").alias("record"))
    )


def _count_records_in_chunks(source: Location) -> DataFrame:
    """Return each line with its chunk's running record counts for both starting quote states.

    ``n_even`` assumes the chunk starts outside quotes, and ``n_odd`` inside. ``odd`` marks lines
    with an odd number of quotes, and ``flipped`` those preceded by an odd number in their chunk.
    """
    without_quotes = replace("value", lit('"'))
    lines = source.spark.read.text(source.path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("chunk"),
        monotonically_increasing_id().alias("at"),
        make_valid_utf8("value").alias("line"),
        ((octet_length("value") - octet_length(without_quotes)) % 2 == 1).alias("odd"),
    )
    chunk_window = Window.partitionBy(CHUNK_KEYS).orderBy("at")
    has_text = ~_is_blank()
    is_first = has_text & (count_if(has_text).over(chunk_window) == 1)
    can_start_record = has_text & ~col("is_header")
    return lines.withColumns(
        {
            "flipped": (count_if("odd").over(chunk_window) % 2 == 1) != col("odd"),
            "is_header": is_first & (col("chunk") == 0),
        }
    ).withColumns(
        {
            "n_even": count_if(can_start_record & ~col("flipped")).over(chunk_window),
            "n_odd": count_if(can_start_record & col("flipped")).over(chunk_window),
        }
    )


def _compute_chunk_states(lines: DataFrame) -> DataFrame:
    """Compute whether each chunk ``starts_inside`` quotes and how many records begin before it.

    There is only one row per read task, so the window sums are cheap.
    """
    file_window = Window.partitionBy("file")
    unclosed_quote_error = raise_error(
        format_string("A quote in %s is never closed.", "file")
    )
    quotes_before = F.sum("quotes").over(file_window.orderBy("chunk")) - col("quotes")
    starts_in_quotes = when(
        F.sum("quotes").over(file_window) % 2 == 0, quotes_before % 2 == 1
    )
    record_count = when(col("starts_inside"), col("n_odd")).otherwise(col("n_even"))
    record_offset = F.sum(record_count).over(Window.orderBy(CHUNK_KEYS)) - record_count
    return (
        lines.groupBy(CHUNK_KEYS)
        .agg(count_if("odd"), F.max("n_even"), F.max("n_odd"))
        .toDF(*CHUNK_KEYS, "quotes", "n_even", "n_odd")
        .withColumn("starts_inside", starts_in_quotes.otherwise(unclosed_quote_error))
        .select(*CHUNK_KEYS, "starts_inside", record_offset.alias("n_before"))
    )


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
