"""The raw action log: one action per text line, 13 fields joined by ``_``.

A line holds, in order: date, user_id, session_id, page_id, action_time,
search_keyword, click_category_id, click_product_id, order_category_ids,
order_product_ids, pay_category_ids, pay_product_ids and city_id.  There is
no quoting, so a ``_`` inside a keyword shifts every later field; such a
line no longer has exactly 13 fields and is rejected.

Lines are handled as a DataFrame ``(line_id bigint, file_name string, value
string)``.  ``read_log_text`` builds one from text files; a table landed by an
upstream reader with those columns works the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.text import strict_bigint

# Field names of a log line, in line order.
FIELD_NAMES = (
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)
# Positions of the fields that hold integers.
INTEGER_FIELDS = (1, 3, 6, 7, 12)
N_FIELDS = len(FIELD_NAMES)

# Columns of the typed action table made from the log.
TYPED_COLUMNS = ("line_id", "file_name") + FIELD_NAMES

REASON_EMPTY = "empty"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"

OUTCOME_VALID = "valid"
OUTCOME_QUARANTINE = "quarantine"


def read_log_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read log files as lines ``(line_id, file_name, value)``.

    ``file_name`` is the file each line came from.  ``line_id`` increases with
    line order inside each file split and is unique across the read; it is the
    tie-breaker for actions logged at the same second.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value"),
    )


def read_log_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a log kept as text files, below one or more folders, as lines ``(line_id, file_name, value)``.

    A line ends at a line feed, a carriage return or both.  ``line_id`` sorts
    the lines as the log has them: by file path, then by place in the file.
    Spark may read a file in several blocks and in any order, so the place is
    the block's start and the line's number within that block.  Sorting by
    ``line_id`` therefore gives the same order however the log is cut into
    files and the files into blocks.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths)
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    return raw.select(place.alias("line_id"), F.col("_metadata.file_path").alias("file_name"), "value")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line split on ``_``, every piece kept as text."""
    return lines.withColumn("fields", F.split(F.col("value"), "_", -1))


def field(i: int) -> Column:
    """Field ``i`` (0-based) of a split line; NULL when the line is shorter."""
    return F.get(F.col("fields"), i)


def field_columns() -> list[Column]:
    """The 13 fields of a split line as text columns named after their meaning."""
    return [field(i).alias(name) for i, name in enumerate(FIELD_NAMES)]


def has_all_fields() -> Column:
    return F.size(F.col("fields")) == N_FIELDS


def line_reason() -> Column:
    """Why a split line is rejected, or NULL when it is valid.

    Needs the ``ints`` column of :func:`classify_lines`.  The first rule that
    applies wins: ``empty`` for an empty line, ``field_count`` when splitting
    does not give exactly 13 fields, ``bad_integer`` when one of the five
    integer fields does not read as a 64-bit integer after trimming white
    space.
    """
    return (
        F.when(F.col("value") == "", F.lit(REASON_EMPTY))
        .when(~has_all_fields(), F.lit(REASON_FIELD_COUNT))
        .when(F.exists("ints", lambda x: x.isNull()), F.lit(REASON_BAD_INTEGER))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split every line, read its five integer fields once, and add ``reason``.

    ``ints`` holds the integer fields in line order (NULL where unreadable);
    ``reason`` is NULL for a valid line.
    """
    split = split_lines(lines)
    ints = F.transform(F.array(*[field(i) for i in INTEGER_FIELDS]), strict_bigint)
    # The integers come out of a one-element generator: a filter on ``reason``
    # then stays above the parse instead of being pushed below it, where it
    # would parse every line a second time.
    parsed = split.select("*", F.explode(F.array(ints)).alias("ints"))
    return parsed.withColumn("reason", line_reason())


def _field_values() -> list[tuple[str, Column]]:
    """(name, value) of the 13 typed fields of a :func:`classify_lines` frame."""
    out = []
    for i, name in enumerate(FIELD_NAMES):
        value = F.col("ints")[INTEGER_FIELDS.index(i)] if i in INTEGER_FIELDS else field(i)
        out.append((name, value))
    return out


def valid_actions(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of a :func:`classify_lines` frame."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id", "file_name", *[v.alias(n) for n, v in _field_values()]
    )


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows ``(line_id, file_name, value, reason)`` of the invalid lines."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "value", "reason")


def ingest_outcomes(classified: DataFrame) -> DataFrame:
    """Every line once, typed where valid and kept as text where not.

    ``outcome`` is ``valid`` or ``quarantine``.  Written partitioned by
    ``outcome``, this lands the typed table and the quarantine from one scan
    and one parse of the lines.
    """
    valid = F.col("reason").isNull()
    return classified.select(
        "line_id",
        "file_name",
        *[F.when(valid, v).alias(n) for n, v in _field_values()],
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        F.when(valid, F.lit(OUTCOME_VALID)).otherwise(F.lit(OUTCOME_QUARANTINE)).alias("outcome"),
    )


def parse_actions(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Turn log lines into (typed actions, quarantined lines).

    ``on_error`` says what an invalid line does: ``quarantine`` (the
    default) puts it in the second frame, ``drop`` leaves it out silently
    (the second frame is then empty), and ``fail`` makes the job that reads
    the typed rows stop with an error naming the first bad line it meets.
    Text fields stay untouched, sentinels included; the five integer fields
    become bigint.
    """
    classified = classify_lines(lines)
    if on_error == "fail":
        message = F.concat(F.lit("invalid log line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason"))
        checked = classified.withColumn("_check", F.when(F.col("reason").isNotNull(), F.raise_error(message)))
        return valid_actions(checked.where(F.col("_check").isNull())), invalid_lines(classified.limit(0))
    if on_error == "drop":
        return valid_actions(classified), invalid_lines(classified.limit(0))
    if on_error == "quarantine":
        return valid_actions(classified), invalid_lines(classified)
    raise ValueError(f"unknown on_error {on_error!r}; use 'quarantine', 'drop' or 'fail'")


def split_action_fields(lines: DataFrame) -> DataFrame:
    """Lines with exactly 13 fields as ``line_id, f0..f12``, text untouched."""
    split = split_lines(lines).where(has_all_fields())
    return split.select("line_id", *[field(i).alias(f"f{i}") for i in range(N_FIELDS)])


def well_formed_of_split(split: DataFrame) -> DataFrame:
    """Split lines with exactly 13 fields, each field as a text column named after it."""
    return split.where(has_all_fields()).select("line_id", "file_name", *field_columns())


def well_formed_fields(lines: DataFrame) -> DataFrame:
    """Lines with exactly 13 fields, each field as a text column named after it."""
    return well_formed_of_split(split_lines(lines))
