"""Parsing and auditing the raw capture tree.

The capture tree arrives as text rows ``(path, line_no, line, landed_at)``:
one row per line of a tab-separated connection log. Each file opens with
``#`` header lines and normally ends with ``#close``. A data line has 21
fields; field 21 packs tunnel parents, label and detailed label separated
by runs of three or more spaces.

Everything here is column expressions plus shuffles on ``(path, line_no)``
or smaller keys; a hot capture or file never lands in one task, because
repeated deliveries are removed per line and every count is pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import (
    epoch_date,
    epoch_seconds,
    is_integer_text,
    parse_bigint,
    parse_int,
    split_item,
)

# Integer fields of a log line (1-based field number, column, type).
_INTEGER_FIELDS = {
    i + 1: (name, kind) for i, (name, kind) in enumerate(schemas.CONN_LOG_COLUMNS) if kind != "string"
}
LABEL_SEPARATOR = " {3,}"
TS_TEXT = r"^[0-9]+([.][0-9]+)?$"
TS_WITH_FRACTION = r"^[0-9]+[.][0-9]+$"


def capture_of(path: Column | str = "path") -> Column:
    """The capture directory: the first ``/``-separated segment of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def path_has_segment(path: Column | str, names: Iterable[str]) -> Column:
    """True when some ``/``-separated segment of ``path`` equals one of ``names``.

    Comparison is exact and case-sensitive; a segment that merely starts
    with a name does not match.
    """
    p = F.col(path) if isinstance(path, str) else path
    names = list(names)
    if not names:
        return F.lit(False)
    return F.exists(F.split(p, "/", -1), lambda seg: seg.isin(names))


def exclude_captures(lines: DataFrame, names: Iterable[str] = schemas.HONEYPOT_CAPTURES) -> DataFrame:
    """Leave out rows of the named captures, matched on a whole path segment."""
    return lines.where(~path_has_segment("path", names))


LINE_KEY = ["path", "line_no"]

#: Buckets of log paths that are marked as holding repeated lines. The marks
#: are broadcast, so this bounds their size whatever the number of files.
PATH_BUCKETS = 1 << 20


def _path_bucket() -> Column:
    return F.pmod(F.xxhash64("path"), F.lit(PATH_BUCKETS)).alias("path_bucket")


def repeated_path_buckets(conn_lines: DataFrame) -> DataFrame:
    """Buckets of the paths that hold some line more than once.

    Only the two narrow key columns are read and shuffled (after a map-side
    partial count), never the line text.
    """
    repeated = conn_lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated.select(_path_bucket()).distinct()


def distinct_lines(lines: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """One row per ``(path, line_no)``: a file delivered twice counts once.

    Repeats are rare (a re-delivered file), so instead of shuffling every
    line to compare it, the files with repeats are found from the narrow key
    columns of ``raw`` (the tree the lines came from; ``lines`` itself by
    default). Lines of other files pass through; only files in a marked
    bucket are shuffled and de-duplicated.
    """
    marked = F.broadcast(repeated_path_buckets(lines if raw is None else raw))
    keyed = lines.select("*", _path_bucket())
    single = keyed.join(marked, "path_bucket", "left_anti")
    multi = keyed.join(marked, "path_bucket", "left_semi").dropDuplicates(LINE_KEY)
    return single.unionByName(multi).drop("path_bucket")


def strip_carriage_return(col: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    # A suffix test and a substring instead of a regular expression: this
    # runs on every raw line.
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def is_comment(text: Column) -> Column:
    return text.startswith("#")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty, non-comment lines with the carriage return removed.

    Keeps ``path``, ``line_no``, ``landed_at`` and the cleaned ``line``.
    Repeated deliveries are not removed here, so callers can filter first
    and remove them on the smaller set.
    """
    text = strip_carriage_return("line")
    return lines.withColumn("line", text).where((F.col("line") != "") & ~is_comment(F.col("line")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the tab-split line) and ``field_count``.

    The split is produced by a generator over a one-element array. Row for
    row this is the same as a plain column, but later filters on the fields
    cannot be pushed below it, so the line is split once per row instead of
    once per field reference inside every pushed-down predicate.
    """
    split = F.explode(F.array(F.split("line", "\t", -1))).alias("fields")
    return lines.select("*", split).withColumn("field_count", F.size("fields"))


def _field(i: int) -> Column:
    """Field ``i`` (1-based) of the split line; NULL when missing."""
    return F.get(F.col("fields"), F.lit(i - 1))


def _integer_ok(i: int, kind: str) -> Column:
    text = _field(i)
    parsed = parse_int(text) if kind == "int" else parse_bigint(text)
    return parsed.isNotNull()


def integers_ok() -> Column:
    """True when every integer field is a base-10 integer within its type."""
    ok = F.lit(True)
    for i, (_, kind) in _INTEGER_FIELDS.items():
        ok = ok & F.coalesce(_integer_ok(i, kind), F.lit(False))
    return ok


def is_well_formed() -> Column:
    """Exactly 21 fields and all integer fields valid."""
    return (F.col("field_count") == 21) & integers_ok()


def log_columns() -> list[Column]:
    """The 21 typed log columns from ``fields``; integers NULL when invalid."""
    cols = []
    for i, (name, kind) in enumerate(schemas.CONN_LOG_COLUMNS, start=1):
        text = _field(i)
        if kind == "int":
            cols.append(parse_int(text).alias(name))
        elif kind == "bigint":
            cols.append(parse_bigint(text).alias(name))
        else:
            cols.append(text.alias(name))
    return cols


def label_columns(field21: Column | str = "tunnel_parents") -> list[Column]:
    """Unpack field 21 into tunnel parents, label and detailed label."""
    return [
        split_item(field21, LABEL_SEPARATOR, 0).alias("tunnel_parents"),
        split_item(field21, LABEL_SEPARATOR, 1).alias("label"),
        split_item(field21, LABEL_SEPARATOR, 2).alias("detailed_label"),
    ]


def calendar_columns(ts: Column | str = "ts") -> list[Column]:
    """``timestamp`` (epoch seconds as text) and its UTC year, month, day."""
    seconds = epoch_seconds(ts)
    day = epoch_date(seconds)
    return [
        seconds.alias("timestamp"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    ]


def read_conn_log(conn_lines: DataFrame) -> DataFrame:
    """Every data line of the tree as the 21 typed log columns.

    Honeypot captures are included. ``corrupt_record`` keeps the line when it
    has other than 21 fields or an integer field failed, so malformed lines
    stay visible rather than silently becoming NULLs.
    """
    parsed = with_fields(distinct_lines(data_lines(conn_lines.select("path", "line_no", "line")), conn_lines))
    return parsed.select(
        "path",
        "line_no",
        capture_of("path").alias("capture"),
        *log_columns(),
        F.when(~is_well_formed(), F.col("line")).alias("corrupt_record"),
    )


def malformed_reason() -> Column:
    """First failing rule of a data line, or NULL when the line is well formed."""
    return (
        F.when(F.col("field_count") != 21, F.lit("field_count"))
        .when(~integers_ok(), F.lit("bad_integer"))
        .when(~F.coalesce(_field(1).rlike(TS_TEXT), F.lit(False)), F.lit("bad_ts"))
    )


def malformed_lines(conn_lines: DataFrame) -> DataFrame:
    """Quarantine report: each data line that cannot become a flow, with its reason."""
    parsed = with_fields(distinct_lines(data_lines(conn_lines.select("path", "line_no", "line")), conn_lines))
    return (
        parsed.withColumn("reason", malformed_reason())
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "reason", F.col("field_count").cast("int").alias("field_count"), "line")
    )


def parsed_flows(
    conn_lines: DataFrame,
    excluded: Iterable[str] = schemas.HONEYPOT_CAPTURES,
    keep: Iterable[str] = (),
    dedupe: bool = True,
) -> DataFrame:
    """Well-formed flow lines of the non-excluded captures, parsed.

    Returns the 21 log columns with field 21 still whole, plus any ``keep``
    columns of the input (such as ``path``). Filters run before the
    ``(path, line_no)`` de-duplication so the shuffle carries only kept lines.
    A stream passes ``dedupe=False`` and removes repeats with its own
    watermarked state instead.
    """
    keep = list(keep)
    wanted = ["path", "line_no", "line"] + [c for c in keep if c not in ("path", "line_no", "line")]
    lines = exclude_captures(data_lines(conn_lines.select(*wanted)), excluded)
    if dedupe:
        lines = distinct_lines(lines, conn_lines)
    parsed = with_fields(lines).where(is_well_formed())
    return parsed.select(*keep, *log_columns())


def clean_flows(
    conn_lines: DataFrame,
    excluded: Iterable[str] = schemas.HONEYPOT_CAPTURES,
    keep: Iterable[str] = (),
    dedupe: bool = True,
) -> DataFrame:
    """Cleaned lake rows: parsed flows with labels unpacked and calendar columns.

    Columns are the 20 first log columns, ``tunnel_parents``, ``label``,
    ``detailed_label``, ``timestamp``, ``year``, ``month``, ``day``, after
    any ``keep`` columns.
    """
    keep = list(keep)
    flows = parsed_flows(conn_lines, excluded, keep, dedupe)
    first20 = [name for name, _ in schemas.CONN_LOG_COLUMNS[:20]]
    return flows.select(
        *keep, *first20, *label_columns("tunnel_parents"), *calendar_columns("ts")
    )


def sorted_lines(conn_lines: DataFrame, excluded: Iterable[str] = schemas.HONEYPOT_CAPTURES) -> DataFrame:
    """Flows and malformed lines of the non-excluded captures, told apart by ``kind``.

    Each line is parsed once. ``flows`` rows hold the columns of
    :func:`clean_flows`, ``malformed`` rows those of :func:`malformed_lines`; the
    other columns are NULL. A well-formed line without a numeric time is both.
    """
    lines = exclude_captures(data_lines(conn_lines.select("path", "line_no", "line")), excluded)
    parsed = with_fields(distinct_lines(lines, conn_lines)).withColumn("reason", malformed_reason())
    kinds = F.array(F.when(is_well_formed(), F.lit("flows")), F.when(F.col("reason").isNotNull(), F.lit("malformed")))
    told = parsed.select("*", F.explode(F.array_compact(kinds)).alias("kind"))
    first20 = [name for name, _ in schemas.CONN_LOG_COLUMNS[:20]]
    typed = told.select("kind", "path", "line_no", "reason", F.col("field_count").cast("int").alias("field_count"), "line", *log_columns())
    flow = [*first20, *label_columns("tunnel_parents"), *calendar_columns("ts")]
    names = [*first20, "tunnel_parents", "label", "detailed_label", "timestamp", "year", "month", "day"]
    is_flow = F.col("kind") == "flows"
    return typed.select(
        "kind",
        *[F.when(~is_flow, F.col(c)).alias(c) for c in ("path", "line_no", "reason", "field_count", "line")],
        *[F.when(is_flow, F.col(c) if isinstance(c, str) else c).alias(name) for name, c in zip(names, flow)],
    )


def unsplit_label_lines(conn_lines: DataFrame) -> DataFrame:
    """Well-formed flow lines whose field 21 does not unpack into exactly three parts."""
    flows = parsed_flows(conn_lines, keep=["path", "line_no"])
    parts = F.size(F.split("tunnel_parents", LABEL_SEPARATOR, -1))
    return flows.where(parts != 3).select(
        "path", "line_no", "uid", parts.cast("int").alias("parts"), F.col("tunnel_parents").alias("field21")
    )


def capture_file_inventory(
    conn_lines: DataFrame, excluded: Iterable[str] = schemas.HONEYPOT_CAPTURES
) -> DataFrame:
    """One audit row per log file: capture, landing, line counts, day range, closure."""
    lines = distinct_lines(conn_lines.select("path", "line_no", "line"), conn_lines)
    # A repeated line can have landed at another time, so all rows count here.
    landed = conn_lines.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    text = strip_carriage_return("line")
    is_data = (text != "") & ~text.startswith("#")
    field1 = F.substring_index(text, "\t", 1)
    data_day = F.when(is_data & field1.rlike(TS_WITH_FRACTION), epoch_date(epoch_seconds(field1)))
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line").startswith("#")).alias("comment_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.bool_or(F.col("line").startswith("#close")).alias("has_close"),
        F.min(data_day).alias("first_day"),
        F.max(data_day).alias("last_day"),
    )
    capture = capture_of("path")
    return per_file.join(landed, "path").select(
        "path",
        capture.alias("capture"),
        (F.size(F.split("path", "/", -1)) - 1).cast("int").alias("depth"),
        "landed_at",
        "total_lines",
        "comment_lines",
        "data_lines",
        "has_close",
        "first_day",
        "last_day",
        capture.isin(list(excluded)).alias("excluded"),
    )


def file_open_days(conn_lines: DataFrame) -> DataFrame:
    """Per file, the UTC day of its ``#open`` header line (files without one are absent)."""
    text = strip_carriage_return("line")
    opened = F.substring_index(text, "\t", -1)
    stamp = F.try_to_timestamp(opened, F.lit("yyyy-MM-dd-HH-mm-ss"))
    return (
        conn_lines.where(F.col("line").startswith("#open"))
        .select("path", F.to_date(stamp).alias("open_day"))
        .where(F.col("open_day").isNotNull())
        .groupBy("path")
        .agg(F.min("open_day").alias("open_day"))
    )


def late_lines_by_file(conn_lines: DataFrame) -> DataFrame:
    """Flows that arrive in a file later than their own day, per file and flow day.

    Flows are counted per ``(path, flow_day)`` first, so the join with the
    per-file open day works on small aggregates instead of flow rows.
    """
    flows = clean_flows(conn_lines, keep=["path"])
    flow_day = F.make_date("year", "month", "day")
    per_day = flows.where(F.col("year").isNotNull()).groupBy("path", flow_day.alias("flow_day")).agg(
        F.count(F.lit(1)).alias("late_flows")
    )
    joined = per_day.join(file_open_days(conn_lines), "path", "inner")
    return joined.where(F.col("flow_day") < F.col("open_day")).select(
        "path",
        "flow_day",
        "open_day",
        F.datediff("open_day", "flow_day").cast("int").alias("days_late"),
        "late_flows",
    )


def flows_by_capture_day(conn_lines: DataFrame) -> DataFrame:
    """Cleaned flow volume per capture and UTC day, with the label mix.

    Flows whose ``ts`` is no number have no day and are not counted.
    """
    flows = clean_flows(conn_lines, keep=["path"]).where(F.col("year").isNotNull())
    return flows.groupBy(
        capture_of("path").alias("capture"), F.make_date("year", "month", "day").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("label") == "Malicious").alias("malicious"),
        F.count_if(F.col("label") == "Benign").alias("benign"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )


def duplicate_file_deliveries(conn_lines: DataFrame) -> DataFrame:
    """Files with at least one line delivered more than once."""
    per_line = conn_lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("path")
        .agg(F.max("n").alias("copies"), F.sum(F.col("n") - 1).alias("repeated_rows"))
        .where(F.col("copies") > 1)
    )


__all__ = [
    "capture_file_inventory",
    "capture_of",
    "clean_flows",
    "data_lines",
    "distinct_lines",
    "duplicate_file_deliveries",
    "exclude_captures",
    "file_open_days",
    "flows_by_capture_day",
    "is_integer_text",
    "late_lines_by_file",
    "malformed_lines",
    "parsed_flows",
    "path_has_segment",
    "read_conn_log",
    "sorted_lines",
    "unsplit_label_lines",
]
