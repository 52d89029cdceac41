"""CSV records from a table of text lines (file_name, line_no, line), in file order.

The delivery arrives as lines, one row per line, so a record with a quoted line break
spans several rows and may cross a partition boundary. Whether line n starts inside a
quoted field depends on every line before it in the file. Each line is a function from
"inside a quote at the start" to "inside a quote at the end"; on two states there are
four such functions: identity, negation and the two constants. The state before line n
is therefore the value of the last constant line before it, flipped once per negation
line in between. Both parts are ordered scans (a fill-down and a running count), which
``tablesmith.plans.scan`` runs bucket by bucket, so no file ever has to fit in one task.

Field rules: comma-separated; a field that starts with a double quote runs to the next
unpaired quote, ``""`` inside it is one quote, and it may hold commas and line breaks.
Text after the closing quote is kept. Empty fields, quoted or not, are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS
from tablesmith.plans.order import grouped_index
from tablesmith.plans.scan import fill_down, key_span, previous_value, running_sum
from tablesmith.session import BROADCAST_ROWS, join_side, pin

# Regex parts (Java syntax). Possessive quantifiers and the unrolled quoted-field loop
# keep matching linear and free of deep recursion on long cells.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED = '"' + _QUOTED_BODY + r'"[^,]*+'
_UNQUOTED = r'[^",][^,]*+'
_OPEN = '"' + _QUOTED_BODY + r"\z"
_FIELDS_THEN_OPEN = "(?:(?:" + _CLOSED + "|" + _UNQUOTED + ")?,)*+" + _OPEN
# the line ends inside a quote when it starts outside one
ENDS_OPEN_FROM_OUTSIDE = "^" + _FIELDS_THEN_OPEN
# the line ends inside a quote when it starts inside one
ENDS_OPEN_FROM_INSIDE = "^" + _QUOTED_BODY + r"(?:\z|" + '"' + r"[^,]*+," + _FIELDS_THEN_OPEN + ")"
# one field per match, each led by a comma (the record gets one in front, so no match is
# empty): a closed quoted field, an unclosed one, or plain text
FIELD = ",(" + _CLOSED + "|" + _OPEN + r"|[^,]*+)"
_QUOTED_VALUE = r'(?s)^"(' + _QUOTED_BODY + r')"(.*)\z'

BOM = "\ufeff"


def split_fields(record) -> "F.Column":
    """Raw field texts of a CSV record (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def field_value(raw) -> "F.Column":
    """Value of one raw field: quotes removed, ``""`` made one quote, '' made null."""
    quoted = raw.startswith('"')
    closed = raw.rlike(_QUOTED_VALUE)
    inner = F.regexp_extract(raw, _QUOTED_VALUE, 1)
    after = F.regexp_extract(raw, _QUOTED_VALUE, 2)
    unclosed = F.substring(raw, 2, 1 << 30)
    v = (
        F.when(quoted & closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after))
        .when(quoted, F.replace(unclosed, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )
    return F.when(v != F.lit(""), v)


def parse_fields(record) -> "F.Column":
    """Array of field values of a CSV record.

    A record without a double quote is split on commas directly; only records that
    hold a quote go through the field regex.
    """
    plain = F.transform(F.split(record, ",", -1), lambda v: F.when(v != F.lit(""), v))
    return F.when(record.contains('"'), F.transform(split_fields(record), field_value)).otherwise(plain)


def line_states(lines: DataFrame) -> tuple[DataFrame, int]:
    """Of each line with a double quote: file_name, line_no, ``starts_open`` and ``ends_open``; and the span of line_no.

    Lines without one keep the state that they start with. Line 0 of a file is its header and
    is not part of any record. Only flags are shuffled, never the text.
    """
    d = pin(
        lines.filter((F.col("line_no") >= 1) & F.col("line").contains('"')).select(
            "file_name",
            "line_no",
            F.col("line").rlike(ENDS_OPEN_FROM_OUTSIDE).alias("__q0"),
            F.col("line").rlike(ENDS_OPEN_FROM_INSIDE).alias("__q1"),
        )
    )
    span = key_span(d, "line_no")
    d = d.withColumn("__neg", (F.col("__q0") & ~F.col("__q1")).cast("long"))
    # negations strictly before each line
    d = running_sum(d, "__neg", "line_no", by=["file_name"], out="__negs", inclusive=False, span=span)
    # a constant line fixes the state; store it pre-flipped by the negations before it
    is_const = F.col("__q0") == F.col("__q1")
    flips = (F.col("__negs") % 2) == 1
    d = d.withColumn("__carry", F.when(is_const, F.col("__q0") != flips))
    d = fill_down(d, "__carry", "line_no", by=["file_name"], out="__last", inclusive=False, span=span)
    starts = F.coalesce(F.col("__last"), F.lit(False)) != flips
    d = d.withColumn("starts_open", starts)
    d = d.withColumn("ends_open", F.when(F.col("starts_open"), F.col("__q1")).otherwise(F.col("__q0")))
    return d.select("file_name", "line_no", "starts_open", "ends_open"), span


def long_records(lines: DataFrame) -> DataFrame:
    """Records of several lines: file_name, first, last; last is null where the quote never closes."""
    states, span = line_states(lines)
    turns = states.filter(F.col("starts_open") != F.col("ends_open")).withColumn("__up", -F.col("line_no"))
    # the turn below a line that opens a quote is the line that closes it
    turns = previous_value(turns, "line_no", "__up", by=["file_name"], out="last", span=span)
    return turns.filter("ends_open").select("file_name", F.col("line_no").alias("first"), "last")


def csv_records(lines: DataFrame, unfinished: bool = True, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Group lines into CSV records: file_name, line_no (first line), raw, open_quote.

    Records of one line stay where they were read, as long as at most ``broadcast_rows`` lines
    belong to longer ones; only those are gathered. A quote that never closes takes the rest of
    its file into one record, which is left out unless ``unfinished``.
    """
    body = lines.filter(F.col("line_no") >= 1).select("file_name", "line_no", "line")
    long = pin(long_records(lines))
    sizes = long.agg(F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0)), F.count_if(F.col("last").isNull())).first()
    closed = long.filter("last IS NOT NULL").select(
        "file_name", F.col("first").alias("__rec"), F.explode(F.sequence("first", "last")).alias("line_no")
    )
    closed = join_side(closed, sizes[0], broadcast_rows)
    tails = join_side(long.filter("last IS NULL").select("file_name", F.col("first").alias("__tail")), sizes[1], broadcast_rows)

    in_tail = F.col("__tail").isNotNull() & (F.col("line_no") >= F.col("__tail"))
    single = body.join(tails, "file_name", "left").filter(~in_tail).join(closed, ["file_name", "line_no"], "left_anti")
    single = single.select("file_name", "line_no", F.col("line").alias("raw"), F.lit(False).alias("open_quote"))
    parts = body.join(closed, ["file_name", "line_no"]).select("file_name", "__rec", "line_no", "line", F.lit(False).alias("open"))
    if unfinished:
        rest = body.join(tails, "file_name").filter(in_tail)
        parts = parts.unionAll(rest.select("file_name", "__tail", "line_no", "line", F.lit(True)))
    grouped = parts.groupBy("file_name", "__rec", "open").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"))
    joined = F.array_join(F.transform("__parts", lambda p: p["line"]), "\n")
    return single.unionAll(grouped.select("file_name", "__rec", joined, "open"))


def header_checks(lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """One row per file: file_name, header, accepted, problem, bom.

    problem is null when the header fields are exactly ``expected``; else 'order' (same
    names, other order), 'extra' (all of them plus others), 'missing' (only some of them
    and nothing else) or 'names'.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    first = lines.filter(F.col("line_no") == 0)
    bom = F.col("line").startswith(BOM)
    header = F.when(bom, F.substring(F.col("line"), 2, 1 << 30)).otherwise(F.col("line"))
    d = first.select("file_name", header.alias("header"), bom.alias("bom"))
    names = F.transform(split_fields(F.col("header")), field_value)
    names = F.transform(names, lambda x: F.coalesce(x, F.lit("")))
    d = d.withColumn("__names", names)
    accepted = F.col("__names") == exp
    same_set = F.array_sort(F.col("__names")) == F.array_sort(exp)
    has_all = F.size(F.array_except(exp, F.col("__names"))) == 0
    only_known = F.size(F.array_except(F.col("__names"), exp)) == 0
    problem = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(same_set, "order")
        .when(has_all & (F.size("__names") > len(expected)), "extra")
        .when(only_known & ~has_all, "missing")
        .otherwise("names")
    )
    return d.select("file_name", "header", accepted.alias("accepted"), problem.alias("problem"), "bom")


def classify_records(
    lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS, unfinished: bool = True, crlf: bool = False
) -> DataFrame:
    """Every record after the header with its fate; ``unfinished`` as in csv_records.

    With ``crlf``, a carriage return at the end of a record belongs to its line break, not to its last field.

    Columns: file_name, line_no, raw, open_quote, fields (values), field_count,
    header_ok, status ('ok', 'bad' or 'skip' for blank and header-copy records).
    """
    header_text = ",".join(expected)
    recs = csv_records(lines, unfinished)
    if crlf:
        recs = recs.withColumn("raw", F.when(F.col("open_quote"), F.col("raw")).otherwise(F.regexp_replace("raw", r"\r\z", "")))
    heads = header_checks(lines, expected).select("file_name", F.col("accepted").alias("header_ok"))
    recs = recs.join(join_side(heads, heads.count()), "file_name", "left")
    recs = recs.withColumn("fields", parse_fields(F.col("raw")))
    recs = recs.withColumn("field_count", F.size("fields").cast("int"))
    skip = (F.col("raw") == F.lit("")) | (F.col("raw") == F.lit(header_text))
    ok = ~F.col("open_quote") & (F.col("field_count") == len(expected))
    status = F.when(skip, "skip").when(ok, "ok").otherwise("bad")
    return recs.withColumn("status", status).withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))


def parse_records(lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS, numbered: bool = True) -> DataFrame:
    """Accepted records as a table: row_index, file_name, line_no and one text column each.

    row_index orders by file_name, then line_no, densely from 0. Copies are kept.
    """
    records = classify_records(lines, expected, unfinished=False)
    if numbered:
        return _numbered(pin(_accepted(records, expected)), expected)
    return _accepted(records, expected)


def _accepted(records: DataFrame, expected: Sequence[str]) -> DataFrame:
    cols = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(expected)]
    return records.filter((F.col("status") == "ok") & F.col("header_ok")).select("file_name", "line_no", *cols)


def parse_with_quarantine(
    lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS, crlf: bool = False, numbered: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The table of parse_records and the malformed records of quarantine, from one parse; ``crlf`` as in classify_records.

    The parse is the costly part (regex scans and ordered line states); numbering reads the
    table several times, so both results start from the written records.
    """
    bad = F.col("status") == "bad"
    records = pin(
        classify_records(lines, expected, crlf=crlf)
        .filter(F.col("header_ok") & (F.col("status") != "skip"))
        .withColumns({"raw": F.when(bad, F.col("raw")), "fields": F.when(~bad, F.col("fields"))})
    )
    accepted = _accepted(records, expected)
    return _numbered(accepted, expected) if numbered else accepted, _malformed(records)


def _numbered(records: DataFrame, expected: Sequence[str]) -> DataFrame:
    table = grouped_index(records, "file_name", "line_no", out="row_index")
    return table.select("row_index", "file_name", "line_no", *expected)


def quarantine(lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Malformed records of accepted files: file_name, line_no, field_count, reason, raw."""
    return _malformed(classify_records(lines, expected))


def _malformed(records: DataFrame) -> DataFrame:
    recs = records.filter((F.col("status") == "bad") & F.col("header_ok"))
    reason = F.when(F.col("open_quote"), "open quote").otherwise("fields")
    return recs.select("file_name", "line_no", "field_count", reason.alias("reason"), "raw")


def record_fates(lines: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """(file_name, accepted) of every record but blank lines and copies of the header."""
    records = classify_records(lines, expected).filter(F.col("status") != "skip")
    return records.select("file_name", ((F.col("status") == "ok") & F.col("header_ok")).alias("accepted"))


def run_counts(lines: DataFrame, fates: DataFrame | None = None, expected: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Per file: lines, records_in, header_ok, records_ok, records_bad; ``fates`` are those of record_fates, if at hand."""
    fates = record_fates(lines, expected) if fates is None else fates
    per_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    per_recs = fates.groupBy("file_name").agg(F.count(F.lit(1)).alias("records_in"), F.count_if("accepted").alias("records_ok"))
    heads = header_checks(lines, expected).select("file_name", F.col("accepted").alias("header_ok"))
    d = per_lines.join(heads, "file_name", "left").join(per_recs, "file_name", "left")
    rin = F.coalesce(F.col("records_in"), F.lit(0)).cast("long")
    rok = F.coalesce(F.col("records_ok"), F.lit(0)).cast("long")
    return d.select(
        "file_name",
        F.col("lines").cast("long").alias("lines"),
        rin.alias("records_in"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        rok.alias("records_ok"),
        (rin - rok).alias("records_bad"),
    )
