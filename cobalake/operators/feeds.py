"""Text feeds: fixed-width lines cut by copybook layout, and header-less delimited lines.

Fixed-width lines are realigned per feed (leading characters dropped, leading spaces added),
padded to the layout width and cut with ``substring``. Delimited lines are split with one
regular expression that honours double-quoted fields (commas and doubled quotes inside),
so parsing stays a JVM expression and surplus fields are kept, joined, as ``UnKnown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions.dates import is_calendar_date
from .decode import FieldSpec, RecordLayout

# A comma and the field behind it: double-quoted ("" stands for one quote) or a run without
# commas. Every field of a line has such a comma once one is put before the line. The possessive
# quantifiers keep the matcher from recursing over long fields.
CSV_FIELD = r',(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+|[^,]*+)'


def realign(line: Column, remove_leading_chars: int, add_leading_spaces: int) -> Column:
    """Drop the first ``remove_leading_chars`` characters, then prefix spaces."""
    out = line
    if remove_leading_chars:
        out = F.substring(out, remove_leading_chars + 1, 1 << 30)
    if add_leading_spaces:
        out = F.concat(F.lit(" " * add_leading_spaces), out)
    return out


def layout_width(layout: RecordLayout) -> int:
    return max((f.offset + f.length for f in layout.fields_at("")), default=0)


def cut_text_field(text: Column, spec: FieldSpec) -> tuple[Column, Column]:
    """(value, valid) of a display field cut from a padded text line."""
    raw = F.substring(text, spec.offset + 1, spec.length)
    if spec.tag == "numeric":
        return N.display_digits(raw, spec.length, spec.scale, signed=False)
    return raw, F.lit(True)


def cut_fixed_text(lines: DataFrame, layout: RecordLayout, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Cut realigned lines of one record type into its fields (text as cut, numerics digits
    only with implied scale, anything else null)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != text_col]
    width = layout_width(layout)
    padded = F.rpad(F.col(text_col), width, " ") if width else F.col(text_col)
    padded = F.when(F.length(F.col(text_col)) >= width, F.col(text_col)).otherwise(padded)
    df = lines.withColumn("_padded", padded)
    cols = [F.col(c) for c in keep]
    for spec in layout.fields_at(""):
        value, _ = cut_text_field(F.col("_padded"), spec)
        cols.append(value.alias(spec.column))
    return df.select(*cols)


def bad_number(text: Column, layout: RecordLayout) -> Column:
    """True when a numeric field of the layout (line padded to the layout width) holds a
    character other than a digit."""
    width = layout_width(layout)
    padded = F.rpad(text, width, " ")
    padded = F.when(F.length(text) >= width, text).otherwise(padded)
    checks = [
        ~F.coalesce(F.substring(padded, f.offset + 1, f.length).rlike("^[0-9]+$"), F.lit(False))
        for f in layout.fields_at("")
        if f.tag == "numeric"
    ]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


# ----------------------------------------------------------------------------- delimited

def csv_fields(line: Column) -> Column:
    """All fields of a comma-separated line, quotes removed ('""' -> '"'), inner spaces kept.
    An empty unquoted field is null; an empty quoted field is an empty string."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, r'(?s)^\s*"(.*)"\s*$', 1)
        quoted = f.rlike(r'(?s)^\s*"(.*)"\s*$')
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).when(f == "", F.lit(None)).otherwise(f)

    return F.transform(raw, unquote)


def typed_delimited(lines: DataFrame, fields: list[FieldSpec], line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse lines into the copybook's fields in order: integers (leading zeros dropped) and
    decimals (optional '-' and point) or null, text as is; missing trailing fields are null
    and fields after the last one, joined with ',', form ``UnKnown`` (null if none)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    df = lines.withColumn("_f", csv_fields(F.col(line_col)))
    cols = [F.col(c) for c in keep]
    for i, spec in enumerate(fields, start=1):
        v = F.when(F.size("_f") >= i, F.element_at("_f", i))
        if spec.tag == "numeric" or spec.tag in ("scomp3", "ucomp3", "sbinary", "ubinary"):
            if spec.scale:
                target = f"decimal({max(spec.digits or spec.length, spec.scale + 1)},{spec.scale})"
                ok = v.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
            else:
                target = "bigint"
                ok = v.rlike(r"^[+-]?[0-9]+$")
            v = F.when(F.coalesce(ok, F.lit(False)), v.try_cast(target))
        cols.append(v.alias(spec.column))
    n = len(fields)
    extra = F.slice("_f", n + 1, F.greatest(F.size("_f") - n, F.lit(1)))
    cols.append(F.when(F.size("_f") > n, F.array_join(extra, ",", "")).alias("UnKnown"))
    return df.select(*cols)


def stamp_cycle_date(files: DataFrame, controls: DataFrame) -> DataFrame:
    """Cycle date per file: a valid control (exactly eight digits forming a real date; the
    latest written_at, then the greatest date, wins) or else the first run of eight digits
    in the file name. Output: file_name, cycle_date, source ('control' / 'name' / null)."""
    valid = controls.where(is_calendar_date(F.col("cycle_date")))
    best = valid.groupBy(F.col("data_file").alias("file_name")).agg(
        F.max(F.struct("written_at", "cycle_date")).alias("_best")
    )
    name_date = F.regexp_extract("file_name", r"([0-9]{8})", 1)
    df = files.join(best, "file_name", "left")
    ctl = F.col("_best.cycle_date")
    return df.select(
        "file_name",
        F.coalesce(ctl, F.when(name_date != "", name_date)).alias("cycle_date"),
        F.when(ctl.isNotNull(), F.lit("control")).when(name_date != "", F.lit("name")).alias("source"),
    )
