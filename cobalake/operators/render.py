"""Text renderings of decoded fields and derived columns.

* ``render_text_variants``: 'quotedtext' fields are wrapped in double quotes (two characters
  wider), 'specialtext' fields have control characters replaced by spaces, 'null' fields
  are emitted as NULL, and a field whose width depends on another field is cut to the
  length that field gives.
* ``derive_columns``: a derived column is computed from its listed source fields and placed
  right after the last of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL_CHARS = r"[\x00-\x1F\x7F]"


def quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def special(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_CHARS, " ")


def widened(text: Column, length: Column) -> Column:
    """``text`` cut to the (non-negative) length held by another field."""
    n = F.greatest(F.coalesce(length.cast("int"), F.lit(0)), F.lit(0))
    return F.substring(text, F.lit(1), n)


def render_text_variants(df: DataFrame, tags: dict[str, str], widen: dict[str, str] | None = None) -> DataFrame:
    """Render the columns named in ``tags`` ('quotedtext', 'specialtext' or 'null') and cut
    the columns in ``widen`` to the length held by the column they name."""
    out = {}
    for name, tag in tags.items():
        col = F.col(name)
        if tag == "quotedtext":
            out[name] = quoted(col)
        elif tag == "specialtext":
            out[name] = special(col)
        elif tag == "null":
            out[name] = F.lit(None).cast("string")
    for name, length_col in (widen or {}).items():
        out[name] = widened(out.get(name, F.col(name)), F.col(length_col))
    return df.withColumns(out)


@dataclass(frozen=True)
class Derivation:
    """A derived column: its name, its source columns and a Spark SQL expression."""

    name: str
    sources: tuple[str, ...]
    expression: str


def derive_columns(df: DataFrame, derivations: list[Derivation]) -> DataFrame:
    """Add each derived column right after the last of its source columns."""
    cols = list(df.columns)
    for d in derivations:
        missing = [s for s in d.sources if s not in cols]
        if missing:
            raise ValueError(f"{d.name}: unknown source fields {missing}")
        at = max(cols.index(s) for s in d.sources) + 1
        cols.insert(at, d.name)
    exprs = {d.name: F.expr(d.expression).alias(d.name) for d in derivations}
    return df.select(*[exprs.get(c, F.col(c)) for c in cols])
