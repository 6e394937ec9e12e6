"""Layout-driven decoding of record payloads into typed columns.

A layout is the resolved copybook of one record type (``catalog.layout_fields``) collected
to the driver: a few dozen rows of configuration, never record data. From it one ``select``
is built whose expressions are all built-in Spark functions: cp500 text, packed, zoned and
binary numerics, raw bytes as hex. Invalid values become NULL and their field names are
listed, in layout order, in ``_decode_errors``.

Repeating groups (OCCURS, with or without DEPENDING ON, nested) become child tables: the
occurrence indexes are generated with ``sequence`` over the constant maximum, filtered by
the actual count and the payload length, then exploded.

In some layouts fields stand behind a group of variable length, or such a group is repeated itself. Then
every place depends on the counts before it, and the record is decoded from front to back
(``decode_nested``): a place is a constant plus the lengths of the groups before it, and a repeated
group of varying length is folded with a cursor. The other functions use this where needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions.ebcdic import ebcdic_text


@dataclass(frozen=True)
class FieldSpec:
    """One item of a resolved layout."""

    name: str
    offset: int
    length: int
    tag: str
    digits: int | None = None
    scale: int = 0
    signed: bool = False
    depth: int = 0
    occurs: int | None = None
    depending_on: str | None = None
    occurs_path: str = ""
    elementary: bool = True
    redefined: bool = False
    stmt_no: int = 0
    parent_stmt: int | None = None

    @property
    def column(self) -> str:
        return column_name(self.name)


def column_name(name: str) -> str:
    """Lake column name of a copybook item: hyphens become underscores, case kept."""
    return name.replace("-", "_")


@dataclass
class Item:
    """A field, or a group with its parts."""

    spec: FieldSpec
    parts: list[Item] = field(default_factory=list)

    def size(self) -> int | None:
        """Bytes of one occurrence; None if they vary."""
        if self.spec.elementary:
            return self.spec.length
        sizes = [None if p.spec.depending_on or p.size() is None else p.size() * (p.spec.occurs or 1) for p in self.parts]
        return None if None in sizes else sum(sizes)


@dataclass
class RecordLayout:
    """All items of one record type, in statement order."""

    rec_type: str
    items: list[FieldSpec]

    def fields_at(self, path: str) -> list[FieldSpec]:
        """Elementary, non-redefined fields whose innermost OCCURS is ``path`` ('' = none)."""
        return [f for f in self.items if f.elementary and not f.redefined and f.occurs_path == path]

    def groups(self) -> list[FieldSpec]:
        """OCCURS items (groups or single fields), outermost first."""
        return [f for f in self.items if f.occurs and not f.redefined]

    def moves(self) -> bool:
        """Whether a field's place depends on the count of a variable group before or around it."""
        variable = [g for g in self.groups() if g.depending_on]
        return any(g.depth > 1 or any(f.stmt_no > g.stmt_no and not f.redefined and not f"{f.occurs_path}_".startswith(f"{g.occurs_path}_") for f in self.items)
                   for g in variable)

    def tree(self) -> list[Item]:
        """The items that take up space, under the groups that hold them."""
        items = {f.stmt_no: Item(f) for f in self.items if not f.redefined}
        for item in items.values():
            if item.spec.parent_stmt in items:
                items[item.spec.parent_stmt].parts.append(item)
        return [i for i in items.values() if i.spec.parent_stmt not in items]

    def signature(self) -> tuple:
        """What decoding depends on (statement numbers excluded)."""
        return tuple(
            (f.name, f.offset, f.length, f.tag, f.scale, f.signed, f.depth, f.occurs, f.depending_on,
             f.occurs_path, f.elementary, f.redefined)
            for f in self.items
        )

    def find(self, name: str) -> FieldSpec | None:
        for f in self.items:
            if f.name == name and not f.redefined:
                return f
        return None


def layouts_from_rows(rows) -> dict[str, RecordLayout]:
    """Build record layouts from collected ``catalog.layout_fields`` rows."""
    by_type: dict[str, list[FieldSpec]] = {}
    for r in sorted(rows, key=lambda r: r["stmt_no"]):
        if r["rec_type"] is None:
            continue
        occ = r["occurs"]
        path = r["occurs_path"] or ""
        spec = FieldSpec(
            name=r["name"],
            offset=int(r["offset"]),
            length=int(r["bytes"] or 0),
            tag=r["tag"],
            digits=r["digits"],
            scale=int(r["scale"] or 0),
            signed=bool(r["signed"]),
            depth=int(r["depth"] or 0),
            occurs=int(occ) if occ else None,
            depending_on=r["depending_on"],
            occurs_path=path,
            elementary=bool(r["elementary"]),
            redefined=bool(r["redefined"]),
            stmt_no=int(r["stmt_no"]),
            parent_stmt=r["parent_stmt"],
        )
        by_type.setdefault(r["rec_type"], []).append(spec)
    return {k: RecordLayout(k, v) for k, v in by_type.items()}


# ----------------------------------------------------------------------------- scalar decoding

def decode_field(payload: Column, spec: FieldSpec, offset: Column | int | None = None) -> tuple[Column, Column]:
    """(value, valid) of one elementary field. ``offset`` may be a column for occurrences."""
    off = spec.offset if offset is None else offset
    tag = spec.tag
    if isinstance(off, int):
        raw = F.substring(payload, off + 1, spec.length)
    else:
        raw = F.substring(payload, off + 1, F.lit(spec.length))
    full = F.coalesce(F.octet_length(raw) == spec.length, F.lit(False))
    if tag in ("text", "null", "specialtext", "quotedtext", "group") or tag is None:
        return F.when(full, ebcdic_text(raw)), full
    if tag == "hex":
        return F.when(full, F.lower(F.hex(raw))), full
    if tag in ("scomp3", "ucomp3"):
        return _with_raw(raw, lambda p: N.decode_packed(p, 0, spec.length, spec.scale))
    if tag in ("sbinary", "ubinary"):
        return _with_raw(raw, lambda p: N.decode_binary(p, 0, spec.length, signed=tag == "sbinary", scale=spec.scale))
    # display numerics: zoned, sign overpunched on the last byte when signed
    return _with_raw(raw, lambda p: N.decode_zoned(p, 0, spec.length, spec.scale, signed=spec.signed))


def _with_raw(raw: Column, fn) -> tuple[Column, Column]:
    return fn(raw)


def errors_array(pairs: list[tuple[str, Column]]) -> Column:
    """Names whose validity is false, in the given order; an empty array when all are valid."""
    if not pairs:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~valid, F.lit(name)) for name, valid in pairs]))


def occurs_count(payload: Column, layout: RecordLayout, group: FieldSpec) -> Column:
    """Actual occurrence count of an OCCURS item: its DEPENDING ON field capped at the
    maximum (0 when that field is invalid), else the fixed count."""
    if group.depending_on:
        dep = layout.find(group.depending_on)
        if dep is not None:
            value, _ = decode_field(payload, dep)
            n = F.least(F.coalesce(value.cast("long"), F.lit(0)), F.lit(group.occurs))
            return F.greatest(n, F.lit(0))
    return F.lit(group.occurs)


def record_end(payload: Column, layout: RecordLayout) -> Column:
    """Byte offset just after the record's described data. An OCCURS DEPENDING ON at the end
    of the record shifts the end with the actual count; earlier ones take their maximum."""
    end: Column = F.lit(0)
    for f in layout.items:
        if f.redefined or f.depth > 1 or (f.depth == 1 and not f.occurs):
            continue
        if f.occurs:
            n = occurs_count(payload, layout, f)
            end = F.greatest(end, F.lit(f.offset) + F.lit(f.length) * n)
        elif f.elementary and f.occurs_path == "":
            end = F.greatest(end, F.lit(f.offset + f.length))
    return end


def unknown_bytes(payload: Column, start: Column, max_bytes: int | None = None, empty_as_null: bool = True) -> Column:
    """Lower-case hex of the payload bytes from 0-based ``start`` on, all of them or at most
    ``max_bytes``."""
    rest = F.octet_length(payload) - start
    text = F.lower(F.hex(F.substring(payload, (start + 1).cast("int"), (rest if max_bytes is None else F.least(rest, F.lit(max_bytes))).cast("int"))))
    if empty_as_null:
        return F.when(rest > 0, text)
    return F.when(rest > 0, text).otherwise(F.lit(""))


def decode_records(records: DataFrame, layout: RecordLayout, keep: list[str] | None = None) -> DataFrame:
    """Decode ``payload`` of ``records`` (one record type) into the layout's top-level fields.

    Output: the ``keep`` columns, one column per elementary non-redefined field outside any
    OCCURS (hyphens as underscores), ``UnKnown`` (hex of bytes beyond the described record,
    null if none) and ``_decode_errors``.
    """
    keep = keep if keep is not None else ["file_id", "rec_num"]
    if layout.moves():
        return decode_nested(records, layout, keep).drop(*[g.column.lower() for g in layout.groups() if g.depth == 1])
    payload = F.col("payload")
    cols: list[Column] = [F.col(c) for c in keep]
    pairs: list[tuple[str, Column]] = []
    for spec in layout.fields_at(""):
        if spec.occurs:
            continue
        value, valid = decode_field(payload, spec)
        cols.append(value.alias(spec.column))
        pairs.append((spec.column, valid))
    cols.append(unknown_bytes(payload, record_end(payload, layout)).alias("UnKnown"))
    cols.append(errors_array(pairs).alias("_decode_errors"))
    return records.select(*cols)


def occurs_chain(layout: RecordLayout, path: str) -> list[FieldSpec]:
    """OCCURS items from the outermost to the one whose path is ``path``."""
    groups = {g.occurs_path: g for g in layout.groups()}
    chain: list[FieldSpec] = []
    p = path
    while p:
        chain.insert(0, groups[p])
        p = p.rsplit("_", 1)[0] if p.count("_") > 1 else ""
    return chain


def explode_occurs(
    records: DataFrame,
    layout: RecordLayout,
    path: str,
    keep: list[str] | None = None,
    with_ancestors: bool = False,
) -> DataFrame:
    """Child table of the OCCURS item whose path is ``path`` ('_1', '_1_1', ...).

    One row per (record, occurrence index at every level); ``subIndex_k`` are 1-based.
    Occurrences beyond the actual count or past the payload end are not emitted. With
    ``with_ancestors`` the fields of the enclosing occurrences are decoded on each row too.
    """
    keep = keep if keep is not None else ["file_id", "rec_num"]
    chain = occurs_chain(layout, path)
    if layout.moves():
        return _explode_nested(decode_nested(records, layout, keep), layout, chain, keep, with_ancestors)
    payload = F.col("payload")
    df = records
    base: Column = F.lit(0)
    bases: list[Column] = []
    idx_cols: list[str] = []
    for level, g in enumerate(chain, start=1):
        idx = f"subIndex_{level}"
        stride = g.length
        count = occurs_count(payload, layout, g) if level == 1 else F.lit(g.occurs)
        occ_start = base + F.lit(g.offset) + (F.col(idx) - 1) * F.lit(stride)
        df = df.withColumn(
            idx, F.explode(F.filter(F.sequence(F.lit(1), F.lit(g.occurs)), lambda i: i <= count))
        )
        df = df.where(occ_start + F.lit(stride) <= F.octet_length(payload))
        base = base + (F.col(idx) - 1) * F.lit(stride)
        bases.append(base)
        idx_cols.append(idx)
    cols: list[Column] = [F.col(c) for c in keep] + [F.col(c).cast("int") for c in idx_cols]
    pairs: list[tuple[str, Column]] = []
    levels = list(enumerate(chain))
    if not with_ancestors:
        levels = levels[-1:]
    for k, g in levels:
        for spec in layout.fields_at(g.occurs_path):
            value, valid = decode_field(payload, spec, bases[k] + F.lit(spec.offset))
            cols.append(value.alias(spec.column))
            if k == len(chain) - 1:
                pairs.append((spec.column, valid))
    cols.append(errors_array(pairs).alias("_decode_errors"))
    return df.select(*cols)


# ----------------------------------------------------------------------------- moving fields

def _decode_items(payload: Column, items: list[Item], at: Column | int, counts: dict[str, Column],
                  hold: Callable[[Column], Column]) -> tuple[list[tuple[str, Column, Column | None]], Column | int]:
    """Name, value and validity of each item from byte ``at`` on, and the place behind the last.

    ``counts`` collects the values of fields, which later groups depend on. ``hold`` may store an
    expression that is used more than once.
    """
    out: list[tuple[str, Column, Column | None]] = []
    for item in items:
        spec = item.spec
        if spec.occurs:
            value, at = _decode_group(payload, item, at, counts, hold)
            out.append((spec.column.lower(), value, None))
        elif spec.elementary:
            value, valid = decode_field(payload, spec, at)
            counts[spec.name] = value
            out.append((spec.column, value, valid))
            at = at + spec.length
        else:
            inner, at = _decode_items(payload, item.parts, at, counts, hold)
            out += inner
    return out, at


def _decode_group(payload: Column, item: Item, at: Column | int, counts: dict[str, Column], hold: Callable[[Column], Column]) -> tuple[Column, Column]:
    """The occurrences of a repeated item as an array of structs, and the place behind them."""
    spec, size = item.spec, item.size()
    count = F.lit(spec.occurs)
    if spec.depending_on in counts:
        count = F.greatest(F.least(F.coalesce(counts[spec.depending_on].cast("int"), F.lit(0)), count), F.lit(0))
    members = item.parts if item.parts else [Item(replace(spec, occurs=None, depending_on=None))]
    end = F.octet_length(payload)

    def occurrence(start: Column) -> tuple[Column, Column]:
        fields, behind = _decode_items(payload, members, start, dict(counts), lambda x: x)
        errors = errors_array([(name, valid) for name, _, valid in fields if valid is not None])
        return F.struct(*[value.alias(name) for name, value, _ in fields], errors.alias("_decode_errors")), behind

    numbers = F.filter(F.sequence(F.lit(0), F.lit(spec.occurs - 1)), lambda i: i < count)
    if size is not None:
        start = at if isinstance(at, Column) else F.lit(at)
        whole = F.filter(numbers, lambda i: start + (i + 1) * size <= end)
        return F.transform(whole, lambda i: occurrence(start + i * size)[0]), hold(start + count * size)

    def step(state: Column, _: Column) -> Column:
        value, behind = occurrence(state["at"])
        return F.struct(behind.alias("at"), F.when(behind <= end, F.concat(state["found"], F.array(value))).otherwise(state["found"]).alias("found"))

    none = F.filter(F.array(occurrence(F.lit(0))[0]), lambda _: F.lit(False))  # an empty array of the right type
    walked = hold(F.aggregate(numbers, F.struct((at if isinstance(at, Column) else F.lit(at)).alias("at"), none.alias("found")), step))
    return walked["found"], walked["at"]


def decode_nested(records: DataFrame, layout: RecordLayout, keep: list[str] | None = None) -> DataFrame:
    """Each record as one row, with its repeated groups as arrays of structs in lower case, whatever
    the counts in the record do to the places of later fields.

    Output: the ``keep`` columns, all items in layout order, ``UnKnown`` and ``_decode_errors`` as in
    ``decode_records``; every struct has ``_decode_errors`` of its own. Occurrences that the end of
    the payload cuts off are left out, and fields behind it are null.
    """
    keep = keep if keep is not None else ["file_id", "rec_num"]
    df, held = records, 0

    def hold(value: Column) -> Column:
        nonlocal df, held
        held += 1
        df = df.withColumn(f"_place_{held}", value)
        return F.col(f"_place_{held}")

    payload = F.col("payload")
    fields, end = _decode_items(payload, layout.tree(), 0, {}, hold)
    errors = errors_array([(name, valid) for name, _, valid in fields if valid is not None])
    return df.select(*keep, *[value.alias(name) for name, value, _ in fields],
                     unknown_bytes(payload, end if isinstance(end, Column) else F.lit(end)).alias("UnKnown"), errors.alias("_decode_errors"))


def _explode_nested(nested: DataFrame, layout: RecordLayout, chain: list[FieldSpec], keep: list[str], with_ancestors: bool) -> DataFrame:
    """``explode_occurs`` from the output of ``decode_nested``."""
    df, source = nested, ""
    for level, group in enumerate(chain, start=1):
        df = df.select("*", F.posexplode(f"{source}{group.column.lower()}").alias(f"_i{level}", f"_g{level}"))
        source = f"_g{level}."
    cols = [F.col(c) for c in keep] + [(F.col(f"_i{k}") + 1).alias(f"subIndex_{k}") for k in range(1, len(chain) + 1)]
    for level, group in enumerate(chain, start=1):
        if with_ancestors or level == len(chain):
            cols += [F.col(f"_g{level}.{spec.column}") for spec in layout.fields_at(group.occurs_path)]
    return df.select(*cols, F.col(f"{source}_decode_errors"))
