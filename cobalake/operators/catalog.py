"""Copybook catalog: COBOL record layouts turned into queryable tables.

The corpus of copybooks (one row per copybook version) is processed as Spark jobs:

* ``copybook_statements``: source lines to statements (columns 7-72, comments and blank
  lines dropped, lines joined up to a terminating period, level 88 and VALUE clauses removed);
* ``field_catalog``: one row per item with its storage tag, digits, scale, sign, byte length,
  OCCURS count, DEPENDING ON and REDEFINES targets, parsed with regular expressions;
* ``resolve_layouts``: parent links, group lengths and byte offsets. Offsets depend on a
  stack of open groups, so each copybook's items are walked in statement order inside an
  ``applyInPandas`` task; a copybook is a bounded, small group;
* ``lint_layouts``, ``record_type_inventory``, ``field_count_rollup``, ``table_catalog``,
  ``layout_drift`` and ``conform_column_names`` are joins and aggregations over those tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Words that can follow a level number but are not item names.
CLAUSE_WORDS = [
    "PIC", "PICTURE", "REDEFINES", "OCCURS", "COMP", "COMP-1", "COMP-2", "COMP-3",
    "COMPUTATIONAL", "COMPUTATIONAL-3", "BINARY", "PACKED-DECIMAL", "VALUE", "TIMES",
    "DEPENDING", "ON", "TO", "USAGE", "IS", "SIGN", "LEADING", "TRAILING", "SEPARATE",
]


def _at(arr, i):
    """Element ``i`` (1-based, negative from the end) of an array, null when out of range."""
    if isinstance(arr, str):
        arr = F.col(arr)
    return F.try_element_at(arr, i if isinstance(i, Column) else F.lit(i))


# ----------------------------------------------------------------------------- statements

def _whole_statements(copybooks: DataFrame) -> DataFrame:
    """``copybook_id, grp, tokens``: the words of every statement, in source order by ``grp``.

    Characters 7-72 of each line are kept; a line is skipped when that area is blank or
    character 7 is '*'. Characters 8-72 of kept lines are joined until a line whose trimmed
    text ends in '.'; a final unterminated group is also a statement. The final period goes.
    """
    lines = copybooks.select(
        "copybook_id",
        F.posexplode(F.split(F.regexp_replace("source_text", "\r", ""), "\n")).alias("line_no", "line"),
    )
    area = F.substring("line", 7, 66)
    kept = lines.where(
        (F.trim(area) != "") & (F.substring("line", 7, 1) != "*")
    ).select("copybook_id", "line_no", F.rtrim(F.substring("line", 8, 65)).alias("code"))
    kept = kept.withColumn("ends", F.trim("code").endswith("."))
    w = Window.partitionBy("copybook_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    kept = kept.withColumn("grp", F.coalesce(F.sum(F.col("ends").cast("int")).over(w), F.lit(0)))
    stmts = kept.groupBy("copybook_id", "grp").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "code"))).alias("parts")
    )
    joined = F.array_join(F.transform("parts", lambda p: p["code"]), " ")
    tokens = F.filter(F.split(F.trim(joined), r"\s+"), lambda t: t != "")
    stmts = stmts.select("copybook_id", "grp", tokens.alias("tokens"))
    # drop the final period (as its own token or glued to the last one)
    last = _at("tokens", -1)
    stripped = F.when(
        last == ".", F.slice("tokens", 1, F.size("tokens") - 1)
    ).otherwise(
        F.concat(
            F.slice("tokens", 1, F.size("tokens") - 1),
            F.array(F.regexp_replace(last, r"\.$", "")),
        )
    )
    return stmts.withColumn("tokens", F.when(last.endswith("."), stripped).otherwise(F.col("tokens")))


def copybook_statements(copybooks: DataFrame) -> DataFrame:
    """One row per COBOL statement: copybook_id, stmt_no, level, text.

    Words are joined by single spaces. Level-88 statements are dropped and 'VALUE' with
    everything after it is removed.
    """
    stmts = _whole_statements(copybooks)
    value_pos = F.array_position(F.col("tokens"), "VALUE")
    stmts = stmts.withColumn(
        "tokens",
        F.when(value_pos > 0, F.slice("tokens", 1, value_pos - 1)).otherwise(F.col("tokens")),
    )
    stmts = stmts.where((F.size("tokens") > 0) & (_at("tokens", 1) != "88"))
    wn = Window.partitionBy("copybook_id").orderBy("grp")
    return stmts.select(
        "copybook_id",
        F.row_number().over(wn).cast("int").alias("stmt_no"),
        _at("tokens", 1).alias("level"),
        F.array_join("tokens", " ").alias("text"),
    )


def check_text_layouts(copybooks: DataFrame) -> DataFrame:
    """What keeps each copybook from describing a fixed-width text feed: copybook_id, rule, item_name.

    * 'occurs': an item repeats;
    * 'not display': an item is stored as a binary or packed number;
    * 'repeated type': a record type id is defined more than once (item_name is the id);
    * 'condition picture': a level-88 condition name has a picture.

    Items that redefine another, and those below them, describe no bytes of their own and are
    exempt from the first two.
    """
    items = copybook_statements(copybooks).select(
        "copybook_id", "stmt_no", F.col("level").try_cast("int").alias("level"), F.split("text", " ").alias("words"))
    items = items.withColumn("item_name", _at("words", 2))
    redefining = items.where(F.array_contains("words", "REDEFINES")).select("copybook_id", F.col("stmt_no").alias("begins"), F.col("level").alias("top"))
    closed = redefining.join(items, "copybook_id").where("stmt_no > begins and level <= top").groupBy("copybook_id", "begins").agg(F.min("stmt_no").alias("ends"))
    spans = redefining.join(closed, ["copybook_id", "begins"], "left").select(F.col("copybook_id").alias("span_of"), "begins", "ends")
    own = items.join(spans, (F.col("copybook_id") == F.col("span_of")) & (F.col("stmt_no") >= F.col("begins"))
                     & (F.col("ends").isNull() | (F.col("stmt_no") < F.col("ends"))), "left_anti")

    def found(rows: DataFrame, rule: str) -> DataFrame:
        return rows.select("copybook_id", F.lit(rule).alias("rule"), "item_name")

    numeric = F.array(*[F.lit(w) for w in ("COMP", "COMP-1", "COMP-2", "COMP-3")])
    types = items.where("level = 2").select("copybook_id", F.regexp_extract("item_name", "^TRLR([^-]+)-", 1).alias("item_name"))
    repeated = types.where("item_name != ''").groupBy("copybook_id", "item_name").count().where("count > 1")
    conditions = _whole_statements(copybooks).where(_at("tokens", 1) == "88").withColumn("item_name", _at("tokens", 2))
    unquoted = F.split(F.regexp_replace(F.array_join("tokens", " "), "'[^']*'|\"[^\"]*\"", " "), " ")
    return (found(own.where(F.array_contains("words", "OCCURS")), "occurs")
            .unionByName(found(own.where(F.arrays_overlap("words", numeric)), "not display"))
            .unionByName(found(repeated, "repeated type"))
            .unionByName(found(conditions.where(F.arrays_overlap(unquoted, F.array(F.lit("PIC"), F.lit("PICTURE")))), "condition picture")))


# ----------------------------------------------------------------------------- fields

def _token_after(tokens, word: str):
    pos = F.array_position(tokens, word)
    return F.when(pos > 0, _at(tokens, (pos + 1).cast("int")))


def field_catalog(statements: DataFrame, copybooks: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """One row per item statement: copybook_id, stmt_no, level, name, tag, digits, scale,
    signed, bytes, occurs, depending_on, redefines.

    Unsigned, unscaled display numerics of copybooks registered to feeds of kind 'binary'
    are tagged 'text' (they keep their leading zeros); other numerics are 'numeric',
    'scomp3'/'ucomp3' (COMP-3) or 'sbinary'/'ubinary' (COMP). Items without a picture are
    'group'.
    """
    kinds = (
        feed_registry.where(F.col("copybook_name").isNotNull())
        .groupBy("copybook_name")
        .agg(F.max((F.col("kind") == "binary").cast("int")).alias("binary_feed"))
    )
    names = copybooks.select("copybook_id", "copybook_name").join(kinds, "copybook_name", "left")
    toks = F.split(F.col("text"), " ")
    df = statements.withColumn("tokens", toks)
    second = _at("tokens", 2)
    is_name = (
        (F.size("tokens") >= 2)
        & second.rlike("^[A-Za-z0-9][A-Za-z0-9_-]*$")
        & second.rlike("[A-Za-z]")
        & ~F.upper(second).isin(CLAUSE_WORDS)
    )
    df = df.where(is_name & F.col("level").rlike("^[0-9]{1,2}$"))
    pic_pos = F.greatest(
        F.array_position("tokens", "PIC"), F.array_position("tokens", "PICTURE")
    )
    first_pic = F.when(
        (F.array_position("tokens", "PIC") > 0) & (F.array_position("tokens", "PICTURE") > 0),
        F.least(F.array_position("tokens", "PIC"), F.array_position("tokens", "PICTURE")),
    ).otherwise(pic_pos)
    picture = F.when(first_pic > 0, F.upper(_at("tokens", (first_pic + 1).cast("int"))))
    df = df.withColumn("picture", picture)
    usage_tokens = F.transform("tokens", lambda t: F.upper(t))
    comp3 = F.exists(usage_tokens, lambda t: t.isin("COMP-3", "COMPUTATIONAL-3"))
    comp = F.exists(usage_tokens, lambda t: t.isin("COMP", "COMPUTATIONAL", "COMP-4", "COMP-5"))
    # picture symbols with repeat counts, e.g. S9(7)V9(2) -> S, 9(7), V, 9(2)
    symbols = F.regexp_extract_all(F.coalesce("picture", F.lit("")), F.lit(r"([XA9SVP])(\(\d+\))?"), 0)
    counted = F.transform(
        symbols,
        lambda s: F.struct(
            F.substring(s, 1, 1).alias("sym"),
            F.when(s.contains("("), F.regexp_extract(s, r"\((\d+)\)", 1).cast("int")).otherwise(F.lit(1)).alias("n"),
        ),
    )
    acc0 = F.struct(
        F.lit(0).alias("chars"), F.lit(0).alias("digits"), F.lit(0).alias("scale"),
        F.lit(False).alias("after_v"), F.lit(False).alias("signed"), F.lit(False).alias("alpha"),
    )
    summary = F.aggregate(
        counted,
        acc0,
        lambda acc, s: F.struct(
            (acc["chars"] + F.when(s["sym"].isin("X", "A"), s["n"]).otherwise(0)).alias("chars"),
            (acc["digits"] + F.when(s["sym"] == "9", s["n"]).otherwise(0)).alias("digits"),
            (acc["scale"] + F.when((s["sym"] == "9") & acc["after_v"], s["n"]).otherwise(0)).alias("scale"),
            (acc["after_v"] | (s["sym"] == "V")).alias("after_v"),
            (acc["signed"] | (s["sym"] == "S")).alias("signed"),
            (acc["alpha"] | s["sym"].isin("X", "A")).alias("alpha"),
        ),
    )
    df = df.withColumn("pic", summary).withColumn("comp3", comp3).withColumn("comp", comp)
    df = df.join(F.broadcast(names), "copybook_id", "left")
    has_pic = F.col("picture").isNotNull()
    digits = F.col("pic.digits")
    scale = F.col("pic.scale")
    signed = F.col("pic.signed")
    numeric_display = has_pic & ~F.col("pic.alpha") & ~F.col("comp3") & ~F.col("comp")
    tag = (
        F.when(~has_pic, F.lit("group"))
        .when(F.col("pic.alpha"), F.lit("text"))
        .when(F.col("comp3"), F.when(signed, F.lit("scomp3")).otherwise(F.lit("ucomp3")))
        .when(F.col("comp"), F.when(signed, F.lit("sbinary")).otherwise(F.lit("ubinary")))
        .when(
            numeric_display & ~signed & (scale == 0) & (F.coalesce("binary_feed", F.lit(0)) == 1),
            F.lit("text"),
        )
        .otherwise(F.lit("numeric"))
    )
    nbytes = (
        F.when(~has_pic, F.lit(None).cast("int"))
        .when(F.col("pic.alpha"), F.col("pic.chars"))
        .when(F.col("comp3"), (digits / 2).cast("int") + 1)
        .when(F.col("comp"), F.when(digits <= 4, 2).when(digits <= 9, 4).otherwise(8))
        .otherwise(digits)
    )
    occurs_pos = F.array_position("tokens", "OCCURS")
    after_occurs = F.slice("tokens", (occurs_pos + 1).cast("int"), 4)
    to_pos = F.array_position(after_occurs, "TO")
    occurs = F.when(
        occurs_pos > 0,
        F.when(to_pos > 0, _at(after_occurs, (to_pos + 1).cast("int")))
        .otherwise(_at(after_occurs, 1))
        .try_cast("int"),
    )
    dep_pos = F.array_position("tokens", "DEPENDING")
    dep_next = _at("tokens", (dep_pos + 1).cast("int"))
    depending = F.when(
        dep_pos > 0,
        F.when(dep_next == "ON", _at("tokens", (dep_pos + 2).cast("int"))).otherwise(dep_next),
    )
    return df.select(
        "copybook_id",
        "stmt_no",
        F.col("level").cast("int").alias("level"),
        _at("tokens", 2).alias("name"),
        tag.alias("tag"),
        F.when(has_pic & ~F.col("pic.alpha"), digits).alias("digits"),
        F.when(has_pic & ~F.col("pic.alpha"), scale).alias("scale"),
        F.when(has_pic, signed).alias("signed"),
        nbytes.alias("bytes"),
        occurs.alias("occurs"),
        depending.alias("depending_on"),
        _token_after(F.col("tokens"), "REDEFINES").alias("redefines"),
    )


# ----------------------------------------------------------------------------- layouts

LAYOUT_SCHEMA = StructType(
    [
        StructField("copybook_id", LongType()),
        StructField("stmt_no", IntegerType()),
        StructField("rec_type", StringType()),
        StructField("record_name", StringType()),
        StructField("name", StringType()),
        StructField("level", IntegerType()),
        StructField("parent", StringType()),
        StructField("parent_stmt", IntegerType()),
        StructField("offset", IntegerType()),
        StructField("bytes", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("redefined", BooleanType()),
        StructField("elementary", BooleanType()),
        StructField("occurs_path", StringType()),
    ]
)


def _walk_layout(items: pd.DataFrame) -> pd.DataFrame:
    """Resolve one copybook's items (sorted by stmt_no) into offsets and lengths."""
    items = items.sort_values("stmt_no")
    out: list[dict] = []
    stack: list[dict] = []
    spans: dict[str, tuple[int, int]] = {}
    state = {"cursor": 0, "rec_type": None, "record": None, "child_count": {}}

    def close(entry: dict) -> None:
        occ = entry["occurs"] or 1
        if entry["elementary"]:
            length = entry["bytes"] or 0
            end = entry["start"] + length * occ
            state["cursor"] = max(state["cursor"], end) if entry["has_children"] else end
        else:
            length = state["cursor"] - entry["start"]
            state["cursor"] = entry["start"] + length * occ
        entry["row"]["bytes"] = int(length)
        if entry["redefines"] and entry["redefines"] in spans:
            t_start, t_span = spans[entry["redefines"]]
            state["cursor"] = max(state["cursor"], t_start + t_span)
        spans[entry["name"]] = (entry["start"], length * occ)

    def close_to(level: int) -> None:
        while stack and stack[-1]["level"] >= level:
            close(stack.pop())

    copybook_id = int(items["copybook_id"].iloc[0])
    for it in items.itertuples(index=False):
        level = int(it.level)
        name = it.name
        if level in (66, 77, 88):
            continue
        close_to(level)
        if level == 1:
            state.update(cursor=0, rec_type=None, record=None)
            spans.clear()
            continue
        if not stack:
            # a new record root below level 01
            state["cursor"] = 0
            spans.clear()
            state["child_count"] = {}
            if isinstance(name, str) and name.upper().startswith("TRLR") and "-" in name:
                state["rec_type"] = name[4:name.index("-")]
                state["record"] = name
            else:
                state["rec_type"] = None
                state["record"] = name
        parent = stack[-1] if stack else None
        redefines = it.redefines if isinstance(it.redefines, str) else None
        start = spans[redefines][0] if redefines and redefines in spans else state["cursor"]
        state["cursor"] = start
        occurs = int(it.occurs) if pd.notna(it.occurs) else None
        elementary = it.tag != "group"
        if parent is not None:
            parent["has_children"] = True
        depth = sum(1 for e in stack if e["occurs"]) + (1 if occurs else 0)
        redefined = bool(redefines) or any(e["redefined"] for e in stack)
        # occurrence path: children numbered from 1 in order under each parent OCCURS
        parent_path = next((e["occurs_path"] for e in reversed(stack) if e["occurs"]), "")
        occurs_path = parent_path
        if occurs:
            key = parent_path
            n = state["child_count"].get(key, 0) + 1
            state["child_count"][key] = n
            occurs_path = f"{parent_path}_{n}"
        row = {
            "copybook_id": copybook_id,
            "stmt_no": int(it.stmt_no),
            "rec_type": state["rec_type"],
            "record_name": state["record"],
            "name": name,
            "level": level,
            "parent": parent["name"] if parent else None,
            "parent_stmt": parent["row"]["stmt_no"] if parent else None,
            "offset": int(start),
            "bytes": None,
            "depth": depth,
            "redefined": redefined,
            "elementary": elementary,
            "occurs_path": occurs_path,
        }
        out.append(row)
        stack.append(
            {
                "level": level,
                "name": name,
                "start": start,
                "occurs": occurs,
                "elementary": elementary,
                "bytes": int(it.bytes) if pd.notna(it.bytes) else 0,
                "redefines": redefines,
                "redefined": redefined,
                "has_children": False,
                "occurs_path": occurs_path,
                "row": row,
            }
        )
    close_to(0)
    if not out:
        return pd.DataFrame({f.name: pd.Series(dtype="object") for f in LAYOUT_SCHEMA.fields})
    return pd.DataFrame(out, columns=LAYOUT_SCHEMA.fieldNames())


def resolve_layouts_full(fields: DataFrame) -> DataFrame:
    """All items (groups and elementary) with offsets, lengths, depth and OCCURS path."""
    src = fields.select("copybook_id", "stmt_no", "level", "name", "tag", "bytes", "occurs", "redefines")
    return src.groupBy("copybook_id").applyInPandas(_walk_layout, LAYOUT_SCHEMA)


def resolve_layouts(fields: DataFrame) -> DataFrame:
    """One row per elementary item of each TRLR record: copybook_id, rec_type, name, level,
    parent, offset (of the first occurrence), bytes, depth (enclosing OCCURS) and redefined."""
    full = resolve_layouts_full(fields)
    return full.where(F.col("elementary") & F.col("rec_type").isNotNull()).select(
        "copybook_id", "rec_type", "name", "level", "parent", "offset", "bytes", "depth", "redefined"
    )


def layout_fields(fields: DataFrame) -> DataFrame:
    """Resolved items joined with their storage description (tag, digits, scale, signed,
    occurs, depending_on): the input of the decoders and of the table catalog."""
    full = resolve_layouts_full(fields)
    desc = fields.select("copybook_id", "stmt_no", "tag", "digits", "scale", "signed", "occurs", "depending_on", "redefines")
    return full.join(desc, ["copybook_id", "stmt_no"])


# ----------------------------------------------------------------------------- lint

LINT_SCHEMA = "copybook_id bigint, stmt_no int, rule string, severity string, detail string"

# usages and clauses an item without a picture may carry
_GROUP_WORDS = ["REDEFINES", "OCCURS", "TO", "TIMES", "DEPENDING", "ON"]


def lint_statements(statements: DataFrame) -> DataFrame:
    """Findings that a single statement shows (one row per broken rule)."""
    toks = F.split(F.col("text"), " ")
    df = statements.withColumn("tokens", toks)
    up = F.transform("tokens", lambda t: F.upper(t))
    n_pic = F.size(F.filter(up, lambda t: t.isin("PIC", "PICTURE")))

    def has(word: str):
        return F.array_contains(up, word)

    idx = F.sequence(F.lit(1), F.size("tokens"))
    # a level number followed by a name inside a statement: two statements ran together
    runs_on = F.exists(
        F.filter(idx, lambda i: i >= 3),
        lambda i: _at(up, i).rlike("^[0-9]{1,2}$")
        & F.coalesce(_at(up, i + 1).rlike("^[A-Z][A-Z0-9-]*$"), F.lit(False))
        & ~F.coalesce(_at(up, i + 1).isin(CLAUSE_WORDS), F.lit(False))
        & ~F.coalesce(_at(up, i - 1).isin("OCCURS", "TO", "VALUE"), F.lit(False)),
    )
    third_numeric = F.coalesce(_at(up, 3).rlike("^[0-9]+$"), F.lit(False))
    picture = F.when(
        F.array_position(up, "PIC") > 0, _at(up, (F.array_position(up, "PIC") + 1).cast("int"))
    ).otherwise(_at(up, (F.array_position(up, "PICTURE") + 1).cast("int")))
    no_pic = n_pic == 0
    extra = F.exists(
        F.filter(idx, lambda i: i >= 3),
        lambda i: ~_at(up, i).isin(_GROUP_WORDS)
        & ~_at(up, i).rlike("^[0-9]+$")
        & ~F.coalesce(_at(up, i - 1).isin("REDEFINES", "DEPENDING", "ON"), F.lit(False)),
    )
    checks = [
        ("two_pictures", n_pic > 1, "error"),
        ("missing_period", runs_on | third_numeric, "error"),
        ("occurs_without_times", has("OCCURS") & ~has("TIMES"), "error"),
        ("depending_without_occurs", has("DEPENDING") & ~has("OCCURS"), "error"),
        ("depending_without_on", has("DEPENDING") & ~has("ON"), "error"),
        ("dependingon_one_word", has("DEPENDINGON"), "error"),
        ("usage_on_group", no_pic & (has("COMP") | has("COMP-3") | has("COMPUTATIONAL") | has("COMPUTATIONAL-3")), "error"),
        ("scale_on_alphanumeric", F.coalesce(picture.rlike("[XA]") & picture.contains("V"), F.lit(False)), "error"),
        ("extra_tokens", no_pic & extra & (F.col("level") != "01"), "error"),
        ("unsupported_usage", has("BINARY") | has("PACKED-DECIMAL") | has("SEPARATE"), "error"),
    ]
    findings = F.array(
        *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(sev).alias("severity"))) for rule, cond, sev in checks]
    )
    out = df.select("copybook_id", "stmt_no", "text", F.explode(F.array_compact(findings)).alias("f"))
    return out.select("copybook_id", "stmt_no", "f.rule", "f.severity", F.col("text").alias("detail"))


def lint_layouts(
    statements: DataFrame, fields: DataFrame, layouts: DataFrame, copybooks: DataFrame, feed_registry: DataFrame
) -> DataFrame:
    """Every broken layout rule across the copybook corpus, one finding per violation:
    copybook_id, stmt_no, rule, severity ('error' or 'warning'), detail. ``layouts`` is the
    output of ``layout_fields``."""
    per_stmt = lint_statements(statements)
    full = layouts
    w = Window.partitionBy("copybook_id").orderBy("stmt_no")
    seq = fields.select("copybook_id", "stmt_no", "level", "name", "tag", "bytes").withColumns(
        {"next_level": F.lead("level").over(w), "next_name": F.lead("name").over(w)}
    )
    structural = [
        seq.where((F.col("tag") != "group") & (F.col("next_level") > F.col("level"))).select(
            "copybook_id", "stmt_no", F.lit("elementary_with_children").alias("rule"), F.lit("error").alias("severity"), "name"
        ),
        seq.where((F.col("level") == 1) & F.coalesce(F.col("next_level") != 2, F.lit(True))).select(
            "copybook_id", "stmt_no", F.lit("record_without_02").alias("rule"), F.lit("error").alias("severity"), "name"
        ),
        seq.where(
            (F.col("level") == 2) & ~F.coalesce(F.col("name").rlike("^TRLR[^-]+-"), F.lit(False))
        ).select("copybook_id", "stmt_no", F.lit("record_name_not_trlr").alias("rule"), F.lit("error").alias("severity"), "name"),
        seq.where((F.col("tag") == "numeric") & (F.col("bytes") >= 18)).select(
            "copybook_id", "stmt_no", F.lit("long_display_numeric").alias("rule"), F.lit("warning").alias("severity"), "name"
        ),
        seq.where(F.col("tag").isin("scomp3", "ucomp3") & (F.col("bytes") >= 9)).select(
            "copybook_id", "stmt_no", F.lit("long_packed").alias("rule"), F.lit("warning").alias("severity"), "name"
        ),
    ]
    # duplicate names within a record (and OCCURS scope); redefining items and FILLER exempt
    named = full.where(F.col("rec_type").isNotNull() & ~F.col("redefined") & (F.upper("name") != "FILLER"))
    dup = named.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("copybook_id", "rec_type", "name")))
    structural.append(
        dup.where(F.col("_n") > 1).select(
            "copybook_id", "stmt_no", F.lit("duplicate_name").alias("rule"), F.lit("error").alias("severity"), "name"
        )
    )
    # text feeds: OCCURS or non-display storage cannot be cut from a line
    kinds = copybooks.select("copybook_id", "copybook_name").join(
        feed_registry.select("copybook_name", "kind").where(F.col("copybook_name").isNotNull()).distinct(), "copybook_name"
    )
    text_cb = kinds.where(F.col("kind").isin("text", "delimited")).select("copybook_id").distinct()
    tf = fields.join(text_cb, "copybook_id", "left_semi")
    structural.append(
        tf.where(F.col("occurs").isNotNull()).select(
            "copybook_id", "stmt_no", F.lit("occurs_in_text_feed").alias("rule"), F.lit("error").alias("severity"), "name"
        )
    )
    structural.append(
        tf.where(F.col("tag").isin("scomp3", "ucomp3", "sbinary", "ubinary")).select(
            "copybook_id", "stmt_no", F.lit("non_display_in_text_feed").alias("rule"), F.lit("error").alias("severity"), "name"
        )
    )
    out = per_stmt
    for s in structural:
        out = out.unionByName(s.withColumnRenamed("name", "detail"))
    return out


def registry_findings(feed_registry: DataFrame) -> DataFrame:
    """Rules on the registry's key settings: a repeated key field, an unknown conversion, a
    key width shorter than its parts; warnings for spaces or hyphens in key field names."""
    parts = feed_registry.select(
        "feed_id", "feed", "mrid_length", F.posexplode("mrid_fields").alias("pos", "p")
    )
    total = parts.groupBy("feed_id", "feed", "mrid_length").agg(F.sum("p.length").alias("width"))
    dup = parts.groupBy("feed_id", "feed", "p.field").agg(F.count(F.lit(1)).alias("n")).where(
        (F.col("n") > 1) & F.col("field").isNotNull()
    )
    rows = [
        dup.select("feed_id", "feed", F.lit("repeated_key_field").alias("rule"), F.lit("error").alias("severity"), F.col("field").alias("detail")),
        parts.where(~F.lower("p.conversion").isin("text", "constant", "hex", "packed")).select(
            "feed_id", "feed", F.lit("unknown_key_conversion").alias("rule"), F.lit("error").alias("severity"), F.col("p.conversion").alias("detail")
        ),
        total.where(F.col("mrid_length") < F.col("width")).select(
            "feed_id", "feed", F.lit("key_width_too_short").alias("rule"), F.lit("error").alias("severity"), F.col("width").cast("string").alias("detail")
        ),
        parts.where(F.col("p.field").rlike("[ -]")).select(
            "feed_id", "feed", F.lit("key_field_name_separator").alias("rule"), F.lit("warning").alias("severity"), F.col("p.field").alias("detail")
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ----------------------------------------------------------------------------- inventories

def copybook_record_types(fields: DataFrame) -> DataFrame:
    """(copybook_id, rec_type) of each level-02 'TRLR<id>-' group."""
    rt = F.regexp_extract("name", "^TRLR([^-]+)-", 1)
    return fields.where((F.col("level") == 2) & (rt != "")).select("copybook_id", rt.alias("rec_type")).distinct()


def record_type_inventory(fields: DataFrame, copybooks: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """Record types defined by each copybook version against those the registry declares."""
    cbs = copybooks.select("copybook_id", "copybook_name", "version")
    in_cb = copybook_record_types(fields).join(cbs, "copybook_id").select(
        "copybook_name", "version", "rec_type", F.lit(True).alias("in_copybook")
    )
    declared = feed_registry.where(F.col("copybook_name").isNotNull()).select(
        "copybook_name", F.explode("record_types.rec_type").alias("rec_type")
    ).distinct()
    in_params = declared.join(cbs.select("copybook_name", "version"), "copybook_name").select(
        "copybook_name", "version", "rec_type", F.lit(True).alias("in_params")
    )
    j = in_cb.join(in_params, ["copybook_name", "version", "rec_type"], "full_outer")
    return j.select(
        "copybook_name", "version", "rec_type",
        F.coalesce("in_copybook", F.lit(False)).alias("in_copybook"),
        F.coalesce("in_params", F.lit(False)).alias("in_params"),
    )


def field_count_rollup(layouts: DataFrame, copybooks: DataFrame) -> DataFrame:
    """Fields per record type (elementary, not redefined; an OCCURS item counts once) with
    subtotals per copybook version and a grand total."""
    full = layouts.where(F.col("elementary") & ~F.col("redefined") & F.col("rec_type").isNotNull())
    df = full.join(copybooks.select("copybook_id", "copybook_name", "version"), "copybook_id")
    g = df.rollup("copybook_name", "version", "rec_type").agg(
        F.count(F.lit(1)).alias("fields"), F.grouping_id().alias("_gid")
    )
    return g.where(F.col("_gid").isin(0, 1, 7)).select("copybook_name", "version", "rec_type", "fields")


def conform_column_names(layouts: DataFrame, copybooks: DataFrame) -> DataFrame:
    """Lake column names of copybook fields, with 'invalid' or 'collision' findings."""
    full = layouts.where(F.col("elementary") & ~F.col("redefined") & F.col("rec_type").isNotNull())
    df = full.join(copybooks.select("copybook_id", "copybook_name", "version"), "copybook_id")
    is_filler = F.upper("name") == "FILLER"
    w = Window.partitionBy("copybook_id", "rec_type", is_filler).orderBy("offset", "stmt_no")
    df = df.withColumn(
        "field_name", F.when(is_filler, F.concat(F.lit("FILLER_"), F.row_number().over(w).cast("string"))).otherwise(F.col("name"))
    )
    df = df.withColumn("column_name", F.regexp_replace("field_name", "-", "_"))
    n = F.count(F.lit(1)).over(Window.partitionBy("copybook_id", "rec_type", "column_name"))
    error = F.when(F.col("column_name").rlike("[ -]"), F.lit("invalid")).when(n > 1, F.lit("collision"))
    return df.select("copybook_name", "version", "rec_type", "field_name", "column_name", error.alias("error"))


def layout_drift(layouts: DataFrame, copybooks: DataFrame) -> DataFrame:
    """Tables and fields added, removed or changed between consecutive versions of each
    copybook ('changed' when tag, bytes or offset differ)."""
    cbs = copybooks.select("copybook_id", "copybook_name", "version")
    wv = Window.partitionBy("copybook_name").orderBy("version")
    pairs = cbs.withColumns(
        {"prev_id": F.lag("copybook_id").over(wv), "prev_version": F.lag("version").over(wv)}
    ).where(F.col("prev_id").isNotNull())
    full = layouts.where(F.col("elementary") & ~F.col("redefined") & F.col("rec_type").isNotNull())
    items = full.select("copybook_id", "rec_type", "name", "tag", "bytes", "offset")
    new = pairs.join(items, "copybook_id").select(
        "copybook_name", F.col("prev_version").alias("from_version"), F.col("version").alias("to_version"),
        "rec_type", "name", F.struct("tag", "bytes", "offset").alias("n"),
    )
    old = pairs.join(items.withColumnRenamed("copybook_id", "prev_id"), "prev_id").select(
        "copybook_name", F.col("prev_version").alias("from_version"), F.col("version").alias("to_version"),
        "rec_type", "name", F.struct("tag", "bytes", "offset").alias("o"),
    )
    keys = ["copybook_name", "from_version", "to_version", "rec_type"]
    fields_j = new.join(old, keys + ["name"], "full_outer")
    types_new = new.select(*keys).distinct().withColumn("in_new", F.lit(True))
    types_old = old.select(*keys).distinct().withColumn("in_old", F.lit(True))
    types = types_new.join(types_old, keys, "full_outer")
    table_rows = types.where(F.col("in_new").isNull() | F.col("in_old").isNull()).select(
        *keys, F.lit(None).cast("string").alias("field_name"),
        F.when(F.col("in_old").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )
    both = types.where(F.col("in_new") & F.col("in_old")).select(*keys)
    f = fields_j.join(both, keys, "left_semi")
    field_rows = f.select(
        *keys, F.col("name").alias("field_name"),
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(~F.col("n").eqNullSafe(F.col("o")), F.lit("changed"))
        .alias("change"),
    ).where(F.col("change").isNotNull())
    return table_rows.unionByName(field_rows)


# ----------------------------------------------------------------------------- table catalog

PREFACE_HEAD = ["CycleDate", "RecType"]
PREFACE_TAIL = ["MRRecNum", "RecNum", "SeqNum", "StartBytePos"]


def _sql_type(tag, nbytes, scale):
    scaled = F.coalesce(scale, F.lit(0)) > 0
    return (
        F.when(tag == "numeric", F.when(scaled, F.format_string("decimal(%d,%d)", nbytes, scale)).otherwise(F.lit("bigint")))
        .when(tag.isin("scomp3", "ucomp3"), F.when(scaled, F.format_string("decimal(%d,%d)", nbytes * 2, scale)).otherwise(F.lit("bigint")))
        .when(tag.isin("sbinary", "ubinary"), F.lit("bigint"))
        .otherwise(F.format_string("varchar(%d)", nbytes))
    )


def table_catalog(layouts: DataFrame, copybooks: DataFrame, feed_registry: DataFrame, copybook_ids: DataFrame) -> DataFrame:
    """One row per output column of every table of the binary feeds' copybook versions in
    ``copybook_ids``: database, table_name, ordinal, column_name, sql_type, is_key.

    A record type gives a parent table (its fields outside OCCURS, then UnKnown) and one
    child table per OCCURS ('_1', '_1_1', ...: the group's own fields). Every table starts
    with the preface: CycleDate, RecType, one MRID_<part> per registered key part,
    MRID_FILLER, MRUniqueSequence when repeated masters are kept, MRRecNum, RecNum, SeqNum,
    StartBytePos and, for child tables, subIndex_1..k.
    """
    feeds = feed_registry.where((F.col("kind") == "binary") & F.col("copybook_name").isNotNull())
    cbs = copybooks.join(copybook_ids, "copybook_id", "left_semi").select("copybook_id", "copybook_name")
    owners = cbs.join(feeds, "copybook_name")
    full = layouts.where(F.col("rec_type").isNotNull() & ~F.col("redefined"))
    elem = full.where(F.col("elementary"))
    paths = elem.select("copybook_id", "rec_type", "occurs_path").distinct()
    tables = paths.join(owners, "copybook_id").select(
        "copybook_id", "rec_type", "occurs_path", "system", "feed", "separate_non_unique", "mrid_fields",
        F.lower(F.concat(F.lit("dl_"), F.col("system"), F.lit("_"), F.col("feed"))).alias("database"),
        F.lower(F.concat(F.lit("curr_"), F.col("feed"), F.lit("_"), F.col("rec_type"), F.col("occurs_path"))).alias("table_name"),
        (F.length("occurs_path") - F.length(F.regexp_replace("occurs_path", "_", ""))).alias("depth"),
    )
    t_keys = ["copybook_id", "rec_type", "occurs_path", "database", "table_name"]
    string = F.lit("string")

    def col_rows(df, section, pos, name, sql_type, is_key):
        return df.select(*t_keys, F.lit(section).alias("section"), pos.alias("pos"), name.alias("column_name"),
                         sql_type.alias("sql_type"), is_key.alias("is_key"))

    parts = []
    for i, name in enumerate(PREFACE_HEAD):
        parts.append(col_rows(tables, 0, F.lit(i), F.lit(name), string, F.lit(False)))
    mrid = tables.select("*", F.posexplode("mrid_fields").alias("kp", "part"))
    part_name = F.concat(F.lit("MRID_"), F.regexp_replace(F.coalesce("part.field", "part.value"), "-", "_"))
    parts.append(col_rows(mrid, 1, F.col("kp"), part_name, string, F.lit(True)))
    parts.append(col_rows(tables, 2, F.lit(0), F.lit("MRID_FILLER"), string, F.lit(True)))
    parts.append(col_rows(tables.where(~F.coalesce("separate_non_unique", F.lit(False))), 3, F.lit(0), F.lit("MRUniqueSequence"), string, F.lit(False)))
    for i, name in enumerate(PREFACE_TAIL):
        parts.append(col_rows(tables, 4, F.lit(i), F.lit(name), string, F.lit(name == "SeqNum")))
    subs = tables.where(F.col("depth") > 0).select("*", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("k"))
    parts.append(col_rows(subs, 5, F.col("k"), F.concat(F.lit("subIndex_"), F.col("k").cast("string")), string, F.lit(True)))
    body = tables.join(elem.select("copybook_id", "rec_type", "occurs_path", "stmt_no", "name", "tag", "bytes", "scale"),
                       ["copybook_id", "rec_type", "occurs_path"])
    parts.append(col_rows(body, 6, F.col("stmt_no"), F.regexp_replace("name", "-", "_"),
                          _sql_type(F.col("tag"), F.col("bytes"), F.col("scale")), F.lit(False)))
    parts.append(col_rows(tables.where(F.col("depth") == 0), 7, F.lit(0), F.lit("UnKnown"), F.lit("varchar(2000)"), F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name", "copybook_id").orderBy("section", "pos")
    return out.select(
        "copybook_id", "database", "table_name", F.row_number().over(w).cast("int").alias("ordinal"),
        "column_name", "sql_type", "is_key",
    )
