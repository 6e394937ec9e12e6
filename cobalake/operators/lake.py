"""Lake tables stored as unquoted tab-separated text, and their comparison between generations.

* ``read_lake_table``: header line names the columns, values are split on tabs with no
  quoting, the two-character value ``\\N`` is NULL, an empty field is an empty string;
* ``table_diff``: set difference in both directions over all columns by position, in one
  aggregation (tagged union grouped by the whole row) instead of two EXCEPT queries;
* ``capture_changes``: keyed change capture (I / U / D) with null-safe comparisons; a key
  that holds two different rows in one generation fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
CDC_OPERATION = "datalake_operation"
CDC_TIMESTAMP = "datalake_timestamp"


def with_location(lake_lines: DataFrame) -> DataFrame:
    """Add generation ('current'/'previous'), folder and system/feed parsed from the path
    ``lake/<system>/<feed>/<generation>/<folder>/<name>``."""
    parts = F.split("path", "/")
    gen = F.regexp_extract("path", r"/(current|previous)/", 1)
    folder = F.regexp_extract("path", r"/(?:current|previous)/([^/]+)/", 1)
    return lake_lines.withColumns(
        {
            "generation": F.when(gen != "", gen),
            "folder": F.when(folder != "", folder),
            "system": F.try_element_at(parts, F.lit(2)),
            "lake_feed": F.try_element_at(parts, F.lit(3)),
        }
    )


def split_values(line: Column, width: Column) -> Column:
    """Tab-split values padded to ``width``, with any surplus values behind; ``\\N`` becomes NULL."""
    missing = F.greatest(width - F.regexp_count(line, F.lit("\t")) - 1, F.lit(0))
    padded = F.concat(F.split(line, "\t", -1), F.array_repeat(F.lit(None).cast("string"), missing.cast("int")))
    return F.transform(padded, lambda v: F.when(v != NULL_TOKEN, v))


def read_lake_table(lake_lines: DataFrame, folder: str, generation: str) -> DataFrame:
    """Rows of one lake table generation: path, line_no and one string column per header
    name, in header order. Files whose header differs are read by name, not position."""
    lines = lake_lines.where(F.col("path").contains(f"/{generation}/{folder}/"))
    headers = lines.where(F.col("line_no") == 1).select("path", F.split("line", "\t", -1).alias("_hdr"))
    distinct_headers = headers.select("_hdr").distinct().collect()
    body = lines.where(F.col("line_no") != 1)
    if len(distinct_headers) <= 1:
        names = list(distinct_headers[0]["_hdr"]) if distinct_headers else []
        split = body.select("path", "line_no", split_values(F.col("line"), F.lit(len(names))).alias("_values"))
        return split.select("path", "line_no", *[F.col("_values")[i].alias(n) for i, n in enumerate(names)])
    names = []
    for r in distinct_headers:
        for n in r["_hdr"]:
            if n not in names:
                names.append(n)
    joined = body.join(headers, "path", "left")
    values = F.transform(F.split("line", "\t", -1), lambda v: F.when(v != NULL_TOKEN, v))
    mapped = F.map_from_arrays(
        F.slice("_hdr", 1, F.least(F.size("_hdr"), F.size(values))),
        F.slice(values, 1, F.least(F.size("_hdr"), F.size(values))),
    )
    return joined.select("path", "line_no", *[mapped[n].alias(n) for n in names])


def table_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """One row: curr_vs_prev and prev_vs_curr, distinct tuples of one side missing from the
    other. Columns are compared by position; NULLs compare equal."""
    if len(current.columns) != len(previous.columns):
        raise ValueError("tables differ in column count")
    cols = [f"c{i}" for i in range(len(current.columns))]
    cur = current.toDF(*cols).withColumn("_side", F.lit(1))
    prev = previous.toDF(*cols).withColumn("_side", F.lit(2))
    g = cur.unionByName(prev).groupBy(*cols).agg(
        F.max((F.col("_side") == 1).cast("int")).alias("_c"),
        F.max((F.col("_side") == 2).cast("int")).alias("_p"),
    )
    return g.agg(
        F.count_if((F.col("_c") == 1) & (F.col("_p") == 0)).alias("curr_vs_prev"),
        F.count_if((F.col("_p") == 1) & (F.col("_c") == 0)).alias("prev_vs_curr"),
    )


def _unique_by_key(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Collapse exact repeats; fail the job (lazily, inside the plan) when a key still holds
    two different rows."""
    value_cols = [c for c in df.columns if c not in keys]
    g = df.distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*value_cols)).alias("_row")
    )
    checked = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"conflicting rows for one key in {label}: "), F.to_json(F.struct(*keys)))),
    ).otherwise(F.col("_row"))
    return g.select(*keys, checked.alias("_row")).select(*keys, "_row.*")


def capture_changes(
    current: DataFrame,
    previous: DataFrame,
    keys: list[str],
    ignore: list[str],
    as_of: str,
    null_keys: bool = True,
) -> DataFrame:
    """Keyed change capture between two generations of one table.

    'I' = key only in current (current values), 'D' = only in previous (previous values),
    'U' = in both with a compared column different (current values). Compared columns are
    all but the keys and ``ignore``; comparisons are null-safe. Output: the table's columns,
    then datalake_operation and datalake_timestamp (= ``as_of``). Where no key is null, say so by
    ``null_keys``: then tables stored in buckets by key are compared without a shuffle.
    """
    columns = [c for c in current.columns]
    compared = [c for c in columns if c not in keys and c not in ignore]
    cur = _unique_by_key(current, keys, "current")
    prev = _unique_by_key(previous, keys, "previous")
    c = cur.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*columns).alias("_cur"))
    p = prev.select(*[F.col(k).alias(f"_pk_{k}") for k in keys], F.struct(*columns).alias("_prev"))
    cond = None
    for k in keys:
        e = F.col(f"_k_{k}").eqNullSafe(F.col(f"_pk_{k}")) if null_keys else F.col(f"_k_{k}") == F.col(f"_pk_{k}")
        cond = e if cond is None else cond & e
    j = c.join(p, cond, "full_outer")
    differs = F.lit(False)
    for col in compared:
        differs = differs | ~F.col(f"_cur.{col}").eqNullSafe(F.col(f"_prev.{col}"))
    op = (
        F.when(F.col("_prev").isNull(), F.lit("I"))
        .when(F.col("_cur").isNull(), F.lit("D"))
        .when(differs, F.lit("U"))
    )
    j = j.withColumn(CDC_OPERATION, op).where(F.col(CDC_OPERATION).isNotNull())
    row = F.when(F.col(CDC_OPERATION) == "D", F.col("_prev")).otherwise(F.col("_cur"))
    return j.select(row.alias("_r"), CDC_OPERATION).select(
        *[F.col(f"_r.{col}").alias(col) for col in columns],
        CDC_OPERATION,
        F.lit(as_of).alias(CDC_TIMESTAMP),
    )


def apply_changes(previous: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a delta to a previous generation: drop deleted and updated keys, add inserted
    and updated rows. Used to check that a delta reproduces the current generation."""
    cols = previous.columns
    cond = None
    for k in keys:
        e = previous[k].eqNullSafe(changes[k])
        cond = e if cond is None else cond & e
    kept = previous.join(changes.select(*keys), cond, "left_anti")
    added = changes.where(F.col(CDC_OPERATION).isin("I", "U")).select(*cols)
    return kept.unionByName(added)


def restore_cycles(base: DataFrame, changes: DataFrame, keys: list[str], cycles: list[str], cycle_column: str) -> DataFrame:
    """The rows of every cycle, from the first cycle's table and the changes captured since.

    ``base`` holds the first of ``cycles``, ``changes`` the stored output of ``capture_changes`` for later
    ones. Of each key the latest operation up to a cycle counts, so its rows are put in order once
    for all cycles. ``cycle_column`` names the cycle that a row was restored for.
    """
    log = base.withColumns({CDC_OPERATION: F.lit("I"), CDC_TIMESTAMP: F.lit(cycles[0])}).unionByName(changes)
    until = F.lead(CDC_TIMESTAMP).over(Window.partitionBy(*keys).orderBy(CDC_TIMESTAMP))
    log = log.withColumn("_until", until).where(F.col(CDC_OPERATION) != "D")
    held = F.filter(F.array(*map(F.lit, cycles)), lambda c: (c >= F.col(CDC_TIMESTAMP)) & (F.col("_until").isNull() | (c < F.col("_until"))))
    return log.withColumn(cycle_column, F.explode(held)).drop("_until", CDC_OPERATION, CDC_TIMESTAMP)


def cast_text_columns(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Cast text columns to 'bigint' or 'decimal(p,s)'; a value that is not an optionally
    signed integer (or a decimal with at most s fraction digits), including empty, padded
    with spaces or null, becomes NULL."""
    out = {}
    for name, target in casts.items():
        t = target.strip().lower()
        if t.startswith("decimal"):
            scale = int(t.split(",")[1].rstrip(")").strip()) if "," in t else 0
            frac = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
            pattern = rf"^[+-]?[0-9]+{frac}$"
        else:
            pattern = r"^[+-]?[0-9]+$"
        col = F.col(name)
        out[name] = F.when(F.coalesce(col.rlike(pattern), F.lit(False)), col.try_cast(t))
    return df.withColumns(out)
