"""Load of binary feeds: landed extracts to decoded record-type and repeating-group tables.

For one feed and a set of cycles the records of the distinct extract files are framed once
(materialised in the checkpoint folder), routed by record type, keyed to their masters,
split into

* ``<feed>_<type>``: records of a registered type whose master is kept (and records of a
  registered type that precede any master, e.g. headers);
* ``<feed>_<type>_<k>...``: one child table per OCCURS, exploded from its parent table;
* ``<feed>_reject``: records of unregistered types (payload kept as hex);
* ``<feed>_nonunique``: repeated masters the feed separates, with their trailers;

and decoded by the copybook version in force for each cycle.

Publishing is restartable: each cycle, oldest first, gets a new generation folder
``raw/<system>/<feed>/<cycle>-<run>/<feed>-<type>`` and, once all its tables are there, a completion
marker. Readers only follow markers, so a stopped run leaves no visible partial table and keeps the
cycles it finished, a restart redoes unmarked cycles only, and a rerun of finished cycles changes nothing. The current and previous generations are the two
latest marked cycles; they are registered as tables only after their markers exist.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as D
from ..operators import lake as K
from ..operators import records as R
from ..functions.ebcdic import ebcdic_text
from ..session import cut_lineage, output_root
from ..sources.cycles import file_system, list_markers, read_cycles, versioned_name, write_cycles, write_text
from ..sources.rdw import framing_report
from ..sources.snapshots import changes_between, store_snapshots
from .context import LakeContext, by_layout_version

#: Where a record stood in its extract: no change of the record itself.
POSITIONS = ["CycleDate", "RecType", "MRRecNum", "RecNum", "StartBytePos"]
CDC_IGNORED = [*POSITIONS, "UnKnown", "_decode_errors"]
HEADER_TYPE = "HD01"
HEADER_KEY_BYTES = 9


@dataclass
class FeedTables:
    """The tables of a feed. ``separate``: repeated masters are in a table of their own, so the
    published tables need no ``MRUniqueSequence``."""

    feed: str
    tables: dict[str, DataFrame]
    children: set[str]
    decoded: set[str]
    separate: bool
    framing: DataFrame | None = None

    def published(self) -> dict[str, DataFrame]:
        return {name: df.drop("MRUniqueSequence") if self.separate else df for name, df in self.tables.items()}


#: Repeated masters, one row of four numbers each, that may be copied to every executor.
BROADCAST_MASTERS = 1_000_000


def keyed_records(ctx: LakeContext, feed: str, cycles: list[str] | None,
                  chunk_records: int = R.DEFAULT_CHUNK_RECORDS) -> tuple[DataFrame, DataFrame]:
    """Routed, keyed records of a feed's distinct files (optionally some cycles only), with
    the master's kept flag and sequence, materialised once for all tables built from it;
    and the framing report of those files.

    The walk gives each record its master. Only masters that repeat a key are numbered and joined
    back; they are few, so records are not shuffled.
    """
    cfg = ctx.feeds[feed]
    files = ctx.extract_files(distinct=True, name_prefix=f"{cfg.company}_{cfg.feed}_")
    if cycles is not None:
        files = files.where(R.name_cycle_date(F.col("file_name")).isin(cycles))
    walked = cut_lineage(ctx.walked(files))
    pref = R.attach_preface(walked.where(F.col("stop").isNull()).drop("stop"), ctx.feed_keys)
    # headers have a preface of their own; they and records before the first master stand alone
    is_header = F.coalesce(F.col("rec_type") == HEADER_TYPE, F.lit(False))
    width = int(cfg.mrid_length or 0)
    key = ebcdic_text(F.substring("payload", 1, HEADER_KEY_BYTES))
    pref = pref.withColumns({
        "MRID": F.when(is_header, F.when(F.length(key) >= width, key).otherwise(F.rpad(key, width, " "))).otherwise(F.col("MRID")),
        "MRRecNum": F.when(is_header, F.col("rec_num")).otherwise(F.col("MRRecNum")),
    }).withColumn("owner", F.coalesce("MRRecNum", "rec_num"))
    masters = pref.where("is_master").select("file_id", "rec_num", "file_name", "company", "feed", "cycle_date", F.col("MRID").alias("mrid"))
    placed = R.resolve_duplicate_masters(masters, ctx.table("feed_registry"), chunk_records).select(
        "file_id", F.col("rec_num").alias("owner"), F.col("mr_unique_sequence").alias("place"), "kept")
    alone = pref.where(is_header | F.col("MRRecNum").isNull()).select("file_id", "owner", "file_name", "rec_num", "cycle_date", "rec_type", "MRID")
    alone = R.number_in_file_order(alone, ["cycle_date", "rec_type", "MRID"], "place", chunk_records)
    repeated = cut_lineage(placed.unionByName(alone.select("file_id", "owner", "place", F.lit(True).alias("kept"))).where("place > 1"))
    keyed = pref.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_MASTERS else repeated, ["file_id", "owner"], "left")
    place = F.coalesce("place", F.lit(1))
    keyed = keyed.withColumns({
        "mr_unique_sequence": F.when(F.col("MRRecNum").isNotNull(), place),
        "SeqNum": F.when(is_header, F.lit(1)).when(F.col("MRRecNum").isNull(), place).otherwise(F.col("SeqNum")).cast("long"),
        "kept": F.coalesce("kept", F.lit(True)),
    }).drop("owner", "place")
    return cut_lineage(keyed), framing_report(walked)


def _preface_cols() -> list:
    return [
        F.col("cycle_date").alias("CycleDate"),
        F.col("rec_type").alias("RecType"),
        F.col("MRID"),
        F.col("mr_unique_sequence").cast("long").alias("MRUniqueSequence"),
        F.col("MRRecNum").cast("long").alias("MRRecNum"),
        F.col("rec_num").alias("RecNum"),
        F.col("SeqNum"),
        F.col("start_byte").alias("StartBytePos"),
    ]


def build_feed_tables(ctx: LakeContext, feed: str, cycles: list[str] | None = None,
                      chunk_records: int = R.DEFAULT_CHUNK_RECORDS) -> FeedTables:
    """All tables of one feed for the given cycles (all landed cycles when None), lazily."""
    cfg = ctx.feeds[feed]
    recs, framing = keyed_records(ctx, feed, cycles, chunk_records)
    separate = cfg.separate_non_unique
    lower = feed.lower()
    tables: dict[str, DataFrame] = {}
    children: set[str] = set()
    decoded: set[str] = set()
    base = _preface_cols()
    tables[f"{lower}_reject"] = recs.where(~F.col("listed")).select(
        *base, D.unknown_bytes(F.col("payload"), F.lit(0), empty_as_null=True).alias("UnKnown")
    )
    if separate:
        tables[f"{lower}_nonunique"] = recs.where(F.col("listed") & ~F.col("kept")).select(
            *base, D.unknown_bytes(F.col("payload"), F.lit(0), empty_as_null=True).alias("UnKnown")
        )
    accepted = recs.where(F.col("listed") & F.col("kept"))
    for rt in cfg.listed_types:
        rows = accepted.where(F.col("rec_type") == rt)
        name = f"{lower}_{rt.lower()}"

        def parent(sub: DataFrame, lays: dict, rt=rt) -> DataFrame:
            lay = lays.get(rt)
            if lay is None:
                return sub.select(*base, D.unknown_bytes(F.col("payload"), F.lit(0)).alias("UnKnown"),
                                  F.array().cast("array<string>").alias("_decode_errors"))
            dec = D.decode_records(sub, lay, keep=[c for c in sub.columns])
            field_cols = [c for c in dec.columns if c not in sub.columns]
            return dec.select(*base, *field_cols)

        tables[name] = by_layout_version(ctx, rows, feed, parent, rec_types=[rt])
        decoded.add(name)
        cb = ctx.latest_version(cfg.copybook_name) if cfg.copybook_name else None
        lay = ctx.layouts(cb).get(rt) if cb is not None else None
        if lay is None:
            continue
        for g in lay.groups():
            path = g.occurs_path

            def child(sub: DataFrame, lays: dict, rt=rt, path=path) -> DataFrame:
                exploded = D.explode_occurs(sub, lays[rt], path, keep=[c for c in sub.columns])
                extra = [c for c in exploded.columns if c not in sub.columns]
                return exploded.select(*base, *extra)

            cname = f"{name}{path}"
            tables[cname] = by_layout_version(ctx, rows, feed, child, rec_types=[rt])
            children.add(cname)
            decoded.add(cname)
    return FeedTables(feed, tables, children, decoded, separate, framing)


def store_tables(ft: FeedTables, folder: str) -> FeedTables:
    """The same tables, each decoded once into ``folder``: for jobs that read them several times."""
    def store(table: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = table
        df.write.parquet(f"{folder}/{name}")
        return name, df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        return replace(ft, tables=dict(pool.map(store, ft.tables.items())))


# ----------------------------------------------------------------------------- publishing

def _text_safe(df: DataFrame) -> DataFrame:
    """Columns ready for unquoted tab-separated text: tabs and line breaks in strings become
    spaces; decode errors are joined with ','."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(F.regexp_replace(F.col(f.name), r"[\t\r\n]", " ").alias(f.name))
        elif t.startswith("array"):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _rename_parts(spark: SparkSession, folder: str, stem: str) -> None:
    """Name the data files of a written folder '<stem>.tab', or '<stem>-<chunk>.tab' if there are
    several (metadata only)."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return
    parts = sorted(
        (st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith("part-")),
        key=lambda q: q.getName(),
    )
    for i, src in enumerate(parts, start=1):
        dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"{stem}-{i:04d}.tab" if len(parts) > 1 else f"{stem}.tab")
        fs.rename(src, dst)


def _table_counts(ft: FeedTables, cycles: list[str]) -> dict[str, dict[str, int]]:
    """Rows per cycle and table of a feed, all tables counted in one aggregation (only the
    columns that decide which rows exist are computed)."""
    parts = [df.where(F.col("CycleDate").isin(cycles)).select("CycleDate", F.lit(name).alias("table_name"))
             for name, df in ft.tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts: dict[str, dict[str, int]] = {c: {} for c in cycles}
    for r in union.groupBy("CycleDate", "table_name").count().collect():
        counts.setdefault(r["CycleDate"], {})[r["table_name"]] = int(r["count"])
    return counts


def feed_root(root: str, cfg) -> str:
    return f"{root}/raw/{cfg.system}/{cfg.feed.lower()}"


def table_folder(feed: str, table: str) -> str:
    return f"{feed.lower()}-" + table[len(feed) + 1:].replace("_", "-")


#: Tables of a cycle that are written at the same time.
WRITERS = 4


def publish_feed(spark: SparkSession, ctx: LakeContext, feed: str, root: str, cycles: list[str] | None = None,
                 force: bool = False, chunk_records: int = R.DEFAULT_CHUNK_RECORDS, stop_after_tables: int | None = None,
                 prebuilt: FeedTables | None = None) -> list[dict]:
    """Load and publish the feed's cycles that have no completion marker (or ``cycles``,
    re-done when ``force``). Returns the markers of all completed cycles.

    ``stop_after_tables`` stops the run after writing that many tables: the way an interrupted run
    looks on disk (used to check restarts)."""
    cfg = ctx.feeds[feed]
    base = feed_root(root, cfg)
    markers = list_markers(spark, f"{base}/_cycles")
    landed = ctx.landed_sets(feed)
    # a cycle is done when its marker names the same set of files: a late file loads it again
    todo = sorted(c for c in (cycles or landed) if c in landed and (force or markers.get(c, {}).get("landed") != landed[c]))
    if todo:
        run_id = uuid.uuid4().hex[:12]
        ft = prebuilt if prebuilt is not None else build_feed_tables(ctx, feed, todo, chunk_records)
        counts, times = _table_counts(ft, todo), ctx.run_times(feed)
        if ft.framing is not None:
            # files whose framing stopped before their last byte, with offset and reason
            ft.framing.where(~F.col("complete")).write.parquet(f"{base}/_framing_reports/{run_id}")
        left = stop_after_tables
        for c in todo:
            generation = f"{c}-{run_id}"

            def write(table: tuple[str, DataFrame], c: str = c, generation: str = generation) -> None:
                name, df = table
                path = f"{base}/{generation}/{table_folder(feed, name)}"
                (_text_safe(df.where(F.col("CycleDate") == c)).write.option("sep", "\t").option("header", True)
                 .option("nullValue", K.NULL_TOKEN).option("emptyValue", "").option("quote", "").csv(path))
                _rename_parts(spark, path, f"{cfg.company}_{cfg.feed}_{name[len(feed) + 1:].upper()}_{c}-{times[c]}")

            tables = [(name, df) for name, df in sorted(ft.published().items()) if counts.get(c, {}).get(name)]
            with ThreadPoolExecutor(WRITERS) as pool:  # tables are independent, and small ones leave cores idle
                list(pool.map(write, tables[:left]))
            if left is not None and (left := left - len(tables)) < 0:
                return list(markers.values())
            marker = {"feed": feed, "cycle_date": c, "run_id": run_id, "generation": generation, "landed": landed[c], "tables": counts.get(c, {}),
                      "children": sorted(ft.children & set(counts.get(c, {})))}
            write_text(spark, f"{base}/_cycles/{c}/{versioned_name(run_id)}", json.dumps(marker, sort_keys=True))
            markers[c] = marker
    _register_generations(spark, cfg, base, markers)
    return [markers[c] for c in sorted(markers)]


def _register_generations(spark: SparkSession, cfg, base: str, markers: dict[str, dict]) -> None:
    """Point curr_<table> and prev_<table> of database dl_<system>_<feed> at the two latest
    completed cycles; written after the cycle's marker, so never at a partial cycle."""
    done = sorted(markers)
    if not done:
        return
    db = f"dl_{cfg.system}_{cfg.feed}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}/_catalog/{db}.db'")
    gens = {"curr": done[-1]}
    if len(done) > 1:
        gens["prev"] = done[-2]
    pointer = {"current": gens["curr"], "previous": gens.get("prev")}
    write_text(spark, f"{base}/_generations/{versioned_name(uuid.uuid4().hex[:12])}", json.dumps(pointer))
    for prefix in ("curr", "prev"):  # a table without rows in this generation must not show an older one
        held = {f"{prefix}_{name}" for name in markers[gens[prefix]]["tables"]} if prefix in gens else set()
        for row in spark.sql(f"SHOW TABLES IN {db} LIKE '{prefix}_*'").collect():
            if row["tableName"] not in held:
                spark.sql(f"DROP TABLE {db}.{row['tableName']}")
    for prefix, cycle in gens.items():
        m = markers[cycle]
        for name in m["tables"]:
            loc = f"{base}/{m['generation']}/{table_folder(cfg.feed, name)}"
            spark.sql(f"DROP TABLE IF EXISTS {db}.{prefix}_{name}")
            spark.sql(
                f"CREATE TABLE {db}.{prefix}_{name} USING csv "
                f"OPTIONS (sep '\\t', header 'true', nullValue '\\\\N', quote '') LOCATION '{loc}'"
            )


def reconcile_generations(spark: SparkSession, cfg) -> DataFrame:
    """For each table that has both generations, how many distinct rows each lacks of the other
    (cycle dates aside); null counts where their columns differ in number."""
    db = f"dl_{cfg.system}_{cfg.feed}".lower()
    names = {row["tableName"] for row in spark.sql(f"SHOW TABLES IN {db}").collect()}
    parts = []
    for name in sorted(n[5:] for n in names if n.startswith("curr_") and f"prev_{n[5:]}" in names):
        cur, prev = (spark.table(f"{db}.{generation}_{name}").drop("CycleDate") for generation in ("curr", "prev"))
        if len(cur.columns) == len(prev.columns):
            counts = K.table_diff(cur, prev)
        else:
            counts = spark.range(1).select(F.lit(None).cast("long").alias("curr_vs_prev"), F.lit(None).cast("long").alias("prev_vs_curr"))
        parts.append(counts.select(F.lit(cfg.feed).alias("feed"), F.lit(name).alias("table_name"), "*"))
    return _union(parts, spark, "feed string, table_name string, curr_vs_prev bigint, prev_vs_curr bigint")


def _binary_feeds(ctx: LakeContext) -> list[str]:
    return [f.feed for f in ctx.feeds.values() if f.kind == "binary" and f.copybook_name and f.record_types
            and ctx.cycle_dates(f.feed)]


def _marker_rows(spark: SparkSession, markers: list[dict]) -> DataFrame:
    rows = [(m["feed"], m["cycle_date"], t, int(n)) for m in markers for t, n in m["tables"].items() if int(n) > 0]
    return spark.createDataFrame(rows, "feed string, cycle_date string, table_name string, rows bigint")


def load_binary_feed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load every landed binary extract of every registered feed into decoded tables and
    publish them; rows per (feed, cycle_date, table_name) as recorded at completion."""
    ctx = LakeContext(spark, data_dir)
    root = out_root or output_root(spark, "binary-feeds")
    markers: list[dict] = []
    for feed in _binary_feeds(ctx):
        markers += publish_feed(spark, ctx, feed, root)
    return _marker_rows(spark, markers)


def resume_feed_loads(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The feed load run as a restartable job: a first attempt stops part-way through each
    feed (after one table, before completion), the restart finishes, and a rerun changes
    nothing. Returns the rows recorded after the rerun."""
    ctx = LakeContext(spark, data_dir)
    root = out_root or output_root(spark, "binary-feeds")
    for feed in _binary_feeds(ctx):
        publish_feed(spark, ctx, feed, root, stop_after_tables=1)
    markers: list[dict] = []
    for feed in _binary_feeds(ctx):
        publish_feed(spark, ctx, feed, root)
    for feed in _binary_feeds(ctx):
        markers += publish_feed(spark, ctx, feed, root)
    return _marker_rows(spark, markers)


def publish_snapshot(spark: SparkSession, data_dir: str, feed: str = "POLMAST", out_root: str | None = None) -> DataFrame:
    """Publish the feed's cycles in date order, one cycle per run, so each publish makes its
    tables current and the one before previous. Reports the two generations held."""
    ctx = LakeContext(spark, data_dir)
    cfg = ctx.feeds[feed]
    root = out_root or output_root(spark, "snapshots")
    markers: list[dict] = []
    for c in ctx.cycle_dates(feed):
        markers = publish_feed(spark, ctx, feed, root, cycles=[c])
    done = {m["cycle_date"]: m for m in markers}
    order = sorted(done)
    gens = [("current", order[-1])] + ([("previous", order[-2])] if len(order) > 1 else [])
    rows = []
    for gen, c in gens:
        prefix = "curr_" if gen == "current" else "prev_"
        for t, n in done[c]["tables"].items():
            if int(n) > 0:
                rows.append((gen, prefix + t, c, int(n)))
    return spark.createDataFrame(rows, "generation string, table_name string, cycle_date string, rows bigint")


# ----------------------------------------------------------------------------- change capture

def table_keys(df: DataFrame) -> list[str]:
    return ["MRID", "MRUniqueSequence", "SeqNum"] + [c for c in df.columns if c.startswith("subIndex_")]


def feed_changes(ctx: LakeContext, feed: str, prebuilt: FeedTables | None = None, cycles: list[str] | None = None,
                 ignored: list[str] = CDC_IGNORED) -> dict[str, DataFrame]:
    """Change capture per decoded table, headers included, between two cycles (previous,
    current): by default the feed's two latest cycles."""
    cycles = cycles or ctx.cycle_dates(feed)[-2:]
    if len(cycles) < 2:
        return {}
    ft = prebuilt if prebuilt is not None else build_feed_tables(ctx, feed, cycles)
    out = {}
    for name in sorted(ft.decoded):
        df = ft.tables[name]
        cur = df.where(F.col("CycleDate") == cycles[1])
        prev = df.where(F.col("CycleDate") == cycles[0])
        out[name] = K.capture_changes(cur, prev, table_keys(df), ignored, cycles[1])
    return out


def store_changes(spark: SparkSession, changes: dict[str, DataFrame], base: str, cycle: str) -> dict[str, DataFrame]:
    """Write the delta of each table for ``cycle``, in place of an earlier one; returns what was stored."""
    def store(change: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, delta = change
        path = f"{base}/delta/delta_{name}"
        write_cycles(delta, path, K.CDC_TIMESTAMP, [cycle])
        return name, read_cycles(spark, path, delta.schema).where(F.col(K.CDC_TIMESTAMP) == cycle)

    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(pool.map(store, changes.items()))


def store_history(ft: FeedTables, base: str, cycle: str) -> None:
    """Put the rows of ``cycle`` into each table's history, in place of earlier ones."""
    def store(table: tuple[str, DataFrame]) -> None:
        name, df = table
        write_cycles(df.where(F.col("CycleDate") == cycle), f"{base}/history/hist_{name}", "CycleDate", [cycle])

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(store, ft.published().items()))


def change_volume_by_cycle(spark: SparkSession, data_dir: str, feed: str = "POLMAST", out_root: str | None = None) -> DataFrame:
    """How many rows each cycle added to, changed in and removed from every decoded table of a feed.

    An unusual number points at a partial or repeated extract. All cycles of a table are stored in
    buckets by key under ``out_root`` (a new folder under the checkpoint folder when omitted), so each
    cycle is compared with the one before without a shuffle. For every table and cycle,
    ``previous_rows`` + ``inserted`` - ``deleted`` = ``rows``.
    """
    ctx = LakeContext(spark, data_dir)
    base = feed_root(out_root or output_root(spark, "snapshots"), ctx.feeds[feed])
    cycles = ctx.cycle_dates(feed)
    pairs = list(zip(cycles, cycles[1:], strict=False))
    counts = ["previous_rows", "inserted", "updated", "deleted", "rows"]
    volume = spark.createDataFrame([], "table_name string, cycle_date string, " + ", ".join(f"{c} bigint" for c in counts))
    built = build_feed_tables(ctx, feed) if pairs else None
    run = uuid.uuid4().hex[:12]
    for name in sorted(built.decoded) if built else []:
        table = f"snapshots_{name}_{run}"
        store_snapshots(built.tables[name], table, f"{base}/snapshots/{run}/{name}", table_keys(built.tables[name]), "CycleDate")

        def count(cycle: str, name: str = name, **amounts: Column) -> list[Column]:
            return [F.lit(name).alias("table_name"), F.lit(cycle).alias("cycle_date"), *[c.alias(k) for k, c in amounts.items()]]

        for previous, current in pairs:
            held = spark.table(table).where(F.col("CycleDate").isin(previous, current)).agg(
                *count(current, previous_rows=F.count_if(F.col("CycleDate") == previous), rows=F.count_if(F.col("CycleDate") == current)))
            changed = changes_between(spark, table, "CycleDate", previous, current, CDC_IGNORED).agg(
                *count(current, **{c: F.count_if(F.col(K.CDC_OPERATION) == c[0].upper()) for c in ("inserted", "updated", "deleted")}))
            volume = volume.unionByName(held, allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
    return volume.groupBy("table_name", "cycle_date").agg(*[F.sum(c).alias(c) for c in counts])


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out


def capture_feed_changes(spark: SparkSession, data_dir: str, feed: str = "POLMAST", out_root: str | None = None) -> DataFrame:
    """Changed keys of every decoded table of a feed between its two latest cycles.

    One delta table per record type and repeating group is written under ``out_root`` (a new
    folder under the checkpoint folder when omitted). Repeated keys, and headers that share
    one, are told apart by ``MRUniqueSequence``. Records before the first master of their file
    have no key; ``SeqNum`` numbers them within their cycle and table.
    """
    ctx = LakeContext(spark, data_dir)
    base = feed_root(out_root or output_root(spark, "feed-changes"), ctx.feeds[feed])
    cycles = ctx.cycle_dates(feed)[-2:]
    parts = []
    for name, delta in store_changes(spark, feed_changes(ctx, feed, cycles=cycles), base, cycles[-1] if cycles else "").items():
        sub = [(F.col(c) if c in delta.columns else F.lit(None)).cast("int").alias(c) for c in ("subIndex_1", "subIndex_2")]
        parts.append(delta.select(
            F.lit(name).alias("table_name"), "MRID", F.col("MRUniqueSequence").cast("int").alias("MRUniqueSequence"), "SeqNum",
            *sub, F.col(K.CDC_OPERATION).alias("operation"),
        ))
    return _union(parts, spark, "table_name string, MRID string, MRUniqueSequence int, SeqNum bigint, subIndex_1 int, subIndex_2 int, operation string")


def publish_cycle_changes(spark: SparkSession, data_dir: str, feed: str = "POLMAST", out_root: str | None = None) -> DataFrame:
    """For the feed's latest cycle: write each table's delta against the prior cycle,
    append the cycle to Parquet history partitioned by CycleDate, publish the cycles (which
    rotates current to previous) and report changed rows per (table_name, operation)."""
    ctx = LakeContext(spark, data_dir)
    root = out_root or output_root(spark, "cycle-changes")
    base = feed_root(root, ctx.feeds[feed])
    cycles = ctx.cycle_dates(feed)[-2:]
    parts = []
    if cycles:
        ft = store_tables(build_feed_tables(ctx, feed, cycles), output_root(spark, "feed-tables"))
        for name, delta in store_changes(spark, feed_changes(ctx, feed, ft, cycles, POSITIONS), base, cycles[-1]).items():
            parts.append(delta.groupBy(F.col(K.CDC_OPERATION).alias("operation")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "operation", "rows"))
        store_history(ft, base, cycles[-1])
        publish_feed(spark, ctx, feed, root, cycles=cycles, prebuilt=ft)
    return _union(parts, spark, "table_name string, operation string, rows bigint")


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality of every decoded table: per (feed, cycle_date, table_name, field) the
    rows whose field could not be decoded, next to the table's row count. Built from the
    same tables the feed load publishes; the error lists are exploded and aggregated with
    partial aggregation, so the result is bounded by tables x fields x cycles."""
    ctx = LakeContext(spark, data_dir)
    parts = []
    for feed in _binary_feeds(ctx):
        ft = build_feed_tables(ctx, feed)
        for name, df in ft.tables.items():
            if "_decode_errors" not in df.columns:
                continue
            rows = df.groupBy("CycleDate").agg(F.count(F.lit(1)).alias("table_rows"))
            errs = df.select("CycleDate", F.explode("_decode_errors").alias("field")).groupBy("CycleDate", "field").agg(
                F.count(F.lit(1)).alias("error_rows"))
            parts.append(errs.join(rows, "CycleDate").select(
                F.lit(feed).alias("feed"), F.col("CycleDate").alias("cycle_date"), F.lit(name).alias("table_name"),
                "field", "error_rows", "table_rows"))
    if not parts:
        return spark.createDataFrame([], "feed string, cycle_date string, table_name string, field string, error_rows bigint, table_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
