"""Configuration shared by the binary feed jobs: the feed registry and resolved layouts.

Registry rows and copybook layouts are configuration of bounded size (one row per feed, a
few dozen items per record type); they are collected to the driver to build the decoding
expressions. Record data never is.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators.decode import RecordLayout, layouts_from_rows
from ..operators.records import FeedKey, KeyPart, attach_preface, distinct_extract_files, route_records
from ..session import cut_lineage, read_table
from ..sources.cycles import file_system
from ..sources.rdw import read_rdw_records, walk_extracts


# Resolved layouts per copybook table version, kept for the life of the process: the
# copybook corpus is small configuration that jobs of one run share.
_LAYOUT_CACHE: dict[tuple, dict[int, list]] = {}


def _copybooks_fingerprint(spark: SparkSession, data_dir: str) -> tuple | None:
    fs, path = file_system(spark, os.path.join(data_dir, "copybooks.parquet"))
    if not fs.exists(path):
        return None
    st = fs.getFileStatus(path)
    parts = sorted((p.getPath().getName(), p.getLen(), p.getModificationTime()) for p in fs.listStatus(path)) if st.isDirectory() else []
    return (st.getPath().toString(), st.getLen(), st.getModificationTime(), *parts)


@dataclass
class FeedConfig:
    feed_id: int
    company: str
    feed: str
    system: str
    kind: str
    copybook_name: str | None
    mrid_length: int | None
    separate_non_unique: bool
    max_rec_count_for_separation: int | None
    cycle_date_pattern: str | None
    add_leading_spaces: int
    remove_leading_chars: int
    masked: bool
    record_types: list[dict] = field(default_factory=list)
    mrid_fields: list[dict] = field(default_factory=list)

    @property
    def master_types(self) -> list[str]:
        return [r["rec_type"] for r in self.record_types if r.get("is_master")]

    @property
    def listed_types(self) -> list[str]:
        return [r["rec_type"] for r in self.record_types]


class LakeContext:
    """Tables of one data folder plus the configuration derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        """A table of the data folder, or the DataFrame given for it (e.g. the extract files
        that have arrived so far in a stream)."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    # ------------------------------------------------------------------ registry
    @cached_property
    def feeds(self) -> dict[str, FeedConfig]:
        out: dict[str, FeedConfig] = {}
        for r in self.table("feed_registry").collect():
            d = r.asDict(recursive=True)
            cfg = FeedConfig(
                feed_id=d["feed_id"],
                company=d["company"],
                feed=d["feed"],
                system=d["system"],
                kind=d["kind"],
                copybook_name=d["copybook_name"],
                mrid_length=d["mrid_length"],
                separate_non_unique=bool(d["separate_non_unique"]),
                max_rec_count_for_separation=d["max_rec_count_for_separation"],
                cycle_date_pattern=d["cycle_date_pattern"],
                add_leading_spaces=d["add_leading_spaces"] or 0,
                remove_leading_chars=d["remove_leading_chars"] or 0,
                masked=bool(d["masked"]),
                record_types=d["record_types"] or [],
                mrid_fields=d["mrid_fields"] or [],
            )
            out[cfg.feed] = cfg
        return out

    # ------------------------------------------------------------------ copybooks
    @cached_property
    def statements(self) -> DataFrame:
        return C.copybook_statements(self.table("copybooks"))

    @cached_property
    def fields(self) -> DataFrame:
        return C.field_catalog(self.statements, self.table("copybooks"), self.table("feed_registry"))

    @cached_property
    def copybook_versions(self) -> list[dict]:
        rows = self.table("copybooks").select("copybook_id", "copybook_name", "version", "loaded_at").collect()
        return sorted((r.asDict() for r in rows), key=lambda r: (r["copybook_name"], r["version"]))

    @cached_property
    def _layout_rows(self) -> dict[int, list]:
        key = None if self.overrides.keys() & {"copybooks", "feed_registry"} else _copybooks_fingerprint(self.spark, self.data_dir)
        if key is not None and key in _LAYOUT_CACHE:
            return _LAYOUT_CACHE[key]
        rows = C.layout_fields(self.fields).collect()
        out: dict[int, list] = {}
        for r in rows:
            out.setdefault(int(r["copybook_id"]), []).append(r.asDict())
        if key is not None:
            _LAYOUT_CACHE[key] = out
        return out

    def layouts(self, copybook_id: int) -> dict[str, RecordLayout]:
        return layouts_from_rows(self._layout_rows.get(copybook_id, []))

    def latest_version(self, copybook_name: str) -> int | None:
        versions = [v for v in self.copybook_versions if v["copybook_name"] == copybook_name]
        if not versions:
            return None
        return int(max(versions, key=lambda v: (v["loaded_at"], v["version"]))["copybook_id"])

    # ------------------------------------------------------------------ master keys
    @cached_property
    def feed_keys(self) -> list[FeedKey]:
        """Master key parts of every binary feed, with field offsets from its latest layout."""
        keys: list[FeedKey] = []
        for cfg in self.feeds.values():
            if cfg.kind != "binary" or not cfg.copybook_name:
                continue
            cb = self.latest_version(cfg.copybook_name)
            layouts = self.layouts(cb) if cb is not None else {}
            master_layout = next((layouts[t] for t in cfg.master_types if t in layouts), None)
            parts = []
            for p in cfg.mrid_fields:
                offset = None
                if master_layout is not None and p.get("field"):
                    spec = master_layout.find(p["field"])
                    offset = spec.offset if spec is not None else None
                parts.append(KeyPart(p.get("field"), int(p.get("length") or 0), p.get("conversion") or "text", p.get("value"), offset))
            keys.append(FeedKey(cfg.company, cfg.feed, int(cfg.mrid_length or 0), parts))
        return keys

    # ------------------------------------------------------------------ records
    def extract_files(self, distinct: bool = True, name_prefix: str | None = None) -> DataFrame:
        """Landed extracts, optionally only those whose file name starts with ``name_prefix``
        (a predicate on the scan, applied before any content is framed)."""
        files = self.table("extract_files")
        if name_prefix:
            files = files.where(F.col("file_name").startswith(name_prefix))
        return distinct_extract_files(files) if distinct else files

    def framed(self, distinct: bool = True, materialize: bool = False, name_prefix: str | None = None) -> DataFrame:
        """Framed records of the extract files; ``materialize`` cuts lineage in the shared
        checkpoint folder so that later stages and lost executors do not re-frame."""
        recs = read_rdw_records(self.extract_files(distinct, name_prefix))
        return cut_lineage(recs) if materialize else recs

    def routed(self, distinct: bool = True, materialize: bool = False, name_prefix: str | None = None) -> DataFrame:
        return route_records(self.framed(distinct, materialize, name_prefix), self.table("feed_registry"))

    def walked(self, files: DataFrame) -> DataFrame:
        """Routed records of ``files``, numbered under their masters, with an end row for each file."""
        masters = {f"{f.company}_{f.feed}_": {t.encode("cp500") for t in f.master_types} for f in self.feeds.values() if f.kind == "binary"}
        width = max([p.offset + p.length for k in self.feed_keys for p in k.parts if p.offset is not None], default=0)
        return route_records(walk_extracts(files, masters, width), self.table("feed_registry"))

    def keyed(self, name_prefix: str | None = None) -> DataFrame:
        """Records of the distinct extract files with their master's key and position counters."""
        return attach_preface(self.walked(self.extract_files(True, name_prefix)).where(F.col("stop").isNull()).drop("stop"), self.feed_keys)

    def landed_sets(self, feed: str) -> dict[str, str]:
        """For each cycle of a feed, a digest of the names of its landed extracts."""
        from ..operators.records import name_cycle_date, name_feed

        names = self.table("extract_files").select("file_name").where(name_feed(F.col("file_name")) == feed).distinct()
        digest = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64("file_name").cast("decimal(38,0)")))
        sets = names.groupBy(name_cycle_date(F.col("file_name")).alias("c")).agg(digest.alias("digest"))
        return {r["c"]: r["digest"] for r in sets.where("c is not null").collect()}

    def run_times(self, feed: str) -> dict[str, str]:
        """For each cycle of a feed, the earliest time (hhmmss) in the names of its landed extracts."""
        from ..operators.records import name_cycle_date, name_feed

        names = self.table("extract_files").select("file_name").where(name_feed(F.col("file_name")) == feed)
        time = F.regexp_extract("file_name", r"^[^_]*_[^_]*_[0-9]{8}-([0-9]{6})", 1)
        rows = names.groupBy(name_cycle_date(F.col("file_name")).alias("c")).agg(F.min(F.nullif(time, F.lit(""))).alias("t")).collect()
        return {r["c"]: r["t"] or "000000" for r in rows}

    def cycle_dates(self, feed: str) -> list[str]:
        """Distinct cycle dates of a feed's landed extracts (from file names, no content read)."""
        from ..operators.records import name_cycle_date, name_feed

        files = self.table("extract_files").select("file_name")
        rows = (
            files.where(name_feed(F.col("file_name")) == feed)
            .select(name_cycle_date(F.col("file_name")).alias("c"))
            .where(F.col("c").isNotNull())
            .distinct()
            .collect()
        )
        return sorted(r["c"] for r in rows)


def version_expr(ctx: LakeContext, copybook_name: str, cycle_col: str = "cycle_date"):
    """copybook_id in force for each row's cycle date, as a CASE expression over the few
    versions of the copybook (the latest loaded on or before the date, else the earliest)."""
    versions = sorted(
        (v for v in ctx.copybook_versions if v["copybook_name"] == copybook_name),
        key=lambda v: (v["loaded_at"], v["version"]),
    )
    if not versions:
        return F.lit(None).cast("long")
    expr = F.lit(int(versions[0]["copybook_id"]))
    for v in versions[1:]:
        day = v["loaded_at"].strftime("%Y%m%d")
        expr = F.when(F.col(cycle_col) >= F.lit(day), F.lit(int(v["copybook_id"]))).otherwise(expr)
    return expr


def _signature(layouts: dict, rec_types: list[str] | None):
    keys = sorted(layouts) if rec_types is None else rec_types
    return tuple((k, layouts[k].signature() if k in layouts else None) for k in keys)


def by_layout_version(
    ctx: LakeContext, df: DataFrame, feed: str, build, cycle_col: str = "cycle_date", rec_types: list[str] | None = None
) -> DataFrame:
    """Apply ``build(subset, layouts)`` to the rows of each copybook version in force for
    their cycle date and union the results. Versions are few; each branch is a filter.
    When every version describes ``rec_types`` identically, one branch does all rows."""
    cfg = ctx.feeds[feed]
    versions = [v for v in ctx.copybook_versions if v["copybook_name"] == cfg.copybook_name]
    if len({_signature(ctx.layouts(int(v["copybook_id"])), rec_types) for v in versions}) <= 1:
        cb = ctx.latest_version(cfg.copybook_name)
        return build(df, ctx.layouts(cb) if cb is not None else {})
    tagged = df.withColumn("_copybook_id", version_expr(ctx, cfg.copybook_name, cycle_col))
    parts = []
    for v in versions:
        cid = int(v["copybook_id"])
        parts.append(build(tagged.where(F.col("_copybook_id") == cid).drop("_copybook_id"), ctx.layouts(cid)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
