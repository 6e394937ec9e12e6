"""The daily cycle: every feed's load for one cycle date, end to end.

Order: compile the copybook catalog, then per feed load, publish, capture changes against
the previous cycle and append history, then reconcile the published generations. Each feed
runs on its own, several at a time: a failure is recorded and the other feeds go on. A rerun of the same
cycle replaces its outputs.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..session import output_root
from ..sources.cycles import versioned_name, write_text
from . import binary_feed as B
from . import copybooks, feeds
from .context import FeedConfig, LakeContext

#: Feeds that run at the same time: each has steps that leave cores idle.
FEEDS_AT_ONCE = 4


class CycleFailed(RuntimeError):
    """Raised after a daily cycle in which at least one feed failed."""


def _latest_cycle(ctx: LakeContext) -> str | None:
    dates = [c for f in ctx.feeds.values() if f.kind == "binary" for c in ctx.cycle_dates(f.feed)]
    return max(dates) if dates else None


def run_cycle(spark: SparkSession, data_dir: str, cycle_date: str, out_root: str) -> tuple[DataFrame, dict[str, str]]:
    """Run the cycle; returns rows per (feed, table_name) and each feed's status."""
    ctx = LakeContext(spark, data_dir)
    copybooks.compile_copybooks(spark, data_dir, f"{out_root}/catalog")
    rows: list[tuple[str, str, int]] = []
    status: dict[str, str] = {}
    loaded = []

    def run(cfg: FeedConfig) -> None:
        try:
            if cfg.kind == "binary" and cfg.copybook_name and cfg.record_types and cycle_date in ctx.cycle_dates(cfg.feed):
                landed = ctx.cycle_dates(cfg.feed)
                pair = [c for c in landed if c <= cycle_date][-2:]
                # the tables of the cycle and of the one before, built once for load, changes and history
                ft = B.store_tables(B.build_feed_tables(ctx, cfg.feed, pair), output_root(spark, "feed-tables"))
                markers = B.publish_feed(spark, ctx, cfg.feed, out_root, cycles=[cycle_date], force=True, prebuilt=ft)
                marker = next(m for m in markers if m["cycle_date"] == cycle_date)
                rows.extend((cfg.feed, t, int(n)) for t, n in marker["tables"].items() if int(n) > 0)
                base = B.feed_root(out_root, cfg)
                B.store_changes(spark, B.feed_changes(ctx, cfg.feed, ft, pair), base, cycle_date)
                B.store_history(ft, base, cycle_date)
                loaded.append(cfg)
                status[cfg.feed] = "ok"
            elif cfg.kind == "text" and cfg.copybook_name:
                got = feeds.load_text_feed(spark, data_dir, f"{out_root}/text", cycle_date, feed=cfg.feed)
                found = [(cfg.feed, r.table_name, int(r.rows)) for r in got.collect()]
                rows.extend(found)
                if found:
                    status[cfg.feed] = "ok"
            elif cfg.kind == "delimited" and cfg.copybook_name:
                got = feeds.load_delimited_feed(spark, data_dir, f"{out_root}/delimited", cycle_date, feed=cfg.feed)
                found = [(cfg.feed, cfg.feed.lower(), int(r.rows)) for r in got.collect()]
                rows.extend(found)
                if found:
                    status[cfg.feed] = "ok"
        except Exception as exc:  # one feed's failure must not stop the others
            status[cfg.feed] = f"failed: {type(exc).__name__}: {str(exc)[:200]}"

    with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        list(pool.map(run, ctx.feeds.values()))
    for cfg in loaded:
        try:
            B.reconcile_generations(spark, cfg).write.parquet(f"{out_root}/reconciliation/{cycle_date}/{cfg.feed}-{uuid.uuid4().hex[:12]}")
        except Exception as exc:
            status[cfg.feed] = f"reconciliation failed: {type(exc).__name__}: {str(exc)[:200]}"
    report = spark.createDataFrame(rows, "feed string, table_name string, rows bigint")
    return report, status


def run_daily_cycle(spark: SparkSession, data_dir: str, cycle_date: str | None = None, out_root: str | None = None) -> DataFrame:
    """Run every feed's load for ``cycle_date`` (default: the latest landed cycle) and
    report the tables produced. Writes a per-feed status report; raises ``CycleFailed``
    after reporting if any feed failed."""
    ctx = LakeContext(spark, data_dir)
    cycle = cycle_date or _latest_cycle(ctx)
    root = out_root or output_root(spark, "daily")
    report, status = run_cycle(spark, data_dir, cycle, root)
    write_text(spark, f"{root}/status/{cycle}/{versioned_name('status')}", json.dumps(status, sort_keys=True))
    for feed, st in sorted(status.items()):
        print(json.dumps({"cycle_date": cycle, "feed": feed, "status": st}))
    if any(st != "ok" for st in status.values()):
        raise CycleFailed(f"cycle {cycle}: " + "; ".join(f"{f} {s}" for f, s in status.items() if s != "ok"))
    return report
