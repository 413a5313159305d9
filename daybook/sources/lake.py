"""The lake: dated output folders of the daily runs and their completion markers.

Layout under one root URI::

    clean/run_date=D/status=valid/    valid sales of run date D
    clean/run_date=D/status=held/     the hold snapshot left by run date D
    clean/run_date=D/status=expired/  held rows archived on run date D, if they expire
    clean/run_date=D/status=added/    rows that run date D added to the hold set, instead of a snapshot
    clean/run_date=D/status=released/ ids, quantities and vendors of held rows that left it on run date D
    enriched/run_date=D/              priced sales
    final/run_date=D/                 US-dollar sales, as published
    staged_drops/drop_date=D/         typed landing lines
    _progress/<stage>/D               written after stage output for D committed

All folders hold comma-separated text with a header (or Parquet when the
lake is opened with ``fmt="parquet"``). Parquet folders store equal rows that
arose together once, with their number in ``copies``; readers repeat them
unless asked for ``counted`` rows. A long span isn't written over and over: where
a date's marker says so, its complete staged lines are valid rows too, and its
final rows are priced rows too, and the folders of those stages hold only the
rest. A date's stage is complete only
when its marker exists; readers of later stages and resumed runs trust
nothing else, so a run stopped half way is never mistaken for a finished
one. Writes of one date replace that date's folder and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.clean import is_complete
from daybook.operators.holds import held_on
from daybook.operators.copies import COPIES, repeated, with_copies
from daybook.operators.typed import type_hold, type_sales
from daybook.functions.parse import parse_decimal, parse_sale_timestamp, parse_whole_int
from daybook.schemas import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    FINAL_COLUMNS,
    FIRST_RATE,
    HOLD_COLUMNS,
    SALE_COLUMNS,
    STATUS_ADDED,
    STATUS_EXPIRED,
    STATUS_HELD,
    STATUS_RELEASED,
    STATUS_VALID,
)
from daybook.sources import fs
from daybook.sources.delimited import restore_line_breaks, spell_line_breaks, text_reader, write_csv
from daybook.sources.landing import read_landing_dumps, write_landing_dumps

STAGES = ("clean", "enriched", "final")


def _iso(day: dt.date) -> str:
    return day.isoformat()


# Parquet files say which sale ids they may hold, so that a search for a few ids skips most of them. The filters'
# size follows the number of ids.
ID_FILTERS = {"parquet.bloom.filter.enabled#sale_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

# Text of a date's marker while its output is being replaced.
REWRITING = "rewriting"
# Text of the clean marker of a date whose hold snapshot is stored as changes.
CHANGES = "changes"
# Added to it if the complete staged lines of the date are valid rows beside those in its folder.
LINES = "lines"
# Text of the priced stage's marker if the date's final rows are priced rows beside those in its folder.
CONVERTED = "converted"


class Lake:
    """Dated stage folders under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "csv", landing_root: str | None = None):
        if fmt not in ("csv", "parquet"):
            raise ValueError("fmt must be 'csv' or 'parquet'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.landing_root = (landing_root or f"{self.root}/landing").rstrip("/")

    # ----- landing area --------------------------------------------------------
    def landed(self) -> bool:
        """True when the landing area holds the drops (written by ``land``, or external)."""
        return fs.exists(self.spark, f"{self.root}/_progress/landing/all")

    def land(self, drops: DataFrame) -> None:
        """Write a table of drop lines into the landing area, one dump folder per drop date.

        One job lays the lines out by ``drop_date``; each daily run then opens
        only its own date's folder instead of scanning the whole table.
        """
        write_landing_dumps(drops, self.landing_root)
        fs.write_text(self.spark, f"{self.root}/_progress/landing/all", "landed")

    def staged(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/_progress/staged_drops/all")

    def stage_drops(self, drops: DataFrame) -> None:
        """Lay a drop table out as typed Parquet partitioned by ``drop_date``, in one job.

        A table that is not partitioned by date makes every daily run decode
        all dates' lines; after this each run reads only its own partition,
        and no cell is parsed twice.
        """
        (
            type_sales(drops.select("drop_date", *SALE_COLUMNS))
            .write.mode("overwrite")
            .options(**ID_FILTERS)
            .partitionBy("drop_date")
            .parquet(f"{self.root}/staged_drops")
        )
        fs.write_text(self.spark, f"{self.root}/_progress/staged_drops/all", "staged")

    def staged_lines(self, day: dt.date) -> DataFrame:
        """Typed lines of one drop date from the staged table (only that partition is read)."""
        path = f"{self.root}/staged_drops/drop_date={day.isoformat()}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], "drop_date date, " + _ddl(SALE_COLUMNS))
        df = self.spark.read.parquet(path)
        return df.select(F.lit(day).alias("drop_date"), *SALE_COLUMNS)

    def staged_lines_of(self, days: Iterable[dt.date]) -> DataFrame:
        """Typed lines of many drop dates from the staged table, in one scan of their partitions."""
        lines = self.spark.read.schema(f"{_ddl(SALE_COLUMNS)}, drop_date date").parquet(f"{self.root}/staged_drops")
        return lines.where(F.col("drop_date").isin(list(days))).select("drop_date", *SALE_COLUMNS)

    def landing_lines(self, days: Iterable[dt.date]) -> DataFrame:
        """Raw landing lines of the given drop dates (text cells, by position)."""
        return read_landing_dumps(self.spark, self.landing_root, days)

    # ----- paths and markers -------------------------------------------------
    def stage_root(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def stage_dir(self, stage: str, day: dt.date) -> str:
        return f"{self.root}/{stage}/run_date={_iso(day)}"

    def _marker(self, stage: str, day: dt.date) -> str:
        return f"{self.root}/_progress/{stage}/{_iso(day)}"

    def is_done(self, stage: str, day: dt.date) -> bool:
        return fs.read_text(self.spark, self._marker(stage, day)) not in (None, REWRITING)

    def _begin(self, stage: str, days: Iterable[dt.date]) -> None:
        """Withdraw the markers of dates about to be rewritten, so a stopped rewrite doesn't count as done."""
        for d in days:
            if stage == "final" and fs.read_text(self.spark, self._marker("enriched", d)) == CONVERTED:
                raise ValueError(f"the final rows of {d} are its priced rows too; write those first")
            if self.is_done(stage, d):
                fs.write_text(self.spark, self._marker(stage, d), REWRITING)

    def mark_done(self, stage: str, days: Iterable[dt.date]) -> None:
        for d in days:
            fs.write_text(self.spark, self._marker(stage, d), _iso(d))

    def done_days(self, stage: str) -> list[dt.date]:
        return [d for d in self._marked_days(stage) if self.is_done(stage, d)]

    def _marked_days(self, stage: str) -> list[dt.date]:
        """Dates that were completed once, also those whose rewrite was stopped."""
        out = []
        for n in fs.list_names(self.spark, f"{self.root}/_progress/{stage}"):
            try:
                out.append(dt.date.fromisoformat(n))
            except ValueError:
                continue
        return sorted(out)

    # ----- low-level IO ------------------------------------------------------
    def _stored(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """The rows as the lake's files hold them: counted in Parquet, repeated in text."""
        if self.fmt == "parquet":
            return with_copies(df).select(*columns, COPIES)
        return repeated(df).select(*columns)

    def _write(self, df: DataFrame, path: str, partition_by=None, dynamic=False) -> None:
        if self.fmt == "csv":
            write_csv(spell_line_breaks(df), path, partition_by=partition_by, dynamic=dynamic)
        else:
            w = df.write.mode("overwrite").options(**ID_FILTERS)
            if dynamic:
                w = w.option("partitionOverwriteMode", "dynamic")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)

    def _read_text(self, paths: list[str], columns: list[str], base: str | None = None) -> DataFrame:
        if self.fmt == "csv":
            r = text_reader(self.spark, columns)
            if base:
                r = r.option("basePath", base)
            return restore_line_breaks(r.csv(paths))
        r = self.spark.read
        if base:
            r = r.option("basePath", base)
        return r.parquet(*paths)

    # ----- clean stage -------------------------------------------------------
    def write_clean(self, day: dt.date, labelled: DataFrame, hold_distinct: bool = True) -> None:
        """Replace run date ``day``'s valid rows and hold snapshot in one write, then mark it.

        The marker records whether the snapshot is known to hold no row twice
        (true of every snapshot the clean stage computes).
        """
        self._begin("clean", [day])
        self._write(self._stored(labelled, CLEAN_COLUMNS), self.stage_dir("clean", day), partition_by=["status"])
        fs.write_text(self.spark, self._marker("clean", day), "distinct" if hold_distinct else "imported")

    def write_hold_snapshot(self, day: dt.date, hold: DataFrame) -> None:
        """Store a hold set as the snapshot of ``day`` (used to import a previous system's hold).

        An imported hold set is stored as given, so it is not known to be distinct.
        """
        labelled = hold.select(F.lit(STATUS_HELD).alias("status"), *HOLD_COLUMNS)
        self.write_clean(day, labelled, hold_distinct=False)

    def hold_is_distinct(self, day: dt.date | None) -> bool:
        """True when the snapshot of ``day`` was computed by the clean stage (so no row repeats)."""
        if day is None:
            return True
        return not self._clean_words(day).isdisjoint(("distinct", CHANGES))

    # ----- hold snapshots as changes -------------------------------------------
    def has_changes(self, day: dt.date) -> bool:
        """True when the snapshot of ``day`` is stored as changes to the one before."""
        return CHANGES in self._clean_words(day)

    def _clean_words(self, day: dt.date) -> set[str]:
        return set((fs.read_text(self.spark, self._marker("clean", day)) or "").split())

    def write_changes(self, days: list[dt.date], rows: DataFrame, beside_lines: bool = False) -> None:
        """Replace the valid rows of many run dates and what each changes in the hold set, then mark them.

        ``rows`` have ``run_date``, ``status`` (valid, added or released) and ``copies``.
        With ``beside_lines`` each complete staged line is a valid row that ``rows`` leave out.
        """
        self._begin("clean", days)
        folders = [f"{self.stage_dir('clean', d)}/status={s}" for d in days for s in (STATUS_VALID, STATUS_ADDED, STATUS_RELEASED)]
        before = {f: fs.list_names(self.spark, f) for f in folders}
        self._write(rows.select("run_date", "status", *HOLD_COLUMNS, COPIES), self.stage_root("clean"), partition_by=["run_date", "status"], dynamic=True)
        none = with_copies(self.spark.createDataFrame([], _hold_ddl()))
        for folder, names in before.items():
            if fs.list_names(self.spark, folder) == names:
                self._write(none, folder)
        for d in days:
            fs.write_text(self.spark, self._marker("clean", d), f"{CHANGES} {LINES}" if beside_lines else CHANGES)

    def keep_hold(self, day: dt.date) -> None:
        """Store the snapshot of ``day`` in whole, so that it no longer depends on earlier dates."""
        if self.has_changes(day):
            self._write(self.read_hold(day), f"{self.stage_dir('clean', day)}/status={STATUS_HELD}")
            fs.write_text(self.spark, self._marker("clean", day), " ".join(["distinct", *self._clean_words(day) & {LINES}]))

    def _changed_holds(self, days: list[dt.date]) -> list[DataFrame]:
        """Snapshots stored as changes, with ``run_date``; one frame for all that go back to the same whole snapshot."""
        if not days:
            return []
        known = [d for d in self._marked_days("clean") if d <= max(days)]
        since: dict[dt.date, list[dt.date]] = {}
        for d in known:
            if self.has_changes(d):
                since[whole].append(d)
            else:
                whole, since[d] = d, []
        found = []
        for whole, changed in since.items():
            wanted = [d for d in days if d in changed]
            if wanted:
                if not self.is_done("clean", whole):
                    raise RuntimeError(f"the rewrite of {whole} was stopped; run that date again before {wanted[0]}")
                steps = [d for d in changed if d <= wanted[-1]]
                paths = self._status_paths([whole], STATUS_HELD) + self._status_paths(steps, STATUS_ADDED)
                found.append(held_on(wanted, self._dated(paths, HOLD_COLUMNS), self._dated(self._status_paths(steps, STATUS_RELEASED), ["sale_id"])))
        return found

    def _dated(self, paths: list[str], columns: list[str]) -> DataFrame:
        rows = self.spark.read.schema(f"{_ddl(columns)}, run_date date").option("basePath", self.stage_root("clean")).parquet(*paths)
        return rows.select("run_date", *columns)

    def _status_paths(self, days: Iterable[dt.date], status: str) -> list[str]:
        paths = []
        for d in days:
            p = f"{self.stage_dir('clean', d)}/status={status}"
            if fs.exists(self.spark, p):
                paths.append(p)
        return paths

    def read_hold(self, day: dt.date) -> DataFrame:
        """Typed hold snapshot of ``day``; an absent snapshot reads as an empty hold set.

        A date that is marked done but has lost its output is an error.
        """
        if self.is_done("clean", day) and not fs.exists(self.spark, self.stage_dir("clean", day)):
            raise RuntimeError(f"the clean output of {day} is marked done but missing")
        if self.has_changes(day):
            return self._changed_holds([day])[0].select(*HOLD_COLUMNS)
        paths = self._status_paths([day], STATUS_HELD) if self.is_done("clean", day) else []
        if not paths:
            return self.spark.createDataFrame([], _hold_ddl())
        if self.fmt == "parquet":
            return self.spark.read.parquet(*paths).select(*HOLD_COLUMNS)
        return type_hold(self._read_text(paths, HOLD_COLUMNS))

    def latest_snapshot_before(self, day: dt.date) -> dt.date | None:
        earlier = [d for d in self._marked_days("clean") if d < day]
        if earlier and not self.is_done("clean", earlier[-1]):
            raise RuntimeError(f"the rewrite of {earlier[-1]} was stopped; run that date again before {day}")
        return earlier[-1] if earlier else None

    def read_hold_before(self, day: dt.date) -> DataFrame:
        """The latest complete hold snapshot before ``day``, or an empty hold set."""
        prev = self.latest_snapshot_before(day)
        if prev is None:
            return self.spark.createDataFrame([], _hold_ddl())
        return self.read_hold(prev)

    def read_holds(self, days: Iterable[dt.date]) -> DataFrame:
        """Typed hold snapshots of the given run dates, with ``run_date``."""
        days = sorted(days)
        changed = [d for d in days if self.has_changes(d)]
        whole = [d for d in days if d not in changed]
        frames = self._changed_holds(changed)
        return reduce(DataFrame.unionByName, frames if frames and not whole else [self._read_held(whole, STATUS_HELD), *frames])

    def read_expired(self, days: Iterable[dt.date]) -> DataFrame:
        """Typed rows that left the hold set for the archive on the given run dates, with ``run_date``."""
        return self._read_held(days, STATUS_EXPIRED)

    def _read_held(self, days: Iterable[dt.date], status: str) -> DataFrame:
        days = [d for d in days if self.is_done("clean", d)]
        paths = self._status_paths(days, status)
        if not paths:
            return self.spark.createDataFrame([], "run_date date, " + _hold_ddl())
        raw = self._read_text(paths, HOLD_COLUMNS, base=self.stage_root("clean"))
        if self.fmt == "parquet":
            return raw.select(F.col("run_date").cast("date"), *HOLD_COLUMNS)
        typed = type_hold(raw.select("run_date", *HOLD_COLUMNS))
        return typed.withColumn("run_date", F.col("run_date").cast("date"))

    def read_valid(self, days: Iterable[dt.date], counted: bool = False) -> DataFrame:
        """Typed valid sales of the given run dates, with ``run_date``; with ``copies`` instead of repeats if ``counted``."""
        days = list(days)
        rows = self._read_valid(days)
        beside = [d for d in days if LINES in self._clean_words(d)]
        if beside:
            lines = self.staged_lines_of(beside).where(is_complete()).withColumnRenamed("drop_date", "run_date")
            rows = with_copies(rows).unionByName(with_copies(lines))
        return with_copies(rows) if counted else repeated(rows)

    def _read_valid(self, days: Iterable[dt.date]) -> DataFrame:
        paths = self._status_paths(days, STATUS_VALID)
        if not paths:
            return self.spark.createDataFrame([], "run_date date, " + _ddl(SALE_COLUMNS))
        raw = self._read_text(paths, HOLD_COLUMNS, base=self.stage_root("clean"))
        if self.fmt == "parquet":
            return raw.select(F.col("run_date").cast("date"), *SALE_COLUMNS, COPIES)
        typed = type_sales(raw.select("run_date", *SALE_COLUMNS))
        return typed.withColumn("run_date", F.col("run_date").cast("date"))

    def read_clean(self, day: dt.date) -> DataFrame:
        """Valid rows and hold snapshot of ``day`` with ``status``, typed."""
        if not self._clean_words(day).isdisjoint((CHANGES, LINES)):
            none = F.lit(None).cast("string").alias("reason_invalid")
            valid = self.read_valid([day]).select(F.lit(STATUS_VALID).alias("status"), *SALE_COLUMNS, none)
            return valid.unionByName(self.read_hold(day).select(F.lit(STATUS_HELD).alias("status"), *HOLD_COLUMNS))
        paths = [p for p in (self._status_paths([day], s) for s in (STATUS_VALID, STATUS_HELD)) for p in p]
        if not paths:
            return self.spark.createDataFrame([], "status string, " + _hold_ddl())
        raw = self._read_text(paths, HOLD_COLUMNS, base=self.stage_dir("clean", day))
        if self.fmt == "parquet":
            return repeated(raw.select(*CLEAN_COLUMNS, COPIES))
        return type_hold(raw).select(*CLEAN_COLUMNS)

    # ----- enriched / final stages ------------------------------------------
    def write_stage_day(self, stage: str, day: dt.date, df: DataFrame) -> None:
        """Replace one run date's folder of ``stage`` (also when ``df`` is empty), then mark it."""
        cols = ENRICHED_COLUMNS if stage == "enriched" else FINAL_COLUMNS
        self._begin(stage, [day])
        self._write(self._stored(df, cols), self.stage_dir(stage, day))
        self.mark_done(stage, [day])

    def write_stage_days(self, stage: str, df: DataFrame, days: list[dt.date], by_date: bool = False) -> None:
        """Write many run dates of ``stage`` in one job (``df`` has ``run_date``), then mark them.

        Dynamic partition overwrite replaces exactly the dates present in
        ``df``; the committer publishes all of them only when the job succeeds.
        A date of ``days`` without rows gets an empty folder in place of its old one.
        Rows are dealt by date first, large dates to several tasks, so the
        number of files of a date follows its size. Rows that are read from
        dated folders and not shuffled since are so already (``by_date``).
        """
        self._begin(stage, days)
        self._replace_days(stage, df, days, ENRICHED_COLUMNS if stage == "enriched" else FINAL_COLUMNS, by_date)
        self.mark_done(stage, days)

    def write_converted(self, days: list[dt.date], final: DataFrame, unconverted: DataFrame) -> None:
        """Write the priced and the final rows of many run dates, storing priced rows that were converted as final rows only.

        ``final`` has ``first_rate``, true for one of the rows that a priced row became.
        Rows aren't dealt by date, so a date has at most one file per task.
        """
        for stage in ("enriched", "final"):
            self._begin(stage, days)
        self._replace_days("enriched", unconverted, days, ENRICHED_COLUMNS)
        self._replace_days("final", final, days, [*FINAL_COLUMNS, FIRST_RATE], by_date=True)
        for d in days:
            fs.write_text(self.spark, self._marker("enriched", d), CONVERTED)
        self.mark_done("final", days)

    def _replace_days(self, stage: str, df: DataFrame, days: list[dt.date], cols: list[str], by_date: bool = False) -> None:
        before = {d: fs.list_names(self.spark, self.stage_dir(stage, d)) for d in days}
        rows = self._stored(df.withColumn("run_date", F.col("run_date").cast("string")), ["run_date", *cols])
        self._write(
            rows if by_date else rows.hint("rebalance", F.col("run_date")),
            self.stage_root(stage),
            partition_by=["run_date"],
            dynamic=True,
        )
        for day, names in before.items():
            if fs.list_names(self.spark, self.stage_dir(stage, day)) == names:
                self._write(rows.drop("run_date").where("false"), self.stage_dir(stage, day))

    def read_stage(self, stage: str, days: Iterable[dt.date], counted: bool = False) -> DataFrame:
        """Typed rows of ``stage`` for the given run dates, with ``run_date``; with ``copies`` instead of repeats if ``counted``."""
        days = list(days)
        rows = self._read_stage(stage, days)
        beside = [d for d in days if stage == "enriched" and fs.read_text(self.spark, self._marker(stage, d)) == CONVERTED]
        if beside:
            folders = [self.stage_dir("final", d) for d in beside]
            final = self.spark.read.schema(f"{_ddl(ENRICHED_COLUMNS)}, {COPIES} long, {FIRST_RATE} boolean, run_date date")
            converted = final.option("basePath", self.stage_root("final")).parquet(*folders).where(FIRST_RATE)
            rows = with_copies(rows).unionByName(converted.drop(FIRST_RATE))
        return with_copies(rows) if counted else repeated(rows)

    def _read_stage(self, stage: str, days: Iterable[dt.date]) -> DataFrame:
        cols = ENRICHED_COLUMNS if stage == "enriched" else FINAL_COLUMNS
        paths = [self.stage_dir(stage, d) for d in days if fs.exists(self.spark, self.stage_dir(stage, d))]
        if not paths:
            return self.spark.createDataFrame([], "run_date date, " + _ddl(cols))
        raw = self._read_text(paths, cols, base=self.stage_root(stage))
        if self.fmt == "parquet":
            return raw.select(F.col("run_date").cast("date"), *cols, COPIES)
        return type_stage_text(raw.select(F.col("run_date").cast("date").alias("run_date"), *cols), cols)


_NUMERIC = ("quantity_sold", "sale_amount", "exchange_rate", "sale_amount_usd")


def type_stage_text(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Type enriched or final rows read back from text.

    The rows were typed before they were written, so only the numeric and
    timestamp columns need parsing; product names stay exact text.
    """
    exprs = []
    for c in raw.columns:
        if c in _NUMERIC:
            exprs.append(parse_decimal(c).alias(c))
        elif c == "product_price":
            exprs.append(parse_whole_int(c).alias(c))
        elif c == "sale_date":
            exprs.append(parse_sale_timestamp(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def _ddl(cols: list[str]) -> str:
    from daybook.schemas import typed_schema

    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in typed_schema(cols).fields)


def _hold_ddl() -> str:
    return _ddl(HOLD_COLUMNS)
