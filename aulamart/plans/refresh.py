"""The nightly load: read only extracts not loaded yet and merge them into the stored tables.

Of every source the newest version of each row is stored, with the columns of its table. The newest of the
stored and the arrived versions is the newest of all, so a run needs no older extract, and the table equals
one built from everything delivered so far. Rows whose newest version doesn't belong in the table, such as leads of
other business lines, are kept beside it, so that a late older version doesn't bring them back.

A run moves each row once for a table: arrived and stored rows go to their bucket, and there the newest version is
picked, compared with the stored one and written.

All tables are kept in buckets of neighbouring ids, and a run rewrites only those that it changes. A
fact has the buckets of the table it extends. A bucket of it is built again when rows of that table
changed there, or when one of its rows refers to something that changed, such as a renamed agent.

A run first writes all its buckets to new folders and then adds one line per table to the ``runs`` table, in a
single file: the folder of every bucket, and the latest extract they hold. A run that stops earlier
leaves no trace there, so the next one starts from the same tables and marks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.operators.merge import stamp_changes
from aulamart.plans import calls, crm, finance, legacy, sis
from aulamart.session import scratch_path
from aulamart.sources.buckets import BUCKET, BUCKET_ROWS, SLICE, STATE, BucketedTable, choose_shift, replace_both
from aulamart.sources.tables import Extracts, read_raw

SIDE_BY_SIDE = 6
RUN_COLUMNS = f"run INT, table_name STRING, mark STRING, rows_read BIGINT, state {STATE}, left_out {STATE}"
STAMPS = ("created_stamp", "updated_stamp")
# What rows carry besides the columns of their table: the day of their extract where it orders the versions, and whether
# the id was missing where the table has a blank one instead.
CARRIED = ("delivered_on", "without_id")


@dataclass(frozen=True)
class Source:
    """A source delivered in dated extracts. The last of its keys decides the bucket."""

    raw: str
    values: Callable[[DataFrame], DataFrame]          # the columns of the table, for every delivered row
    keys: tuple[str, ...]
    newest: tuple[str, ...]                           # the columns that order the versions of one row
    listed: Callable[[], Column] = lambda: F.lit(True)     # which rows belong in the table


@dataclass(frozen=True)
class Link:
    """What rows of a fact take from another table: by which key of it, held in which column, and which values."""

    table: str
    key: str
    held_in: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class Fact:
    """A table that extends the rows of another one."""

    rows_of: str
    row_key: str
    keys: tuple[str, ...]
    bucket_key: str                                   # the row's key, as the fact has it
    build: Callable[[DataFrame, Callable[[str], DataFrame]], DataFrame]
    links: tuple[Link, ...]


@dataclass(frozen=True)
class Loaded:
    """A stored table after a run, and the buckets in which the run changed it."""

    state: BucketedTable
    left_out: BucketedTable | None = None
    mark: str | None = None
    rows_read: int | None = None
    touched: frozenset[int] = frozenset()


def _catalogued() -> Column:
    return F.col("business_line").isin(crm.BUSINESS_LINES)


def _delivered() -> Column:
    return F.col("extract_date").alias("delivered_on")


def _without_id() -> Column:
    return F.col("id").isNull().alias("without_id")


SOURCES = {
    "load_calls": Source("call_log", lambda raw: calls.call_rows(raw).select(*calls.CALL_COLUMNS, _delivered()), ("id",), ("delivered_on", "ended_at", "duration")),
    "load_crm_leads": Source("crm_leads", lambda raw: crm.lead_columns(crm.typed_times(raw), _without_id()), ("without_id", "id"), ("modified_time",), _catalogued),
    "load_crm_deals": Source("crm_deals", lambda raw: crm.deal_columns(crm.typed_times(raw), _without_id()), ("without_id", "id"), ("modified_time",), _catalogued),
    "load_crm_users": Source("crm_users", lambda raw: crm.user_values(raw, _delivered()), ("id",), ("delivered_on",)),
    "load_crm_campaigns": Source("crm_campaigns", crm.campaign_values, ("campaign_id",), ("modified_time",)),
    "load_sis_students": Source("sis_students", sis.student_values, ("tenant", "student_id"), ("updated_at",)),
    "load_sis_admissions": Source("sis_admissions", sis.admission_values, ("admission_id",), ("updated_at",)),
    "load_sis_enrollments": Source("sis_enrollments", sis.enrollments_values, ("tenant", "enroll_id"), ("updated_at",)),
    "load_sis_receipts": Source("sis_receipts", sis.receipt_values, ("tenant", "receipt_id"), ("updated_at",)),
    "load_legacy_deals": Source("legacy_deals", legacy.legacy_values, ("id",), ("modified",)),
    "load_erp_leads": Source("erp_leads", legacy.erp_values, ("id",), ("write_date",)),
}

# Small tables without extracts, read whole in every run.
WHOLE = {"countries": lambda spark, root: read_raw(spark, root, "countries"), "load_sis_programs": sis.load_sis_programs}


def _leads_with_deals(leads: DataFrame, table: Callable[[str], DataFrame]) -> DataFrame:
    return crm.lead_deal_wide(leads, table("load_crm_deals")).select(*crm.LEAD_DEAL_COLUMNS).filter("lead_id is not null")


def _deals_without_lead(deals: DataFrame, table: Callable[[str], DataFrame]) -> DataFrame:
    return crm.lead_deal_wide(table("load_crm_leads"), deals).select(*crm.LEAD_DEAL_COLUMNS).filter("lead_id is null")


FACTS = {
    "call_fact": Fact(
        "load_calls", "id", ("call_id",), "call_id",
        lambda rows, table: calls.call_fact_table(rows, table("countries"), table("load_crm_users")),
        (Link("countries", "iso2", "country_code_a2", ("id",)),
         Link("load_crm_users", "upper(trim(full_name))", "upper(trim(user_name))", ("id",)))),
    "enrollment_fact": Fact(
        "load_sis_enrollments", "enroll_id", ("enrollment_code",), "enroll_id",
        lambda rows, table: finance.enrollment_fact_table(rows, table("load_sis_programs")),
        (Link("load_sis_programs", "enroll_group_id", "enroll_group_id", ("product_code", "modality", "programme_code")),)),
    # the lead/deal table in two halves, by lead and by deal
    "leads_with_deals": Fact(
        "load_crm_leads", "id", ("lead_id", "deal_id"), "lead_id", _leads_with_deals,
        (Link("load_crm_deals", "lead_id", "id", ("id", "updated_stamp")), Link("load_crm_deals", "id", "deal_id", ("updated_stamp",)))),
    "deals_without_lead": Fact(
        "load_crm_deals", "id", ("deal_id",), "deal_id", _deals_without_lead,
        (Link("load_crm_leads", "deal_id", "id", ("id", "tenant")), Link("load_crm_leads", "id", "lead_id", ("tenant",)))),
    "receipt_fact": Fact(
        "load_sis_receipts", "receipt_id", ("receipt_code",), "cast(substring(receipt_code, 3) as bigint)",
        lambda rows, table: finance.receipt_fact_table(rows, table("enrollment_fact")).drop("enrollment_date", "enroll_group_id"),
        (Link("enrollment_fact", "enrollment_code", "concat(tenant, cast(enroll_id as string))", ("product_code",)),)),
}
REPORTED = [*SOURCES, "call_fact", "enrollment_fact", "receipt_fact"]


def stored_runs(spark: SparkSession, base: str) -> DataFrame:
    """One line per run and table; empty before the first run."""
    try:
        return spark.read.schema(RUN_COLUMNS).parquet(f"{base}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_COLUMNS)


def stored_tables(spark: SparkSession, base: str) -> tuple[int, dict[str, Loaded]]:
    """The number of the last run and the tables it left."""
    runs = stored_runs(spark, base)
    last = runs.agg(F.max("run")).first()[0] or 0
    return last, {line.table_name: Loaded(BucketedTable.from_row(line.state), line.left_out and BucketedTable.from_row(line.left_out), line.mark)
                  for line in runs.filter(F.col("run") == last).collect()}


def read_table(spark: SparkSession, base: str, name: str, stamps: bool = False) -> DataFrame:
    """A stored table as the last run left it, if wanted with the days on which rows came and last changed."""
    table = stored_tables(spark, base)[1][name].state.read(spark).drop(*CARRIED)
    return table if stamps else table.drop(*STAMPS)


def read_lead_deal_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored lead/deal table: leads with their deals, and deals of no lead."""
    return read_table(spark, base, "leads_with_deals").unionByName(read_table(spark, base, "deals_without_lead"))


class _Run:
    """One run in progress: the tables before it, and those it has loaded."""

    def __init__(self, spark: SparkSession, root: str, base: str, until: str | None, bucket_rows: int):
        self.spark, self.root, self.base, self.until, self.bucket_rows = spark, root, base, until, bucket_rows
        self.last, self.before = stored_tables(spark, base)
        self.now: dict[str, Loaded] = {}

    def _folder(self, name: str) -> str:
        return f"{self.base}/{name}/{uuid.uuid4().hex}"

    def load(self, name: str) -> Loaded:
        """Merge what arrived of one source since its mark; without arrivals its table stays as it is."""
        source, before = SOURCES[name], self.before.get(name)
        arrived = read_raw(self.spark, Extracts(self.root, after=before and before.mark, until=self.until), source.raw)
        rows_read, mark = arrived.agg(F.count("*"), F.max("extract_date").cast("string")).first()
        if before and not rows_read:
            return replace(before, rows_read=0)
        rows, key, as_of = source.values(arrived), source.keys[-1], F.lit(mark).cast("date")
        if before:
            state, left_out = before.state, before.left_out
        else:
            state = left_out = BucketedTable.empty(rows, choose_shift(rows, key, self.bucket_rows))
        touched = state.buckets_of(rows, key)
        stored = before and state.read(self.spark, touched).unionByName(left_out.read(self.spark, touched))
        n = rows_read + state.rows_in(touched) + left_out.rows_in(touched)
        table = stamp_changes(rows, stored, source.keys, as_of, source.newest, CARRIED, lambda df: state.place(df, key, n), (BUCKET, SLICE))
        table = table.withColumns({stamp: F.when(source.listed(), F.col(stamp)) for stamp in STAMPS})
        state, left_out = replace_both(state, left_out, table, source.listed(), touched, self._folder(name))
        return Loaded(state, left_out, mark, rows_read, frozenset(touched))

    def load_whole(self, name: str) -> Loaded:
        """Replace a table that has no extracts, if anything in it changed."""
        table, before = WHOLE[name](self.spark, self.root), self.before.get(name)
        if before:
            stored = before.state.read(self.spark)
            if table.exceptAll(stored).isEmpty() and stored.exceptAll(table).isEmpty():
                return before
        state = before.state if before else BucketedTable.empty(table, 63)
        touched = frozenset({0, *state.buckets})
        return Loaded(state.replace(state.place(table, F.lit(0), 0), touched, self._folder(name)), touched=touched)

    def build(self, name: str) -> Loaded:
        """Build the buckets of a fact in which its own rows or what they refer to changed."""
        fact, before = FACTS[name], self.before.get(name)
        rows = self.now[fact.rows_of]
        touched = rows.touched if before else frozenset(rows.state.buckets)
        if before:
            for link in fact.links:
                if touched < rows.state.buckets.keys():
                    touched |= self._referring(rows.state, fact.row_key, link)
            if not touched:
                return before
        table = fact.build(rows.state.read(self.spark, touched).drop(*STAMPS, *CARRIED),
                           lambda other: self.now[other].state.read(self.spark).drop(*STAMPS, *CARRIED))
        state = before.state if before else BucketedTable.empty(table, rows.state.shift)
        as_of = F.lit(max(filter(None, (loaded.mark for loaded in self.now.values())), default=None)).cast("date")
        key = fact.bucket_key if fact.bucket_key in table.columns else F.expr(fact.bucket_key)
        n = rows.state.rows_in(touched) + state.rows_in(touched)
        table = stamp_changes(table, before and state.read(self.spark, touched), fact.keys, as_of,
                              place=lambda df: state.place(df, key, n), placed_by=(BUCKET, SLICE))
        return Loaded(state.replace(table, touched, self._folder(name)), touched=touched)

    def _referring(self, rows: BucketedTable, row_key: str, link: Link) -> set[int]:
        """The buckets with rows that refer to changed rows of another table, as these were or are now."""
        touched = self.now[link.table].touched
        if not touched:
            return set()
        was, now = (tables[link.table].state.read(self.spark, touched) for tables in (self.before, self.now))
        was, now = (df.select(F.expr(link.key).alias("_changed"), *link.values) for df in (was, now))
        changed = was.exceptAll(now).unionAll(now.exceptAll(was)).select("_changed").distinct()
        held = rows.read(self.spark)
        return rows.buckets_of(held.join(changed, F.expr(link.held_in) == F.col("_changed"), "left_semi"), row_key)

    def commit(self) -> None:
        """Make the run's tables the current ones, all at once."""
        lines = [(self.last + 1, name, loaded.mark, loaded.rows_read, loaded.state.to_row(), loaded.left_out and loaded.left_out.to_row())
                 for name, loaded in self.now.items()]
        self.spark.createDataFrame(lines, RUN_COLUMNS).coalesce(1).write.mode("append").parquet(f"{self.base}/runs")


def refresh(spark: SparkSession, root: str, base: str, until: str | None = None, bucket_rows: int = BUCKET_ROWS) -> None:
    """One run over the extracts delivered since the last one (and not later than ``until``).

    ``bucket_rows`` is how many rows a bucket should hold; it counts when a table is stored first.
    """
    run = _Run(spark, root, base, until, bucket_rows)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        loaded = [*pool.map(run.load, SOURCES), *pool.map(run.load_whole, WHOLE)]
        run.now.update(zip([*SOURCES, *WHOLE], loaded))
        for facts in ([name for name in FACTS if name != "receipt_fact"], ["receipt_fact"]):     # receipts refer to enrollments
            run.now.update(zip(facts, pool.map(run.build, facts)))
    run.commit()


def refresh_warehouse(spark: SparkSession, root: str, base: str | None = None, first_until: str = "2025-03-01") -> DataFrame:
    """Two runs of the nightly load, the first up to ``first_until``: rows of each table after both, and what the second read."""
    base = base or scratch_path(spark, "warehouse")
    refresh(spark, root, base, until=first_until)
    refresh(spark, root, base)
    rows = F.aggregate("state.buckets", F.lit(0).cast("bigint"), lambda total, bucket: total + bucket["rows"])

    def of_run(number: int, column):
        return F.max(F.when(F.col("run") == number, column))

    return stored_runs(spark, base).filter(F.col("table_name").isin(REPORTED)).groupBy("table_name").agg(
        of_run(1, rows).alias("rows_first"), of_run(2, rows).alias("rows_final"), of_run(2, F.col("rows_read")).alias("rows_read"))
