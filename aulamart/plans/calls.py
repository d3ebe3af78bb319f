"""Telephony: the current-state calls table, the calls fact and call reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulamart.functions.parse import epoch_to_timestamp, utc_date
from aulamart.operators.dimensions import UNKNOWN, time_dimension as minute_dimension
from aulamart.operators.joins import lookup
from aulamart.operators.merge import merge
from aulamart.operators.windows import pick_per_key
from aulamart.plans.crm import users_table
from aulamart.sources.schemas import RAW_SCHEMAS
from aulamart.sources.tables import read_raw

# Missed-call reasons grouped into abandonment by the caller and no agent picking up.
ABANDON_REASONS = ["abandoned_in_ivr", "abandoned_in_classic", "short_abandoned"]
AGENT_SIDE_REASONS = ["no_available_agent", "agents_did_not_answer"]
ABANDON_TYPE = "Abandono"
AGENT_SIDE_TYPE = "Comercial"
ANONYMOUS = "anonymous"
ANSWERED_REASON = UNKNOWN      # an answered call has no missed-call reason

CALL_COLUMNS = ["id", "direction", "duration", "started_at", "ended_at", "raw_digits", "country_code_a2",
                "missed_call_reason", "user_name"]


def call_rows(raw: DataFrame, *more: Column) -> DataFrame:
    """Raw call deliveries with the agent flattened and epoch times as instants; ``more`` columns follow."""
    return raw.select(
        "id", "extract_date",
        F.coalesce("direction", F.lit(UNKNOWN)).alias("direction"), "duration",
        epoch_to_timestamp("started_at").alias("started_at"),
        epoch_to_timestamp("ended_at").alias("ended_at"),
        F.coalesce("raw_digits", F.lit(UNKNOWN)).alias("raw_digits"),
        F.coalesce("country_code_a2", F.lit(UNKNOWN)).alias("country_code_a2"),
        F.coalesce("missed_call_reason", F.lit(UNKNOWN)).alias("missed_call_reason"),
        F.coalesce(F.col("user.name"), F.lit(UNKNOWN)).alias("user_name"), *more)


def calls_table(rows: DataFrame) -> DataFrame:
    """Current state of each call: the latest extract, then the final (non-NULL, latest) end
    time, then the longest duration. Exact repeats collapse; any batch order gives this row."""
    return pick_per_key(rows, ["id"], ["extract_date", "ended_at", "duration"]).select(*CALL_COLUMNS)


def load_calls(spark: SparkSession, root: str) -> DataFrame:
    """Clean current-state calls table, one row per call id, from all call extracts."""
    return calls_table(call_rows(read_raw(spark, root, "call_log")))


def missed_type(reason) -> F.Column:
    return (F.when(reason.isin(ABANDON_REASONS), ABANDON_TYPE)
            .when(reason.isin(AGENT_SIDE_REASONS), AGENT_SIDE_TYPE).otherwise(UNKNOWN))


def missed_call_dim(spark: SparkSession, root: str) -> DataFrame:
    """Missed-call reasons grouped into abandonment, agent-side and unknown, with stable ids.

    Ids are derived from the reason text itself (a positive 63-bit hash), so they never
    change when new reasons arrive and need no renumbering; 'n/a' is −1.
    """
    calls = load_calls(spark, root)
    reasons = (calls.select(F.col("missed_call_reason").alias("reason")).distinct()
               .unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("reason"))).distinct())
    member_id = F.when(F.col("reason") == UNKNOWN, F.lit(-1)).otherwise(
        F.abs(F.xxhash64("reason")) % F.lit(9_000_000_000_000_000_000) + 1)
    return reasons.select(member_id.cast("bigint").alias("member_id"), "reason",
                          missed_type(F.col("reason")).alias("loss_type"))


def call_fact_table(calls: DataFrame, countries: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per call with date, minute key, country id, current agent id and missed type."""
    c = lookup(calls, countries, "country_code_a2", "iso2", {"country_id": "id"}, {"country_id": -1})
    agent_key = F.upper(F.trim("full_name"))
    c = lookup(c, agents, F.upper(F.trim("user_name")), agent_key, {"agent_id": "id"},
               {"agent_id": "-1"}, prefer=["id"])
    return c.select(
        F.col("id").alias("call_id"), utc_date("started_at").alias("call_date"),
        (F.hour("started_at") * 100 + F.minute("started_at")).cast("int").alias("time_key"),
        "direction", "duration", F.col("country_id").cast("bigint").alias("country_id"),
        F.when(F.col("user_name") == UNKNOWN, F.lit("-1")).otherwise(F.col("agent_id")).alias("agent_id"),
        missed_type(F.col("missed_call_reason")).alias("missed_type"),
        F.when(F.col("missed_call_reason") == UNKNOWN, 1).otherwise(0).alias("answered"))


def call_fact(spark: SparkSession, root: str) -> DataFrame:
    """Calls fact: one row per call with date, minute, country, current agent and missed type."""
    return call_fact_table(load_calls(spark, root), read_raw(spark, root, "countries"),
                           users_table(read_raw(spark, root, "crm_users")))


def calls_by_country_agent_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly call volumes, answers, misses and talk time per country and agent team."""
    fact = call_fact(spark, root)
    agents = users_table(read_raw(spark, root, "crm_users")).select(
        F.col("id").alias("agent_id"), F.upper(F.trim("team")).alias("_team"))
    j = fact.join(agents, "agent_id", "left")
    team = F.when((F.col("agent_id") == "-1") | F.col("_team").isNull(), F.lit(UNKNOWN)).otherwise(F.col("_team"))
    return (j.groupBy(F.trunc("call_date", "month").alias("month"), "country_id", team.alias("team"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("answered").cast("long").alias("answered"),
                 F.count_if(F.col("missed_type") == ABANDON_TYPE).alias("missed_abandon"),
                 F.count_if(F.col("missed_type") == AGENT_SIDE_TYPE).alias("missed_agent"),
                 F.sum(F.when(F.col("answered") == 1, F.col("duration"))).cast("long").alias("talk_seconds")))


def agent_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's calls per day with answered calls, talk time and distinct callers.

    The distinct count is exact: Spark plans it as a grouping on (agent, day, caller) first,
    which combines on the map side, so one busy agent does not land in one task.
    """
    calls = load_calls(spark, root)
    answered = F.col("missed_call_reason") == UNKNOWN
    caller = F.when(~F.col("raw_digits").isin(ANONYMOUS, UNKNOWN), F.col("raw_digits"))
    return (calls.groupBy(F.upper(F.trim("user_name")).alias("agent"), utc_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(answered).alias("answered"),
                 F.coalesce(F.sum(F.when(answered, F.col("duration"))), F.lit(0)).cast("long").alias("talk_seconds"),
                 F.countDistinct(caller).alias("callers")))


def incremental_call_slice(spark: SparkSession, root: str, mark: str = "2025-03-01") -> DataFrame:
    """Call deliveries that arrived after the calls table's high-water mark.

    The target stands for the calls table loaded up to ``mark``; its high-water mark is the
    latest extract it holds. Because the mark is a plain date filter on ``extract_date``, it
    reaches the Parquet scan as a pushed filter.
    """
    from aulamart.operators.merge import high_water_mark
    raw = read_raw(spark, root, "call_log")
    target_rows = raw.filter(F.col("extract_date") <= F.lit(mark).cast("date"))
    hwm = high_water_mark(target_rows, "extract_date").scalar()
    return (call_rows(raw).filter(F.col("extract_date") > hwm)
            .select("id", "extract_date", "started_at", "ended_at").distinct())


CALL_ORDER = ["extract_date", "ended_at", "duration"]


def apply_call_batch(target: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """New calls table after one batch of raw deliveries (already shaped by :func:`call_rows`).

    ``target`` keeps ``extract_date`` so each stored call can be compared with the batch under
    the load's ordering (latest extract, final end time, longest duration): batches applied
    in extract order, in any grouping, give the same table as one load of everything. Columns
    the batch carries and the table lacks are added to it.
    """
    best = pick_per_key(batch_rows, ["id"], CALL_ORDER)

    def newer(t, s):
        return F.struct(*[s(c) for c in CALL_ORDER]) >= F.struct(*[t(c) for c in CALL_ORDER])

    return merge(target, best, ["id"], update_when=newer, evolve=True)


def upsert_evolving_calls(spark: SparkSession, root: str, mark: str = "2025-03-01") -> DataFrame:
    """Upsert the call extracts after ``mark`` into the calls table loaded up to ``mark``.

    The later deliveries also carry the agent's id and email and the answer time, which the
    stored table lacks; the merge adds those columns to the table as it upserts by call id.
    """
    raw = read_raw(spark, root, "call_log")
    cutoff = F.lit(mark).cast("date")
    target = pick_per_key(call_rows(raw.filter(F.col("extract_date") <= cutoff)), ["id"], CALL_ORDER)
    batch = call_rows(raw.filter(F.col("extract_date") > cutoff), F.col("user.id").alias("user_id"),
                      F.col("user.email").alias("user_email"), epoch_to_timestamp("answered_at").alias("answered_at"))
    return apply_call_batch(target, batch)


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Minute-of-day dimension: all 1,440 minutes, so every call start minute has its row.

    Minutes are inserted only where missing: the generated day is the existing dimension and
    the start minutes of the calls are the source, so the job reads the calls and still never
    updates or renumbers a minute.
    """
    minutes = minute_dimension(spark)
    seen = (read_raw(spark, root, "call_log").select(epoch_to_timestamp("started_at").alias("ts"))
            .select((F.hour("ts") * 100 + F.minute("ts")).cast("int").alias("time_key")).distinct())
    missing = seen.join(minutes.select("time_key"), "time_key", "left_anti")
    h = (F.col("time_key") / 100).cast("int")
    m = (F.col("time_key") % 100).cast("int")
    added = missing.select("time_key", F.format_string("%02d:%02d:00", h, m).alias("label"), h.alias("hour"),
                           m.alias("minute"),
                           F.when(h == 0, 12).when(h > 12, h - 12).otherwise(h).cast("int").alias("hour12"),
                           F.when(h >= 12, "PM").otherwise("AM").alias("am_pm"))
    return minutes.unionByName(added)


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

CURRENT_CALLS_CTE = """
call_rows AS (
  SELECT id, extract_date, coalesce(direction, 'n/a') AS direction, duration,
         TIMESTAMP '1970-01-01' + to_seconds(started_at) AS started_at,
         TIMESTAMP '1970-01-01' + to_seconds(ended_at) AS ended_at,
         coalesce(raw_digits, 'n/a') AS raw_digits, coalesce(country_code_a2, 'n/a') AS country_code_a2,
         coalesce(missed_call_reason, 'n/a') AS missed_call_reason, coalesce("user".name, 'n/a') AS user_name
  FROM call_log),
calls AS (
  SELECT id, direction, duration, started_at, ended_at, raw_digits, country_code_a2, missed_call_reason, user_name
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, ended_at DESC NULLS LAST,
               duration DESC NULLS LAST, direction DESC, started_at DESC, raw_digits DESC, country_code_a2 DESC,
               missed_call_reason DESC, user_name DESC) AS rn FROM call_rows)
  WHERE rn = 1)"""

CURRENT_CALLS_SQL = f"WITH {CURRENT_CALLS_CTE} SELECT * FROM calls"

AGENT_DAILY_CALLS_SQL = f"""WITH {CURRENT_CALLS_CTE}
SELECT upper(trim(user_name)) AS agent, CAST(started_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE missed_call_reason = 'n/a') AS answered,
       CAST(coalesce(sum(duration) FILTER (WHERE missed_call_reason = 'n/a'), 0) AS BIGINT) AS talk_seconds,
       count(DISTINCT raw_digits) FILTER (WHERE raw_digits NOT IN ('anonymous', 'n/a')) AS callers
FROM calls GROUP BY 1, 2"""

CALL_FACT_CTE = f"""{CURRENT_CALLS_CTE},
agents AS (
  SELECT id, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC) AS rn FROM crm_users) WHERE rn = 1),
agent_by_name AS (SELECT upper(trim(full_name)) AS k, min(id) AS agent_id FROM agents GROUP BY 1),
country_by_code AS (SELECT iso2, min(id) AS country_id FROM countries GROUP BY 1),
fact AS (
  SELECT c.id AS call_id, CAST(c.started_at AS DATE) AS call_date,
         CAST(hour(c.started_at) * 100 + minute(c.started_at) AS INTEGER) AS time_key, c.direction, c.duration,
         CAST(coalesce(k.country_id, -1) AS BIGINT) AS country_id,
         CASE WHEN c.user_name = 'n/a' THEN '-1' ELSE coalesce(a.agent_id, '-1') END AS agent_id,
         CASE WHEN c.missed_call_reason IN ('abandoned_in_ivr', 'abandoned_in_classic', 'short_abandoned') THEN 'Abandono'
              WHEN c.missed_call_reason IN ('no_available_agent', 'agents_did_not_answer') THEN 'Comercial'
              ELSE 'n/a' END AS missed_type,
         CASE WHEN c.missed_call_reason = 'n/a' THEN 1 ELSE 0 END AS answered
  FROM calls c
  LEFT JOIN country_by_code k ON k.iso2 = c.country_code_a2
  LEFT JOIN agent_by_name a ON a.k = upper(trim(c.user_name)))"""

CALL_FACT_SQL = f"WITH {CALL_FACT_CTE} SELECT * FROM fact"

CALLS_BY_COUNTRY_AGENT_MONTH_SQL = f"""WITH {CALL_FACT_CTE},
teams AS (SELECT id, upper(trim(team)) AS team FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC) AS rn FROM crm_users) WHERE rn = 1)
SELECT date_trunc('month', f.call_date)::DATE AS month, f.country_id,
       CASE WHEN f.agent_id = '-1' OR t.team IS NULL THEN 'n/a' ELSE t.team END AS team,
       count(*) AS calls, CAST(sum(f.answered) AS BIGINT) AS answered,
       count(*) FILTER (WHERE f.missed_type = 'Abandono') AS missed_abandon,
       count(*) FILTER (WHERE f.missed_type = 'Comercial') AS missed_agent,
       CAST(sum(f.duration) FILTER (WHERE f.answered = 1) AS BIGINT) AS talk_seconds
FROM fact f LEFT JOIN teams t ON t.id = f.agent_id
GROUP BY 1, 2, 3"""

INCREMENTAL_CALL_SLICE_SQL = """
WITH mark AS (SELECT coalesce(max(extract_date), DATE '1900-01-01') AS m FROM call_log
              WHERE extract_date <= DATE '2025-03-01')
SELECT DISTINCT id, extract_date, TIMESTAMP '1970-01-01' + to_seconds(started_at) AS started_at,
       TIMESTAMP '1970-01-01' + to_seconds(ended_at) AS ended_at
FROM call_log WHERE extract_date > (SELECT m FROM mark)"""

MINUTES_OF_DAY_SQL = """
SELECT CAST(h * 100 + m AS INTEGER) AS time_key, printf('%02d:%02d:00', h, m) AS label,
       CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute,
       CAST(CASE WHEN h = 0 THEN 12 WHEN h > 12 THEN h - 12 ELSE h END AS INTEGER) AS hour12,
       CASE WHEN h >= 12 THEN 'PM' ELSE 'AM' END AS am_pm
FROM range(24) t1(h), range(60) t2(m)"""


def load_calls_incremental(spark: SparkSession, raw: DataFrame, table: str, base_path: str) -> str:
    """One run of the incremental call load into catalog table ``table``.

    The stored table keeps each call's ``extract_date``, so its maximum is the recorded
    high-water mark: a run reads only the deliveries after it (the filter reaches the Parquet
    scan), merges them under the load's ordering, and switches the table to the new state. A
    stopped or failed run changes nothing, so the next run resumes from the same mark. Columns
    that the extracts have gained since are added to the table.
    """
    from aulamart.operators.merge import high_water_mark
    from aulamart.sources.tables import merge_into_table, table_exists
    known = StructType.fromDDL(RAW_SCHEMAS["call_log"]).fieldNames()
    gained = [F.col(c) for c in raw.columns if c not in known]
    empty = call_rows(raw.limit(0), *gained)
    if table_exists(spark, table):
        mark = high_water_mark(spark.table(table), "extract_date").scalar()
        fresh = call_rows(raw.filter(F.col("extract_date") > mark), *gained)
    else:
        fresh = call_rows(raw, *gained)

    def step(current: DataFrame) -> DataFrame:
        return apply_call_batch(current, fresh)

    return merge_into_table(spark, table, base_path, step, empty)
