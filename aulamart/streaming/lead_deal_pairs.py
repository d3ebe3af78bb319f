"""Pair leads with their deals while both arrive as streams.

A pair is complete once the lead, the deal and a link between them have arrived, in any order and
however far apart. Two joins of streams wait for the missing parts: they keep an id and a day of all
that arrived, and every arrival that completes a pair writes a row. Each day in these rows can
only become earlier when late rows come in, so the pairs are the earliest days of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aulamart.sources.schemas import RAW_SCHEMAS

PAIR = ["tenant", "lead_id", "deal_id"]
COLUMNS = "tenant string, lead_id string, deal_id string, lead_on date, deal_on date, link_on date"
LINKED_BY_LEADS = "B"                                # the tenant whose leads name their deal


def _arrivals(df: DataFrame, day: str, **ids: Column) -> DataFrame:
    """Ids and the day they arrived, each once a day. Null and blank ids match nothing and are left out."""
    rows = df.select("tenant", *[value.alias(name) for name, value in ids.items()], F.col("extract_date").alias(day))
    for name in ids:
        rows = rows.filter(F.trim(name) != "")
    return rows.dropDuplicates()


def completed_pairs(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Rows of leads, deals and links that belong together; works on streams and on tables alike."""
    # A filter on the tenant would, in a batch without deals, also keep other tenants' leads out of the joins' state.
    link = F.when(F.col("tenant") == LINKED_BY_LEADS, F.col("deal_link.id"))
    by_leads = leads.select("tenant", F.col("id").alias("lead_id"), link.alias("deal_id"), "extract_date")
    by_deals = deals.select("tenant", F.col("id_lead").alias("lead_id"), F.col("id").alias("deal_id"), "extract_date")
    links = _arrivals(by_leads.unionByName(by_deals), "link_on", lead_id=F.col("lead_id"), deal_id=F.col("deal_id"))
    found = links.join(_arrivals(leads, "lead_on", lead_id=F.col("id")), ["tenant", "lead_id"])
    return found.join(_arrivals(deals, "deal_on", deal_id=F.col("id")), ["tenant", "deal_id"]).select(*PAIR, "lead_on", "deal_on", "link_on")


def start_pairing(spark: SparkSession, leads_path: str, deals_path: str, pairs_path: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from folders of lead and deal extracts to the folder ``pairs_path``.

    A stopped stream goes on from its ``checkpoint``; the folder lists only files of finished batches,
    so no pair is lost or doubled.
    """
    def stream(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)

    found = completed_pairs(stream("crm_leads", leads_path), stream("crm_deals", deals_path))
    writer = found.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", pairs_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_pairs(found: DataFrame) -> DataFrame:
    """Each pair once, with the first days of its lead and deal, and the day on which it was complete."""
    first = found.groupBy(*PAIR).agg(*[F.min(day).alias(day) for day in ("lead_on", "deal_on", "link_on")])
    return first.select(*PAIR, "lead_on", "deal_on", F.greatest("lead_on", "deal_on", "link_on").alias("paired_on"))


# --- reference SQL (DuckDB) for testing the stream's final result -------------------------

LEAD_DEAL_PAIRS_SQL = """WITH
l AS (SELECT tenant, id, min(extract_date) AS day FROM crm_leads WHERE trim(id) <> '' GROUP BY 1, 2),
d AS (SELECT tenant, id, min(extract_date) AS day FROM crm_deals WHERE trim(id) <> '' GROUP BY 1, 2),
k AS (SELECT tenant, lead_id, deal_id, min(day) AS day FROM (
  SELECT tenant, id_lead AS lead_id, id AS deal_id, extract_date AS day FROM crm_deals
  UNION ALL SELECT tenant, id, deal_link.id, extract_date FROM crm_leads WHERE tenant = 'B') GROUP BY 1, 2, 3)
SELECT k.tenant, k.lead_id, k.deal_id, l.day AS lead_on, d.day AS deal_on, greatest(l.day, d.day, k.day) AS paired_on
FROM k JOIN l ON l.tenant = k.tenant AND l.id = k.lead_id JOIN d ON d.tenant = k.tenant AND d.id = k.deal_id"""
