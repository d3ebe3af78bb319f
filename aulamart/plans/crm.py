"""CRM loads and the sales funnel: leads, deals, agents, contacts and the lead/deal table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.functions.parse import crm_timestamp, date_from_text, utc_date
from aulamart.operators.dimensions import UNKNOWN, assign_keys, distinct_members, scd2_replay
from aulamart.operators.joins import reconcile, reconcile_any
from aulamart.operators.merge import drop_superseded
from aulamart.operators.windows import latest_with_span, pick_per_key
from aulamart.session import cut_lineage
from aulamart.sources.tables import read_raw, read_side_file

# Catalogued business lines; leads and deals of any other line are not loaded.
BUSINESS_LINES = ["Formación Profesional", "Grado", "Máster", "Idiomas", "Cursos Cortos",
                  "Oposiciones", "Empresas"]

UTM_FIELDS = ["source", "medium", "campaign_id", "campaign_name", "ad_id", "adset_id", "term",
              "channel", "type", "strategy", "profile"]

# Deal stages that mark a won or lost sale.
LOST_STAGE = "Perdido"
WON_STAGES = ["Matriculado", "NEC"]

# Stages (upper-cased, trimmed) that count as a new enrollment.
NEW_ENROLLMENT_STAGES = ["PAGADO (NE)", "PAGADO NE", "PENDIENTE DOCUMENTACIÓN", "PTE. DOCUMENTACIÓN",
                         "PTE. REVISIÓN DE DOC.", "MATRICULADO", "GANADA", "NEC"]

# Loss reasons (upper-cased) that make a lead invalid as a gross lead.
GROSS_INVALID_REASONS = ["NV BOT", "NV TEST", "NA IMPORTACION"]
# Loss-reason prefixes (upper-cased, LIKE syntax: '_' is any one character) that make a lead
# invalid as a net lead; 'NA IMPORTACION' does too, as an exact value.
NET_INVALID_PREFIXES = ["NV BOT", "NV TEST", "NV DATOS ERR_NEOS", "DATOS ERR_NEOS", "NV DUPLICADO",
                        "DUPLICADO", "NV BUSCA EMPLEO", "BUSCA EMPLEO", "NV NIÑO", "MENOR DE EDAD",
                        "NV EXTRANJERO", "NO HABLA ESPAÑOL", "NV LISTA ROBINSON", "ATENCI_N AL ALUMNO",
                        "YA ES ALUMNO"]
NET_INVALID_EXACT = ["NA IMPORTACION"]
TELEPHONY_LEAD_PREFIX = "aircall"
TELEPHONY_TENANT = "B"

# Stage groups: (upper-cased stage, group, sort order). Anything else is 'Desconocido', 99.
STAGE_GROUPS = [
    ("NUEVO", "Nuevo", 1), ("SIN ASIGNAR", "Nuevo", 2),
    ("ASIGNADO", "Asignado", 99), ("SIN GESTIONAR", "Asignado", 3), ("CONTACTANDO", "Asignado", 4),
    ("CONTACTADO", "Contactado", 5), ("SIN INFORMACIÓN", "Contactado", 5),
    ("CONVERTIDO", "Seguimiento", 6), ("SEGUIMIENTO", "Seguimiento", 6), ("VALORANDO", "Seguimiento", 6),
    ("INTERESADO", "Interesado", 7), ("CITA", "Interesado", 8), ("PROPUESTA ECONÓMICA", "Interesado", 9),
    ("PENDIENTE PAGO", "Pendiente Pago", 20), ("PTE. DE PAGO", "Pendiente Pago", 20),
    ("PAGADO (NE)", "Pagado (NE)", 25), ("PAGADO NE", "Pagado (NE)", 25),
    ("PENDIENTE DOCUMENTACIÓN", "Pendiente Doc.", 30), ("PTE. DOCUMENTACIÓN", "Pendiente Doc.", 30),
    ("PTE. REVISIÓN DE DOC.", "Pendiente Doc.", 30),
    ("MATRICULADO", "Pagado (NEC)", 50), ("GANADA", "Pagado (NEC)", 70), ("NEC", "Pagado (NEC)", 70),
    ("PERDIDO", "Perdido", 90), ("NO INTERESADO", "Perdido", 90),
]
NEW_ENROLLMENT_GROUPS = ["Pagado (NE)", "Pendiente Doc.", "Pagado (NEC)"]
UNKNOWN_STAGE_GROUP = ("Desconocido", 99)

STAGE_GROUP_CUTOFF = "2024-08-31"


def _blank_to_empty(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" and f.name not in exclude else F.col(f.name)
                       for f in df.schema.fields])


# --- leads -----------------------------------------------------------------------------

def current_leads(raw: DataFrame) -> DataFrame:
    """Latest row per lead id by modification instant, all source columns kept (typed times)."""
    r = raw.drop("description", "extract_date").withColumn("_mt", crm_timestamp("modified_time"))
    cur = pick_per_key(r, ["id"], ["_mt"])
    return cur.withColumn("modified_time", F.col("_mt")).drop("_mt").withColumn(
        "created_time", crm_timestamp("created_time"))


def typed_times(raw: DataFrame) -> DataFrame:
    """Raw lead or deal rows with their times as instants."""
    return raw.withColumns({name: crm_timestamp(name) for name in ("created_time", "modified_time")})


def leads_table(raw: DataFrame) -> DataFrame:
    """Current leads of catalogued business lines; NULL text becomes ''."""
    return lead_values(current_leads(raw))


def lead_values(rows: DataFrame, *carry: str) -> DataFrame:
    """Clean columns of lead rows of catalogued business lines; ``carry`` names further columns to keep."""
    return lead_columns(rows.filter(F.trim("linea_de_negocio").isin(BUSINESS_LINES)), *carry)


def lead_columns(rows: DataFrame, *carry: str | Column) -> DataFrame:
    """Clean columns of lead rows of any business line."""
    out = rows.select(
        "id", "tenant", "first_name", "last_name", "email", "mobile", "lead_source", "lead_status",
        F.col("motivos_de_perdida").alias("loss_reason"),
        F.trim("linea_de_negocio").alias("business_line"),
        "lead_scoring", F.col("residencia").alias("residence"), F.col("id_producto").alias("product_code"),
        "created_time", "modified_time", *[f"utm_{u}" for u in UTM_FIELDS],
        F.col("owner.id").alias("owner_id"), F.col("owner.name").alias("owner_name"),
        F.col("owner.email").alias("owner_email"), F.col("deal_link.id").alias("deal_id"), *carry)
    return _blank_to_empty(out)


def load_crm_leads(spark: SparkSession, root: str) -> DataFrame:
    """Current CRM leads of both tenants, catalogued business lines only."""
    return leads_table(read_raw(spark, root, "crm_leads"))


# --- deals -----------------------------------------------------------------------------

def current_deals(raw: DataFrame) -> DataFrame:
    """Latest row per deal id by modification instant, all source columns kept (typed times)."""
    r = raw.drop("extract_date").withColumn("_mt", crm_timestamp("modified_time"))
    cur = pick_per_key(r, ["id"], ["_mt"])
    return cur.withColumn("modified_time", F.col("_mt")).drop("_mt").withColumn(
        "created_time", crm_timestamp("created_time"))


def deals_table(raw: DataFrame, all_utm: bool = False) -> DataFrame:
    """Current deals with typed amounts and dates; NULL text '' and NULL numbers 0."""
    return deal_values(current_deals(raw), all_utm=all_utm)


def deal_values(rows: DataFrame, *carry: str, all_utm: bool = False) -> DataFrame:
    """Clean columns of deal rows of catalogued business lines; ``carry`` names further columns to keep."""
    return deal_columns(rows.filter(F.trim("linea_de_negocio").isin(BUSINESS_LINES)), *carry, all_utm=all_utm)


def deal_columns(rows: DataFrame, *carry: str | Column, all_utm: bool = False) -> DataFrame:
    """Clean columns of deal rows of any business line."""
    utm = [f"utm_{u}" for u in UTM_FIELDS] if all_utm else ["utm_source", "utm_campaign_id", "utm_campaign_name"]
    out = rows.select(
        "id", "tenant", F.col("id_lead").alias("lead_id"), "deal_name", F.col("id_producto").alias("product_code"),
        "stage", F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("discount", F.lit(0.0)).alias("discount"),
        F.coalesce("probability", F.lit(0)).alias("probability"), "currency",
        F.coalesce("exchange_rate", F.lit(0.0)).alias("exchange_rate"),
        date_from_text("closing_date", ("iso",)).alias("closing_date"),
        "created_time", "modified_time",
        F.trim("linea_de_negocio").alias("business_line"), F.col("motivo_perdida").alias("loss_reason"),
        F.col("contact.id").alias("contact_id"), F.col("owner.id").alias("owner_id"),
        F.col("owner.name").alias("owner_name"), *utm, *carry)
    return _blank_to_empty(out)


def load_crm_deals(spark: SparkSession, root: str) -> DataFrame:
    """Current CRM deals of both tenants with typed amounts and dates."""
    return deals_table(read_raw(spark, root, "crm_deals"))


# --- agents and contacts -----------------------------------------------------------------

def users_table(raw: DataFrame) -> DataFrame:
    """Agents as of their latest extract, with role, profile, team and (tenant B) site."""
    return user_values(pick_per_key(raw, ["id"], ["extract_date"]))


def user_values(rows: DataFrame, *carry: Column) -> DataFrame:
    """Clean columns of agent rows; ``carry`` are further columns to keep."""
    return rows.select("id", "tenant", "full_name", "email", "status",
                       F.col("role.name").alias("role_name"), F.col("profile.name").alias("profile_name"),
                       "team", F.when(F.col("tenant") == "B", F.col("site")).alias("site"), "modified_time", *carry)


def load_crm_users(spark: SparkSession, root: str) -> DataFrame:
    """Current CRM agents with roles, teams and sites."""
    return users_table(read_raw(spark, root, "crm_users"))


def agent_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of agents' teams from the agent extracts, plus the unknown member."""
    raw = read_raw(spark, root, "crm_users")
    hist = scd2_replay(raw, "id", "extract_date", F.upper(F.trim("team")),
                       ["full_name", "email", "team", "site"])
    out = hist.select(F.col("id").alias("agent_id"), F.col("full_name").alias("name"), "email", "team", "site",
                      F.col("active").cast("int").alias("active"), "valid_from", "valid_to")
    unknown = spark.range(1).select(F.lit(UNKNOWN).alias("agent_id"), *[F.lit(None).cast(out.schema[c].dataType).alias(c)
                                                                         for c in out.columns[1:]])
    return out.unionByName(unknown)


def agent_site_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Each agent version's site: the greatest site ever delivered for the agent, else its own."""
    hist = agent_dim_history(spark, root)
    sites = (read_raw(spark, root, "crm_users").filter(F.col("site").isNotNull())
             .groupBy(F.col("id").alias("agent_id")).agg(F.max("site").alias("_site")))
    return (hist.join(sites, "agent_id", "left")
            .select("agent_id", "valid_from", F.coalesce("_site", "site").alias("site")))


def contacts_table(raw_deals: DataFrame) -> DataFrame:
    """Contacts carried on deals, latest values per contact id."""
    recs = raw_deals.filter(F.col("contact.id").isNotNull()).select(
        F.col("contact.id").alias("contact_id"), F.col("contact.name").alias("name"),
        F.col("contact_email").alias("email"), F.col("contact_phone").alias("phone"),
        crm_timestamp("modified_time").alias("modified_time"), F.col("id").alias("_deal"))
    cur = pick_per_key(recs, ["contact_id"], ["modified_time", "_deal", "email"])
    return cur.select("contact_id", "name", F.coalesce("email", F.lit("")).alias("email"),
                      F.coalesce("phone", F.lit("")).alias("phone"), "modified_time")


def load_crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    """CRM contacts built from the contact on each deal, latest values per contact."""
    return contacts_table(read_raw(spark, root, "crm_deals"))


# --- campaigns -------------------------------------------------------------------------

def _campaign_rows(spark: SparkSession, root: str) -> DataFrame:
    cols = ["id", "tenant", "utm_campaign_id", "utm_campaign_name", "utm_source", "utm_medium", "modified_time"]
    leads = read_raw(spark, root, "crm_leads").select(*cols).withColumn("_side", F.lit("lead"))
    deals = read_raw(spark, root, "crm_deals").select(*cols).withColumn("_side", F.lit("deal"))
    return (leads.unionByName(deals)
            .filter(F.col("utm_campaign_id").isNotNull() & (F.trim("utm_campaign_id") != ""))
            .withColumn("modified_time", crm_timestamp("modified_time")))


def campaign_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign id with its latest name, first and last sighting, and lead/deal counts."""
    rows = _campaign_rows(spark, root)
    span = latest_with_span(rows, ["utm_campaign_id"], "modified_time", ["utm_campaign_name"],
                            tie_break=["utm_campaign_name"])
    counts = rows.groupBy("utm_campaign_id").agg(
        F.countDistinct(F.when(F.col("_side") == "lead", F.col("id"))).alias("leads"),
        F.countDistinct(F.when(F.col("_side") == "deal", F.col("id"))).alias("deals"))
    return span.join(counts, "utm_campaign_id").select(
        F.col("utm_campaign_id").alias("campaign_id"), F.col("utm_campaign_name").alias("campaign_name"),
        "first_seen", "last_seen", "leads", "deals")


def campaigns_table(raw: DataFrame) -> DataFrame:
    """Latest row per campaign id by modification instant, with typed dates; costs stay NULL where unknown."""
    return campaign_values(pick_per_key(raw.drop("extract_date").withColumn("_mt", crm_timestamp("modified_time")), ["id"], ["_mt"]))


def campaign_values(rows: DataFrame) -> DataFrame:
    """Clean columns of campaign rows."""
    return rows.select(
        F.col("id").alias("campaign_id"), "tenant", "campaign_name", "type", "status",
        F.trim("linea_de_negocio").alias("business_line"), date_from_text("start_date", ("iso",)).alias("start_date"),
        date_from_text("end_date", ("iso",)).alias("end_date"), "budgeted_cost", "actual_cost", "expected_revenue",
        "num_sent", F.col("owner.id").alias("owner_id"), F.col("owner.name").alias("owner_name"),
        crm_timestamp("modified_time").alias("modified_time"))


def load_crm_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Current campaigns of both tenants with their cost so far."""
    return campaigns_table(read_raw(spark, root, "crm_campaigns"))


# --- reconciliation and the lead/deal table ----------------------------------------------

def _pairs_a(leads: DataFrame, deals: DataFrame) -> DataFrame:
    return reconcile(leads.filter(F.col("tenant") == "A"), deals.filter(F.col("tenant") == "A"),
                     left_id="id", right_link="lead_id", right_id="id_deal_").withColumnRenamed(
        "id", "lead_id").withColumnRenamed("id_deal_", "deal_id")


def reconcile_leads_deals(spark: SparkSession, root: str) -> DataFrame:
    """Tenant A: leads paired with deals on the deal's lead link, tagged 1, 2 or 3."""
    leads = load_crm_leads(spark, root).select("tenant", "id")
    deals = load_crm_deals(spark, root).select("tenant", F.col("id").alias("id_deal_"), "lead_id")
    return _pairs_a(leads, deals)


def _pairs_b(leads: DataFrame, deals: DataFrame) -> DataFrame:
    return reconcile_any(leads.filter(F.col("tenant") == "B"), deals.filter(F.col("tenant") == "B"),
                         left_id="lead_id", left_link="deal_id", right_id="deal_id_", right_link="lead_id_"
                         ).withColumnRenamed("deal_id_", "deal_id")


def reconcile_any_links(spark: SparkSession, root: str) -> DataFrame:
    """Tenant B: leads and deals paired when either side holds the link, each pair once."""
    leads = load_crm_leads(spark, root).select("tenant", F.col("id").alias("lead_id"), "deal_id")
    deals = load_crm_deals(spark, root).select("tenant", F.col("id").alias("deal_id_"),
                                               F.col("lead_id").alias("lead_id_"))
    return _pairs_b(leads, deals)


SHARED_FIELDS = {"business_line": ("business_line", "business_line"),
                 "stage": ("stage", "lead_status"),
                 "loss_reason": ("loss_reason", "loss_reason"),
                 "owner_id": ("owner_id", "owner_id"),
                 "product_code": ("product_code", "product_code"),
                 "utm_source": ("utm_source", "utm_source"),
                 "utm_campaign_id": ("utm_campaign_id", "utm_campaign_id"),
                 "utm_campaign_name": ("utm_campaign_name", "utm_campaign_name")}


def lead_deal_wide(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Lead/deal pairs of both tenants with surviving attributes and the lead's last name."""
    a = _pairs_a(leads.select("tenant", "id"),
                 deals.select("tenant", F.col("id").alias("id_deal_"), "lead_id")).withColumn("tenant", F.lit("A"))
    b = _pairs_b(leads.select("tenant", F.col("id").alias("lead_id"), "deal_id"),
                 deals.select("tenant", F.col("id").alias("deal_id_"), F.col("lead_id").alias("lead_id_"))
                 ).withColumn("tenant", F.lit("B"))
    pairs = a.select("tenant", "lead_id", "deal_id", "record_type").unionByName(
        b.select("tenant", "lead_id", "deal_id", "record_type"))
    return pair_values(pairs, leads, deals)


def pair_values(pairs: DataFrame, leads: DataFrame, deals: DataFrame, versions: bool = False) -> DataFrame:
    """Surviving attributes of lead/deal pairs; all UTM values survive if the deals carry them.

    With ``versions``, leads and deals come in several versions, told apart by ``valid_from``, and the
    pairs name theirs in ``lead_from`` and ``deal_from``.
    """
    utm = {f"utm_{u}": (f"utm_{u}", f"utm_{u}") for u in UTM_FIELDS if f"utm_{u}" in deals.columns}
    shared = SHARED_FIELDS | utm
    lsel = leads.select(F.col("id").alias("lead_id"), *[F.col(v[1]).alias(f"l_{k}") for k, v in shared.items()],
                        F.col("created_time").alias("lead_created"), F.col("modified_time").alias("l_mod"),
                        F.col("last_name").alias("lead_last_name"), F.col("residence").alias("lead_residence"),
                        F.col("email").alias("lead_email"), F.col("mobile").alias("lead_mobile"),
                        F.col("lead_scoring").alias("lead_scoring"), *([F.col("valid_from").alias("_lead_from")] if versions else []))
    dsel = deals.select(F.col("id").alias("deal_id"), *[F.col(v[0]).alias(f"d_{k}") for k, v in shared.items()],
                        F.col("amount").alias("d_amount"), F.col("discount").alias("d_discount"),
                        F.col("exchange_rate").alias("d_rate"), F.col("probability").alias("d_probability"),
                        F.col("created_time").alias("deal_created"), F.col("modified_time").alias("d_mod"),
                        "contact_id", "closing_date", *([F.col("valid_from").alias("_deal_from")] if versions else []))
    # most rows have only one id; without the other they match nothing, and are spread by the one they have
    own_lead = F.coalesce("lead_id", F.concat(F.lit("deal "), "deal_id"))
    own_deal = F.coalesce("deal_id", F.concat(F.lit("lead "), "lead_id"))
    same_lead, same_deal = own_lead == F.col("_lead"), own_deal == F.col("_deal")
    if versions:
        same_lead, same_deal = same_lead & (F.col("lead_from") == F.col("_lead_from")), same_deal & (F.col("deal_from") == F.col("_deal_from"))
    j = (pairs.join(lsel.withColumnRenamed("lead_id", "_lead"), same_lead, "left")
         .join(dsel.withColumnRenamed("deal_id", "_deal"), same_deal, "left"))
    has_deal = F.col("deal_id").isNotNull()
    stage_d = F.col("d_stage")
    status = (F.when(has_deal & (stage_d == LOST_STAGE), "PERDIDA")
              .when(has_deal & stage_d.isin(WON_STAGES), "GANADA").otherwise("ABIERTA"))
    return j.select(
        "tenant", "lead_id", "deal_id", "record_type",
        *[F.when(has_deal, F.col(f"d_{k}")).otherwise(F.col(f"l_{k}")).alias(k) for k in shared],
        status.alias("status"),
        F.when(has_deal, F.col("d_amount")).alias("amount"),
        F.when(has_deal, F.col("d_discount")).alias("discount"),
        F.when(has_deal, F.when(F.col("tenant") == "B", F.lit(1.0)).otherwise(F.col("d_rate"))).alias("exchange_rate"),
        "lead_created", "deal_created",
        F.greatest("l_mod", "d_mod").alias("modified"),
        "lead_last_name", "lead_residence", "lead_email", "lead_mobile", "lead_scoring",
        F.when(has_deal, F.col("d_probability")).alias("probability"), "contact_id", "closing_date")


LEAD_DEAL_COLUMNS = ["tenant", "lead_id", "deal_id", "record_type", "business_line", "stage", "loss_reason",
                     "status", "owner_id", "product_code", "utm_source", "utm_campaign_id", "utm_campaign_name",
                     "amount", "discount", "exchange_rate", "lead_created", "deal_created", "modified"]


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return lead_deal_wide(load_crm_leads(spark, root), load_crm_deals(spark, root))


def lead_deal_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide lead/deal table of both tenants: one row per pair with surviving attributes."""
    return _wide(spark, root).select(*LEAD_DEAL_COLUMNS)


def kpi_flags(stage: Column, reason: Column, telephony_lead: Column) -> dict[str, Column]:
    """New-enrollment, gross-lead and net-lead flags from stage and loss reason."""
    s = F.upper(F.trim(stage))
    r = F.upper(reason)
    is_new = F.when(s.isin(NEW_ENROLLMENT_STAGES), 1).otherwise(0)
    gross_bad = F.coalesce(r.isin(GROSS_INVALID_REASONS), F.lit(False))
    net_bad = r.isin(NET_INVALID_EXACT)
    for p in NET_INVALID_PREFIXES:
        net_bad = net_bad | r.like(p + "%")
    net_bad = F.coalesce(net_bad, F.lit(False))
    gross = F.when(telephony_lead | gross_bad, 0).otherwise(1)
    net = F.when(telephony_lead | net_bad, 0).otherwise(1)
    return {"is_new_enrollment": is_new, "is_gross": gross, "is_net": net}


def with_kpis(wide: DataFrame) -> DataFrame:
    telephony = F.coalesce((F.col("tenant") == TELEPHONY_TENANT)
                           & F.lower(F.col("lead_last_name")).startswith(TELEPHONY_LEAD_PREFIX), F.lit(False))
    flags = kpi_flags(F.col("stage"), F.col("loss_reason"), telephony)
    return wide.withColumns(flags)


def lead_kpis(spark: SparkSession, root: str) -> DataFrame:
    """New-enrollment, gross-lead and net-lead flags of each lead/deal pair."""
    return with_kpis(_wide(spark, root)).select("tenant", "lead_id", "deal_id", "is_new_enrollment",
                                                "is_gross", "is_net")


def funnel_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales funnel per tenant, business line, creation month and status.

    The converted amount is summed as an exact decimal and turned into a double once, so the
    total does not depend on the order rows reach each task.
    """
    w = with_kpis(_wide(spark, root))
    month = F.trunc(utc_date(F.coalesce("lead_created", "deal_created")), "month")
    return (w.groupBy("tenant", "business_line", month.alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("lead_id").alias("leads"),
                 F.countDistinct("deal_id").alias("deals"),
                 F.sum(F.when(F.col("deal_id").isNotNull(), (F.col("amount") * F.col("exchange_rate"))
                              .cast("decimal(38,10)"))).cast("double").alias("amount"),
                 F.sum("is_new_enrollment").cast("long").alias("new_enrollments"),
                 F.sum("is_net").cast("long").alias("net_leads")))


def version_spans(raw: DataFrame) -> DataFrame:
    """Each version of a record with the days on which it was the newest one delivered.

    A version holds from its extract date (``valid_from``) up to, but not on, the day that a newer one
    came (``valid_to``, NULL for the last). Versions delivered after a newer one never hold.
    """
    rows = raw.drop("description").withColumn("_mt", crm_timestamp("modified_time"))
    daily = pick_per_key(rows, ["id", "extract_date"], ["_mt"])
    in_order = Window.partitionBy("id").orderBy("extract_date")
    newest_before = F.max("_mt").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    held = daily.withColumn("_before", newest_before).filter(F.col("_before").isNull() | (F.col("_mt") > F.col("_before")))
    return (held.withColumn("valid_to", F.lead("extract_date").over(in_order)).withColumnRenamed("extract_date", "valid_from")
            .withColumn("modified_time", F.col("_mt")).withColumn("created_time", crm_timestamp("created_time")).drop("_mt", "_before"))


def daily_pairs(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Every lead/deal pair that stood on some day, with the versions of its last day.

    ``leads`` and ``deals`` are versions with their spans. Links count as in the lead/deal table: tenant A's
    on the deal, tenant B's on either side.
    """
    far = F.lit("9999-12-31").cast("date")
    lead = leads.select("tenant", F.col("id").alias("lead_id"), F.col("deal_id").alias("to_deal"), F.col("valid_from").alias("lead_from"),
                        F.coalesce("valid_to", far).alias("lead_to"))
    deal = deals.select("tenant", F.col("id").alias("deal_id"), F.col("lead_id").alias("to_lead"), F.col("valid_from").alias("deal_from"),
                        F.coalesce("valid_to", far).alias("deal_to"))
    by_deal = deal.filter(F.trim("to_lead") != "").withColumn("lead_id", F.col("to_lead")).join(lead, ["tenant", "lead_id"])
    by_lead = lead.filter((F.col("tenant") == "B") & (F.trim("to_deal") != "")).withColumn("deal_id", F.col("to_deal")).join(deal, ["tenant", "deal_id"])
    both = by_deal.unionByName(by_lead).filter((F.col("lead_from") < F.col("deal_to")) & (F.col("deal_from") < F.col("lead_to")))
    last = F.max_by(F.struct("lead_from", "deal_from"), F.greatest("lead_from", "deal_from"))
    return both.groupBy("tenant", "lead_id", "deal_id").agg(last.alias("at")).select("tenant", "lead_id", "deal_id", "at.*")


def lead_deal_rows_ever(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """All rows that day-by-day upkeep has put into the lead/deal table, with their last values.

    These are the pairs of any day, and each lead and each deal by itself, also where a pair has
    superseded it. Instead of one merge per extract, the spans of the versions tell which met.
    """
    leads = cut_lineage(lead_values(version_spans(leads_raw), "valid_from", "valid_to"), "lead-versions")
    deals = cut_lineage(deal_values(version_spans(deals_raw), "valid_from", "valid_to"), "deal-versions")
    none, no_day = F.lit(None).cast("string"), F.lit(None).cast("date")
    pairs = daily_pairs(leads, deals).withColumn("record_type", F.lit(2))
    lead_only = leads.groupBy("tenant", F.col("id").alias("lead_id")).agg(F.max("valid_from").alias("lead_from")).withColumns(
        {"deal_id": none, "deal_from": no_day, "record_type": F.lit(1)})
    deal_only = deals.groupBy("tenant", F.col("id").alias("deal_id")).agg(F.max("valid_from").alias("deal_from")).withColumns(
        {"lead_id": none, "lead_from": no_day, "record_type": F.lit(3)})
    rows = pairs.unionByName(lead_only).unionByName(deal_only)
    return pair_values(rows, leads, deals, versions=True).select(*LEAD_DEAL_COLUMNS)


def merge_lead_deal_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The lead/deal table after the upkeep of every extract date.

    Each day inserts new leads, deals and pairs, refreshes those that changed, and drops a lead or deal that
    stood alone once it is in a pair. Rows are kept when their link or business line later goes away.
    """
    return drop_superseded_pairs(spark, root)


def drop_superseded_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All lead/deal rows there have been, without the single leads and deals that a pair supersedes."""
    rows = lead_deal_rows_ever(read_raw(spark, root, "crm_leads"), read_raw(spark, root, "crm_deals"))
    return drop_superseded(cut_lineage(rows, "lead-deal-rows"), "lead_id", "deal_id", scope=["tenant"])


# --- funnel dimensions -----------------------------------------------------------------

def stage_group_columns(stage: Column) -> dict[str, Column]:
    s = F.upper(F.trim(stage))
    group = None
    order = None
    for key, g, o in STAGE_GROUPS:
        group = F.when(s == key, g) if group is None else group.when(s == key, g)
        order = F.when(s == key, o) if order is None else order.when(s == key, o)
    group = group.otherwise(UNKNOWN_STAGE_GROUP[0])
    return {"stage_group": group,
            "sort_order": order.otherwise(UNKNOWN_STAGE_GROUP[1]).cast("int"),
            "is_new_enrollment": F.when(group.isin(NEW_ENROLLMENT_GROUPS), 1).otherwise(0)}


def stage_members(leads: DataFrame, deals: DataFrame) -> DataFrame:
    v = leads.select(F.col("lead_status").alias("stage")).unionByName(deals.select("stage"))
    return v.filter(F.col("stage").isNotNull() & (F.trim("stage") != "")).distinct()


def stage_dim(spark: SparkSession, root: str) -> DataFrame:
    """Sales stages seen on leads and deals with group, sort order and new-enrollment flag."""
    m = stage_members(load_crm_leads(spark, root), load_crm_deals(spark, root))
    return m.select("stage", *[c.alias(k) for k, c in stage_group_columns(F.col("stage")).items()])


def assign_stage_keys(spark: SparkSession, root: str, cutoff: str = STAGE_GROUP_CUTOFF) -> DataFrame:
    """Stable surrogate keys for stage members: the dimension as of ``cutoff`` keeps its keys,
    later stages get the next numbers in binary order of their text."""
    leads_raw = read_raw(spark, root, "crm_leads")
    deals_raw = read_raw(spark, root, "crm_deals")
    until = F.col("extract_date") <= F.lit(cutoff).cast("date")
    old = stage_members(leads_table(leads_raw.filter(until)), deals_table(deals_raw.filter(until)))
    from aulamart.operators.windows import number_rows
    existing = number_rows(old, ["stage"], name="stage_key").unionByName(
        spark.range(1).select(F.lit(UNKNOWN).alias("stage"), F.lit(-1).cast("bigint").alias("stage_key")))
    current = stage_members(leads_table(leads_raw), deals_table(deals_raw))
    return assign_keys(existing, current, "stage", "stage_key").select("stage", "stage_key", "is_new")


def loss_reason_dim(spark: SparkSession, root: str) -> DataFrame:
    """Loss reasons of the lead/deal table with gross-lead and net-lead validity flags."""
    reasons = distinct_members(lead_deal_table(spark, root), "loss_reason")
    flags = kpi_flags(F.lit(None), F.col("loss_reason"), F.lit(False))
    unknown = F.col("loss_reason") == UNKNOWN
    return reasons.select(F.col("loss_reason").alias("reason"),
                          F.when(unknown, 1).otherwise(flags["is_gross"]).alias("is_gross"),
                          F.when(unknown, 1).otherwise(flags["is_net"]).alias("is_net"))


def sale_status_dim(spark: SparkSession, root: str) -> DataFrame:
    """Sale statuses present in the lead/deal table with their pair counts, plus 'n/a'."""
    counts = lead_deal_table(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("status"), F.lit(0).cast("long").alias("pairs")))


def utm_dims(spark: SparkSession, root: str) -> DataFrame:
    """Eleven UTM value dimensions from current deals, each with an 'n/a' member.

    One scan: the eleven columns are unpivoted into (dimension, value) rows and counted.
    """
    deals = deals_table(read_raw(spark, root, "crm_deals"), all_utm=True)
    long = deals.select(F.explode(F.array(*[F.struct(F.lit(u).alias("dimension"), F.col(f"utm_{u}").alias("value"))
                                            for u in UTM_FIELDS])).alias("_d")).select("_d.*")
    members = (long.filter(F.col("value").isNotNull() & (F.trim("value") != ""))
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("deals")))
    unknown = spark.createDataFrame([(u, UNKNOWN, 0) for u in UTM_FIELDS], "dimension string, value string, deals long")
    return members.unionByName(unknown)


def campaign_origin_mapping(sheet: DataFrame) -> DataFrame:
    """The campaign-origin sheet with one row per normalised source.

    Conflicting attributes of one source are collapsed with a per-column maximum.
    """
    origin = F.lower(F.trim("utm_source"))
    return (sheet.filter(origin != "").groupBy(origin.alias("origin"))
            .agg(*[F.max(F.when(F.trim(f"utm_{c}") != "", F.trim(f"utm_{c}"))).alias(c) for c in ("type", "channel", "medium")]))


def campaign_origin_dim(spark: SparkSession, root: str) -> DataFrame:
    """Normalised campaign origins of leads and deals with type, channel and medium."""
    deals = load_crm_deals(spark, root)
    leads = load_crm_leads(spark, root)
    origins = distinct_members(
        leads.select(F.lower(F.trim("utm_source")).alias("origin"))
        .unionByName(deals.select(F.lower(F.trim("utm_source")).alias("origin"))), "origin")
    mapping = campaign_origin_mapping(read_side_file(spark, root, "campaign_origins"))
    out = origins.join(mapping, "origin", "left")
    return out.select("origin", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("type", "channel", "medium")])


def profile_lead_values(spark: SparkSession, root: str) -> DataFrame:
    """Each value of the categorical lead columns per tenant with rows, leads and latest extract."""
    from aulamart.operators.quality import profile_values
    raw = read_raw(spark, root, "crm_leads")
    p = profile_values(raw, ["lead_status", "linea_de_negocio", "lead_source", "motivos_de_perdida"],
                       ["tenant"], "id", "extract_date")
    return p.select("tenant", "column", "value", "rows", F.col("ids").alias("leads"),
                    F.col("last_date").alias("last_extract"))


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

def sql_crm_timestamp(x: str) -> str:
    """SQL: CRM time text to a UTC TIMESTAMP (offset honoured, no zone read as UTC)."""
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
    space = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (f"(CASE WHEN regexp_full_match({x}, '{iso}') THEN "
            f"(CASE WHEN {x} LIKE '%Z' THEN try_strptime(substr({x}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
            f"ELSE try_strptime({x}, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' END) "
            f"WHEN regexp_full_match({x}, '{space}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)")


_LINES_SQL = ", ".join(f"'{b}'" for b in BUSINESS_LINES)
_UTM_SQL = ", ".join(f"coalesce(utm_{u}, '') AS utm_{u}" for u in UTM_FIELDS)

CRM_CTE = f"""
leads AS (
  SELECT id, tenant, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
         coalesce(email, '') AS email, coalesce(mobile, '') AS mobile, coalesce(lead_source, '') AS lead_source,
         coalesce(lead_status, '') AS lead_status, coalesce(motivos_de_perdida, '') AS loss_reason,
         trim(linea_de_negocio) AS business_line, coalesce(lead_scoring, '') AS lead_scoring,
         coalesce(residencia, '') AS residence, coalesce(id_producto, '') AS product_code,
         {sql_crm_timestamp("created_time")} AS created_time, mt AS modified_time, {_UTM_SQL},
         coalesce(owner.id, '') AS owner_id, coalesce(owner.name, '') AS owner_name,
         coalesce(owner.email, '') AS owner_email, coalesce(deal_link.id, '') AS deal_id
  FROM (SELECT *, {sql_crm_timestamp("modified_time")} AS mt,
               row_number() OVER (PARTITION BY id ORDER BY {sql_crm_timestamp("modified_time")} DESC NULLS LAST,
                                  modified_time DESC, created_time DESC) AS rn FROM crm_leads)
  WHERE rn = 1 AND trim(linea_de_negocio) IN ({_LINES_SQL})),
deals_all AS (
  SELECT id, tenant, coalesce(id_lead, '') AS lead_id, coalesce(deal_name, '') AS deal_name,
         coalesce(id_producto, '') AS product_code, coalesce(stage, '') AS stage,
         coalesce(amount, 0.0) AS amount, coalesce(discount, 0.0) AS discount,
         coalesce(probability, 0) AS probability, coalesce(currency, '') AS currency,
         coalesce(exchange_rate, 0.0) AS exchange_rate,
         CASE WHEN regexp_full_match(trim(closing_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(trim(closing_date), '%Y-%m-%d') AS DATE) END AS closing_date,
         {sql_crm_timestamp("created_time")} AS created_time, mt AS modified_time,
         trim(linea_de_negocio) AS business_line, coalesce(motivo_perdida, '') AS loss_reason,
         coalesce(contact.id, '') AS contact_id, coalesce(owner.id, '') AS owner_id,
         coalesce(owner.name, '') AS owner_name, {_UTM_SQL}
  FROM (SELECT *, {sql_crm_timestamp("modified_time")} AS mt,
               row_number() OVER (PARTITION BY id ORDER BY {sql_crm_timestamp("modified_time")} DESC NULLS LAST,
                                  modified_time DESC) AS rn FROM crm_deals)
  WHERE rn = 1 AND trim(linea_de_negocio) IN ({_LINES_SQL})),
pairs_a AS (
  SELECT l.id AS lead_id, d.id AS deal_id,
         CASE WHEN l.id IS NOT NULL AND d.id IS NOT NULL THEN 2 WHEN l.id IS NOT NULL THEN 1 ELSE 3 END AS record_type
  FROM (SELECT * FROM leads WHERE tenant = 'A') l
  FULL JOIN (SELECT * FROM deals_all WHERE tenant = 'A') d ON d.lead_id = l.id AND trim(d.lead_id) <> ''),
pairs_b AS (
  SELECT DISTINCT l.id AS lead_id, d.id AS deal_id,
         CASE WHEN l.id IS NOT NULL AND d.id IS NOT NULL THEN 2 WHEN l.id IS NOT NULL THEN 1 ELSE 3 END AS record_type
  FROM (SELECT * FROM leads WHERE tenant = 'B') l
  FULL JOIN (SELECT * FROM deals_all WHERE tenant = 'B') d
    ON (d.lead_id = l.id AND trim(d.lead_id) <> '') OR (l.deal_id = d.id AND trim(l.deal_id) <> '')),
pairs AS (SELECT 'A' AS tenant, * FROM pairs_a UNION ALL SELECT 'B', * FROM pairs_b),
wide AS (
  SELECT p.tenant, p.lead_id, p.deal_id, p.record_type,
         CASE WHEN p.deal_id IS NOT NULL THEN d.business_line ELSE l.business_line END AS business_line,
         CASE WHEN p.deal_id IS NOT NULL THEN d.stage ELSE l.lead_status END AS stage,
         CASE WHEN p.deal_id IS NOT NULL THEN d.loss_reason ELSE l.loss_reason END AS loss_reason,
         CASE WHEN p.deal_id IS NOT NULL AND d.stage = 'Perdido' THEN 'PERDIDA'
              WHEN p.deal_id IS NOT NULL AND d.stage IN ('Matriculado', 'NEC') THEN 'GANADA' ELSE 'ABIERTA' END AS status,
         CASE WHEN p.deal_id IS NOT NULL THEN d.owner_id ELSE l.owner_id END AS owner_id,
         CASE WHEN p.deal_id IS NOT NULL THEN d.product_code ELSE l.product_code END AS product_code,
         CASE WHEN p.deal_id IS NOT NULL THEN d.utm_source ELSE l.utm_source END AS utm_source,
         CASE WHEN p.deal_id IS NOT NULL THEN d.utm_campaign_id ELSE l.utm_campaign_id END AS utm_campaign_id,
         CASE WHEN p.deal_id IS NOT NULL THEN d.utm_campaign_name ELSE l.utm_campaign_name END AS utm_campaign_name,
         d.amount, d.discount,
         CASE WHEN p.deal_id IS NOT NULL THEN (CASE WHEN p.tenant = 'B' THEN 1.0 ELSE d.exchange_rate END) END
           AS exchange_rate,
         l.created_time AS lead_created, d.created_time AS deal_created,
         greatest(l.modified_time, d.modified_time) AS modified, l.last_name AS lead_last_name
  FROM pairs p LEFT JOIN leads l ON l.id = p.lead_id LEFT JOIN deals_all d ON d.id = p.deal_id),
kpis AS (
  SELECT *,
    CASE WHEN upper(trim(stage)) IN ({", ".join(f"'{s}'" for s in NEW_ENROLLMENT_STAGES)}) THEN 1 ELSE 0 END
      AS is_new_enrollment,
    CASE WHEN (tenant = 'B' AND starts_with(lower(lead_last_name), 'aircall'))
              OR coalesce(upper(loss_reason) IN ({", ".join(f"'{s}'" for s in GROSS_INVALID_REASONS)}), false)
         THEN 0 ELSE 1 END AS is_gross,
    CASE WHEN (tenant = 'B' AND starts_with(lower(lead_last_name), 'aircall'))
              OR coalesce(upper(loss_reason) = 'NA IMPORTACION'
                 {" ".join(f"OR upper(loss_reason) LIKE '{p}%'" for p in NET_INVALID_PREFIXES)}, false)
         THEN 0 ELSE 1 END AS is_net
  FROM wide)"""

CRM_LEADS_SQL = f"WITH {CRM_CTE} SELECT * FROM leads"
CRM_DEALS_SQL = f"""WITH {CRM_CTE}
SELECT id, tenant, lead_id, deal_name, product_code, stage, amount, discount, probability, currency, exchange_rate,
       closing_date, created_time, modified_time, business_line, loss_reason, contact_id, owner_id, owner_name,
       utm_source, utm_campaign_id, utm_campaign_name FROM deals_all"""
RECONCILE_LEADS_DEALS_SQL = f"WITH {CRM_CTE} SELECT * FROM pairs_a"
RECONCILE_ANY_LINKS_SQL = f"WITH {CRM_CTE} SELECT * FROM pairs_b"
LEAD_DEAL_TABLE_SQL = f"WITH {CRM_CTE} SELECT {', '.join(LEAD_DEAL_COLUMNS)} FROM wide"
LEAD_KPIS_SQL = f"WITH {CRM_CTE} SELECT tenant, lead_id, deal_id, is_new_enrollment, is_gross, is_net FROM kpis"
FUNNEL_MONTHLY_SUMMARY_SQL = f"""WITH {CRM_CTE}
SELECT tenant, business_line, CAST(date_trunc('month', coalesce(lead_created, deal_created)) AS DATE) AS month, status,
       count(*) AS pairs, count(DISTINCT lead_id) AS leads, count(DISTINCT deal_id) AS deals,
       CAST(sum(CAST(amount * exchange_rate AS DECIMAL(38,10))) FILTER (WHERE deal_id IS NOT NULL) AS DOUBLE) AS amount,
       CAST(sum(is_new_enrollment) AS BIGINT) AS new_enrollments, CAST(sum(is_net) AS BIGINT) AS net_leads
FROM kpis GROUP BY 1, 2, 3, 4"""
SALE_STATUS_DIM_SQL = f"""WITH {CRM_CTE}
SELECT status, count(*) AS pairs FROM wide GROUP BY 1 UNION ALL SELECT 'n/a', 0"""
LOSS_REASON_DIM_SQL = f"""WITH {CRM_CTE},
r AS (SELECT DISTINCT loss_reason AS reason FROM wide WHERE loss_reason IS NOT NULL AND trim(loss_reason) <> ''
      AND loss_reason <> 'n/a')
SELECT reason,
  CASE WHEN upper(reason) IN ({", ".join(f"'{s}'" for s in GROSS_INVALID_REASONS)}) THEN 0 ELSE 1 END AS is_gross,
  CASE WHEN upper(reason) = 'NA IMPORTACION' {" ".join(f"OR upper(reason) LIKE '{p}%'" for p in NET_INVALID_PREFIXES)}
       THEN 0 ELSE 1 END AS is_net
FROM r UNION ALL SELECT 'n/a', 1, 1"""
STAGE_DIM_SQL = f"""WITH {CRM_CTE},
m AS (SELECT DISTINCT stage FROM (SELECT lead_status AS stage FROM leads UNION ALL SELECT stage FROM deals_all)
      WHERE stage IS NOT NULL AND trim(stage) <> ''),
g(k, grp, ord) AS (VALUES {", ".join(f"('{k}', '{g}', {o})" for k, g, o in STAGE_GROUPS)})
SELECT m.stage, coalesce(g.grp, 'Desconocido') AS stage_group, CAST(coalesce(g.ord, 99) AS INTEGER) AS sort_order,
       CASE WHEN g.grp IN ({", ".join(f"'{x}'" for x in NEW_ENROLLMENT_GROUPS)}) THEN 1 ELSE 0 END AS is_new_enrollment
FROM m LEFT JOIN g ON g.k = upper(trim(m.stage))"""
UTM_DIMS_SQL = f"""WITH {CRM_CTE},
long AS ({" UNION ALL ".join(f"SELECT '{u}' AS dimension, utm_{u} AS value FROM deals_all" for u in UTM_FIELDS)})
SELECT dimension, value, count(*) AS deals FROM long WHERE value IS NOT NULL AND trim(value) <> '' GROUP BY 1, 2
UNION ALL SELECT d, 'n/a', 0 FROM (VALUES {", ".join(f"('{u}')" for u in UTM_FIELDS)}) t(d)"""
CAMPAIGN_HIERARCHY_SQL = f"""
WITH rows AS (
  SELECT 'lead' AS side, id, utm_campaign_id, utm_campaign_name, {sql_crm_timestamp("modified_time")} AS t FROM crm_leads
  UNION ALL
  SELECT 'deal', id, utm_campaign_id, utm_campaign_name, {sql_crm_timestamp("modified_time")} FROM crm_deals),
r AS (SELECT * FROM rows WHERE utm_campaign_id IS NOT NULL AND trim(utm_campaign_id) <> ''),
latest AS (SELECT utm_campaign_id, utm_campaign_name FROM (
  SELECT *, row_number() OVER (PARTITION BY utm_campaign_id ORDER BY t DESC NULLS LAST,
                               utm_campaign_name DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT r.utm_campaign_id AS campaign_id, any_value(l.utm_campaign_name) AS campaign_name, min(t) AS first_seen,
       max(t) AS last_seen, count(DISTINCT id) FILTER (WHERE side = 'lead') AS leads,
       count(DISTINCT id) FILTER (WHERE side = 'deal') AS deals
FROM r JOIN latest l USING (utm_campaign_id) GROUP BY 1"""
CRM_CONTACTS_SQL = f"""
SELECT contact_id, name, coalesce(email, '') AS email, coalesce(phone, '') AS phone, t AS modified_time FROM (
  SELECT contact.id AS contact_id, contact.name AS name, contact_email AS email, contact_phone AS phone,
         {sql_crm_timestamp("modified_time")} AS t,
         row_number() OVER (PARTITION BY contact.id ORDER BY {sql_crm_timestamp("modified_time")} DESC NULLS LAST, id DESC,
                            contact_email DESC NULLS LAST, contact.name DESC NULLS LAST, contact_phone DESC NULLS LAST) AS rn
  FROM crm_deals WHERE contact.id IS NOT NULL) WHERE rn = 1"""
CRM_USERS_SQL = """
SELECT id, tenant, full_name, email, status, role.name AS role_name, profile.name AS profile_name, team,
       CASE WHEN tenant = 'B' THEN site END AS site, modified_time AT TIME ZONE 'UTC' AS modified_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC) AS rn FROM crm_users) WHERE rn = 1"""
PROFILE_LEAD_VALUES_SQL = """
WITH long AS (
  SELECT tenant, 'lead_status' AS "column", lead_status AS value, id, extract_date FROM crm_leads
  UNION ALL SELECT tenant, 'linea_de_negocio', linea_de_negocio, id, extract_date FROM crm_leads
  UNION ALL SELECT tenant, 'lead_source', lead_source, id, extract_date FROM crm_leads
  UNION ALL SELECT tenant, 'motivos_de_perdida', motivos_de_perdida, id, extract_date FROM crm_leads)
SELECT tenant, "column", value, count(*) AS rows, count(DISTINCT id) AS leads, max(extract_date) AS last_extract
FROM long GROUP BY 1, 2, 3"""

AGENT_SITE_BACKFILL_SQL = """
WITH u AS (SELECT * FROM crm_users),
s AS (SELECT id, max(site) AS site FROM u WHERE site IS NOT NULL GROUP BY 1),
w AS (SELECT *, upper(trim(team)) AS tv,
             first_value(upper(trim(team))) OVER (PARTITION BY id ORDER BY extract_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_tv,
             row_number() OVER (PARTITION BY id ORDER BY extract_date) AS rn,
             last_value(upper(trim(team)) IGNORE NULLS) OVER (PARTITION BY id ORDER BY extract_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_tv
      FROM u),
v AS (SELECT id, extract_date, site FROM w
      WHERE rn = 1 OR (first_tv IS NOT NULL AND tv IS NOT NULL AND tv <> prev_tv))
SELECT v.id AS agent_id, v.extract_date AS valid_from, coalesce(s.site, v.site) AS site
FROM v LEFT JOIN s USING (id)
UNION ALL SELECT 'n/a', NULL, NULL"""

ASSIGN_STAGE_KEYS_SQL = f"""
WITH old AS (
  WITH {CRM_CTE.replace("FROM crm_leads)", "FROM crm_leads WHERE extract_date <= DATE '2024-08-31')").replace(
      "FROM crm_deals)", "FROM crm_deals WHERE extract_date <= DATE '2024-08-31')")}
  SELECT DISTINCT stage FROM (SELECT lead_status AS stage FROM leads UNION ALL SELECT stage FROM deals_all)
  WHERE stage IS NOT NULL AND trim(stage) <> ''),
cur AS (
  WITH {CRM_CTE}
  SELECT DISTINCT stage FROM (SELECT lead_status AS stage FROM leads UNION ALL SELECT stage FROM deals_all)
  WHERE stage IS NOT NULL AND trim(stage) <> ''),
existing AS (SELECT stage, CAST(row_number() OVER (ORDER BY stage) AS BIGINT) AS stage_key FROM old
             UNION ALL SELECT 'n/a', -1),
top AS (SELECT max(stage_key) AS m FROM existing),
new AS (SELECT stage FROM cur WHERE stage NOT IN (SELECT stage FROM existing))
SELECT stage, stage_key, 0 AS is_new FROM existing
UNION ALL SELECT stage, CAST((SELECT m FROM top) + row_number() OVER (ORDER BY stage) AS BIGINT), 1 FROM new"""
