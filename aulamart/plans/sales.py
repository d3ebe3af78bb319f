"""The CRM sales fact: one row per lead/deal pair with keys, amounts, flags and segments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.functions.parse import utc_date
from aulamart.operators.dimensions import UNKNOWN, store_members
from aulamart.operators.joins import lookup, segment
from aulamart.plans import catalog
from aulamart.plans.crm import (
    UTM_FIELDS, contacts_table, deals_table, lead_deal_wide, leads_table, stage_group_columns, users_table, with_kpis,
)
from aulamart.plans.sis import programs_table
from aulamart.session import cut_lineage
from aulamart.sources.tables import read_raw

# The fact's key columns, each with its dimension and the label that names the member: those of a pair itself …
PAIR_KEYS = {"stage_key": ("stage_dim", "stage"), "status_key": ("sale_status_dim", "status"), "loss_reason_key": ("loss_reason_dim", "loss_reason"),
             **{f"utm_{u}_key": (f"utm_{u}", f"utm_{u}") for u in UTM_FIELDS}}
# … and those that its product code leads to.
PRODUCT_KEYS = {"product_key": ("product_dim", "product"), "programme_key": ("programme_dim", "programme"), "site_key": ("site_dim", "site"),
                "modality_key": ("modality_dim", "modality"), "training_type_key": ("training_type_dim", "training_type"),
                "vertical_key": ("vertical_dim", "vertical"), "business_type_key": ("business_type_dim", "business_type"),
                "product_institution_key": ("org_institution", "institution")}


def _labels(df: DataFrame, **columns: str) -> DataFrame:
    """(dimension, member) rows of ``columns``, which map a dimension to the column with its members."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member")) for d, c in columns.items()])))


def sales_members(spark: SparkSession, root: str, leads: DataFrame, deals: DataFrame) -> DataFrame:
    """All (dimension, member) that the fact may refer to, but for the statuses and loss reasons of its pairs."""
    found = [
        _labels(leads, stage_dim="lead_status"), _labels(deals, stage_dim="stage", **{f"utm_{u}": f"utm_{u}" for u in UTM_FIELDS}),
        _labels(catalog.product_dim(spark, root), product_dim="product_code"), _labels(catalog.programme_dim(spark, root), programme_dim="programme_code"),
        _labels(catalog.site_dim(spark, root), site_dim="site"), _labels(catalog.modality_dim(spark, root), modality_dim="modality"),
        _labels(catalog.training_type_dim(spark, root), training_type_dim="training_type"), _labels(catalog.vertical_dim(spark, root), vertical_dim="vertical"),
        _labels(catalog.business_type_dim(spark, root), business_type_dim="business_type"),
        _labels(catalog.organisation_dims(spark, root).filter("dimension = 'institution'"), org_institution="member")]
    return reduce(DataFrame.unionByName, found).distinct()


def sales_member_keys(members: DataFrame, stored: DataFrame | None = None, as_of: Column | None = None) -> DataFrame:
    """Members under lasting keys: those in ``stored`` keep theirs, new ones are numbered after them; blank ones have none."""
    members = members.filter(F.trim("member") != "").distinct()
    if stored is not None:
        stored = stored.select("dimension", "member", "member_key", "created_stamp", "updated_stamp", F.col("member").alias("label"))
    return store_members(members.withColumn("label", F.col("member")), stored, F.current_date() if as_of is None else as_of)


def keys_by_name(keys: DataFrame) -> DataFrame:
    """(dimension, name, key) to look members up by; UTM values in capitals, as leads and deals spell them differently."""
    name = F.when(F.col("dimension").startswith("utm_"), F.upper("member")).otherwise(F.col("member"))
    return keys.groupBy("dimension", name.alias("name")).agg(F.min_by("member_key", "member").alias("key"))


def with_keys(df: DataFrame, names: DataFrame, keys: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with one key column per entry of ``keys``; −1 where the label is no member."""
    for column, (dimension, label) in keys.items():
        text = F.upper(label) if dimension.startswith("utm_") else F.col(label)
        own = names.filter(F.col("dimension") == dimension).select(F.col("name").alias("_name"), F.col("key").alias(column))
        df = df.join(own, text == F.col("_name"), "left").drop("_name").withColumn(column, F.coalesce(column, F.lit(-1)))
    return df


def product_labels(spark: SparkSession, root: str, codes: DataFrame) -> DataFrame:
    """What each ``product_code`` leads to in the catalogue.

    Programme, modality and site come from the segments of the code, so codes that are no product have
    them too. The institution is that of the product's legal entity.
    """
    code, organisations = F.col("product_code"), catalog.organisation_dims(spark, root)
    k = lookup(codes, catalog.product_dim(spark, root), code, "product_code",
               {"product": "product_code", "vertical": "vertical", "business_type": "business_type", "legal_entity": "legal_entity"})
    k = lookup(k, programs_table(read_raw(spark, root, "sis_programs")), code, "product_code", {"enroll_group_id": "enroll_group_id"})
    k = lookup(k, catalog.programme_dim(spark, root), F.upper(segment(code, 10, 5)), "programme_code",
               {"programme": "programme_code", "training_type": F.upper(F.trim("training_type"))})
    k = lookup(k, catalog.modality_dim(spark, root).filter(F.col("modality") != UNKNOWN), segment(code, 18, 1), "initial", {"modality": "modality"})
    k = lookup(k, catalog.site_dim(spark, root), segment(code, 20, 3), "site_code", {"site": "site"})
    return lookup(k, organisations.filter("dimension = 'legal_entity'"), F.upper(F.trim("legal_entity")), F.upper("member"), {"institution": "parent"})


def contact_key() -> Column:
    """By what a pair finds its contact. Most pairs have none; they match nothing, and are spread by their own ids."""
    return F.coalesce("contact_id", F.concat(F.lit("lead "), "lead_id"), F.concat(F.lit("deal "), "deal_id"))


def sales_fact_table(wide: DataFrame, contacts: DataFrame, agents: DataFrame, products: DataFrame, countries: DataFrame,
                     names: DataFrame) -> DataFrame:
    """Sales fact from the lead/deal pairs and their lookups.

    With a deal: net = |amount|, discount = |discount|, gross = net + discount, probability ÷ 100;
    each is 0 when an input is NULL, and all are 0 for lead-only rows. Creation date and score
    come from the lead when there is one; a deal-only row takes the deal's date and score 0.
    Email and phone come from the lead for lead-only rows, otherwise from the deal's contact.
    Every lookup misses to −1 ('-1' for text keys). ``products`` holds the keys of each product code,
    ``names`` those of :func:`keys_by_name`. Without a product's institution, the one named like the
    business line counts.
    """
    k = with_kpis(wide)
    k = lookup(k, contacts, contact_key(), "contact_id", {"contact_email": "email", "contact_phone": "phone"})
    k = lookup(k, agents, "owner_id", "id", {"agent_id": "id"}, {"agent_id": "-1"})
    k = lookup(k, countries, "lead_residence", "nombre", {"country_id": "id"}, {"country_id": -1}, prefer=["id"])
    k = with_keys(k, names, PAIR_KEYS | {"line_institution_key": ("org_institution", "business_line")})
    k = k.join(products.withColumnRenamed("product_code", "_code"), F.col("product_code") == F.col("_code"), "left")
    k = k.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("enroll_group_id", *PRODUCT_KEYS)})
    k = k.withColumns(stage_group_columns(F.col("stage")))
    has_deal = F.col("deal_id").isNotNull()

    def measure(expr):
        return F.when(has_deal, F.coalesce(expr, F.lit(0.0))).otherwise(F.lit(0.0))

    net = measure(F.abs("amount"))
    discount = measure(F.abs("discount"))
    code = F.col("product_code")
    lead_only = F.col("record_type") == 1
    institution = F.when(F.col("product_institution_key") != -1, F.col("product_institution_key")).otherwise(F.col("line_institution_key"))
    return k.select(
        "tenant", "lead_id", "deal_id", "record_type", "stage", "stage_group", "sort_order", "status", "agent_id",
        "enroll_group_id",
        "country_id", "business_line", "utm_campaign_id",
        segment(code, 10, 5).alias("programme_code"), segment(code, 18, 1).alias("modality_initial"),
        segment(code, 20, 3).alias("site_code"),
        F.coalesce(utc_date("lead_created"), utc_date("deal_created")).alias("created_date"),
        F.when(F.col("lead_id").isNotNull(), F.coalesce(F.col("lead_scoring").try_cast("int"), F.lit(0)))
         .otherwise(F.lit(0)).alias("score"),
        F.when(lead_only, F.col("lead_email")).otherwise(F.col("contact_email")).alias("email"),
        F.when(lead_only, F.col("lead_mobile")).otherwise(F.col("contact_phone")).alias("phone"),
        net.alias("net_amount"), discount.alias("discount_amount"), (net + discount).alias("gross_amount"),
        measure(F.col("probability") / 100.0).alias("probability"),
        F.when(has_deal, F.coalesce(F.col("exchange_rate"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("exchange_rate"),
        "is_new_enrollment", "is_gross", "is_net", "closing_date", "modified",
        *PAIR_KEYS, *[c for c in PRODUCT_KEYS if c != "product_institution_key"], institution.alias("institution_key"))


def sales_fact(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """CRM sales fact of both tenants.

    ``stored`` are the members of stored dimensions with their keys; members not among them are numbered
    after them. Without it all are numbered as the first load of the dimensions does.
    """
    raw_leads, raw_deals = read_raw(spark, root, "crm_leads"), read_raw(spark, root, "crm_deals")
    leads, deals = leads_table(raw_leads), deals_table(raw_deals, all_utm=True)
    codes = raw_leads.select(F.col("id_producto").alias("product_code")).unionByName(raw_deals.select(F.col("id_producto").alias("product_code")))
    codes = codes.filter(F.trim("product_code") != "").distinct()
    with ThreadPoolExecutor() as pool:         # the small jobs run beside the large one
        pairs = pool.submit(lambda: cut_lineage(lead_deal_wide(leads, deals), "sales-pairs"))
        members = pool.submit(lambda: cut_lineage(sales_members(spark, root, leads, deals), "sales-members"))
        labels = pool.submit(lambda: cut_lineage(product_labels(spark, root, codes), "sales-products"))
        pairs, members, labels = (job.result() for job in (pairs, members, labels))
    members = members.unionByName(_labels(pairs, sale_status_dim="status", loss_reason_dim="loss_reason"))
    names = cut_lineage(keys_by_name(sales_member_keys(cut_lineage(members.distinct(), "sales-members"), stored)), "sales-keys")
    products = with_keys(labels, names, PRODUCT_KEYS).select("product_code", "enroll_group_id", *PRODUCT_KEYS)
    return sales_fact_table(pairs, contacts_table(raw_deals), users_table(read_raw(spark, root, "crm_users")), products, read_raw(spark, root, "countries"), names)
