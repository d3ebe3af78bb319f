"""The sales fact on hand-written rows, and its members against those of the dimension jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from aulamart.plans import crm, sales


def test_keys_and_measures_of_made_up_pairs(spark):
    # made-up leads and deals: lead 1 became deal 10, lead 2 is open, deal 11 has no lead
    leads = spark.sql("""select id, 'A' tenant, '' last_name, mail email, '600' mobile, status lead_status, '' loss_reason, 'Idiomas' business_line,
        score lead_scoring, 'España' residence, code product_code, timestamp'2024-01-02' created_time, timestamp'2024-01-03' modified_time, 'u1' owner_id,
        '' deal_id, src utm_source, '' utm_campaign_id, '' utm_campaign_name
        from values ('1', 'l1@x.example', 'Nuevo', '7', '', 'Google'), ('2', 'l2@x.example', 'Cita', 'x', '2425-ENC-IDI07-18P-MAD', 'GOOGLE')
        as t(id, mail, status, score, code, src)""")
    deals = spark.sql("""select id, 'A' tenant, lead lead_id, '2324-ENA-IDI01-18O-ONL' product_code, stage, amount, discount, 50 probability,
        2.0D exchange_rate, date'2024-05-01' closing_date, timestamp'2024-02-02' created_time, timestamp'2024-02-03' modified_time, 'Idiomas' business_line,
        reason loss_reason, 'c1' contact_id, 'u9' owner_id, 'bing' utm_source, '' utm_campaign_id, '' utm_campaign_name
        from values ('10', '1', 'Matriculado', -100.0D, 10.0D, ''), ('11', '', 'Perdido', 0.0D, 0.0D, 'Caro') as t(id, lead, stage, amount, discount, reason)""")
    for u in set(crm.UTM_FIELDS) - {"source", "campaign_id", "campaign_name"}:
        leads, deals = leads.withColumn(f"utm_{u}", F.lit("")), deals.withColumn(f"utm_{u}", F.lit(""))
    names = spark.createDataFrame(
        [("stage_dim", "Matriculado", 3), ("stage_dim", "Cita", 1), ("sale_status_dim", "GANADA", 2), ("sale_status_dim", "PERDIDA", 5), ("loss_reason_dim", "Caro", 4),
         ("utm_source", "GOOGLE", 8), ("org_institution", "Idiomas", 6)], "dimension string, name string, key long")
    products = spark.createDataFrame([("2324-ENA-IDI01-18O-ONL", 77, *range(21, 29))], ["product_code", "enroll_group_id", *sales.PRODUCT_KEYS])
    contacts = spark.sql("select 'c1' contact_id, 'c@x.example' email, '611' phone")
    fact = sales.sales_fact_table(crm.lead_deal_wide(leads, deals), contacts, spark.sql("select 'u1' id"), products,
                                  spark.sql("select 34L id, 'España' nombre"), names)
    got = {(r.lead_id, r.deal_id): r for r in fact.collect()}
    assert set(got) == {("1", "10"), ("2", None), (None, "11")}
    won, lead, lost = got["1", "10"], got["2", None], got[None, "11"]
    assert (won.net_amount, won.discount_amount, won.gross_amount, won.probability, won.exchange_rate) == (100.0, 10.0, 110.0, 0.5, 2.0)
    assert (lead.net_amount, lead.gross_amount, lead.probability, lead.exchange_rate) == (0.0, 0.0, 0.0, 0.0)
    assert [(r.stage_key, r.status_key, r.loss_reason_key, r.utm_source_key) for r in (won, lead, lost)] == [(3, 2, -1, -1), (1, -1, -1, 8), (-1, 5, 4, -1)]
    assert [(r.product_key, r.institution_key, r.enroll_group_id) for r in (won, lead, lost)] == [(21, 28, 77), (-1, 6, -1), (21, 28, 77)]
    assert [(r.agent_id, r.country_id, r.email, r.score) for r in (won, lead, lost)] == [
        ("-1", 34, "c@x.example", 7), ("u1", 34, "l2@x.example", 0), ("-1", -1, "c@x.example", 0)]
    assert (str(won.created_date), str(lost.created_date), won.is_new_enrollment, lost.is_new_enrollment) == ("2024-01-02", "2024-02-02", 1, 0)


def test_one_row_per_pair_and_stored_keys_stay(spark, sf0001):
    stored = spark.sql("""select 'stage_dim' dimension, 'Perdido' member, 900L member_key, date'2024-01-01' created_stamp, date'2024-01-01' updated_stamp""")
    fact = sales.sales_fact(spark, sf0001, stored).select("lead_id", "deal_id", "stage", "stage_key", "utm_source_key").collect()
    pairs = crm.lead_deal_table(spark, sf0001).select("lead_id", "deal_id").collect()
    assert Counter((r.lead_id, r.deal_id) for r in fact) == Counter(map(tuple, pairs))
    keys = {r.stage: r.stage_key for r in fact if r.stage}
    others = sorted(s for s in keys if s != "Perdido")
    assert keys.pop("Perdido") == 900 and sorted(keys, key=keys.get) == others and min(keys.values()) > 900


def test_pairs_without_a_contact_are_spread(spark):
    pairs = spark.createDataFrame([(None, "1", None), (None, "2", None), (None, None, "3"), ("7", "4", "5")], "contact_id string, lead_id string, deal_id string")
    keys = [row[0] for row in pairs.select(sales.contact_key()).collect()]
    assert None not in keys and len(set(keys)) == 4 and keys[3] == "7"
