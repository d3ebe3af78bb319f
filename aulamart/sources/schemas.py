"""Explicit schemas of the raw extracts.

Reading with a declared schema skips footer-driven inference differences between daily
drops, fixes the types the pipelines rely on, and lets Spark prune every column a job does
not use straight at the Parquet scan.
"""

from __future__ import annotations

_UTM = ", ".join(f"utm_{c} STRING" for c in (
    "source", "medium", "campaign_id", "campaign_name", "ad_id", "adset_id",
    "term", "channel", "type", "strategy", "profile"))

RAW_SCHEMAS: dict[str, str] = {
    "call_log": (
        "id BIGINT, direction STRING, started_at BIGINT, answered_at BIGINT, ended_at BIGINT, "
        "duration BIGINT, raw_digits STRING, country_code_a2 STRING, missed_call_reason STRING, "
        "user STRUCT<id: BIGINT, name: STRING, email: STRING>, note STRING, extract_date DATE"),
    "crm_users": (
        "id STRING, tenant STRING, full_name STRING, email STRING, status STRING, "
        "role STRUCT<id: STRING, name: STRING>, profile STRUCT<id: STRING, name: STRING>, "
        "team STRING, site STRING, modified_time TIMESTAMP, extract_date DATE"),
    "crm_leads": (
        "id STRING, tenant STRING, first_name STRING, last_name STRING, email STRING, mobile STRING, "
        "lead_source STRING, lead_status STRING, motivos_de_perdida STRING, linea_de_negocio STRING, "
        "lead_scoring STRING, residencia STRING, id_producto STRING, created_time STRING, "
        f"modified_time STRING, {_UTM}, "
        "owner STRUCT<id: STRING, name: STRING, email: STRING>, "
        "deal_link STRUCT<id: STRING, name: STRING>, description STRING, extract_date DATE"),
    "crm_deals": (
        "id STRING, tenant STRING, id_lead STRING, deal_name STRING, id_producto STRING, stage STRING, "
        "amount DOUBLE, discount DOUBLE, probability INT, currency STRING, exchange_rate DOUBLE, "
        "closing_date STRING, created_time STRING, modified_time STRING, linea_de_negocio STRING, "
        f"motivo_perdida STRING, {_UTM}, contact STRUCT<id: STRING, name: STRING>, "
        "contact_email STRING, contact_phone STRING, "
        "owner STRUCT<id: STRING, name: STRING, email: STRING>, extract_date DATE"),
    "sis_programs": (
        "enroll_group_id BIGINT, tenant STRING, enroll_group_name STRING, degree_title STRING, "
        "section_title STRING, term_title STRING, school_name STRING, "
        "counters STRUCT<plazas: INT, matriculados: INT>, "
        "metas STRUCT<codigo_programa: STRING, especialidad: STRING, fecha_inicio: STRING, "
        "fecha_fin: STRING, fecha_inicio_reconocimiento_ingresos: STRING, "
        "fecha_fin_reconocimiento_ingresos: STRING, meses_duracion: STRING, "
        "tarifa_matricula: STRING, tarifa_docencia: STRING, sede: STRING, codigo_sede: STRING, "
        "vertical: STRING, tiponegocio: STRING, entidad_legal: STRING, tipo_formacion: STRING>, "
        "updated_at TIMESTAMP"),
    "sis_students": (
        "student_id BIGINT, tenant STRING, student_full_name STRING, student_email STRING, "
        "student_phone STRING, birth_date STRING, pais STRING, ciudad STRING, "
        "student_registration_date STRING, student_active STRING, zoho_id STRING, "
        "updated_at TIMESTAMP, extract_date DATE"),
    "sis_enrollments": (
        "enroll_id BIGINT, tenant STRING, student_id BIGINT, enroll_group_id BIGINT, "
        "enroll_status_id STRING, enroll_status STRING, created_on STRING, "
        "first_activate_enroll STRING, enroll_in STRING, zoho_deal_id STRING, "
        "fees ARRAY<STRUCT<fee_title: STRING, fee_amount: STRING>>, api_data STRING, "
        "updated_at TIMESTAMP, extract_date DATE"),
    "sis_receipts": (
        "receipt_id BIGINT, tenant STRING, enroll_id BIGINT, student_id BIGINT, "
        "receipt_concept STRING, receipt_status STRING, payment_method STRING, invoice_id STRING, "
        "receipt_price DOUBLE, receipt_tax_per DOUBLE, receipt_tax DOUBLE, receipt_total DOUBLE, "
        "emission_date STRING, expiry_date STRING, collection_date STRING, "
        "updated_at TIMESTAMP, extract_date DATE"),
    "legacy_deals": (
        "id BIGINT, brand STRING, amount STRING, status_desc STRING, pipeline_stage_desc STRING, "
        "probability_desc STRING, lost_reason STRING, created STRING, modified STRING, "
        "tags ARRAY<STRING>, custom_fields ARRAY<STRUCT<id: BIGINT, field: STRING, value: STRING>>, "
        "extract_date DATE"),
    "erp_leads": (
        "id BIGINT, name STRING, email_from STRING, sale_amount_total DOUBLE, probability DOUBLE, "
        "create_date STRING, write_date STRING, date_closed STRING, stage_id STRING, user_id STRING, "
        "country_id STRING, lost_reason_id STRING, campaign_id STRING, source_id STRING, "
        "medium_id STRING, team_id STRING, company_id STRING, extract_date DATE"),
    "budget_lines": (
        "fecha STRING, escenario STRING, producto STRING, titulacion STRING, centro STRING, "
        "sede STRING, modalidad STRING, num_leads_netos STRING, num_leads_brutos STRING, "
        "num_matriculas STRING, importe_venta_neta STRING, importe_captacion STRING"),
    "countries": (
        "id BIGINT, nombre STRING, name STRING, nombre_nacionalidad STRING, iso2 STRING, iso3 STRING"),
    "crm_contacts": (
        "id string, tenant string, first_name string, last_name string, email string, phone string, date_of_birth string, "
        "nacionalidad string, residencia string, mailing_city string, mailing_zip string, ultima_linea_de_negocio string, "
        "modified_time string, extract_date date"),
    "crm_campaigns": (
        "id STRING, tenant STRING, campaign_name STRING, type STRING, status STRING, linea_de_negocio STRING, "
        "start_date STRING, end_date STRING, budgeted_cost DOUBLE, actual_cost DOUBLE, expected_revenue DOUBLE, "
        "num_sent BIGINT, owner STRUCT<id: STRING, name: STRING, email: STRING>, modified_time STRING, extract_date DATE"),
    "sis_admissions": (
        "admission_id BIGINT, tenant STRING, student_id BIGINT, enroll_group_id BIGINT, student_full_name STRING, "
        "student_email STRING, comercial STRING, zoho_deal_id STRING, registration_date STRING, total_matricula STRING, "
        "total_docencia STRING, updated_at TIMESTAMP, extract_date DATE"),
    "side_files": (
        "row_id BIGINT, legal_entities STRUCT<code: STRING, legal_entity: STRING, institution: STRING>, "
        "studies STRUCT<study_code: STRING, programme_name: STRING, vertical_code: STRING, vertical: STRING, "
        "legal_entity_code: STRING, legal_entity: STRING, specialty: STRING, training_type_code: STRING, "
        "training_type: STRING, business_type: STRING>, "
        "label_mappings STRUCT<sheet: STRING, label: STRING, canonical: STRING>, "
        "campaign_origins STRUCT<utm_source: STRING, utm_type: STRING, utm_channel: STRING, utm_medium: STRING>, "
        "budget_targets STRUCT<row_no: BIGINT, c1: STRING, c2: STRING, c3: STRING, c4: STRING, c5: STRING, c6: STRING, "
        "c7: STRING, c8: STRING, c9: STRING, c10: STRING>, "
        "legacy_deal_id BIGINT, brand STRING, extract_date DATE, series_id BIGINT, page INT, body STRING"),
}
