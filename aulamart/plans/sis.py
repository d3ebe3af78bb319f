"""Student-information-system loads: programmes, students, enrollments, receipts, admissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.functions.parse import (
    MONEY, cast_lenient, comma_or_point_decimal, date_from_text, european_decimal, mixed_date,
    strict_timestamp,
)
from aulamart.operators.merge import merge, null_safe_changed
from aulamart.operators.nested import expand_json, flatten
from aulamart.operators.windows import pick_per_key
from aulamart.sources.tables import read_raw

ENROLLMENT_FEE_TITLE = "Matrícula"
TUITION_TITLE_S1 = "Docencia"
API_DATA_SCHEMA = "tipo_pago STRING, cod_descuento STRING, nota_media DOUBLE, acceso STRING"


# --- programmes (products) -------------------------------------------------------------

def programs_table(raw: DataFrame) -> DataFrame:
    """One typed row per programme group; groups without a product code are dropped."""
    m = "metas."
    named = raw.filter(F.col("enroll_group_name").isNotNull() & (F.trim("enroll_group_name") != ""))
    enrollment_fee = european_decimal(F.col(m + "tarifa_matricula"), blank=0, percent=False)
    tuition_fee = european_decimal(F.col(m + "tarifa_docencia"), blank=0, percent=False)
    dates = ("iso", "dmy")
    return named.select(
        "enroll_group_id", "tenant",
        F.col("enroll_group_name").alias("product_code"),
        "degree_title",
        F.trim(F.when(F.col("tenant") == "S1", F.col("section_title"))
               .otherwise(F.col("term_title"))).alias("modality"),
        F.col(m + "codigo_programa").alias("programme_code"),
        F.col(m + "especialidad").alias("specialty"),
        F.col(m + "sede").alias("site"),
        F.col(m + "vertical").alias("vertical"),
        F.col(m + "tiponegocio").alias("business_type"),
        F.col(m + "entidad_legal").alias("legal_entity"),
        F.col(m + "tipo_formacion").alias("training_type"),
        date_from_text(F.col(m + "fecha_inicio"), dates).alias("start_date"),
        date_from_text(F.col(m + "fecha_fin"), dates).alias("end_date"),
        date_from_text(F.col(m + "fecha_inicio_reconocimiento_ingresos"), dates).alias("recognition_start"),
        date_from_text(F.col(m + "fecha_fin_reconocimiento_ingresos"), dates).alias("recognition_end"),
        cast_lenient(F.col(m + "meses_duracion"), "int", blank=0).alias("duration_months"),
        enrollment_fee.alias("enrollment_fee"),
        tuition_fee.alias("tuition_fee"),
        (tuition_fee + enrollment_fee).cast(MONEY).alias("total_fee"),
        "updated_at",
    )


def load_sis_programs(spark: SparkSession, root: str) -> DataFrame:
    """Programme groups (products) as one typed row per group id."""
    return programs_table(read_raw(spark, root, "sis_programs"))


# --- enrollments -----------------------------------------------------------------------

def _fee_lines(fees: Column) -> Column:
    """Fee lines with a parsed amount; NULL or unparseable amounts are left out."""
    parsed = F.transform(fees, lambda x: F.struct(x["fee_title"].alias("t"),
                                                  comma_or_point_decimal(x["fee_amount"]).alias("a")))
    return F.filter(parsed, lambda x: x["a"].isNotNull())


def _sum_lines(lines: Column, pred) -> Column:
    chosen = F.filter(lines, pred)
    total = F.aggregate(chosen, F.lit(0).cast("decimal(38,2)"),
                        lambda acc, x: (acc + x["a"]).cast("decimal(38,2)"))
    return F.when(F.size(chosen) > 0, total).cast(MONEY)


def fee_buckets(fees: Column, first_line_tenant: Column | None = None) -> dict[str, Column]:
    """Enrollment fee, tuition, discounts, total and remainder of one enrollment's fee lines.

    Summing rule: fee = positive lines titled exactly 'Matrícula'; tuition = positive lines whose
    title contains 'docencia' in any case; discounts = negative lines; total = all lines. Each
    is NULL when no line qualifies; remainder = total − the three, NULL if any part is NULL.
    Where ``first_line_tenant`` is true, fee and tuition instead take the first line titled
    exactly 'Matrícula' / 'Docencia', 0.00 when there is none.
    """
    lines = _fee_lines(fees)
    fee = _sum_lines(lines, lambda x: (x["t"] == ENROLLMENT_FEE_TITLE) & (x["a"] > 0))
    tuition = _sum_lines(lines, lambda x: F.lower(x["t"]).contains("docencia") & (x["a"] > 0))
    if first_line_tenant is not None:
        first_fee = F.coalesce(F.get(F.filter(lines, lambda x: x["t"] == ENROLLMENT_FEE_TITLE), 0)["a"],
                               F.lit(0).cast(MONEY))
        first_tuition = F.coalesce(F.get(F.filter(lines, lambda x: x["t"] == TUITION_TITLE_S1), 0)["a"],
                                   F.lit(0).cast(MONEY))
        fee = F.when(first_line_tenant, first_fee).otherwise(fee).cast(MONEY)
        tuition = F.when(first_line_tenant, first_tuition).otherwise(tuition).cast(MONEY)
    discounts = _sum_lines(lines, lambda x: x["a"] < 0)
    total = _sum_lines(lines, lambda x: F.lit(True))
    remainder = (total - fee - tuition - discounts).cast(MONEY)
    return {"fee": fee, "tuition": tuition, "discounts": discounts, "total": total, "remainder": remainder}


def current_enrollments_raw(raw: DataFrame) -> DataFrame:
    """Latest raw row per (tenant, enroll_id) by ``updated_at``."""
    return pick_per_key(raw.drop("extract_date"), ["tenant", "enroll_id"], ["updated_at"])


def enrollments_values(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed enrollment rows with their fee buckets (tenant S1 takes first lines)."""
    buckets = fee_buckets(F.col("fees"), first_line_tenant=F.col("tenant") == "S1")
    dt = ("iso_datetime",)
    return rows.select(
        "tenant", "enroll_id", "student_id", "enroll_group_id", "enroll_status_id", "enroll_status",
        date_from_text("created_on", dt).alias("created_on"),
        date_from_text("first_activate_enroll", dt).alias("first_activate"),
        date_from_text("enroll_in", ("iso_datetime", "dmy")).alias("enroll_in"),
        F.col("zoho_deal_id").alias("crm_deal_id"),
        *[v.alias(k) for k, v in buckets.items()],
        "updated_at", *carry,
    )


def enrollments_table(raw: DataFrame) -> DataFrame:
    """One row per enrollment: latest version, fee buckets and typed dates."""
    return enrollments_values(current_enrollments_raw(raw))


def load_sis_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments of both tenants, one row each, with fee, tuition, discount and total amounts."""
    return enrollments_table(read_raw(spark, root, "sis_enrollments"))


def fee_bucket_sums(spark: SparkSession, root: str) -> DataFrame:
    """Each current enrollment's fee lines summed into fee, tuition, discount, total, remainder."""
    current = current_enrollments_raw(read_raw(spark, root, "sis_enrollments"))
    buckets = fee_buckets(F.col("fees"))
    return current.select("tenant", "enroll_id", *[v.alias(k) for k, v in buckets.items()])


def flatten_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Every raw enrollment row flattened to one row per fee line (enrollments without fees kept)."""
    return flatten(read_raw(spark, root, "sis_enrollments"))


def expand_api_data(spark: SparkSession, root: str) -> DataFrame:
    """Tenant S2 enrollment metadata JSON as typed ``api_`` columns (malformed JSON → NULLs)."""
    current = current_enrollments_raw(read_raw(spark, root, "sis_enrollments")).filter(F.col("tenant") == "S2")
    return expand_json(current.select("enroll_id", "api_data"), "api_data", API_DATA_SCHEMA, "api_")


ENROLLMENT_TRACKED = ["student_id", "enroll_group_id", "enroll_status_id", "enroll_status", "created_on",
                      "first_activate", "enroll_in", "crm_deal_id", "fee", "tuition", "discounts", "total"]


def merge_enrollments(target: DataFrame, batch: DataFrame, as_of: Column) -> DataFrame:
    """Change-only upsert of one enrollment extract into the enrollments table.

    ``target`` carries ``created_stamp``/``updated_stamp``; a stored key is replaced only when
    a tracked column differs (NULL-safely), and then only its updated stamp moves.
    """
    src = batch.withColumn("created_stamp", as_of).withColumn("updated_stamp", as_of)
    return merge(target, src, ["tenant", "enroll_id"], update_when=null_safe_changed(ENROLLMENT_TRACKED),
                 created_col="created_stamp", updated_col="updated_stamp", as_of=as_of)


def enrollment_change_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Final state of replaying every enrollment extract, in date order, as change-only upserts.

    Each extract is first reduced to one row per key (its latest ``updated_at``). Replaying
    day by day is equivalent to comparing each extract's row of a key with that key's row in
    the previous extract that carried it: the stored row always equals the last row applied,
    so a replacement happens exactly where consecutive versions differ (even if the incoming
    row is older). That turns one merge per day into one window pass per key.
    """
    return change_stamps_table(read_raw(spark, root, "sis_enrollments"))


def change_stamps_table(raw: DataFrame) -> DataFrame:
    """Final state of the change-only replay of the enrollment extracts in ``raw``."""
    per_extract = pick_per_key(raw, ["tenant", "enroll_id", "extract_date"], ["updated_at"])
    typed = enrollments_values(per_extract, carry=("extract_date",))
    w = Window.partitionBy("tenant", "enroll_id").orderBy("extract_date")
    changed = None
    for c in ENROLLMENT_TRACKED:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = d if changed is None else changed | d
    flagged = typed.withColumn("_change", (F.row_number().over(w) == 1) | changed)
    return flagged.groupBy("tenant", "enroll_id").agg(
        F.max_by(F.struct("enroll_status", "fee", "tuition", "total"), "extract_date").alias("_s"),
        F.min("extract_date").alias("created_stamp"),
        F.max(F.when(F.col("_change"), F.col("extract_date"))).alias("updated_stamp"),
        F.count_if("_change").cast("int").alias("changes"),
    ).select("tenant", "enroll_id", "_s.enroll_status", "_s.fee", "_s.tuition", "_s.total",
             "created_stamp", "updated_stamp", "changes")


# --- students --------------------------------------------------------------------------

def students_table(raw: DataFrame) -> DataFrame:
    """One row per (tenant, student_id): latest version, parsed birth and registration dates."""
    return student_values(pick_per_key(raw.drop("extract_date"), ["tenant", "student_id"], ["updated_at"]))


def student_values(rows: DataFrame) -> DataFrame:
    """Typed columns of student rows."""
    return rows.select(
        "tenant", "student_id",
        F.col("student_full_name").alias("full_name"),
        F.col("student_email").alias("email"),
        F.col("student_phone").alias("phone"),
        mixed_date("birth_date").alias("birth_date"),
        F.col("pais").alias("country"),
        F.col("ciudad").alias("city"),
        strict_timestamp("student_registration_date").alias("registration_date"),
        F.when(F.col("student_active") == "1", True).when(F.col("student_active") == "0", False).alias("active"),
        F.col("zoho_id").alias("crm_lead_id"),
        "updated_at",
    )


def load_sis_students(spark: SparkSession, root: str) -> DataFrame:
    """Current students of both tenants with parsed birth dates."""
    return students_table(read_raw(spark, root, "sis_students"))


def insert_missing_students(spark: SparkSession, root: str) -> DataFrame:
    """Final state of insert-only loads of every student extract, in date order.

    A key is stored from the first extract that carries it (its earliest ``updated_at`` row
    there) and never updated, so the replay is a single earliest-row pick per key.
    """
    raw = read_raw(spark, root, "sis_students")
    first = pick_per_key(raw.select("tenant", "student_id", "student_full_name", "student_email",
                                    "updated_at", "extract_date"),
                         ["tenant", "student_id"], ["extract_date", "updated_at"], latest=False)
    return first.select("tenant", "student_id", F.col("student_full_name").alias("full_name"),
                        F.col("student_email").alias("email"), "updated_at",
                        F.col("extract_date").alias("first_extract"))


# --- receipts --------------------------------------------------------------------------

def _money(c: str) -> Column:
    return F.round(F.col(c).cast("decimal(38,10)"), 2).cast(MONEY)


def _tenant_date(c: str) -> Column:
    return (F.when(F.col("tenant") == "S1", date_from_text(c, ("iso_datetime",)))
            .when(F.col("tenant") == "S2", date_from_text(c, ("dmy",))))


def receipts_table(raw: DataFrame) -> DataFrame:
    """One typed row per (tenant, receipt_id): latest version by ``updated_at``."""
    return receipt_values(pick_per_key(raw.drop("extract_date"), ["tenant", "receipt_id"], ["updated_at"]))


def receipt_values(rows: DataFrame) -> DataFrame:
    """Typed columns of receipt rows."""
    return rows.select(
        "tenant", "receipt_id", "enroll_id", "student_id",
        F.col("receipt_concept").alias("concept"), F.col("receipt_status").alias("status"),
        "payment_method", "invoice_id",
        _money("receipt_price").alias("price"), _money("receipt_tax_per").alias("tax_rate"),
        _money("receipt_tax").alias("tax"), _money("receipt_total").alias("total"),
        _tenant_date("emission_date").alias("emission_date"),
        _tenant_date("expiry_date").alias("expiry_date"),
        _tenant_date("collection_date").alias("collection_date"),
        "updated_at",
    )


def load_sis_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts of both tenants, one typed row each."""
    return receipts_table(read_raw(spark, root, "sis_receipts"))


def duplicate_receipt_keys(spark: SparkSession, root: str) -> DataFrame:
    """Receipt keys delivered more than once: rows, distinct versions and exact copies."""
    raw = read_raw(spark, root, "sis_receipts")
    whole = F.md5(F.to_json(F.struct(*[F.col(c) for c in raw.columns])))
    return (raw.groupBy("tenant", "receipt_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("updated_at").alias("versions"),
                 F.countDistinct(whole).alias("_distinct"))
            .filter(F.col("rows") > 1)
            .select("tenant", "receipt_id", "rows", "versions",
                    (F.col("rows") - F.col("_distinct")).alias("exact_copies")))


# --- admissions ------------------------------------------------------------------------

def admissions_table(raw: DataFrame) -> DataFrame:
    """One typed row per admission id: latest version by ``updated_at``."""
    return admission_values(pick_per_key(raw.drop("extract_date"), ["admission_id"], ["updated_at"]))


def admission_values(rows: DataFrame) -> DataFrame:
    """Typed columns of admission rows."""
    return rows.select(
        "admission_id", "tenant", "student_id", "enroll_group_id", "student_full_name", "student_email",
        F.trim("comercial").alias("agent_name"), F.col("zoho_deal_id").alias("crm_deal_id"),
        _tenant_date("registration_date").alias("registration_date"),
        european_decimal("total_matricula", percent=False).alias("enrollment_fee"),
        european_decimal("total_docencia", percent=False).alias("tuition_fee"), "updated_at")


def load_sis_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Current admissions of both tenants, one typed row each."""
    return admissions_table(read_raw(spark, root, "sis_admissions"))


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

def sql_european_decimal(x: str, blank: str = "NULL") -> str:
    """SQL: European or plain amount text to DECIMAL(18,2); blank gives ``blank``."""
    t = f"trim({x})"
    n = f"(CASE WHEN {t} LIKE '%,%' THEN replace(replace({t}, '.', ''), ',', '.') ELSE {t} END)"
    return (f"(CASE WHEN {t} = '' THEN CAST({blank} AS DECIMAL(18,2)) "
            f"WHEN regexp_full_match({n}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(round(CAST({n} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)")


def _sql_date(x: str, shapes: tuple[str, ...]) -> str:
    """SQL: date text in the given shapes (iso, dmy, iso_datetime) to DATE; else NULL."""
    t = f"trim({x})"
    arms = []
    for s in shapes:
        if s == "iso":
            arms.append(f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)")
        elif s == "dmy":
            arms.append(f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)")
        elif s == "iso_datetime":
            arms.append(f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE)")
    return "(CASE " + " ".join(arms) + " END)"


PROGRAMS_CTE = f"""
programs AS (
  SELECT enroll_group_id, tenant, enroll_group_name AS product_code, degree_title,
         trim(CASE WHEN tenant = 'S1' THEN section_title ELSE term_title END) AS modality,
         metas.codigo_programa AS programme_code, metas.especialidad AS specialty, metas.sede AS site,
         metas.vertical AS vertical, metas.tiponegocio AS business_type, metas.entidad_legal AS legal_entity,
         metas.tipo_formacion AS training_type,
         {_sql_date("metas.fecha_inicio", ("iso", "dmy"))} AS start_date,
         {_sql_date("metas.fecha_fin", ("iso", "dmy"))} AS end_date,
         {_sql_date("metas.fecha_inicio_reconocimiento_ingresos", ("iso", "dmy"))} AS recognition_start,
         {_sql_date("metas.fecha_fin_reconocimiento_ingresos", ("iso", "dmy"))} AS recognition_end,
         CASE WHEN trim(metas.meses_duracion) = '' THEN 0
              WHEN regexp_full_match(trim(metas.meses_duracion), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trunc(CAST(trim(metas.meses_duracion) AS DECIMAL(38,10))) AS INTEGER) END AS duration_months,
         {sql_european_decimal("metas.tarifa_matricula", "0")} AS enrollment_fee,
         {sql_european_decimal("metas.tarifa_docencia", "0")} AS tuition_fee,
         CAST({sql_european_decimal("metas.tarifa_docencia", "0")} + {sql_european_decimal("metas.tarifa_matricula", "0")}
              AS DECIMAL(18,2)) AS total_fee,
         updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM sis_programs WHERE enroll_group_name IS NOT NULL AND trim(enroll_group_name) <> '')"""

PROGRAMS_SQL = f"WITH {PROGRAMS_CTE} SELECT * FROM programs"

_AMT = ("CASE WHEN regexp_full_match(replace(trim(x.fee_amount), ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?') "
        "THEN CAST(round(CAST(replace(trim(x.fee_amount), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END")


def _sql_sum(pred: str) -> str:
    return (f"CASE WHEN len(list_filter(lines, lambda y: {pred})) > 0 THEN CAST(list_sum(list_transform("
            f"list_filter(lines, lambda y: {pred}), lambda y: y.a)) AS DECIMAL(18,2)) END")


ENROLLMENTS_CTE = f"""
enr_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, enroll_id ORDER BY updated_at DESC) AS rn
                 FROM sis_enrollments) WHERE rn = 1),
enr_lines AS (
  SELECT *, list_filter(list_transform(coalesce(fees, []), lambda x: {{'t': x.fee_title, 'a': {_AMT}}}),
                        lambda x: x.a IS NOT NULL) AS lines
  FROM enr_latest),
enr_buckets AS (
  SELECT *,
    {_sql_sum("y.t = 'Matrícula' AND y.a > 0")} AS fee_sum,
    {_sql_sum("contains(lower(y.t), 'docencia') AND y.a > 0")} AS tuition_sum,
    coalesce(list_filter(lines, lambda y: y.t = 'Matrícula')[1].a, CAST(0 AS DECIMAL(18,2))) AS fee_first,
    coalesce(list_filter(lines, lambda y: y.t = 'Docencia')[1].a, CAST(0 AS DECIMAL(18,2))) AS tuition_first,
    {_sql_sum("y.a < 0")} AS discounts,
    {_sql_sum("true")} AS total
  FROM enr_lines),
enrollments AS (
  SELECT tenant, enroll_id, student_id, enroll_group_id, enroll_status_id, enroll_status,
         {_sql_date("created_on", ("iso_datetime",))} AS created_on,
         {_sql_date("first_activate_enroll", ("iso_datetime",))} AS first_activate,
         {_sql_date("enroll_in", ("iso_datetime", "dmy"))} AS enroll_in,
         zoho_deal_id AS crm_deal_id,
         CASE WHEN tenant = 'S1' THEN fee_first ELSE fee_sum END AS fee,
         CASE WHEN tenant = 'S1' THEN tuition_first ELSE tuition_sum END AS tuition,
         discounts, total,
         CAST(total - (CASE WHEN tenant = 'S1' THEN fee_first ELSE fee_sum END)
              - (CASE WHEN tenant = 'S1' THEN tuition_first ELSE tuition_sum END) - discounts AS DECIMAL(18,2)) AS remainder,
         updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM enr_buckets)"""

ENROLLMENTS_SQL = f"WITH {ENROLLMENTS_CTE} SELECT * FROM enrollments"

FEE_BUCKET_SUMS_SQL = f"""WITH {ENROLLMENTS_CTE}
SELECT tenant, enroll_id, fee_sum AS fee, tuition_sum AS tuition, discounts, total,
       CAST(total - fee_sum - tuition_sum - discounts AS DECIMAL(18,2)) AS remainder
FROM enr_buckets"""

STUDENTS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, student_id ORDER BY updated_at DESC) AS rn
                          FROM sis_students) WHERE rn = 1),
p AS (SELECT *, trim(birth_date) AS b FROM s)
SELECT tenant, student_id, student_full_name AS full_name, student_email AS email, student_phone AS phone,
       CASE WHEN regexp_full_match(b, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(b, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?')
            THEN CAST(try_strptime(substr(b, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
       pais AS country, ciudad AS city,
       CASE WHEN regexp_full_match(student_registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(student_registration_date, '%Y-%m-%d %H:%M:%S') END AS registration_date,
       CASE student_active WHEN '1' THEN true WHEN '0' THEN false END AS active,
       zoho_id AS crm_lead_id, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM p"""


def _sql_tenant_date(x: str) -> str:
    return (f"(CASE WHEN tenant = 'S1' THEN {_sql_date(x, ('iso_datetime',))} "
            f"WHEN tenant = 'S2' THEN {_sql_date(x, ('dmy',))} END)")


RECEIPTS_CTE = f"""
rec_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, receipt_id ORDER BY updated_at DESC) AS rn
                 FROM sis_receipts) WHERE rn = 1),
receipts AS (
  SELECT tenant, receipt_id, enroll_id, student_id, receipt_concept AS concept, receipt_status AS status,
         payment_method, invoice_id,
         CAST(receipt_price AS DECIMAL(18,2)) AS price, CAST(receipt_tax_per AS DECIMAL(18,2)) AS tax_rate,
         CAST(receipt_tax AS DECIMAL(18,2)) AS tax, CAST(receipt_total AS DECIMAL(18,2)) AS total,
         {_sql_tenant_date("emission_date")} AS emission_date, {_sql_tenant_date("expiry_date")} AS expiry_date,
         {_sql_tenant_date("collection_date")} AS collection_date, updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM rec_latest)"""

RECEIPTS_SQL = f"WITH {RECEIPTS_CTE} SELECT * FROM receipts"

INSERT_MISSING_STUDENTS_SQL = """
SELECT tenant, student_id, student_full_name AS full_name, student_email AS email,
       updated_at AT TIME ZONE 'UTC' AS updated_at, extract_date AS first_extract
FROM (SELECT *, row_number() OVER (PARTITION BY tenant, student_id ORDER BY extract_date, updated_at,
             student_full_name, student_email) AS rn FROM sis_students) WHERE rn = 1"""

DUPLICATE_RECEIPT_KEYS_SQL = """
WITH c AS (SELECT tenant, receipt_id, count(*) AS n, count(DISTINCT updated_at) AS versions FROM sis_receipts GROUP BY 1, 2),
d AS (SELECT tenant, receipt_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sis_receipts) GROUP BY 1, 2)
SELECT c.tenant, c.receipt_id, c.n AS rows, c.versions, c.n - d.distinct_rows AS exact_copies
FROM c JOIN d USING (tenant, receipt_id) WHERE c.n > 1"""

FLATTEN_ENROLLMENTS_SQL = """
WITH t AS (SELECT *, CASE WHEN len(fees) > 0 THEN fees
                          ELSE [CAST(NULL AS STRUCT(fee_title VARCHAR, fee_amount VARCHAR))] END AS f2
           FROM sis_enrollments),
u AS (SELECT *, unnest(f2) AS fee FROM t)
SELECT enroll_id, tenant, student_id, enroll_group_id, enroll_status_id, enroll_status, created_on,
       first_activate_enroll, enroll_in, zoho_deal_id, fee.fee_title AS fees_fee_title, fee.fee_amount AS fees_fee_amount,
       api_data, updated_at AT TIME ZONE 'UTC' AS updated_at, extract_date FROM u"""

EXPAND_API_DATA_SQL = f"""WITH {ENROLLMENTS_CTE},
s2 AS (SELECT enroll_id, api_data FROM enr_latest WHERE tenant = 'S2'),
j AS (SELECT enroll_id, CASE WHEN json_valid(api_data) THEN api_data END AS j FROM s2)
SELECT enroll_id, json_extract_string(j, '$.tipo_pago') AS api_tipo_pago,
       json_extract_string(j, '$.cod_descuento') AS api_cod_descuento,
       CAST(json_extract(j, '$.nota_media') AS DOUBLE) AS api_nota_media,
       json_extract_string(j, '$.acceso') AS api_acceso FROM j"""

_TRACKED_SQL = ", ".join(ENROLLMENT_TRACKED)

ENROLLMENT_CHANGE_STAMPS_SQL = f"""
WITH per_extract AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, enroll_id, extract_date ORDER BY updated_at DESC) AS rk
                 FROM sis_enrollments) WHERE rk = 1),
{ENROLLMENTS_CTE.replace("FROM sis_enrollments) WHERE rn = 1", "FROM per_extract) WHERE rn >= 1").replace(
    "PARTITION BY tenant, enroll_id ORDER BY updated_at DESC", "PARTITION BY tenant, enroll_id, extract_date ORDER BY updated_at DESC").replace(
    "updated_at AT TIME ZONE 'UTC' AS updated_at", "updated_at AT TIME ZONE 'UTC' AS updated_at, extract_date")},
v AS (SELECT *, ({_TRACKED_SQL}) AS tracked FROM enrollments),
c AS (SELECT *, row_number() OVER w = 1 OR (tracked IS DISTINCT FROM lag(tracked) OVER w) AS changed
      FROM v WINDOW w AS (PARTITION BY tenant, enroll_id ORDER BY extract_date))
SELECT tenant, enroll_id, s.st AS enroll_status, s.fee, s.tuition, s.total, created_stamp, updated_stamp, changes FROM (
  SELECT tenant, enroll_id,
         arg_max({{'st': enroll_status, 'fee': fee, 'tuition': tuition, 'total': total}}, extract_date) AS s,
         min(extract_date) AS created_stamp, max(extract_date) FILTER (WHERE changed) AS updated_stamp,
         CAST(count(*) FILTER (WHERE changed) AS INTEGER) AS changes
  FROM c GROUP BY 1, 2)"""
