"""Product-catalogue and student dimensions, status dimensions and code segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.functions.parse import clean_text, initials
from aulamart.operators.dimensions import UNKNOWN, date_dimension as calendar, distinct_members, ensure_unknown
from aulamart.operators.joins import segment, unique_lookup
from aulamart.operators.windows import pick_per_key
from aulamart.plans.finance import FACT_CTE, enrollment_fact
from aulamart.plans.sis import (
    ENROLLMENTS_CTE, PROGRAMS_CTE, STUDENTS_SQL, enrollments_table, programs_table, students_table,
)
from aulamart.sources.tables import read_raw, read_side_file

# Site names (exact spelling) and their three-letter codes.
SITE_CODES = {"Madrid": "MAD", "Barcelona": "BCN", "Valencia": "VLC", "Sevilla": "SVQ", "Bilbao": "BIO",
              "Málaga": "AGP", "Online": "ONL"}

# Canonical specialties (upper case) and their two-character codes. A raw specialty matches
# a canonical one when both agree after upper-casing, folding accents and dropping a plural
# 's'; 'TECNOLOGÍA' is an alias of 'INFORMÁTICA'. Unmatched specialties keep their upper-cased
# name with code 'n/a'.
SPECIALTIES = [("MEDICINA", "MD"), ("ENFERMERÍA", "NU"), ("PSICOLOGÍA", "PS"), ("FARMACIA", "PH"),
               ("FISIOTERAPIA", "PT"), ("ÓPTICA", "OP"), ("BIOLOGÍA", "BI"), ("MISCELANEA", "MX"),
               ("ODONTOLOGÍA", "OD"), ("QUÍMICA", "CH"), ("NUTRICIÓN", "NT"), ("INFORMÁTICA", "IT"),
               ("DEPORTE", "SP"), ("SANIDAD", "SA"), ("ADMINISTRACIÓN", "AD"), ("EMPRESA", "BS"),
               ("SOCIAL", "SO"), ("GENERAL", "00")]
SPECIALTY_ALIASES = {"TECNOLOGÍA": "INFORMÁTICA"}

# Training-type suffixes in rule order; the n-th suffix gives code n (01–16), no match '00'.
TRAINING_TYPE_SUFFIXES = ["ACCESO A ESPECIALIDAD", "MÁSTER", "CURSO POSTGRADO", "CURSO EXPERTO",
                          "TALLER/SEMINARIO", "PREGRADO", "OPOSICIÓN", "OTROS CURSOS", "FORMACIÓN CONTINUA",
                          "EXECUTIVE EDUCATION", "PROGRAMA DESARROLLO DIRECTIVO (PDD)", "CFGS", "CFGM", "GRADO",
                          "CERTIFICADO PROFESIONALIDAD", "CURSO ESPECIALIZACIÓN"]

# Business types: B2C is a consumer sale, B2B a business sale.
BUSINESS_TYPE_CODES = {"B2C": "C", "B2B": "B"}
SUSPENDED = "SUSPENDIDO"
UNSPREAD_CONCEPT_PREFIX = "Certificado"
CALENDAR_START = "2023-08-01"
SIS_TENANTS = [("S1", "SIS tenant 1"), ("S2", "SIS tenant 2")]


def _programs(spark: SparkSession, root: str) -> DataFrame:
    return programs_table(read_raw(spark, root, "sis_programs"))


def _fold(c: Column) -> Column:
    return F.translate(F.upper(F.trim(c)), "ÁÉÍÓÚÜ", "AEIOUU")


# --- product and programme dimensions --------------------------------------------------------

def product_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per product code (latest group), plus the unknown member 'n/a'."""
    p = _programs(spark, root)
    cur = pick_per_key(p.drop("degree_title", "training_type"), ["product_code"], ["updated_at", "enroll_group_id"])
    cols = ["product_code", "enroll_group_id", "tenant", "modality", "programme_code", "specialty", "site", "vertical",
            "business_type", "legal_entity", "start_date", "end_date", "recognition_start", "recognition_end",
            "duration_months", "enrollment_fee", "tuition_fee", "total_fee"]
    return ensure_unknown(cur.select(*cols), None, "product_code")


def programme_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per upper-cased programme code with the latest attributes and group count."""
    raw = read_raw(spark, root, "sis_programs")
    p = raw.filter(F.col("metas.codigo_programa").isNotNull() & (F.trim("metas.codigo_programa") != "")).select(
        F.upper(F.trim("metas.codigo_programa")).alias("programme_code"), "degree_title",
        F.col("metas.especialidad").alias("specialty"), F.col("metas.vertical").alias("vertical"),
        F.col("metas.tipo_formacion").alias("training_type"), "updated_at", "enroll_group_id")
    latest = pick_per_key(p, ["programme_code"], ["updated_at", "enroll_group_id"])
    counts = p.groupBy("programme_code").agg(F.countDistinct("enroll_group_id").alias("groups"))
    out = latest.join(counts, "programme_code").select("programme_code", "degree_title", "specialty", "vertical",
                                                       "training_type", "groups")
    return ensure_unknown(out, None, "programme_code", {"groups": 0})


def student_dim(spark: SparkSession, root: str) -> DataFrame:
    """Students of both tenants under tenant-prefixed codes, plus the unknown member."""
    s = students_table(read_raw(spark, root, "sis_students"))
    out = s.select(F.concat("tenant", F.col("student_id").cast("string")).alias("student_code"), "tenant", "full_name",
                   "email", "phone", "birth_date", "country", "city", "crm_lead_id")
    return ensure_unknown(out, None, "student_code")


def site_dim(spark: SparkSession, root: str) -> DataFrame:
    """Programme sites with their three-letter code and lowest numeric site code."""
    raw = read_raw(spark, root, "sis_programs")
    s = raw.filter(F.col("metas.sede").isNotNull() & (F.trim("metas.sede") != "")).select(
        F.col("metas.sede").alias("site"), F.trim("metas.codigo_sede").alias("_code"))
    numeric = F.when(F.col("_code").rlike(r"^[+-]?[0-9]+$"), F.col("_code").try_cast("int"))
    code_map = F.create_map(*[F.lit(x) for kv in SITE_CODES.items() for x in kv])
    return (s.groupBy("site").agg(F.min(numeric).alias("numeric_code"))
            .select("site", F.try_element_at(code_map, F.col("site")).alias("site_code"), "numeric_code"))


def _specialty_key(c: Column) -> Column:
    """Matching key of a specialty: upper-cased, accents folded, a plural 's' dropped."""
    return F.regexp_replace(_fold(c), "S$", "")


def specialty_dim(spark: SparkSession, root: str) -> DataFrame:
    """Specialties of programmes mapped to 18 canonical specialties with two-character codes."""
    raw = read_raw(spark, root, "sis_programs")
    v = raw.select(F.col("metas.especialidad").alias("raw")).filter(
        F.col("raw").isNotNull() & (F.trim("raw") != "")).distinct()
    canon = [(name, code) for name, code in SPECIALTIES]
    spark_ = raw.sparkSession
    keys = spark_.createDataFrame(
        [(k, name, code) for name, code in canon for k in {name, *[a for a, t in SPECIALTY_ALIASES.items() if t == name]}],
        "variant string, specialty string, code string")
    keys = keys.select(_specialty_key(F.col("variant")).alias("_k"), "specialty", "code").distinct()
    j = v.join(F.broadcast(keys), _specialty_key(F.col("raw")) == F.col("_k"), "left")
    members = j.select(F.coalesce("specialty", F.upper(F.trim("raw"))).alias("specialty"),
                       F.coalesce("code", F.lit(UNKNOWN)).alias("code"), "raw")
    dim = members.groupBy("specialty", "code").agg(F.sort_array(F.collect_set("raw")).alias("variants"))
    return dim.unionByName(spark_.range(1).select(F.lit(UNKNOWN).alias("specialty"), F.lit(UNKNOWN).alias("code"),
                                                  F.array().cast("array<string>").alias("variants")))


def training_type_code(c: Column) -> Column:
    """Code '01'–'16' of the first training-type suffix the upper-cased text ends with, else '00'."""
    t = F.upper(F.trim(c))
    out = None
    for i, suffix in enumerate(TRAINING_TYPE_SUFFIXES, start=1):
        cond = t.endswith(suffix)
        out = F.when(cond, f"{i:02d}") if out is None else out.when(cond, f"{i:02d}")
    return out.otherwise("00")


def training_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Training types from the study catalogue and from product titles, with codes 00–16.

    Studies give the programme's training type; products give the type named at the start
    of their degree title (the text before ' en '). Product members are applied last, so a
    type present in both takes the product's code.
    """
    raw = read_raw(spark, root, "sis_programs")
    studies = raw.select(F.upper(F.trim("metas.tipo_formacion")).alias("training_type"), F.lit(1).alias("_prio"))
    products = raw.select(F.upper(F.trim(F.split_part("degree_title", F.lit(" en "), F.lit(1)))).alias("training_type"),
                          F.lit(2).alias("_prio"))
    both = studies.unionByName(products).filter(F.col("training_type").isNotNull() & (F.col("training_type") != ""))
    members = both.groupBy("training_type").agg(F.max("_prio").alias("_prio"))
    out = members.select("training_type", training_type_code(F.col("training_type")).alias("code"),
                         F.when(F.col("_prio") == 2, "product").otherwise("study").alias("source"))
    return ensure_unknown(out, None, "training_type", {"code": UNKNOWN, "source": UNKNOWN})


def business_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Programme business types: consumer 'C', business 'B', otherwise 'N/A'."""
    raw = read_raw(spark, root, "sis_programs")
    m = distinct_members(raw.select(F.col("metas.tiponegocio").alias("business_type")), "business_type")
    code_map = F.create_map(*[F.lit(x) for kv in BUSINESS_TYPE_CODES.items() for x in kv])
    return m.select("business_type", F.coalesce(F.try_element_at(code_map, F.upper(F.trim("business_type"))),
                                                F.lit("N/A")).alias("code"))


def vertical_dim(spark: SparkSession, root: str) -> DataFrame:
    """Programme verticals abbreviated to the initials of their first two words."""
    raw = read_raw(spark, root, "sis_programs")
    m = distinct_members(raw.select(F.col("metas.vertical").alias("vertical")), "vertical")
    return m.select("vertical", F.when(F.col("vertical") == UNKNOWN, F.lit(UNKNOWN))
                    .otherwise(initials(F.col("vertical"))).alias("abbreviation"))


def organisation_dims(spark: SparkSession, root: str) -> DataFrame:
    """Legal entities, the institutions they roll up to, and the SIS tenants.

    One long table of (dimension, member, name, parent): 'legal_entity' members are the entities of
    the entity sheet and of programmes, with their institution as parent where the sheet gives one;
    'institution' members are the sheet's institutions; each dimension has an 'n/a' member.
    """
    raw = read_raw(spark, root, "sis_programs")
    sheet = read_side_file(spark, root, "legal_entities").select(
        F.trim("legal_entity").alias("member"), clean_text("institution").alias("parent"))
    used = raw.select(F.trim("metas.entidad_legal").alias("member"), F.lit(None).cast("string").alias("parent"))
    entity = (sheet.unionByName(used).filter(~F.col("member").isin("", UNKNOWN)).groupBy("member").agg(F.min("parent").alias("parent"))
              .select(F.lit("legal_entity").alias("dimension"), "member", F.col("member").alias("name"), "parent"))
    none = F.lit(None).cast("string").alias("parent")
    inst = sheet.filter(F.col("parent") != UNKNOWN).select(
        F.lit("institution").alias("dimension"), F.col("parent").alias("member"), F.col("parent").alias("name"), none).distinct()
    names = F.create_map(*[F.lit(x) for pair in SIS_TENANTS for x in pair])
    tenants = raw.select("tenant").distinct().select(
        F.lit("sis_tenant").alias("dimension"), F.col("tenant").alias("member"),
        F.coalesce(F.try_element_at(names, F.col("tenant")), "tenant").alias("name"), none)
    unknown = spark.createDataFrame([(d, UNKNOWN, UNKNOWN, None) for d in ("legal_entity", "institution", "sis_tenant")],
                                    "dimension string, member string, name string, parent string")
    return entity.unionByName(inst).unionByName(tenants).unionByName(unknown)


def modality_dim(spark: SparkSession, root: str) -> DataFrame:
    """Product modalities, matched in any case, with their initial and product count."""
    p = _programs(spark, root).select(F.upper(F.trim("modality")).alias("modality"))
    counts = (p.filter(F.col("modality").isNotNull() & (F.col("modality") != ""))
              .groupBy("modality").agg(F.count(F.lit(1)).alias("products")))
    out = counts.select("modality", F.substring("modality", 1, 1).alias("initial"), "products")
    return out.unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("modality"), F.lit("n").alias("initial"),
                                                 F.lit(0).cast("long").alias("products")))


def product_code_segments(spark: SparkSession, root: str) -> DataFrame:
    """Programme, modality and site of each enrollment resolved from its product code."""
    fact = enrollment_fact(spark, root)
    code = F.col("product_code")
    f = fact.select("enrollment_code", segment(code, 10, 5).alias("programme_code"),
                    segment(code, 18, 1).alias("modality_initial"), segment(code, 20, 3).alias("site_code"))
    modalities = unique_lookup(modality_dim(spark, root).filter(F.col("modality") != UNKNOWN), "initial",
                               {"modality": "modality"}, prefer=["modality"])
    sites = unique_lookup(site_dim(spark, root).filter(F.col("site_code").isNotNull()), "site_code",
                          {"site": "site"}, prefer=["site"])
    programmes = programme_dim(spark, root).filter(F.col("programme_code") != UNKNOWN).select(
        F.col("programme_code").alias("_pc")).withColumn("_found", F.lit(1))
    j = (f.join(modalities, f["modality_initial"] == modalities["_lk"], "left").drop("_lk")
         .join(sites, f["site_code"] == sites["_lk"], "left").drop("_lk")
         .join(programmes, f["programme_code"] == programmes["_pc"], "left"))
    return j.select("enrollment_code", "programme_code", "modality_initial", "site_code",
                    F.coalesce("modality", F.lit(UNKNOWN)).alias("modality"),
                    F.coalesce("site", F.lit(UNKNOWN)).alias("site"),
                    F.coalesce("_found", F.lit(0)).alias("programme_found"))


def enrollment_status_dim(spark: SparkSession, root: str) -> DataFrame:
    """SIS enrollment statuses (code, upper-cased name) with a suspended flag and current counts."""
    raw = read_raw(spark, root, "sis_enrollments")
    name = F.upper(F.trim("enroll_status"))
    members = raw.select(F.col("enroll_status_id").alias("status_id"), name.alias("status_name")).distinct()
    current = enrollments_table(raw).select("tenant", "enroll_id", F.col("enroll_status_id").alias("status_id"),
                                            F.upper(F.trim("enroll_status")).alias("status_name"))
    counts = current.groupBy("status_id", "status_name").agg(F.count(F.lit(1)).alias("enrollments"))
    out = members.join(counts, ["status_id", "status_name"], "left").select(
        "status_id", "status_name", F.when(F.col("status_name") == SUSPENDED, 1).otherwise(0).alias("is_suspended"),
        F.coalesce("enrollments", F.lit(0)).cast("long").alias("enrollments"))
    return out.unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("status_id"), F.lit("N/A").alias("status_name"),
                                                 F.lit(0).alias("is_suspended"), F.lit(0).cast("long").alias("enrollments")))


def charge_concept_dim(spark: SparkSession, root: str) -> DataFrame:
    """Receipt concepts marking which are spread over the recognition window."""
    raw = read_raw(spark, root, "sis_receipts")
    m = distinct_members(raw.select(F.col("receipt_concept").alias("concept")), "concept", blank_excluded=False)
    return m.select("concept", F.when(F.col("concept").startswith(UNSPREAD_CONCEPT_PREFIX), 0).otherwise(1).alias("is_spread"))


def date_dimension(spark: SparkSession, root: str, start: str = CALENDAR_START) -> DataFrame:
    """Calendar from ``start`` to 31 December of the year of the latest enrollment creation."""
    raw = read_raw(spark, root, "sis_enrollments")
    latest = raw.select(F.try_to_timestamp("created_on", F.lit("yyyy-MM-dd HH:mm:ss")).alias("c")).agg(
        F.make_date(F.year(F.max("c")), F.lit(12), F.lit(31)))
    return calendar(spark, start, latest.scalar())


# --- reference SQL (DuckDB) for testing the jobs above ----------------------------------

SITE_DIM_SQL = f"""
SELECT metas.sede AS site,
       CASE metas.sede {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SITE_CODES.items())} END AS site_code,
       min(CASE WHEN regexp_full_match(trim(metas.codigo_sede), '[+-]?[0-9]+') THEN CAST(trim(metas.codigo_sede) AS INTEGER) END)
         AS numeric_code
FROM sis_programs WHERE metas.sede IS NOT NULL AND trim(metas.sede) <> '' GROUP BY 1"""

VERTICAL_DIM_SQL = """
SELECT vertical, upper(substr(split_part(vertical, ' ', 1), 1, 1) || coalesce(substr(split_part(vertical, ' ', 2), 1, 1), ''))
       AS abbreviation
FROM (SELECT DISTINCT metas.vertical AS vertical FROM sis_programs
      WHERE metas.vertical IS NOT NULL AND trim(metas.vertical) <> '' AND metas.vertical <> 'n/a')
UNION ALL SELECT 'n/a', 'n/a'"""

BUSINESS_TYPE_DIM_SQL = """
SELECT business_type, CASE upper(trim(business_type)) WHEN 'B2C' THEN 'C' WHEN 'B2B' THEN 'B' ELSE 'N/A' END AS code
FROM (SELECT DISTINCT metas.tiponegocio AS business_type FROM sis_programs
      WHERE metas.tiponegocio IS NOT NULL AND trim(metas.tiponegocio) <> '' AND metas.tiponegocio <> 'n/a'
      UNION ALL SELECT 'n/a')"""

CHARGE_CONCEPT_DIM_SQL = """
SELECT concept, CASE WHEN starts_with(concept, 'Certificado') THEN 0 ELSE 1 END AS is_spread
FROM (SELECT DISTINCT receipt_concept AS concept FROM sis_receipts WHERE receipt_concept IS NOT NULL
      AND receipt_concept <> 'n/a' UNION ALL SELECT 'n/a')"""

MODALITY_DIM_SQL = f"""WITH {PROGRAMS_CTE}
SELECT upper(trim(modality)) AS modality, substr(upper(trim(modality)), 1, 1) AS initial, count(*) AS products
FROM programs WHERE modality IS NOT NULL AND upper(trim(modality)) <> '' GROUP BY 1, 2
UNION ALL SELECT 'n/a', 'n', 0"""

ENROLLMENT_STATUS_DIM_SQL = f"""WITH {ENROLLMENTS_CTE},
m AS (SELECT DISTINCT enroll_status_id AS status_id, upper(trim(enroll_status)) AS status_name FROM sis_enrollments),
c AS (SELECT enroll_status_id AS status_id, upper(trim(enroll_status)) AS status_name, count(*) AS n
      FROM enrollments GROUP BY 1, 2)
SELECT m.status_id, m.status_name, CASE WHEN m.status_name = 'SUSPENDIDO' THEN 1 ELSE 0 END AS is_suspended,
       CAST(coalesce(c.n, 0) AS BIGINT) AS enrollments
FROM m LEFT JOIN c USING (status_id, status_name)
UNION ALL SELECT 'n/a', 'N/A', 0, 0"""

PROGRAMME_DIM_SQL = """
WITH p AS (SELECT upper(trim(metas.codigo_programa)) AS programme_code, degree_title, metas.especialidad AS specialty,
                  metas.vertical AS vertical, metas.tipo_formacion AS training_type, updated_at, enroll_group_id
           FROM sis_programs WHERE metas.codigo_programa IS NOT NULL AND trim(metas.codigo_programa) <> ''),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY programme_code ORDER BY updated_at DESC,
                                                  enroll_group_id DESC) AS rn FROM p) WHERE rn = 1),
g AS (SELECT programme_code, count(DISTINCT enroll_group_id) AS groups FROM p GROUP BY 1)
SELECT l.programme_code, degree_title, specialty, vertical, training_type, g.groups FROM l JOIN g USING (programme_code)
WHERE l.programme_code <> 'n/a'
UNION ALL SELECT 'n/a', NULL, NULL, NULL, NULL, 0"""

PRODUCT_DIM_SQL = f"""WITH {PROGRAMS_CTE}
SELECT product_code, enroll_group_id, tenant, modality, programme_code, specialty, site, vertical, business_type,
       legal_entity, start_date, end_date, recognition_start, recognition_end, duration_months, enrollment_fee,
       tuition_fee, total_fee
FROM (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY updated_at DESC, enroll_group_id DESC) AS rn
      FROM programs) WHERE rn = 1 AND product_code <> 'n/a'
UNION ALL SELECT 'n/a', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

STUDENT_DIM_SQL = f"""WITH s AS ({STUDENTS_SQL})
SELECT tenant || CAST(student_id AS VARCHAR) AS student_code, tenant, full_name, email, phone, birth_date, country, city,
       crm_lead_id FROM s
UNION ALL SELECT 'n/a', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

DATE_DIMENSION_SQL = """
WITH bounds AS (SELECT make_date(year(max(try_strptime(created_on, '%Y-%m-%d %H:%M:%S'))), 12, 31) AS e FROM sis_enrollments),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-08-01', (SELECT e FROM bounds), INTERVAL 1 DAY)) AS DATE) AS date_key),
f AS (SELECT date_key, (month(date_key) + 3) % 12 AS s,
             CASE WHEN month(date_key) >= 9 THEN year(date_key) ELSE year(date_key) - 1 END AS fy FROM d)
SELECT date_key, CAST(date_key AS TIMESTAMP) AS date_time, strftime(date_key, '%A') AS weekday_name,
       strftime(date_key, '%a') AS weekday_short, CAST(dayofweek(date_key) + 1 AS INTEGER) AS weekday_number,
       CAST(month(date_key) AS INTEGER) AS month_number, strftime(date_key, '%b') AS month_short,
       strftime(date_key, '%B') AS month_name, CAST(dayofyear(date_key) AS INTEGER) AS day_of_year,
       CAST(weekofyear(date_key) AS INTEGER) AS week_of_year, CAST(day(last_day(date_key)) AS INTEGER) AS days_in_month,
       CAST(day(date_key) AS INTEGER) AS day_of_month, CAST(date_trunc('month', date_key) AS DATE) AS first_of_month,
       last_day(date_key) AS last_of_month, CAST(year(date_key) AS INTEGER) AS year,
       CAST(s // 3 + 1 AS INTEGER) AS fiscal_quarter, 'Q' || CAST(s // 3 + 1 AS VARCHAR) AS quarter_name,
       CAST(s + 1 AS INTEGER) AS fiscal_month, CAST(fy AS INTEGER) AS fiscal_year,
       CAST(fy AS VARCHAR) || '/' || CAST(fy + 1 AS VARCHAR) AS academic_year,
       dayofweek(date_key) BETWEEN 1 AND 5 AS is_working_day, dayofweek(date_key) IN (0, 6) AS is_weekend
FROM f"""

PRODUCT_CODE_SEGMENTS_SQL = f"""WITH {FACT_CTE},
seg AS (SELECT enrollment_code,
               CASE WHEN length(product_code) >= 14 THEN substr(product_code, 10, 5) END AS programme_code,
               CASE WHEN length(product_code) >= 18 THEN substr(product_code, 18, 1) END AS modality_initial,
               CASE WHEN length(product_code) >= 22 THEN substr(product_code, 20, 3) END AS site_code FROM fact),
md AS (SELECT substr(m, 1, 1) AS initial, min(m) AS modality FROM (
         SELECT DISTINCT upper(trim(modality)) AS m FROM programs WHERE modality IS NOT NULL AND upper(trim(modality)) <> ''
       ) WHERE m <> 'n/a' GROUP BY 1),
sd AS (SELECT code, min(site) AS site FROM (
         SELECT metas.sede AS site, CASE metas.sede {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SITE_CODES.items())} END AS code
         FROM sis_programs WHERE metas.sede IS NOT NULL AND trim(metas.sede) <> '') WHERE code IS NOT NULL GROUP BY 1),
pd AS (SELECT DISTINCT upper(trim(metas.codigo_programa)) AS pc FROM sis_programs
       WHERE metas.codigo_programa IS NOT NULL AND trim(metas.codigo_programa) <> '')
SELECT s.enrollment_code, s.programme_code, s.modality_initial, s.site_code, coalesce(md.modality, 'n/a') AS modality,
       coalesce(sd.site, 'n/a') AS site, CASE WHEN pd.pc IS NOT NULL AND pd.pc <> 'n/a' THEN 1 ELSE 0 END AS programme_found
FROM seg s LEFT JOIN md ON md.initial = s.modality_initial LEFT JOIN sd ON sd.code = s.site_code
LEFT JOIN pd ON pd.pc = s.programme_code"""
