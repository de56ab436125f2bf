"""Date-driven questions: which policy covered a claim, the last inspection before a loss, overlapping
and lapsing cover, and each property's history in order.

Policies are intervals and claims, inspections and history entries are points on a property's
time line.  Joining them on the property alone would pair every claim with every policy the
property ever had; the range and as-of operators used here only pair rows that are close in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import exact_difference
from lakeward.operators.intervals import as_of_latest, ordered_chain, overlapping_pairs, range_anti_join, range_join
from lakeward.plans.raw import raw, raw_distinct


def _claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia"])


def _policy_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "data_inicio", "data_fim"])


def _inspection_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspection ids and dates with repeats left in: the as-of lookup keeps a maximum per day, which
    repeated rows cannot change."""
    return raw(spark, source_dir, "vistoria").select("id_vistoria", "id_imovel", "data_vistoria")


def _claim_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim key columns with repeats left in; the range operators remove them on their own shuffle."""
    return raw(spark, source_dir, "sinistro").select("id_sinistro", "id_imovel", "data_ocorrencia")


def _term_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy terms with repeats left in; the range operators remove them on their own shuffle."""
    return raw(spark, source_dir, "apolice").select("id_apolice", "id_imovel", "data_inicio", "data_fim")


def claims_within_policy_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim with every policy on the same property whose term (both ends included) covers
    the loss date; claims without cover do not appear."""
    j = range_join(_claim_points(spark, source_dir), _term_intervals(spark, source_dir), "id_imovel", "data_ocorrencia",
                   "data_inicio", "data_fim", dedupe=True)
    return j.select("id_sinistro", "id_apolice", "id_imovel", "data_ocorrencia", "data_inicio", "data_fim")


def claims_without_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims (with a property and a loss date) that no policy on the same property covered."""
    return range_anti_join(_claim_points(spark, source_dir), _term_intervals(spark, source_dir), "id_imovel",
                           "data_ocorrencia", "data_inicio", "data_fim", dedupe=True)


def claim_last_inspection(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each claim, the property's latest inspection on or before the loss date (ties: the
    largest inspection id) and the days between them."""
    claims = _claim_points(spark, source_dir).where(F.col("id_imovel").isNotNull() & F.col("data_ocorrencia").isNotNull())
    insp = _inspection_dates(spark, source_dir)
    j = as_of_latest(claims, insp, "id_imovel", "data_ocorrencia", "data_vistoria", "id_vistoria", [], dedupe=True)
    return j.select("id_sinistro", "id_imovel", "data_ocorrencia", "id_vistoria", "data_vistoria",
                    F.datediff("data_ocorrencia", "data_vistoria").cast("int").alias("days_since"))


def overlapping_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of policies on the same property whose valid terms share at least one day."""
    return overlapping_pairs(_term_intervals(spark, source_dir), "id_imovel", "id_apolice", "data_inicio", "data_fim",
                             dedupe=True)


def policy_renewal_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each policy after a property's first, the days from the previous policy's end to its start
    (1 is seamless, more is a lapse, 0 or less an overlap; NULL when the previous end is unusable)."""
    terms = _policy_terms(spark, source_dir).where(F.col("id_imovel").isNotNull() & F.col("data_inicio").isNotNull())
    chain = ordered_chain(terms, "id_imovel", "data_inicio", "id_apolice", ["id_apolice", "data_inicio", "data_fim"])
    usable = F.col("prev_data_fim").isNotNull() & (F.col("prev_data_fim") >= F.col("prev_data_inicio"))
    return chain.where(F.col("seq") > 1).select(
        "id_imovel", "id_apolice", F.col("prev_id_apolice").alias("previous_id_apolice"),
        F.when(usable, F.datediff("data_inicio", "prev_data_fim")).cast("int").alias("gap_days"))


def property_history_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each property's history entries numbered by date (NULL dates last, then by id), with the
    days since the previous entry."""
    h = (raw_distinct(spark, source_dir, "historico", ["id_historico", "id_imovel", "data_atualizacao"])
         .where(F.col("id_imovel").isNotNull()))
    chain = ordered_chain(h, "id_imovel", "data_atualizacao", "id_historico", ["data_atualizacao"])
    return chain.select("id_imovel", "seq", "id_historico", "data_atualizacao",
                        F.datediff("data_atualizacao", "prev_data_atualizacao").cast("int").alias("days_since_previous"))


def policy_cover_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each policy after a property's first (ordered by start date, then id), the previous
    policy's cover and the change, for under-insurance reviews.  Covers are as stored; the change
    is NULL when either cover is NULL."""
    terms = (raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "data_inicio", "valor_cobertura"])
             .where(F.col("id_imovel").isNotNull() & F.col("data_inicio").isNotNull()))
    chain = ordered_chain(terms, "id_imovel", "data_inicio", "id_apolice", ["id_apolice", "valor_cobertura"])
    return chain.where(F.col("seq") > 1).select(
        "id_imovel", "id_apolice", F.col("prev_id_apolice").alias("previous_id_apolice"), "valor_cobertura",
        F.col("prev_valor_cobertura").alias("previous_valor_cobertura"),
        exact_difference("valor_cobertura", "prev_valor_cobertura").alias("change"))


def broker_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker and start year: policies that renewed a property's previous policy with the same
    broker (retained) against those where the property's previous policy was sold by another
    broker (won), for broker performance reviews.

    A policy's predecessor is the property's previous policy by start date, then id.  Policies
    without a predecessor, or whose broker or predecessor's broker is incomplete, count as new.
    """
    terms = (raw_distinct(spark, source_dir, "apolice",
                          ["id_apolice", "id_imovel", "data_inicio", "id_corretor_seguradora", "id_corretor_pessoa"])
             .where(F.col("id_imovel").isNotNull() & F.col("data_inicio").isNotNull()))
    chain = ordered_chain(terms, "id_imovel", "data_inicio", "id_apolice",
                          ["id_apolice", "id_corretor_seguradora", "id_corretor_pessoa"])
    known = (F.col("id_corretor_seguradora").isNotNull() & F.col("id_corretor_pessoa").isNotNull()
             & F.col("prev_id_corretor_seguradora").isNotNull() & F.col("prev_id_corretor_pessoa").isNotNull())
    same = ((F.col("id_corretor_seguradora") == F.col("prev_id_corretor_seguradora"))
            & (F.col("id_corretor_pessoa") == F.col("prev_id_corretor_pessoa")))
    status = F.when((F.col("seq") > 1) & known & same, "retained").when((F.col("seq") > 1) & known, "won").otherwise("new")
    sold = chain.where(F.col("id_corretor_seguradora").isNotNull() & F.col("id_corretor_pessoa").isNotNull())
    return (sold.groupBy("id_corretor_seguradora", "id_corretor_pessoa", F.year("data_inicio").alias("year"))
            .agg(F.count(F.lit(1)).alias("policies"), F.count_if(status == "retained").alias("retained"),
                 F.count_if(status == "won").alias("won"), F.count_if(status == "new").alias("new")))


def claims_after_inspection_gap(spark: SparkSession, source_dir: str, gap_days: int = 365) -> DataFrame:
    """Per insurer: claims whose property had no inspection in the ``gap_days`` before the loss
    (or none ever before it), against all its claims, for inspection-policy reviews.

    The latest inspection on or before each loss comes from the as-of operator; claims on
    properties without a known insurer form the NULL group.
    """
    claims = _claim_points(spark, source_dir).where(F.col("id_imovel").isNotNull() & F.col("data_ocorrencia").isNotNull())
    insp = _inspection_dates(spark, source_dir)
    last = as_of_latest(claims, insp, "id_imovel", "data_ocorrencia", "data_vistoria", "id_vistoria", [], dedupe=True)
    uninspected = F.col("data_vistoria").isNull() | (F.datediff("data_ocorrencia", "data_vistoria") > gap_days)
    per_property = (last.groupBy("id_imovel")
                    .agg(F.count(F.lit(1)).alias("claims"), F.count_if(uninspected).alias("gap")))
    owners = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_seguradora"])
    return (per_property.join(owners, "id_imovel", "left").groupBy("id_seguradora")
            .agg(F.sum("claims").cast("bigint").alias("claims"), F.sum("gap").cast("bigint").alias("claims_without_recent_inspection")))


# Reference SQL (DuckDB dialect, raw tables as views).
CLAIMS_WITHIN_POLICY_TERM_SQL = """
SELECT s.id_sinistro, a.id_apolice, s.id_imovel, s.data_ocorrencia, a.data_inicio, a.data_fim
FROM (SELECT DISTINCT * FROM sinistro) s JOIN (SELECT DISTINCT * FROM apolice) a ON s.id_imovel = a.id_imovel
WHERE a.data_inicio <= s.data_ocorrencia AND s.data_ocorrencia <= a.data_fim
"""

CLAIMS_WITHOUT_COVER_SQL = """
SELECT s.id_sinistro, s.id_imovel, s.data_ocorrencia FROM (SELECT DISTINCT * FROM sinistro) s
WHERE s.id_imovel IS NOT NULL AND s.data_ocorrencia IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM apolice a WHERE a.id_imovel = s.id_imovel
                  AND a.data_inicio <= s.data_ocorrencia AND s.data_ocorrencia <= a.data_fim)
"""

CLAIM_LAST_INSPECTION_SQL = """
WITH s AS (SELECT row_number() OVER () AS claim_row, * FROM (SELECT DISTINCT * FROM sinistro)
           WHERE id_imovel IS NOT NULL AND data_ocorrencia IS NOT NULL),
v AS (SELECT DISTINCT * FROM vistoria WHERE id_imovel IS NOT NULL AND data_vistoria IS NOT NULL),
m AS (SELECT s.claim_row, s.id_sinistro, s.id_imovel, s.data_ocorrencia, v.id_vistoria, v.data_vistoria,
             row_number() OVER (PARTITION BY s.claim_row ORDER BY v.data_vistoria DESC, v.id_vistoria DESC) AS rn
      FROM s LEFT JOIN v ON v.id_imovel = s.id_imovel AND v.data_vistoria <= s.data_ocorrencia)
SELECT id_sinistro, id_imovel, data_ocorrencia, id_vistoria, data_vistoria,
       CAST(data_ocorrencia - data_vistoria AS INTEGER) AS days_since
FROM m WHERE rn = 1
"""

OVERLAPPING_POLICIES_SQL = """
WITH a AS (SELECT DISTINCT * FROM apolice WHERE id_imovel IS NOT NULL AND data_inicio IS NOT NULL
           AND data_fim IS NOT NULL AND data_fim >= data_inicio)
SELECT x.id_imovel, x.id_apolice AS id_apolice_a, y.id_apolice AS id_apolice_b,
       CAST(least(x.data_fim, y.data_fim) - greatest(x.data_inicio, y.data_inicio) + 1 AS INTEGER) AS overlap_days
FROM a x JOIN a y ON x.id_imovel = y.id_imovel AND x.id_apolice < y.id_apolice
  AND x.data_inicio <= y.data_fim AND y.data_inicio <= x.data_fim
"""

POLICY_RENEWAL_GAPS_SQL = """
WITH a AS (SELECT DISTINCT * FROM apolice WHERE id_imovel IS NOT NULL AND data_inicio IS NOT NULL),
o AS (SELECT id_imovel, id_apolice, data_inicio, lag(id_apolice) OVER w AS prev_id,
             lag(data_inicio) OVER w AS prev_ini, lag(data_fim) OVER w AS prev_fim
      FROM a WINDOW w AS (PARTITION BY id_imovel ORDER BY data_inicio, id_apolice))
SELECT id_imovel, id_apolice, prev_id AS previous_id_apolice,
       CASE WHEN prev_fim IS NULL OR prev_fim < prev_ini THEN NULL ELSE CAST(data_inicio - prev_fim AS INTEGER) END
         AS gap_days
FROM o WHERE prev_id IS NOT NULL
"""

PROPERTY_HISTORY_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT * FROM historico WHERE id_imovel IS NOT NULL)
SELECT id_imovel, CAST(row_number() OVER w AS INTEGER) AS seq, id_historico, data_atualizacao,
       CAST(data_atualizacao - lag(data_atualizacao) OVER w AS INTEGER) AS days_since_previous
FROM h WINDOW w AS (PARTITION BY id_imovel ORDER BY data_atualizacao ASC NULLS LAST, id_historico ASC)
"""

POLICY_COVER_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT * FROM apolice WHERE id_imovel IS NOT NULL AND data_inicio IS NOT NULL),
o AS (SELECT id_imovel, id_apolice, valor_cobertura, lag(id_apolice) OVER w AS prev_id,
             lag(valor_cobertura) OVER w AS prev_cover
      FROM a WINDOW w AS (PARTITION BY id_imovel ORDER BY data_inicio, id_apolice))
SELECT id_imovel, id_apolice, prev_id AS previous_id_apolice, valor_cobertura, prev_cover AS previous_valor_cobertura,
       CAST(valor_cobertura - prev_cover AS DECIMAL(38,18)) AS change
FROM o WHERE prev_id IS NOT NULL
"""

BROKER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT * FROM apolice WHERE id_imovel IS NOT NULL AND data_inicio IS NOT NULL),
o AS (SELECT *, lag(id_apolice) OVER w AS prev_id, lag(id_corretor_seguradora) OVER w AS prev_seg,
             lag(id_corretor_pessoa) OVER w AS prev_pes
      FROM a WINDOW w AS (PARTITION BY id_imovel ORDER BY data_inicio, id_apolice)),
t AS (SELECT *, CASE WHEN prev_id IS NOT NULL AND prev_seg IS NOT NULL AND prev_pes IS NOT NULL
                          AND id_corretor_seguradora = prev_seg AND id_corretor_pessoa = prev_pes THEN 'retained'
                     WHEN prev_id IS NOT NULL AND prev_seg IS NOT NULL AND prev_pes IS NOT NULL THEN 'won'
                     ELSE 'new' END AS status
      FROM o WHERE id_corretor_seguradora IS NOT NULL AND id_corretor_pessoa IS NOT NULL)
SELECT id_corretor_seguradora, id_corretor_pessoa, CAST(year(data_inicio) AS INTEGER) AS year, count(*) AS policies,
       count(*) FILTER (WHERE status = 'retained') AS retained, count(*) FILTER (WHERE status = 'won') AS won,
       count(*) FILTER (WHERE status = 'new') AS new
FROM t GROUP BY 1, 2, 3
"""

CLAIMS_AFTER_INSPECTION_GAP_SQL = """
WITH s AS (SELECT DISTINCT id_sinistro, id_imovel, data_ocorrencia FROM sinistro
           WHERE id_imovel IS NOT NULL AND data_ocorrencia IS NOT NULL),
l AS (SELECT s.id_sinistro, s.id_imovel, s.data_ocorrencia,
             (SELECT max(v.data_vistoria) FROM vistoria v WHERE v.id_imovel = s.id_imovel
                AND v.data_vistoria <= s.data_ocorrencia) AS last_inspection
      FROM s),
o AS (SELECT DISTINCT id_imovel, id_seguradora FROM imovel)
SELECT o.id_seguradora, count(*) AS claims,
       count(*) FILTER (WHERE l.last_inspection IS NULL OR l.data_ocorrencia - l.last_inspection > 365)
         AS claims_without_recent_inspection
FROM l LEFT JOIN o ON l.id_imovel = o.id_imovel GROUP BY 1
"""
