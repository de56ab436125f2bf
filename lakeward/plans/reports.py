"""Portfolio, claims and broker reports over the raw tables.

Every report first reduces its inputs to distinct rows (raw snapshots carry exact repeated rows),
aggregates the largest table per property before any join, and only then joins the small per-
property results to their parents.  Aggregations combine partially on the map side, so a property,
broker or customer that holds a large share of the rows never lands whole in one task.

Amounts are summed exactly as decimals and rounded once, at the end, halves away from zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions import exact_difference, non_negative, round_amount, round_sum, strip_whitespace
from lakeward.operators.relational import bounded_broadcast
from lakeward.plans.curated import build_policies
from lakeward.plans.raw import raw, raw_distinct

REPORT_DAY = _dt.date(2024, 6, 30)


def _policies_per_property(apolice: DataFrame) -> DataFrame:
    """Per property: distinct policies and the sum of their non-negative covers."""
    return (apolice.where(F.col("id_imovel").isNotNull()).groupBy("id_imovel")
            .agg(F.count_distinct("id_apolice").alias("policies"),
                 F.sum(non_negative("valor_cobertura")).alias("cover")))


def _claims_per_property(sinistro: DataFrame) -> DataFrame:
    """Per property: distinct claims and the sum of their non-negative losses."""
    return (sinistro.where(F.col("id_imovel").isNotNull()).groupBy("id_imovel")
            .agg(F.count_distinct("id_sinistro").alias("claims"),
                 F.sum(non_negative("valor_prejuizo")).alias("loss")))


def _policy_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "valor_cobertura"])


def _claim_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "valor_prejuizo"])


def top_claimed_properties(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` properties with the most claims and their total loss, for claims review.

    Ties on claims go to the larger total loss, then the smaller property id, so the cut is fixed.
    The ranking is a top-k (each task keeps its best ``n``), never a global sort.
    """
    s = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "valor_prejuizo"]).where(
        F.col("id_imovel").isNotNull())
    per = (s.groupBy("id_imovel")
           .agg(F.count(F.lit(1)).alias("claims"), round_sum(F.sum(non_negative("valor_prejuizo"))).alias("total_prejuizo")))
    order = [F.col("claims").desc(), F.col("total_prejuizo").desc(), F.col("id_imovel").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id_imovel", "claims", "total_prejuizo")


def over_insured_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies whose cover exceeds the declared value of the insured property (exact comparison)."""
    a = raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "valor_cobertura"])
    i = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "valor"]).withColumnRenamed("valor", "valor_imovel")
    j = a.join(i, "id_imovel").where(F.col("valor_cobertura") > F.col("valor_imovel"))
    return j.select("id_apolice", "id_imovel", "valor_cobertura", "valor_imovel",
                    exact_difference("valor_cobertura", "valor_imovel").alias("excess"))


def insurer_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per insurer: properties insured and their value, policies on them and their total cover."""
    ins = raw_distinct(spark, source_dir, "seguradora", ["id_seguradora"])
    imv = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_seguradora", "valor"])
    props = imv.groupBy("id_seguradora").agg(F.count_distinct("id_imovel").alias("properties"),
                                             F.sum("valor").alias("total_valor_raw"))
    pol = _policies_per_property(_policy_amounts(spark, source_dir))
    prop_keys = imv.select("id_imovel", "id_seguradora").distinct()
    pol_ins = (pol.join(prop_keys, "id_imovel").groupBy("id_seguradora")
               .agg(F.sum("policies").alias("policies"), F.sum("cover").alias("cover")))
    out = ins.join(props, "id_seguradora", "left").join(pol_ins, "id_seguradora", "left")
    return out.select(
        "id_seguradora", F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties"),
        round_sum("total_valor_raw").alias("total_valor"),
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        round_sum("cover").alias("total_cobertura"))


def broker_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker (insurer, person): policies sold, total cover, first and last start dates.

    One broker may hold a large share of all policies; the aggregation combines partially on
    the map side, so that broker's rows are never gathered in one task.
    """
    a = (raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_corretor_seguradora", "id_corretor_pessoa",
                                                      "data_inicio", "valor_cobertura"])
         .where(F.col("id_corretor_seguradora").isNotNull() & F.col("id_corretor_pessoa").isNotNull()))
    g = a.groupBy("id_corretor_seguradora", "id_corretor_pessoa").agg(
        F.count_distinct("id_apolice").alias("policies"),
        round_sum(F.sum(non_negative("valor_cobertura"))).alias("total_cobertura"),
        F.min("data_inicio").alias("first_inicio"), F.max("data_inicio").alias("last_inicio"))
    return g


def claims_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly claim counts and losses per state of the insured property.

    Claims are first counted per property and month, so properties with many claims shrink to a
    few rows before they meet the property table.  States are trimmed and upper-cased; an empty,
    NULL or unknown state is the NULL group.
    """
    s = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"]).where(
        F.col("data_ocorrencia").isNotNull())
    per = (s.groupBy("id_imovel", F.trunc("data_ocorrencia", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("claims"), F.sum(non_negative("valor_prejuizo")).alias("loss")))
    st = F.upper(strip_whitespace("estado"))
    states = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "estado"]).select(
        "id_imovel", F.when(st != "", st).alias("estado"))
    j = per.join(states, "id_imovel", "left")
    return (j.groupBy("estado", "month")
            .agg(F.sum("claims").cast("bigint").alias("claims"), round_sum(F.sum("loss")).alias("total_prejuizo")))


def loss_ratio_by_insurer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per insurer: losses claimed on its properties against the cover written on them."""
    ins = raw_distinct(spark, source_dir, "seguradora", ["id_seguradora"])
    prop_keys = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_seguradora"])
    pol = _policies_per_property(_policy_amounts(spark, source_dir)).select("id_imovel", "cover")
    clm = _claims_per_property(_claim_amounts(spark, source_dir)).select("id_imovel", "loss")
    per_prop = pol.join(clm, "id_imovel", "full")
    agg = (per_prop.join(prop_keys, "id_imovel").groupBy("id_seguradora")
           .agg(F.sum("loss").alias("loss"), F.sum("cover").alias("cover")))
    out = ins.join(agg, "id_seguradora", "left")
    loss = F.coalesce(F.col("loss"), F.lit(0))
    cover = F.coalesce(F.col("cover"), F.lit(0))
    return out.select(
        "id_seguradora", round_sum("loss").alias("total_prejuizo"), round_sum("cover").alias("total_cobertura"),
        F.when(cover != 0, loss.cast("double") / cover.cast("double")).alias("loss_ratio"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: properties owned, policies and cover on them, claims and losses on them."""
    cust = raw_distinct(spark, source_dir, "cliente", ["id_cliente"])
    owned = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_cliente"])
    pol = _policies_per_property(_policy_amounts(spark, source_dir))
    clm = _claims_per_property(_claim_amounts(spark, source_dir))
    per_prop = owned.join(pol, "id_imovel", "left").join(clm, "id_imovel", "left")
    agg = per_prop.groupBy("id_cliente").agg(
        F.count_distinct("id_imovel").alias("properties"), F.sum("policies").alias("policies"),
        F.sum("cover").alias("cover"), F.sum("claims").alias("claims"), F.sum("loss").alias("loss"))
    out = cust.join(agg, "id_cliente", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id_cliente", F.coalesce("properties", zero).alias("properties"),
        F.coalesce(F.col("policies").cast("bigint"), zero).alias("policies"), round_sum("cover").alias("total_cobertura"),
        F.coalesce(F.col("claims").cast("bigint"), zero).alias("claims"), round_sum("loss").alias("total_prejuizo"))


def customers_who_are_brokers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who are both customers and brokers, with their customer ids and insurers."""
    c = (raw(spark, source_dir, "cliente").where(F.col("id_pessoa").isNotNull()).groupBy("id_pessoa")
         .agg(F.count_distinct("id_cliente").alias("customer_ids")))
    b = (raw(spark, source_dir, "corretor").where(F.col("id_pessoa").isNotNull()).groupBy("id_pessoa")
         .agg(F.count_distinct("id_seguradora").alias("insurers")))
    return c.join(b, "id_pessoa").select("id_pessoa", "customer_ids", "insurers")


def properties_without_inspection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insured properties that have never been inspected."""
    props = raw(spark, source_dir, "imovel").select("id_imovel").distinct()
    seen = raw(spark, source_dir, "vistoria").where(F.col("id_imovel").isNotNull()).select("id_imovel").distinct()
    return props.join(seen, "id_imovel", "left_anti")


def customers_without_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that own no insured property."""
    cust = raw(spark, source_dir, "cliente").select("id_cliente", "id_pessoa").distinct()
    owners = (raw(spark, source_dir, "imovel").where(F.col("id_cliente").isNotNull())
              .select("id_cliente").distinct())
    return cust.join(owners, "id_cliente", "left_anti")


def brokers_without_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered brokers, per insurer, that have sold no policy."""
    brokers = raw(spark, source_dir, "corretor").select("id_seguradora", "id_pessoa").distinct()
    sold = (raw(spark, source_dir, "apolice")
            .select(F.col("id_corretor_seguradora").alias("id_seguradora"), F.col("id_corretor_pessoa").alias("id_pessoa"))
            .where(F.col("id_seguradora").isNotNull() & F.col("id_pessoa").isNotNull()).distinct())
    return brokers.join(sold, ["id_seguradora", "id_pessoa"], "left_anti")


def history_without_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """History entries that point to no known property, summarised per unknown property id.

    Entries are aggregated per property id before the anti-join, so only one row per id meets
    the property table.
    """
    h = (raw(spark, source_dir, "historico").where(F.col("id_imovel").isNotNull()).groupBy("id_imovel")
         .agg(F.count(F.lit(1)).alias("entries"), F.min("data_atualizacao").alias("first_date"),
              F.max("data_atualizacao").alias("last_date")))
    props = raw(spark, source_dir, "imovel").select("id_imovel").distinct()
    return h.join(props, "id_imovel", "left_anti")


def property_furnishing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per property: the number and total declared value of its furnishings (NULL if no value)."""
    m = raw_distinct(spark, source_dir, "mobilia", ["id_mobilia", "id_imovel", "valor"]).where(F.col("id_imovel").isNotNull())
    return m.groupBy("id_imovel").agg(F.count(F.lit(1)).alias("items"),
                                      round_sum(F.sum("valor"), zero_if_null=False).alias("total_valor"))


def latest_inspection_per_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per property, its most recent dated inspection; same-day ties go to the largest id.

    A max over ``(date, id, text)`` structs is an ordinary aggregate: it combines partially, so a
    heavily inspected property costs no more than any other.  Repeated rows cannot change a
    maximum, so they are not removed first.
    """
    v = (raw(spark, source_dir, "vistoria").select("id_vistoria", "id_imovel", "data_vistoria", "descricao")
         .where(F.col("id_imovel").isNotNull() & F.col("data_vistoria").isNotNull()))
    best = v.groupBy("id_imovel").agg(F.max(F.struct("data_vistoria", "id_vistoria", "descricao")).alias("b"))
    return best.select("id_imovel", "b.id_vistoria", "b.data_vistoria", "b.descricao")


def active_policies_on_date(spark: SparkSession, source_dir: str, day: _dt.date = REPORT_DAY) -> DataFrame:
    """Policies in force on ``day`` (both ends included); the date filter reaches the scan."""
    a = raw(spark, source_dir, "apolice").where((F.col("data_inicio") <= F.lit(day)) & (F.col("data_fim") >= F.lit(day)))
    return a.distinct().select("id_apolice", "id_imovel", "id_corretor_seguradora", "id_corretor_pessoa",
                               "data_inicio", "data_fim")


def expiring_policies(spark: SparkSession, source_dir: str, day: _dt.date = REPORT_DAY, horizon: int = 90) -> DataFrame:
    """Policies whose valid term ends in ``(day, day + horizon]``, for renewal work by broker."""
    end = day + _dt.timedelta(days=horizon)
    a = raw(spark, source_dir, "apolice").where(
        (F.col("data_fim") > F.lit(day)) & (F.col("data_fim") <= F.lit(end))
        & F.col("data_inicio").isNotNull() & (F.col("data_fim") >= F.col("data_inicio")))
    return a.distinct().select("id_apolice", "id_imovel", "id_corretor_seguradora", "id_corretor_pessoa", "data_fim",
                               F.datediff("data_fim", F.lit(day)).cast("int").alias("days_left"))


def dedupe_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw policy snapshot with exact repeated rows removed (NULL equals NULL)."""
    return raw(spark, source_dir, "apolice").distinct()


def policy_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per policy row: cleaned dates and cover, property type and value, broker and
    insurer names, and whether the broker pair is registered.

    The insurer list is broadcast after a size check; the broker registry is broadcast only when
    a check proves it small.  Property and person lookups are shuffled joins, with adaptive
    execution splitting the rows of a broker that sells a large share of policies.
    """
    a = build_policies(raw(spark, source_dir, "apolice"))
    imv = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "tipo", "valor"]).select(
        F.col("id_imovel").alias("p_id"), "tipo", round_amount("valor", 15).alias("valor_imovel"))
    per = raw_distinct(spark, source_dir, "pessoa", ["id_pessoa", "nome"]).select(
        F.col("id_pessoa").alias("b_id"), F.col("nome").alias("nome_corretor"))
    ins = bounded_broadcast(raw_distinct(spark, source_dir, "seguradora", ["id_seguradora", "nome"])
                            .select(F.col("id_seguradora").alias("s_id"), F.col("nome").alias("nome_seguradora")), 100_000)
    reg = bounded_broadcast(raw(spark, source_dir, "corretor").select(
        F.col("id_seguradora").alias("r_seg"), F.col("id_pessoa").alias("r_pes")).distinct()
        .withColumn("registered", F.lit(True)), 1_000_000)
    j = (a.join(imv, a.id_imovel == imv.p_id, "left")
         .join(per, a.id_corretor_pessoa == per.b_id, "left")
         .join(ins, a.id_corretor_seguradora == ins.s_id, "left")
         .join(reg, (a.id_corretor_seguradora == reg.r_seg) & (a.id_corretor_pessoa == reg.r_pes), "left"))
    flag = (F.when(F.col("id_corretor_seguradora").isNull() | F.col("id_corretor_pessoa").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.col("registered"), F.lit(False))))
    return j.select("id_apolice", "id_imovel", "data_inicio", "data_fim", "valor_cobertura", "tipo", "valor_imovel",
                    "nome_corretor", "nome_seguradora", flag.cast("boolean").alias("corretor_registrado"))


def claim_severity_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per property type (as stored) and loss month: claims, their total and largest non-negative loss.

    Claims are first summed per property and month, so a property with many claims reaches the
    property table as a few rows; claims on unknown properties form the NULL type.
    """
    s = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"]).where(
        F.col("data_ocorrencia").isNotNull())
    per = (s.groupBy("id_imovel", F.trunc("data_ocorrencia", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("claims"), F.sum(non_negative("valor_prejuizo")).alias("loss"),
                F.max(non_negative("valor_prejuizo")).alias("largest")))
    types = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "tipo"])
    g = (per.join(types, "id_imovel", "left").groupBy("tipo", "month")
         .agg(F.sum("claims").cast("bigint").alias("claims"), F.sum("loss").alias("loss"), F.max("largest").alias("largest")))
    return g.select("tipo", "month", "claims", round_sum("loss").alias("total_prejuizo"),
                    round_sum("largest", zero_if_null=False).alias("max_prejuizo"))


def inspection_recency_by_insurer(spark: SparkSession, source_dir: str, day: _dt.date = REPORT_DAY,
                                  horizon: int = 365) -> DataFrame:
    """Per insurer: its properties, how many had an inspection in the ``horizon`` days up to ``day``,
    and how many were never inspected up to ``day``, for inspection planning.

    Each property's latest inspection up to ``day`` is a max per property (combined map-side), so
    heavily inspected properties cost no more than others.
    """
    ins = raw_distinct(spark, source_dir, "seguradora", ["id_seguradora"])
    props = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_seguradora"])
    last = (raw(spark, source_dir, "vistoria").select("id_imovel", "data_vistoria")
            .where(F.col("id_imovel").isNotNull() & (F.col("data_vistoria") <= F.lit(day)))
            .groupBy("id_imovel").agg(F.max("data_vistoria").alias("last_inspection")))
    since = F.lit(day - _dt.timedelta(days=horizon))
    per_ins = (props.join(last, "id_imovel", "left").groupBy("id_seguradora")
               .agg(F.count(F.lit(1)).alias("properties"),
                    F.count_if(F.col("last_inspection") > since).alias("recently_inspected"),
                    F.count_if(F.col("last_inspection").isNull()).alias("never_inspected")))
    zero = F.lit(0).cast("bigint")
    return ins.join(per_ins, "id_seguradora", "left").select(
        "id_seguradora", F.coalesce("properties", zero).alias("properties"),
        F.coalesce("recently_inspected", zero).alias("recently_inspected"),
        F.coalesce("never_inspected", zero).alias("never_inspected"))


def renewal_offer_list(spark: SparkSession, source_dir: str, day: _dt.date = REPORT_DAY, horizon: int = 90) -> DataFrame:
    """Policies expiring in ``(day, day + horizon]`` with what renewal pricing needs about the property:
    claims and non-negative losses up to ``day``, and the latest inspection on or before ``day``.

    Claims and inspections are aggregated per property first; only those aggregates meet the
    expiring policies, so a property with many claims adds one row to the join.
    """
    expiring = expiring_policies(spark, source_dir, day, horizon)
    claims = (raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"])
              .where(F.col("id_imovel").isNotNull() & (F.col("data_ocorrencia") <= F.lit(day)))
              .groupBy("id_imovel").agg(F.count(F.lit(1)).alias("claims"),
                                        F.sum(non_negative("valor_prejuizo")).alias("loss")))
    inspected = (raw(spark, source_dir, "vistoria").select("id_imovel", "data_vistoria")
                 .where(F.col("id_imovel").isNotNull() & (F.col("data_vistoria") <= F.lit(day)))
                 .groupBy("id_imovel").agg(F.max("data_vistoria").alias("last_inspection")))
    j = expiring.join(claims, "id_imovel", "left").join(inspected, "id_imovel", "left")
    return j.select("id_apolice", "id_imovel", "id_corretor_seguradora", "id_corretor_pessoa", "data_fim", "days_left",
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), round_sum("loss").alias("total_prejuizo"),
                    "last_inspection")


def insurer_exposure_by_state(spark: SparkSession, source_dir: str, day: _dt.date = REPORT_DAY) -> DataFrame:
    """Per insurer and property state: properties, their insured value, and the cover of policies in
    force on ``day`` on them, for concentration limits.

    Policies in force are summed per property first; states are trimmed and upper-cased, with an
    empty or NULL state as the NULL group.  Properties of unknown insurers are left out.
    """
    st = F.upper(strip_whitespace("estado"))
    props = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "id_seguradora", "estado", "valor"]).select(
        "id_imovel", "id_seguradora", F.when(st != "", st).alias("estado"), "valor")
    in_force = (raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "data_inicio", "data_fim",
                                                            "valor_cobertura"])
                .where((F.col("data_inicio") <= F.lit(day)) & (F.col("data_fim") >= F.lit(day)) & F.col("id_imovel").isNotNull())
                .groupBy("id_imovel").agg(F.count(F.lit(1)).alias("policies"),
                                          F.sum(non_negative("valor_cobertura")).alias("cover")))
    insurers = raw_distinct(spark, source_dir, "seguradora", ["id_seguradora"])
    j = props.join(insurers, "id_seguradora", "left_semi").join(in_force, "id_imovel", "left")
    return (j.groupBy("id_seguradora", "estado")
            .agg(F.count(F.lit(1)).alias("properties"), round_sum(F.sum("valor")).alias("total_valor"),
                 F.coalesce(F.sum("policies"), F.lit(0)).cast("bigint").alias("policies_in_force"),
                 round_sum(F.sum("cover")).alias("cover_in_force")))


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.
_NONNEG = "CASE WHEN {c} >= 0 THEN {c} END"
_RSUM = "CAST(round(coalesce(sum({e}), 0), 2) AS DECIMAL(38,2))"

TOP_CLAIMED_PROPERTIES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sinistro WHERE id_imovel IS NOT NULL),
g AS (SELECT id_imovel, count(*) AS claims, {_RSUM.format(e=_NONNEG.format(c='valor_prejuizo'))} AS total_prejuizo
      FROM s GROUP BY id_imovel)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, total_prejuizo DESC, id_imovel) AS INTEGER) AS rank,
       id_imovel, claims, total_prejuizo
FROM g QUALIFY rank <= 20
"""

OVER_INSURED_POLICIES_SQL = """
SELECT a.id_apolice, a.id_imovel, a.valor_cobertura, i.valor AS valor_imovel,
       CAST(a.valor_cobertura - i.valor AS DECIMAL(38,18)) AS excess
FROM (SELECT DISTINCT * FROM apolice) a JOIN (SELECT DISTINCT * FROM imovel) i ON a.id_imovel = i.id_imovel
WHERE a.valor_cobertura > i.valor
"""

INSURER_PORTFOLIO_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM imovel), a AS (SELECT DISTINCT * FROM apolice)
SELECT s.id_seguradora,
       (SELECT count(DISTINCT id_imovel) FROM i WHERE i.id_seguradora = s.id_seguradora) AS properties,
       (SELECT {_RSUM.format(e='valor')} FROM i WHERE i.id_seguradora = s.id_seguradora) AS total_valor,
       (SELECT count(DISTINCT a.id_apolice) FROM a WHERE a.id_imovel IN
          (SELECT id_imovel FROM i WHERE i.id_seguradora = s.id_seguradora)) AS policies,
       (SELECT {_RSUM.format(e=_NONNEG.format(c='a.valor_cobertura'))} FROM a WHERE a.id_imovel IN
          (SELECT id_imovel FROM i WHERE i.id_seguradora = s.id_seguradora)) AS total_cobertura
FROM (SELECT DISTINCT id_seguradora FROM seguradora) s
"""

BROKER_PRODUCTION_SQL = f"""
SELECT id_corretor_seguradora, id_corretor_pessoa, count(DISTINCT id_apolice) AS policies,
       {_RSUM.format(e=_NONNEG.format(c='valor_cobertura'))} AS total_cobertura,
       min(data_inicio) AS first_inicio, max(data_inicio) AS last_inicio
FROM (SELECT DISTINCT * FROM apolice)
WHERE id_corretor_seguradora IS NOT NULL AND id_corretor_pessoa IS NOT NULL
GROUP BY id_corretor_seguradora, id_corretor_pessoa
"""

CLAIMS_BY_STATE_MONTH_SQL = f"""
WITH i AS (SELECT DISTINCT id_imovel, nullif(upper(regexp_replace(estado, '^\\s+|\\s+$', '', 'g')), '') AS estado
           FROM (SELECT DISTINCT * FROM imovel))
SELECT i.estado, CAST(date_trunc('month', s.data_ocorrencia) AS DATE) AS month, count(*) AS claims,
       {_RSUM.format(e=_NONNEG.format(c='s.valor_prejuizo'))} AS total_prejuizo
FROM (SELECT DISTINCT * FROM sinistro) s LEFT JOIN i ON s.id_imovel = i.id_imovel
WHERE s.data_ocorrencia IS NOT NULL
GROUP BY 1, 2
"""

LOSS_RATIO_BY_INSURER_SQL = f"""
WITH i AS (SELECT DISTINCT id_imovel, id_seguradora FROM (SELECT DISTINCT * FROM imovel)),
a AS (SELECT DISTINCT * FROM apolice), s AS (SELECT DISTINCT * FROM sinistro),
l AS (SELECT i.id_seguradora, sum({_NONNEG.format(c='s.valor_prejuizo')}) AS loss
      FROM s JOIN i ON s.id_imovel = i.id_imovel GROUP BY 1),
c AS (SELECT i.id_seguradora, sum({_NONNEG.format(c='a.valor_cobertura')}) AS cover
      FROM a JOIN i ON a.id_imovel = i.id_imovel GROUP BY 1)
SELECT g.id_seguradora, CAST(round(coalesce(l.loss, 0), 2) AS DECIMAL(38,2)) AS total_prejuizo,
       CAST(round(coalesce(c.cover, 0), 2) AS DECIMAL(38,2)) AS total_cobertura,
       CASE WHEN coalesce(c.cover, 0) = 0 THEN NULL ELSE CAST(coalesce(l.loss, 0) AS DOUBLE) / CAST(c.cover AS DOUBLE) END
         AS loss_ratio
FROM (SELECT DISTINCT id_seguradora FROM seguradora) g
LEFT JOIN l ON g.id_seguradora = l.id_seguradora LEFT JOIN c ON g.id_seguradora = c.id_seguradora
"""

CUSTOMER_360_SQL = f"""
WITH i AS (SELECT DISTINCT id_imovel, id_cliente FROM (SELECT DISTINCT * FROM imovel)),
a AS (SELECT DISTINCT * FROM apolice), s AS (SELECT DISTINCT * FROM sinistro)
SELECT c.id_cliente,
       (SELECT count(DISTINCT id_imovel) FROM i WHERE i.id_cliente = c.id_cliente) AS properties,
       (SELECT count(DISTINCT a.id_apolice) FROM a JOIN i ON a.id_imovel = i.id_imovel WHERE i.id_cliente = c.id_cliente)
         AS policies,
       (SELECT {_RSUM.format(e=_NONNEG.format(c='a.valor_cobertura'))} FROM a JOIN i ON a.id_imovel = i.id_imovel
         WHERE i.id_cliente = c.id_cliente) AS total_cobertura,
       (SELECT count(DISTINCT s.id_sinistro) FROM s JOIN i ON s.id_imovel = i.id_imovel WHERE i.id_cliente = c.id_cliente)
         AS claims,
       (SELECT {_RSUM.format(e=_NONNEG.format(c='s.valor_prejuizo'))} FROM s JOIN i ON s.id_imovel = i.id_imovel
         WHERE i.id_cliente = c.id_cliente) AS total_prejuizo
FROM (SELECT DISTINCT id_cliente FROM cliente) c
"""

CUSTOMERS_WHO_ARE_BROKERS_SQL = """
SELECT c.id_pessoa, c.customer_ids, b.insurers
FROM (SELECT id_pessoa, count(DISTINCT id_cliente) AS customer_ids FROM cliente WHERE id_pessoa IS NOT NULL GROUP BY 1) c
JOIN (SELECT id_pessoa, count(DISTINCT id_seguradora) AS insurers FROM corretor WHERE id_pessoa IS NOT NULL GROUP BY 1) b
  ON c.id_pessoa = b.id_pessoa
"""

PROPERTIES_WITHOUT_INSPECTION_SQL = """
SELECT DISTINCT id_imovel FROM imovel
WHERE id_imovel NOT IN (SELECT id_imovel FROM vistoria WHERE id_imovel IS NOT NULL)
"""

CUSTOMERS_WITHOUT_PROPERTY_SQL = """
SELECT DISTINCT id_cliente, id_pessoa FROM cliente
WHERE id_cliente NOT IN (SELECT id_cliente FROM imovel WHERE id_cliente IS NOT NULL)
"""

BROKERS_WITHOUT_POLICY_SQL = """
SELECT DISTINCT c.id_seguradora, c.id_pessoa FROM corretor c
WHERE NOT EXISTS (SELECT 1 FROM apolice a WHERE a.id_corretor_seguradora = c.id_seguradora
                  AND a.id_corretor_pessoa = c.id_pessoa)
"""

HISTORY_WITHOUT_PROPERTY_SQL = """
SELECT id_imovel, count(*) AS entries, min(data_atualizacao) AS first_date, max(data_atualizacao) AS last_date
FROM historico
WHERE id_imovel IS NOT NULL AND id_imovel NOT IN (SELECT id_imovel FROM imovel)
GROUP BY id_imovel
"""

PROPERTY_FURNISHING_TOTALS_SQL = """
SELECT id_imovel, count(*) AS items, CAST(round(sum(valor), 2) AS DECIMAL(38,2)) AS total_valor
FROM (SELECT DISTINCT * FROM mobilia) WHERE id_imovel IS NOT NULL GROUP BY id_imovel
"""

LATEST_INSPECTION_PER_PROPERTY_SQL = """
SELECT id_imovel, id_vistoria, data_vistoria, descricao
FROM (SELECT DISTINCT * FROM vistoria) WHERE id_imovel IS NOT NULL AND data_vistoria IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_imovel ORDER BY data_vistoria DESC, id_vistoria DESC) = 1
"""

ACTIVE_POLICIES_ON_DATE_SQL = """
SELECT DISTINCT id_apolice, id_imovel, id_corretor_seguradora, id_corretor_pessoa, data_inicio, data_fim
FROM (SELECT DISTINCT * FROM apolice)
WHERE data_inicio <= DATE '2024-06-30' AND DATE '2024-06-30' <= data_fim
"""

EXPIRING_POLICIES_SQL = """
SELECT id_apolice, id_imovel, id_corretor_seguradora, id_corretor_pessoa, data_fim,
       CAST(data_fim - DATE '2024-06-30' AS INTEGER) AS days_left
FROM (SELECT DISTINCT * FROM apolice)
WHERE data_inicio IS NOT NULL AND data_fim >= data_inicio
  AND data_fim > DATE '2024-06-30' AND data_fim <= DATE '2024-06-30' + INTERVAL 90 DAY
"""

DEDUPE_POLICIES_SQL = "SELECT DISTINCT * FROM apolice"

POLICY_DETAILS_SQL = """
SELECT a.id_apolice, a.id_imovel, a.data_inicio,
       CASE WHEN a.data_fim < a.data_inicio THEN NULL ELSE a.data_fim END AS data_fim,
       TRY_CAST(CASE WHEN a.valor_cobertura < 0 THEN NULL ELSE round(a.valor_cobertura, 2) END AS DECIMAL(10,2))
         AS valor_cobertura,
       i.tipo, TRY_CAST(round(i.valor, 2) AS DECIMAL(15,2)) AS valor_imovel, p.nome AS nome_corretor,
       s.nome AS nome_seguradora,
       CASE WHEN a.id_corretor_seguradora IS NULL OR a.id_corretor_pessoa IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM corretor c WHERE c.id_seguradora = a.id_corretor_seguradora
                         AND c.id_pessoa = a.id_corretor_pessoa) END AS corretor_registrado
FROM apolice a
LEFT JOIN (SELECT DISTINCT * FROM imovel) i ON a.id_imovel = i.id_imovel
LEFT JOIN (SELECT DISTINCT * FROM pessoa) p ON a.id_corretor_pessoa = p.id_pessoa
LEFT JOIN (SELECT DISTINCT * FROM seguradora) s ON a.id_corretor_seguradora = s.id_seguradora
"""

CLAIM_SEVERITY_BY_TYPE_MONTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM sinistro WHERE data_ocorrencia IS NOT NULL),
i AS (SELECT DISTINCT id_imovel, tipo FROM (SELECT DISTINCT * FROM imovel))
SELECT i.tipo, CAST(date_trunc('month', s.data_ocorrencia) AS DATE) AS month, count(*) AS claims,
       CAST(round(coalesce(sum(CASE WHEN s.valor_prejuizo >= 0 THEN s.valor_prejuizo END), 0), 2) AS DECIMAL(38,2))
         AS total_prejuizo,
       CAST(round(max(CASE WHEN s.valor_prejuizo >= 0 THEN s.valor_prejuizo END), 2) AS DECIMAL(38,2)) AS max_prejuizo
FROM s LEFT JOIN i ON s.id_imovel = i.id_imovel
GROUP BY 1, 2
"""

INSPECTION_RECENCY_BY_INSURER_SQL = """
WITH p AS (SELECT DISTINCT id_imovel, id_seguradora FROM imovel),
l AS (SELECT id_imovel, max(data_vistoria) AS last_inspection FROM vistoria
      WHERE id_imovel IS NOT NULL AND data_vistoria <= DATE '2024-06-30' GROUP BY id_imovel),
g AS (SELECT p.id_seguradora, count(*) AS properties,
             count(*) FILTER (WHERE l.last_inspection > DATE '2024-06-30' - INTERVAL 365 DAY) AS recently_inspected,
             count(*) FILTER (WHERE l.last_inspection IS NULL) AS never_inspected
      FROM p LEFT JOIN l ON p.id_imovel = l.id_imovel GROUP BY 1)
SELECT s.id_seguradora, coalesce(g.properties, 0) AS properties, coalesce(g.recently_inspected, 0) AS recently_inspected,
       coalesce(g.never_inspected, 0) AS never_inspected
FROM (SELECT DISTINCT id_seguradora FROM seguradora) s LEFT JOIN g ON s.id_seguradora = g.id_seguradora
"""

RENEWAL_OFFER_LIST_SQL = """
WITH e AS (SELECT id_apolice, id_imovel, id_corretor_seguradora, id_corretor_pessoa, data_fim,
                  CAST(data_fim - DATE '2024-06-30' AS INTEGER) AS days_left
           FROM (SELECT DISTINCT * FROM apolice)
           WHERE data_inicio IS NOT NULL AND data_fim >= data_inicio
             AND data_fim > DATE '2024-06-30' AND data_fim <= DATE '2024-06-30' + INTERVAL 90 DAY),
c AS (SELECT id_imovel, count(*) AS claims, sum(CASE WHEN valor_prejuizo >= 0 THEN valor_prejuizo END) AS loss
      FROM (SELECT DISTINCT * FROM sinistro) WHERE id_imovel IS NOT NULL AND data_ocorrencia <= DATE '2024-06-30'
      GROUP BY id_imovel),
v AS (SELECT id_imovel, max(data_vistoria) AS last_inspection FROM vistoria
      WHERE id_imovel IS NOT NULL AND data_vistoria <= DATE '2024-06-30' GROUP BY id_imovel)
SELECT e.*, coalesce(c.claims, 0) AS claims, CAST(round(coalesce(c.loss, 0), 2) AS DECIMAL(38,2)) AS total_prejuizo,
       v.last_inspection
FROM e LEFT JOIN c ON e.id_imovel = c.id_imovel LEFT JOIN v ON e.id_imovel = v.id_imovel
"""

INSURER_EXPOSURE_BY_STATE_SQL = """
WITH p AS (SELECT DISTINCT id_imovel, id_seguradora,
                  nullif(upper(regexp_replace(estado, '^\\s+|\\s+$', '', 'g')), '') AS estado, valor
           FROM (SELECT DISTINCT * FROM imovel)
           WHERE id_seguradora IN (SELECT id_seguradora FROM seguradora)),
a AS (SELECT id_imovel, count(*) AS policies, sum(CASE WHEN valor_cobertura >= 0 THEN valor_cobertura END) AS cover
      FROM (SELECT DISTINCT * FROM apolice)
      WHERE data_inicio <= DATE '2024-06-30' AND data_fim >= DATE '2024-06-30' AND id_imovel IS NOT NULL
      GROUP BY id_imovel)
SELECT p.id_seguradora, p.estado, count(*) AS properties,
       CAST(round(coalesce(sum(p.valor), 0), 2) AS DECIMAL(38,2)) AS total_valor,
       CAST(coalesce(sum(a.policies), 0) AS BIGINT) AS policies_in_force,
       CAST(round(coalesce(sum(a.cover), 0), 2) AS DECIMAL(38,2)) AS cover_in_force
FROM p LEFT JOIN a ON p.id_imovel = a.id_imovel
GROUP BY 1, 2
"""
