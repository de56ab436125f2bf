"""Claims against insured time: how often they occur, what is still open, who pays, and who may claim next.

Days bound every group here: policies and claims are reduced to one row per property and day before any
ordered step, so a property with a third of all rows is as quick as any other.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions import non_negative, round_sum
from lakeward.operators.intervals import range_join
from lakeward.plans.curated import build_claims
from lakeward.plans.raw import raw_distinct

LAST_DAY = _dt.date(2025, 12, 31)


def insured_periods(apolice: DataFrame, last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Per property and calendar year, the days that any policy insures, as periods without overlap.

    Columns: ``id_imovel``, ``year``, ``first``, ``last`` (both insured).  Policies need a property and both dates;
    days after ``last_day`` don't count.
    """
    terms = apolice.where("id_imovel IS NOT NULL AND data_fim IS NOT NULL").select(
        "id_imovel", F.col("data_inicio").alias("first"), F.least("data_fim", F.lit(last_day)).alias("last")).where("first <= last")
    # At most one row per first day is left to be put in order; years are cut only after that, so that their pieces never move.
    longest = terms.groupBy("id_imovel", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("id_imovel").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = longest.withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1))).where("first <= last")
    return uncovered.select("*", F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year")).select(
        "id_imovel", "year", F.greatest("first", F.make_date("year", F.lit(1), F.lit(1))).alias("first"), F.least("last", F.make_date("year", F.lit(12), F.lit(31))).alias("last"))


def claim_frequency_by_year(spark: SparkSession, source_dir: str, last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Claims and losses per insured property-year, by property type and calendar year, for setting premiums.

    Only days on which a policy covers the property count, each once, and only claims on such days.
    """
    periods = insured_periods(raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "data_inicio", "data_fim"]), last_day)
    claims = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"])
    by_day = (claims.where("id_imovel IS NOT NULL AND data_ocorrencia IS NOT NULL").groupBy(F.col("id_imovel").alias("_property"), F.col("data_ocorrencia").alias("_day"))
              .agg(F.count("*").alias("claims"), F.sum(non_negative("valor_prejuizo")).alias("loss")))
    by_day = by_day.withColumn("_day_before", F.lag("_day").over(Window.partitionBy("_property").orderBy("_day")))
    types = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "tipo"])
    # Joined on the property alone, periods stay where they were put in order, up to the sums per type.
    on_insured_days = (F.col("id_imovel") == F.col("_property")) & F.col("_day").between(F.col("first"), F.col("last"))
    # A period with claims on several days comes once for each; its length counts with the first.
    counts = F.coalesce(F.col("_day_before") < F.col("first"), F.lit(True))
    total = periods.join(types, "id_imovel", "left").join(by_day, on_insured_days, "left").groupBy("tipo", "year").agg(
        F.sum(F.when(counts, F.datediff("last", "first") + 1)).alias("insured_days"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"), F.sum("loss").alias("loss"))
    per_year = F.lit(365.0) / F.col("insured_days")
    return total.select("tipo", "year", "insured_days", "claims", round_sum("loss").alias("total_prejuizo"), (F.col("claims") * per_year).alias("claims_per_year"),
                        (F.coalesce(F.col("loss").cast("double"), F.lit(0.0)) * per_year).alias("loss_per_year"))


def claim_loss_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's loss shared among all policies that cover it, in proportion to their cover.

    What is payable is the loss, or all covers together if they are less, in whole cents.  Policies in order of id
    get the cents between their places in the running sum of covers, so that shares add up to it exactly, and
    none is a cent or more from its exact part (up to ten trillion payable).
    """
    claims = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"]).where("valor_prejuizo > 0")
    policies = raw_distinct(spark, source_dir, "apolice", ["id_apolice", "id_imovel", "data_inicio", "data_fim", "id_corretor_seguradora", "valor_cobertura"]).where("valor_cobertura > 0")
    pairs = range_join(claims, policies, "id_imovel", "data_ocorrencia", "data_inicio", "data_fim")
    claim = Window.partitionBy("id_sinistro")
    so_far = claim.orderBy("id_apolice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = pairs.withColumns({"covers": F.sum("valor_cobertura").over(claim), "up_to": F.sum("valor_cobertura").over(so_far)}).withColumn(
        "payable", round_sum(F.least("valor_prejuizo", "covers")))
    place = F.when(F.col("up_to") == F.col("covers"), F.col("payable")).otherwise(
        F.least("payable", F.floor(F.col("payable") * (F.col("up_to").cast("double") / F.col("covers").cast("double")).cast("decimal(18,17)"), F.lit(2)).cast("decimal(38,2)")))
    before = F.coalesce(F.lag("place").over(claim.orderBy("id_apolice")), F.lit(0))
    return shared.withColumn("place", place).select("id_sinistro", "id_apolice", "id_corretor_seguradora", "valor_prejuizo", "valor_cobertura", "payable",
                                                    (F.col("place") - before).cast("decimal(38,2)").alias("share"))


def claim_reserve_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims still open at the end of each loss month, and their declared losses.

    Claims come in with their loss month and go out with their closing month, or at once if they were closed before
    the loss; the running balance is taken over months, never over claims.
    """
    claims = raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "data_ocorrencia", "valor_prejuizo"]).where("data_ocorrencia IS NOT NULL")
    closings = raw_distinct(spark, source_dir, "encerramento", ["id_sinistro", "data_encerramento"]).where("data_encerramento IS NOT NULL")
    loss = F.coalesce(non_negative("valor_prejuizo"), F.lit(0).cast("decimal(38,18)"))
    came, went = F.trunc("data_ocorrencia", "month"), F.trunc(F.greatest("data_ocorrencia", "data_encerramento"), "month")
    moves = claims.join(closings, "id_sinistro", "left").select(F.explode(F.array(
        F.struct(came.alias("month"), F.lit(1).alias("n"), F.lit(1).alias("new"), loss.alias("loss")),
        F.struct(F.when(F.col("data_encerramento").isNotNull(), went).alias("month"), F.lit(-1).alias("n"), F.lit(0).alias("new"), (-loss).alias("loss")))).alias("m")).select("m.*")
    months = moves.where("month IS NOT NULL").groupBy("month").agg(F.sum("n").alias("n"), F.sum("new").alias("new"), F.sum("loss").alias("loss"))
    until_now = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("month", "new", F.sum("n").over(until_now).alias("open_claims"), round_sum(F.sum("loss").over(until_now)).alias("reserve")).where("new > 0").drop("new")


#: Years that the claim risk is learnt from, years of claims that it looks at, and the count from which all are alike.
LEARNT_YEARS, SEEN_YEARS, MANY_CLAIMS = 3, 6, 8


def property_claim_risk(spark: SparkSession, source_dir: str, day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """How likely each property is to have a claim in the 365 days after ``day``.

    Properties are alike if they had as many claims (or 8 and more) in the six years before.  Their risk is how many
    alike properties had a claim in the year that followed, over the last three years known in full, drawn a little
    towards the share among all properties.
    """
    claims = (raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia"])
              .where(F.col("id_imovel").isNotNull() & (F.col("data_ocorrencia") <= F.lit(day))))
    year = _dt.timedelta(365)

    def view(back: int) -> Column:
        """What was known ``back`` years ago, and whether a claim followed."""
        then = day - back * year
        seen = F.count_if((F.col("data_ocorrencia") > F.lit(then - SEEN_YEARS * year)) & (F.col("data_ocorrencia") <= F.lit(then)))
        followed = F.count_if((F.col("data_ocorrencia") > F.lit(then)) & (F.col("data_ocorrencia") <= F.lit(then + year))) > 0
        return F.struct(F.lit(back).alias("back"), F.least(seen, F.lit(MANY_CLAIMS)).alias("seen"), followed.alias("followed"))

    per_property = claims.groupBy("id_imovel").agg(F.count("*").alias("past_claims"), F.array(*map(view, range(LEARNT_YEARS + 1))).alias("views"))
    quiet = F.array(*[F.struct(F.lit(i).alias("back"), F.lit(0).cast("long").alias("seen"), F.lit(False).alias("followed")) for i in range(LEARNT_YEARS + 1)])
    properties = (raw_distinct(spark, source_dir, "imovel", ["id_imovel"]).join(per_property, "id_imovel", "left")
                  .select("id_imovel", F.coalesce("past_claims", F.lit(0)).alias("past_claims"), F.coalesce("views", quiet).alias("views")))
    # One row for each number of claims seen, so at most nine.
    alike = (properties.select(F.explode("views").alias("v")).select("v.*").where("back > 0").groupBy("seen")
             .agg(F.count("*").alias("n"), F.count_if("followed").alias("hits")))
    every = Window.partitionBy()
    usual = (F.sum("hits").over(every) + 1) / (F.sum("n").over(every) + 2)
    risks = alike.select("seen", ((F.col("hits") + 3 * usual) / (F.col("n") + 3)).alias("risk"), usual.alias("usual"))
    now = properties.select("id_imovel", "past_claims", F.get("views", F.lit(0))["seen"].alias("seen"))
    all_of_them = risks.agg(F.max("usual").alias("usual"))
    return now.join(F.broadcast(risks.drop("usual")), "seen", "left").join(F.broadcast(all_of_them)).select(
        "id_imovel", "past_claims", F.coalesce("risk", "usual", F.lit(0.5)).alias("risk"))


#: Causes of damage and the words that name them in claim texts.
CAUSES = {"fire": ("incêndio", "curto-circuito"), "water": ("alagamento", "vazamento", "infiltração"), "storm": ("granizo", "vendaval"), "theft": ("furto", "arrombamento")}


def _unaccented(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All letters that are an ASCII letter with accents, and those ASCII letters."""
    letters = [c for c in map(chr, range(0x80, 0x2000)) if len(_unaccented(c)) == 1 and _unaccented(c).isascii()]
    return "".join(letters), "".join(map(_unaccented, letters))


def claim_causes_by_year(spark: SparkSession, source_dir: str, causes: dict[str, tuple[str, ...]] = CAUSES) -> DataFrame:
    """Claims and losses per cause of damage and year.

    A claim's cause is that of the first whole word in its text that names one, whatever its case, accents and
    Unicode form; without one it is NULL.
    """
    claims = raw_distinct(spark, source_dir, "sinistro").where("data_ocorrencia IS NOT NULL")
    text = F.lower(F.translate(F.regexp_replace("descricao", r"\p{M}", ""), *_accented()))
    named = {_unaccented(word).lower(): cause for cause, words in causes.items() for word in words}
    any_word = "|".join(f"\\Q{word}\\E" for word in sorted(named, key=len, reverse=True))
    word = F.regexp_extract(text, rf"(?<![\p{{L}}\p{{N}}])({any_word})(?![\p{{L}}\p{{N}}])", 1)
    cause = F.coalesce(*[F.when(word == w, F.lit(c)) for w, c in named.items()])
    return (claims.groupBy(cause.alias("cause"), F.year("data_ocorrencia").alias("year"))
            .agg(F.count("*").alias("claims"), round_sum(F.sum(non_negative("valor_prejuizo"))).alias("total_prejuizo")))


def claim_loss_events(spark: SparkSession, source_dir: str, days: int = 3) -> DataFrame:
    """Claims that struck one city within ``days`` days of each other, as one loss event each.

    In every city, an event begins on the first loss day that no earlier event holds.  That order is found over a
    city's loss days, whose number the calendar bounds, and claims then find their event by city and day.
    """
    def place(column: str) -> Column:
        return F.upper(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))

    where = (raw_distinct(spark, source_dir, "imovel", ["id_imovel", "estado", "cidade"])
             .select("id_imovel", place("estado").alias("estado"), place("cidade").alias("cidade")).where("estado <> '' AND cidade <> ''"))
    by_day = (raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"]).where("data_ocorrencia IS NOT NULL")
              .groupBy("id_imovel", F.col("data_ocorrencia").alias("day")).agg(F.count("*").alias("claims"), F.sum(non_negative("valor_prejuizo")).alias("loss"))
              .join(where, "id_imovel"))
    loss_days = by_day.groupBy("estado", "cidade").agg(F.array_sort(F.collect_set("day")).alias("days"))
    begun = F.aggregate("days", F.array().cast("array<date>"), lambda begins, day: F.when(
        (F.size(begins) == 0) | (F.datediff(day, F.element_at(begins, F.greatest(F.size(begins), F.lit(1)))) >= days), F.concat(begins, F.array(day))).otherwise(begins))
    events = (loss_days.select("estado", "cidade", F.explode(begun).alias("event"))
              .select("*", F.explode(F.sequence("event", F.date_add("event", days - 1))).alias("day")))
    return (by_day.join(events, ["estado", "cidade", "day"]).groupBy("estado", "cidade", "event")
            .agg(F.max("day").alias("last_day"), F.sum("claims").alias("claims"), F.count_distinct("id_imovel").alias("properties"), round_sum(F.sum("loss")).alias("total_prejuizo"))
            .withColumnRenamed("event", "first_day"))


def claim_ultimate_losses(spark: SparkSession, source_dir: str, last_year: int = 2025) -> DataFrame:
    """Settled losses per loss year and years since, and how far they will still grow.

    Growth from one lag to the next is what all years known at both had together (the chain ladder).  Spark adds up the
    claims; only the triangle of loss years and lags, a row for each, is worked out on the driver.
    """
    claims = (build_claims(raw_distinct(spark, source_dir, "sinistro")).where(F.col("valor_prejuizo").isNotNull() & (F.year("data_ocorrencia") <= last_year))
              .select("id_sinistro", F.year("data_ocorrencia").alias("loss_year"), "valor_prejuizo"))
    closed = raw_distinct(spark, source_dir, "encerramento", ["id_sinistro", "data_encerramento"])
    lag = F.greatest(F.year("data_encerramento") - F.col("loss_year"), F.when(F.col("data_encerramento").isNotNull(), F.lit(0)))
    lag = F.when(F.col("data_encerramento").isNotNull() & (F.col("loss_year") + lag <= last_year), lag)
    sums = claims.join(closed, "id_sinistro", "left").groupBy("loss_year", lag.alias("lag")).agg(F.sum("valor_prejuizo").alias("loss")).collect()
    years = sorted({r["loss_year"] for r in sums})
    lags = range(last_year - years[0] + 1) if years else ()
    new = {(r["loss_year"], r["lag"]): r["loss"] for r in sums}
    settled, growth = {(y, -1): Decimal(0) for y in years}, {}
    for k in lags:
        known = [y for y in years if y + k <= last_year]
        for y in known:
            settled[y, k] = settled[y, k - 1] + new.get((y, k), 0)
        before = sum(settled[y, k - 1] for y in known)
        growth[k] = float(sum(settled[y, k] for y in known) / before) if before else 1.0
        for y in set(years) - set(known):
            settled[y, k] = float(settled[y, k - 1]) * growth[k]
    rows = [(y, k, float(settled[y, k]), y + k > last_year) for y in years for k in lags]
    return spark.createDataFrame(rows, "loss_year int, lag int, settled double, projected boolean")


# Reference SQL (DuckDB dialect, raw tables as views).
CLAIM_FREQUENCY_BY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT id_imovel, unnest(generate_series(data_inicio, least(data_fim, DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS day
           FROM apolice WHERE id_imovel IS NOT NULL AND data_inicio <= data_fim),
s AS (SELECT id_imovel, data_ocorrencia AS day, count(*) AS claims, sum(CASE WHEN valor_prejuizo >= 0 THEN valor_prejuizo END) AS loss
      FROM (SELECT DISTINCT * FROM sinistro) GROUP BY ALL),
i AS (SELECT DISTINCT id_imovel, tipo FROM imovel),
t AS (SELECT tipo, year(day) AS year, count(*) AS insured_days, coalesce(sum(claims), 0) AS claims, coalesce(sum(loss), 0) AS loss
      FROM d LEFT JOIN s USING (id_imovel, day) LEFT JOIN i USING (id_imovel) GROUP BY ALL)
SELECT tipo, CAST(year AS INTEGER) AS year, insured_days, CAST(claims AS BIGINT) AS claims, CAST(round(loss, 2) AS DECIMAL(38,2)) AS total_prejuizo,
       claims * (365.0::DOUBLE / insured_days) AS claims_per_year, loss::DOUBLE * (365.0::DOUBLE / insured_days) AS loss_per_year FROM t
"""

CLAIM_RESERVE_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT id_sinistro, data_ocorrencia, valor_prejuizo FROM sinistro WHERE data_ocorrencia IS NOT NULL),
e AS (SELECT DISTINCT * FROM encerramento),
m AS (SELECT DISTINCT CAST(date_trunc('month', data_ocorrencia) AS DATE) AS month FROM s)
SELECT month, count(id_sinistro) AS open_claims,
       CAST(round(coalesce(sum(CASE WHEN valor_prejuizo >= 0 THEN valor_prejuizo END), 0), 2) AS DECIMAL(38,2)) AS reserve
FROM m LEFT JOIN (SELECT s.*, data_encerramento AS closed FROM s LEFT JOIN e USING (id_sinistro)) o
  ON o.data_ocorrencia <= last_day(month) AND (closed IS NULL OR closed > last_day(month)) GROUP BY month
"""

CLAIM_CAUSES_BY_YEAR_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM sinistro WHERE data_ocorrencia IS NOT NULL),
w AS (SELECT *, regexp_extract(lower(strip_accents(descricao)),
        '(?:^|[^\p{L}\p{N}])(incendio|curto-circuito|alagamento|vazamento|infiltracao|granizo|vendaval|furto|arrombamento)(?:$|[^\p{L}\p{N}])', 1) AS word FROM s)
SELECT CASE WHEN word IN ('incendio', 'curto-circuito') THEN 'fire' WHEN word IN ('alagamento', 'vazamento', 'infiltracao') THEN 'water'
            WHEN word IN ('granizo', 'vendaval') THEN 'storm' WHEN word IN ('furto', 'arrombamento') THEN 'theft' END AS cause,
       CAST(year(data_ocorrencia) AS INTEGER) AS year, count(*) AS claims,
       CAST(round(coalesce(sum(CASE WHEN valor_prejuizo >= 0 THEN valor_prejuizo END), 0), 2) AS DECIMAL(38,2)) AS total_prejuizo
FROM w GROUP BY ALL
"""
