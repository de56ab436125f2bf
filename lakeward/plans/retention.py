"""Erasing the personal data of people with whom all business ended long ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import null_if_before
from lakeward.plans.curated import DEFAULT_AS_OF, build_curated
from lakeward.plans.raw import RawTables
from lakeward.session import shared_dir
from lakeward.sources import fs
from lakeward.sources.lake import current_snapshot, snapshot_overwrite, table_dir

#: Curated tables with columns of persons.
PERSONAL_TABLES = ("cliente", "corretor", "imovel")

#: Further lake tables with such columns, by layer; ``pessoa`` holds them in every layer.
PERSONAL_COPIES = {"silver": PERSONAL_TABLES, "keyed": ("imovel",), "gold": ("star",)}


def expired_persons(tables: dict[str, DataFrame], first_kept: dt.date) -> DataFrame:
    """Ids of people with at least one policy whose policies and claims all ended before ``first_kept``.

    A person's policies are those on properties that they own and those that they sold; their claims are those on
    these properties.  Without an end date nothing has ended.  Whether all has ended is settled per property
    first, so a property or broker with very many rows is one row per task before anything is shuffled.
    """
    def ended(day: Column) -> Column:
        return F.coalesce(day < F.lit(first_kept), F.lit(False))

    def settled(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.bool_and("ended").alias("ended"), F.bool_or("insured").alias("insured"))

    policies = tables["apolice"].select("id_imovel", F.col("id_corretor_pessoa").alias("id_pessoa"), ended(null_if_before("data_fim", "data_inicio")).alias("ended"), F.lit(True).alias("insured"))
    closings = tables["encerramento"].distinct()
    claims = tables["sinistro"].select("id_sinistro", "id_imovel").join(closings, "id_sinistro", "left").select("id_imovel", ended(F.col("data_encerramento")).alias("ended"), F.lit(False).alias("insured"))
    by_property = settled(policies.drop("id_pessoa").unionAll(claims), "id_imovel")
    owners = tables["imovel"].select("id_imovel", "id_cliente").distinct().join(tables["cliente"], "id_cliente").select("id_imovel", "id_pessoa")
    owned = owners.join(by_property, "id_imovel").select("id_pessoa", "ended", "insured")
    return settled(owned.unionAll(policies.drop("id_imovel")), "id_pessoa").where("ended AND insured").select("id_pessoa")


def erase_expired_persons(spark: SparkSession, source_dir: str, lake_root: str | None = None, first_kept: dt.date = dt.date(2021, 1, 1),
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Blanks everything but the id of people whose last policy or claim ended before ``first_kept``.

    The result replaces the lake's raw person table, where ``erased`` tells blanks of this kind from missing values,
    and the curated customers, brokers and properties are rebuilt from it.  Only erased rows are ever written.  Copies
    that earlier runs left are no longer current but still readable: delete the folders that ``older_copies`` lists.
    """
    root = lake_root or shared_dir(spark, "lake")
    tables = RawTables(spark, source_dir)
    expired = expired_persons(tables, first_kept).withColumn("erased", F.lit(True))
    people = tables["pessoa"].distinct().join(expired, "id_pessoa", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    details = [F.when(~F.col("erased"), F.col(c)).alias(c) for c in tables["pessoa"].columns if c != "id_pessoa"]
    erased = spark.read.parquet(snapshot_overwrite(people.select("id_pessoa", "erased", *details), root, "bronze", "pessoa").path)
    tables["pessoa"] = erased
    for table in PERSONAL_TABLES:
        snapshot_overwrite(build_curated(table, tables, as_of), root, "silver", table)
    return erased


def older_copies(spark: SparkSession, lake_root: str) -> list[str]:
    """Folders of the lake with persons' data other than the current raw persons and the tables curated from them.

    After an erasure these may still hold erased values.  Tables that are still used, such as histories and the star
    schema, must be rebuilt from the erased persons before their old folders are deleted.
    """
    kept = {current_snapshot(spark, lake_root, layer, table) for layer, table in [("bronze", "pessoa"), *(("silver", t) for t in PERSONAL_TABLES)]}
    found = []
    for layer in (name for name, is_dir, _ in fs.list_dir(spark, lake_root) if is_dir):
        for table in ("pessoa", *PERSONAL_COPIES.get(layer, ())):
            folder = table_dir(lake_root, layer, table)
            found += [path for name, is_dir, _ in fs.list_dir(spark, folder) if is_dir and (path := fs.join(folder, name)) not in kept]
    return found


# Reference SQL (DuckDB dialect, raw tables as views).
ERASED_PERSONS_SQL = """
WITH owned AS (SELECT DISTINCT c.id_pessoa, i.id_imovel FROM imovel i JOIN cliente c ON i.id_cliente = c.id_cliente),
ends AS (
  SELECT o.id_pessoa, CASE WHEN data_fim >= data_inicio OR data_inicio IS NULL THEN data_fim END AS d, true AS policy FROM apolice a JOIN owned o ON a.id_imovel = o.id_imovel
  UNION ALL
  SELECT id_corretor_pessoa, CASE WHEN data_fim >= data_inicio OR data_inicio IS NULL THEN data_fim END, true FROM apolice
  UNION ALL
  SELECT o.id_pessoa, e.data_encerramento, false FROM sinistro s JOIN owned o ON s.id_imovel = o.id_imovel LEFT JOIN encerramento e ON s.id_sinistro = e.id_sinistro),
gone AS (SELECT id_pessoa FROM ends GROUP BY id_pessoa HAVING bool_or(policy) AND bool_and(coalesce(d < DATE '2021-01-01', false)))
SELECT p.id_pessoa, g.id_pessoa IS NOT NULL AS erased,
       CASE WHEN g.id_pessoa IS NULL THEN nome END AS nome, CASE WHEN g.id_pessoa IS NULL THEN cpf END AS cpf,
       CASE WHEN g.id_pessoa IS NULL THEN telefone END AS telefone, CASE WHEN g.id_pessoa IS NULL THEN email END AS email,
       CASE WHEN g.id_pessoa IS NULL THEN data_nasc END AS data_nasc, CASE WHEN g.id_pessoa IS NULL THEN rua END AS rua,
       CASE WHEN g.id_pessoa IS NULL THEN numero END AS numero, CASE WHEN g.id_pessoa IS NULL THEN bairro END AS bairro,
       CASE WHEN g.id_pessoa IS NULL THEN cidade END AS cidade, CASE WHEN g.id_pessoa IS NULL THEN estado END AS estado,
       CASE WHEN g.id_pessoa IS NULL THEN cep END AS cep
FROM (SELECT DISTINCT * FROM pessoa) p LEFT JOIN gone g ON p.id_pessoa = g.id_pessoa
"""
