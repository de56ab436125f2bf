"""What applications and analysts read: one nested document per property, and a star schema of policies and claims."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.relational import bounded_broadcast
from lakeward.plans.curated import (
    DEFAULT_AS_OF, INSURER_BROADCAST_ROWS, build_claims, build_furnishings, build_inspections, build_insurers, build_policies,
    build_properties, person_profile,
)
from lakeward.plans.raw import RawTables, raw, raw_distinct
from lakeward.session import shared_dir
from lakeward.sources import fs
from lakeward.sources.lake import Snapshot, commit_snapshot, current_snapshot, table_dir


def _rows_by_property(rows: DataFrame, name: str) -> DataFrame:
    """Per property, its distinct rows as a list sorted by their own id, the first column."""
    row = F.struct(*[c for c in rows.columns if c != "id_imovel"])
    # A set drops repeated rows before they are shuffled.
    return rows.where("id_imovel IS NOT NULL").groupBy("id_imovel").agg(F.array_sort(F.collect_set(row)).alias(name))


def property_dossier(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per property with all its policies, claims, inspections, furnishings and history.

    Values are the curated ones.  Lists are sorted by their rows' own ids and empty where a property has no rows.
    Every table moves once, to its properties.  A property's document is a single row, so it must fit into a
    task's memory, as it must into that of whoever looks it up.
    """
    properties = build_properties(
        raw_distinct(spark, source_dir, "imovel"), raw(spark, source_dir, "cliente"),
        raw_distinct(spark, source_dir, "pessoa", ["id_pessoa", "nome", "cpf", "telefone", "email"]), raw(spark, source_dir, "seguradora"))
    documents = properties.select("id_imovel", "tipo", "valor", "endereco_completo", "nome_cliente", "nome_seguradora")
    lists = {
        "apolices": build_policies(raw(spark, source_dir, "apolice")),
        "sinistros": build_claims(raw(spark, source_dir, "sinistro")),
        "vistorias": build_inspections(raw(spark, source_dir, "vistoria")),
        "mobilias": build_furnishings(raw(spark, source_dir, "mobilia")),
        "historicos": raw(spark, source_dir, "historico"),
    }
    for name, rows in lists.items():
        documents = documents.join(_rows_by_property(rows, name), "id_imovel", "left")
    return documents.withColumns({name: F.coalesce(name, F.array().cast(documents.schema[name].dataType)) for name in lists})


DIMENSIONS = {"imovel": "id_imovel", "cliente": "id_cliente", "seguradora": "id_seguradora", "corretor": "id_corretor"}
FACTS = ("apolice", "sinistro")


def _dimensions(t: RawTables, as_of) -> dict[str, DataFrame]:
    """Properties, customers, insurers and brokers with their curated columns, one row per id."""
    # Rows with one id are copies.  Removed by id, they move once, straight to the join, and with only the columns it uses.
    people = t["pessoa"].dropDuplicates(["id_pessoa"])
    customers = t["cliente"].distinct().select("id_cliente", F.col("id_pessoa").alias("person_ref"))
    brokers = t["corretor"].select(F.col("id_pessoa").alias("id_corretor"), F.col("id_pessoa").alias("person_ref")).distinct()
    # Few persons are brokers.  While the registry is small enough to broadcast, Spark drops the others before they move.
    sellers = people.join(brokers.select(F.col("person_ref").alias("id_pessoa")), "id_pessoa", "left_semi")
    return {
        "imovel": build_properties(t["imovel"].distinct(), t["cliente"], people, t["seguradora"]),
        "cliente": person_profile(customers, people, ["id_cliente"], as_of),
        "seguradora": build_insurers(t["seguradora"].distinct()),
        "corretor": person_profile(brokers, sellers, ["id_corretor"], as_of),
    }


def _known(facts: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``facts`` with ``column`` blanked where ``ids``, a table of one column of distinct ids, lacks it."""
    found = ids.toDF("_found")
    return facts.join(found, F.col(column) == F.col("_found"), "left").withColumn(column, F.col("_found")).drop("_found")


def reporting_star_schema(spark: SparkSession, source_dir: str, lake_root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Builds the reporting layer and returns its facts, one row per policy and per claim.

    Facts name their property, customer, insurer and broker only where the dimension has that id, so joining a
    dimension never adds or drops facts.  They are looked up in the dimensions as written.  The six tables, all from
    the same raw snapshots, lie in one folder that becomes current in a single step (``read_star``).
    """
    root = lake_root or shared_dir(spark, "lake")
    t = RawTables(spark, source_dir)
    star = fs.join(table_dir(root, "gold", "star"), f"snap-{uuid.uuid4().hex[:12]}")

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(fs.join(star, name))
        return spark.read.schema(rows.schema).parquet(fs.join(star, name))

    try:
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            written = dict(zip(DIMENSIONS, pool.map(lambda d: write(f"dim_{d[0]}", d[1]), _dimensions(t, as_of).items())))
        ids = {name: written[name].select(key) for name, key in DIMENSIONS.items()}
        ids["seguradora"] = bounded_broadcast(ids["seguradora"], INSURER_BROADCAST_ROWS)

        # Owner and insurer are settled per property, before the far more numerous facts meet them.
        parties = written["imovel"].select(F.col("id_imovel").alias("_property"), F.col("imovel_id_cliente").alias("id_cliente"), F.col("imovel_id_seguradora").alias("_insurer"))
        parties = _known(_known(parties, "id_cliente", ids["cliente"]), "_insurer", ids["seguradora"])

        policies = build_policies(t["apolice"]).drop("data_fim").distinct().select(
            F.lit("apolice").alias("fact"), F.col("id_apolice").alias("id"), F.col("data_inicio").alias("day"), "id_imovel",
            F.col("id_corretor_seguradora").alias("id_seguradora"), F.col("id_corretor_pessoa").alias("id_corretor"), F.col("valor_cobertura").alias("amount"))
        policies = _known(_known(policies, "id_seguradora", ids["seguradora"]), "id_corretor", ids["corretor"])
        claims = build_claims(t["sinistro"]).drop("descricao").distinct().select(
            F.lit("sinistro").alias("fact"), F.col("id_sinistro").alias("id"), F.col("data_ocorrencia").alias("day"), "id_imovel",
            F.lit(None).cast("bigint").alias("id_corretor"), F.col("valor_prejuizo").alias("amount"))

        def fact(name: str, rows: DataFrame, insurer: str) -> DataFrame:
            placed = rows.join(parties, F.col("id_imovel") == F.col("_property"), "left")
            return write(f"fact_{name}", placed.select(
                "fact", "id", "day", F.col("_property").alias("id_imovel"), "id_cliente", F.col(insurer).alias("id_seguradora"),
                "id_corretor", F.col("amount").cast("decimal(15,2)").alias("amount")))

        facts = fact("apolice", policies, "id_seguradora").unionAll(fact("sinistro", claims, "_insurer"))
    except Exception:
        fs.delete_own(spark, star)
        raise
    commit_snapshot(spark, root, "gold", Snapshot("star", star, 0))
    return facts


def read_star(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """A table of the current star schema: ``dim_`` or ``fact_`` and the source table's name."""
    star = current_snapshot(spark, lake_root, "gold", "star")
    if star is None:
        raise FileNotFoundError(f"no star schema under {lake_root}")
    return spark.read.parquet(fs.join(star, table))


# Reference SQL (DuckDB dialect, raw tables as views).
_ADDRESS = "concat_ws(', ', i.rua, CAST(i.numero AS VARCHAR), i.bairro, i.cidade, i.estado, i.cep)"
_END = "CASE WHEN data_fim < data_inicio THEN NULL ELSE data_fim END"
_MONEY = "TRY_CAST(CASE WHEN {c} < 0 THEN NULL ELSE round({c}, 2) END AS DECIMAL({p},2))"
_COVER, _LOSS = _MONEY.format(c="valor_cobertura", p=10), _MONEY.format(c="valor_prejuizo", p=15)

PROPERTY_DOSSIER_SQL = f"""
WITH a AS (SELECT id_imovel, list({{'id_apolice': id_apolice, 'id_corretor_pessoa': id_corretor_pessoa,
             'id_corretor_seguradora': id_corretor_seguradora, 'data_inicio': data_inicio, 'data_fim': {_END},
             'valor_cobertura': {_COVER}}} ORDER BY id_apolice) AS l FROM (SELECT DISTINCT * FROM apolice) GROUP BY id_imovel),
s AS (SELECT id_imovel, list({{'id_sinistro': id_sinistro, 'data_ocorrencia': data_ocorrencia, 'descricao': descricao,
        'valor_prejuizo': {_LOSS}}} ORDER BY id_sinistro) AS l FROM (SELECT DISTINCT * FROM sinistro) GROUP BY id_imovel),
v AS (SELECT id_imovel, list({{'id_vistoria': id_vistoria, 'data_vistoria': data_vistoria, 'descricao': descricao}} ORDER BY id_vistoria) AS l
      FROM (SELECT DISTINCT * FROM vistoria) GROUP BY id_imovel),
m AS (SELECT id_imovel, list({{'id_mobilia': id_mobilia, 'nome': nome, 'valor': TRY_CAST(round(valor, 2) AS DECIMAL(10,2))}} ORDER BY id_mobilia) AS l
      FROM (SELECT DISTINCT * FROM mobilia) GROUP BY id_imovel),
h AS (SELECT id_imovel, list({{'id_historico': id_historico, 'data_atualizacao': data_atualizacao, 'descricao': descricao}} ORDER BY id_historico) AS l
      FROM (SELECT DISTINCT * FROM historico) GROUP BY id_imovel)
SELECT i.id_imovel, i.tipo, TRY_CAST(round(i.valor, 2) AS DECIMAL(15,2)) AS valor, {_ADDRESS} AS endereco_completo, p.nome AS nome_cliente,
       g.nome AS nome_seguradora, coalesce(a.l, []) AS apolices, coalesce(s.l, []) AS sinistros, coalesce(v.l, []) AS vistorias,
       coalesce(m.l, []) AS mobilias, coalesce(h.l, []) AS historicos
FROM (SELECT DISTINCT * FROM imovel) i
LEFT JOIN cliente c ON i.id_cliente = c.id_cliente LEFT JOIN (SELECT DISTINCT * FROM pessoa) p ON c.id_pessoa = p.id_pessoa
LEFT JOIN seguradora g ON i.id_seguradora = g.id_seguradora
LEFT JOIN a ON i.id_imovel = a.id_imovel LEFT JOIN s ON i.id_imovel = s.id_imovel LEFT JOIN v ON i.id_imovel = v.id_imovel
LEFT JOIN m ON i.id_imovel = m.id_imovel LEFT JOIN h ON i.id_imovel = h.id_imovel
"""

REPORTING_FACTS_SQL = f"""
WITH i AS (SELECT DISTINCT id_imovel, id_cliente, id_seguradora FROM imovel),
f AS (SELECT DISTINCT 'apolice' AS fact, id_apolice AS id, data_inicio AS "day", a.id_imovel, id_corretor_seguradora AS insurer,
             id_corretor_pessoa AS broker, {_COVER} AS amount FROM apolice a
      UNION ALL
      SELECT DISTINCT 'sinistro', id_sinistro, data_ocorrencia, s.id_imovel, i.id_seguradora, NULL, {_LOSS}
      FROM sinistro s LEFT JOIN i ON s.id_imovel = i.id_imovel)
SELECT fact, id, "day", i.id_imovel, (SELECT min(c.id_cliente) FROM cliente c WHERE c.id_cliente = i.id_cliente) AS id_cliente,
       (SELECT min(g.id_seguradora) FROM seguradora g WHERE g.id_seguradora = insurer) AS id_seguradora,
       (SELECT min(b.id_pessoa) FROM corretor b WHERE b.id_pessoa = broker) AS id_corretor, CAST(amount AS DECIMAL(15,2)) AS amount
FROM f LEFT JOIN i ON f.id_imovel = i.id_imovel
"""
