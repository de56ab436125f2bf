"""The eight curated (silver) tables, built from raw snapshots.

Each ``build_*`` function is a pure ``DataFrame -> DataFrame`` composition; each job function of
the same table name reads the raw tables of a source folder, builds the table, writes it to the
lake as a whole-table snapshot and returns it read back.

Curation keeps every row (amounts and dates that break a rule are blanked, not dropped), so the
curated tables can be reconciled one for one with the raw ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import calendar_age, clean_amount, digits_only, full_address, null_if_before, round_amount
from lakeward.operators.relational import bounded_broadcast, preview_rows
from lakeward.plans.raw import raw
from lakeward.session import shared_dir
from lakeward.sources.lake import snapshot_overwrite

# Valuation date of a run unless the caller passes one: ages must not move with the clock between
# reruns, so every run pins one date for all of its ages.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)

# The insurer table is a fixed, short list; it is broadcast after checking it stays this small.
INSURER_BROADCAST_ROWS = 100_000


def build_policies(apolice: DataFrame) -> DataFrame:
    """Blanks an end date before the start and a negative cover; cover stored as decimal(10,2)."""
    return apolice.select(
        "id_apolice", "id_imovel", "id_corretor_pessoa", "id_corretor_seguradora", "data_inicio",
        null_if_before("data_fim", "data_inicio").alias("data_fim"),
        clean_amount("valor_cobertura", 10).alias("valor_cobertura"),
    )


def build_claims(sinistro: DataFrame) -> DataFrame:
    """Blanks a negative loss; loss stored as decimal(15,2)."""
    return sinistro.select(
        "id_sinistro", "id_imovel", "data_ocorrencia", "descricao",
        clean_amount("valor_prejuizo", 15).alias("valor_prejuizo"),
    )


def build_furnishings(mobilia: DataFrame) -> DataFrame:
    """The four declared columns, value rounded to decimal(10,2) (negatives kept)."""
    return mobilia.select("id_mobilia", "id_imovel", "nome", round_amount("valor", 10).alias("valor"))


def build_inspections(vistoria: DataFrame) -> DataFrame:
    """The four declared inspection columns, unchanged."""
    return vistoria.select("id_vistoria", "id_imovel", "data_vistoria", "descricao")


def build_insurers(seguradora: DataFrame) -> DataFrame:
    """Company tax id reduced to digits and the address parts joined into one line."""
    return seguradora.select(
        "id_seguradora", "nome", digits_only("cnpj").alias("cnpj"), "razao_social", "telefone", "email",
        full_address().alias("endereco_completo"),
    )


def person_profile(keyed: DataFrame, pessoa: DataFrame, key_cols: list[str], as_of) -> DataFrame:
    """Joins rows carrying ``person_ref`` to their person and derives the curated person columns.

    ``id_pessoa`` comes from the matched person, so it is NULL when the reference is an orphan.
    """
    p = pessoa.alias("p")
    joined = keyed.alias("k").join(p, F.col("k.person_ref") == F.col("p.id_pessoa"), "left")
    return joined.select(
        *[F.col(f"k.{c}") for c in key_cols],
        F.col("p.id_pessoa"), F.col("p.nome"), digits_only("p.cpf").alias("cpf"), F.col("p.telefone"),
        F.col("p.email"), F.col("p.data_nasc"), calendar_age("p.data_nasc", as_of).alias("idade"),
        full_address(*[F.col(f"p.{c}") for c in ("rua", "numero", "bairro", "cidade", "estado", "cep")])
        .alias("endereco_completo"),
    )


def build_customers(cliente: DataFrame, pessoa: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer with its person's name, digit-only tax id, contacts, age and address."""
    keyed = cliente.select("id_cliente", F.col("id_pessoa").alias("person_ref"))
    return person_profile(keyed, pessoa, ["id_cliente"], as_of)


def build_brokers(corretor: DataFrame, pessoa: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per insurer and broker person with the person's profile; insurers are not joined."""
    keyed = corretor.select("id_seguradora", F.col("id_pessoa").alias("person_ref"))
    return person_profile(keyed, pessoa, ["id_seguradora"], as_of)


def build_properties(imovel: DataFrame, cliente: DataFrame, pessoa: DataFrame, seguradora: DataFrame) -> DataFrame:
    """Each property with its address, rounded area and value, owner and insurer contacts.

    The owner is reached in two hops (property -> customer -> person); both parents are joined
    left, so orphans keep their own keys and get NULL parent columns.  Tax ids keep their
    punctuation here.  The insurer list is small and broadcast after a size check; customers and
    persons grow with the data and are joined by shuffle, with adaptive execution splitting
    owners that hold many properties.
    """
    owner = (cliente.select("id_cliente", "id_pessoa").alias("c")
             .join(pessoa.select("id_pessoa", "nome", "cpf", "telefone", "email").alias("p"),
                   F.col("c.id_pessoa") == F.col("p.id_pessoa"), "left")
             .select(F.col("c.id_cliente").alias("owner_id"), F.col("p.nome").alias("nome_cliente"),
                     F.col("p.cpf"), F.col("p.telefone").alias("telefone_cliente"),
                     F.col("p.email").alias("email_cliente")))
    insurer = bounded_broadcast(
        seguradora.select(F.col("id_seguradora").alias("insurer_id"), F.col("nome").alias("nome_seguradora"),
                          "cnpj", "razao_social", F.col("telefone").alias("telefone_seguradora"),
                          F.col("email").alias("email_seguradora")),
        INSURER_BROADCAST_ROWS)
    i = imovel.select(
        "id_imovel", "tipo", round_amount("area", 10).alias("area"), round_amount("valor", 15).alias("valor"),
        "descricao", full_address().alias("endereco_completo"),
        F.col("id_cliente").alias("imovel_id_cliente"), F.col("id_seguradora").alias("imovel_id_seguradora"))
    out = (i.join(owner, i.imovel_id_cliente == owner.owner_id, "left")
           .join(insurer, i.imovel_id_seguradora == insurer.insurer_id, "left"))
    return out.select(
        "id_imovel", "tipo", "area", "valor", "descricao", "endereco_completo", "imovel_id_cliente",
        "nome_cliente", "cpf", "telefone_cliente", "email_cliente", "imovel_id_seguradora",
        "nome_seguradora", "cnpj", "razao_social", "telefone_seguradora", "email_seguradora")


def build_curated(table: str, tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Builds the curated table ``table`` from a mapping of raw table name -> DataFrame."""
    t = tables
    builders = {
        "apolice": lambda: build_policies(t["apolice"]),
        "sinistro": lambda: build_claims(t["sinistro"]),
        "mobilia": lambda: build_furnishings(t["mobilia"]),
        "vistoria": lambda: build_inspections(t["vistoria"]),
        "seguradora": lambda: build_insurers(t["seguradora"]),
        "cliente": lambda: build_customers(t["cliente"], t["pessoa"], as_of),
        "corretor": lambda: build_brokers(t["corretor"], t["pessoa"], as_of),
        "imovel": lambda: build_properties(t["imovel"], t["cliente"], t["pessoa"], t["seguradora"]),
    }
    return builders[table]()


CURATED_INPUTS = {
    "apolice": ("apolice",), "sinistro": ("sinistro",), "mobilia": ("mobilia",), "vistoria": ("vistoria",),
    "seguradora": ("seguradora",), "cliente": ("cliente", "pessoa"), "corretor": ("corretor", "pessoa"),
    "imovel": ("imovel", "cliente", "pessoa", "seguradora"),
}


def _curate_and_write(spark: SparkSession, source_dir: str, table: str, lake_root: str | None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    tables = {name: raw(spark, source_dir, name) for name in CURATED_INPUTS[table]}
    df = build_curated(table, tables, as_of)
    root = lake_root or shared_dir(spark, "lake")
    snap = snapshot_overwrite(df, root, "silver", table)
    return spark.read.parquet(snap.path)


def curate_policies(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated policy table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "apolice", lake_root)


def curate_claims(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated claim table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "sinistro", lake_root)


def curate_furnishings(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated furnishing table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "mobilia", lake_root)


def curate_inspections(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated inspection table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "vistoria", lake_root)


def curate_insurers(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated insurer table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "seguradora", lake_root)


def curate_customers(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated customer table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "cliente", lake_root, as_of)


def curate_brokers(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated broker table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "corretor", lake_root, as_of)


def curate_properties(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Curated property table, written to the silver layer and read back."""
    return _curate_and_write(spark, source_dir, "imovel", lake_root)


def properties_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated property table as a lazy plan over the raw tables, without writing it."""
    return build_properties(*(raw(spark, source_dir, n) for n in ("imovel", "cliente", "pessoa", "seguradora")))


def preview_properties(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` curated property rows with the smallest property ids, returned, never printed.

    Joins keep every property, so those ``n`` are picked before any parent is joined.
    """
    first = preview_rows(raw(spark, source_dir, "imovel"), n, order_by=["id_imovel"])
    parents = (raw(spark, source_dir, name) for name in ("cliente", "pessoa", "seguradora"))
    return preview_rows(build_properties(first, *parents), n, order_by=["id_imovel"])


# Reference SQL (DuckDB dialect, raw tables as views) stating what each curated table holds.
_ADDR = "concat_ws(', ', {p}rua, CAST({p}numero AS VARCHAR), {p}bairro, {p}cidade, {p}estado, {p}cep)"

CURATED_POLICIES_SQL = """
SELECT id_apolice, id_imovel, id_corretor_pessoa, id_corretor_seguradora, data_inicio,
       CASE WHEN data_fim < data_inicio THEN NULL ELSE data_fim END AS data_fim,
       TRY_CAST(CASE WHEN valor_cobertura < 0 THEN NULL ELSE round(valor_cobertura, 2) END AS DECIMAL(10,2))
         AS valor_cobertura
FROM apolice
"""

CURATED_CLAIMS_SQL = """
SELECT id_sinistro, id_imovel, data_ocorrencia, descricao,
       TRY_CAST(CASE WHEN valor_prejuizo < 0 THEN NULL ELSE round(valor_prejuizo, 2) END AS DECIMAL(15,2))
         AS valor_prejuizo
FROM sinistro
"""

CURATED_FURNISHINGS_SQL = """
SELECT id_mobilia, id_imovel, nome, TRY_CAST(round(valor, 2) AS DECIMAL(10,2)) AS valor FROM mobilia
"""

CURATED_INSPECTIONS_SQL = "SELECT id_vistoria, id_imovel, data_vistoria, descricao FROM vistoria"

CURATED_INSURERS_SQL = f"""
SELECT id_seguradora, nome, regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, razao_social, telefone, email,
       {_ADDR.format(p='')} AS endereco_completo
FROM seguradora
"""

CURATED_CUSTOMERS_SQL = f"""
SELECT c.id_cliente, p.id_pessoa, p.nome, regexp_replace(p.cpf, '[^0-9]', '', 'g') AS cpf, p.telefone, p.email,
       p.data_nasc, CAST(2025 - year(p.data_nasc) AS INTEGER) AS idade, {_ADDR.format(p='p.')} AS endereco_completo
FROM cliente c LEFT JOIN pessoa p ON c.id_pessoa = p.id_pessoa
"""

CURATED_BROKERS_SQL = f"""
SELECT c.id_seguradora, p.id_pessoa, p.nome, regexp_replace(p.cpf, '[^0-9]', '', 'g') AS cpf, p.telefone, p.email,
       p.data_nasc, CAST(2025 - year(p.data_nasc) AS INTEGER) AS idade, {_ADDR.format(p='p.')} AS endereco_completo
FROM corretor c LEFT JOIN pessoa p ON c.id_pessoa = p.id_pessoa
"""

CURATED_PROPERTIES_SQL = f"""
SELECT i.id_imovel, i.tipo, TRY_CAST(round(i.area, 2) AS DECIMAL(10,2)) AS area,
       TRY_CAST(round(i.valor, 2) AS DECIMAL(15,2)) AS valor, i.descricao, {_ADDR.format(p='i.')} AS endereco_completo,
       i.id_cliente AS imovel_id_cliente, o.nome AS nome_cliente, o.cpf, o.telefone AS telefone_cliente,
       o.email AS email_cliente, i.id_seguradora AS imovel_id_seguradora, s.nome AS nome_seguradora, s.cnpj,
       s.razao_social, s.telefone AS telefone_seguradora, s.email AS email_seguradora
FROM imovel i
LEFT JOIN (SELECT c.id_cliente, p.nome, p.cpf, p.telefone, p.email
           FROM cliente c LEFT JOIN pessoa p ON c.id_pessoa = p.id_pessoa) o ON i.id_cliente = o.id_cliente
LEFT JOIN seguradora s ON i.id_seguradora = s.id_seguradora
"""
