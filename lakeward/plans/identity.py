"""Person identity: the same person registered under several ids, and serial ids for new rows."""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import normalized_email, strip_whitespace, tax_id_key
from lakeward.operators.graph import connected_components
from lakeward.operators.keys import assign_dense_ids
from lakeward.operators.relational import bounded_broadcast
from lakeward.plans.model import ADDRESS_COLUMNS
from lakeward.plans.raw import raw
from lakeward.session import shared_dir
from lakeward.sources.lake import snapshot_overwrite


def _tax_keys(pessoa: DataFrame) -> DataFrame:
    return pessoa.select("id_pessoa", tax_id_key("cpf").alias("cpf_digits")).where(
        F.col("cpf_digits").isNotNull() & F.col("id_pessoa").isNotNull()).distinct()


def match_persons_by_tax_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered under several ids with the same tax-id digits.

    Only 11-digit values that are not one repeated digit count.  Groups are sized with an
    aggregate and joined back; few tax ids are shared, so their sizes are repeated for each of 16 shares
    of the people, and a tax id that very many use is spread over as many tasks.
    """
    keys = _tax_keys(raw(spark, source_dir, "pessoa")).withColumn("share", F.pmod("id_pessoa", F.lit(16)))
    sizes = (keys.groupBy("cpf_digits").agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2)
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(15).cast("long")))))
    return keys.join(sizes, ["cpf_digits", "share"]).select("cpf_digits", "id_pessoa", "group_size")


def person_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids linked, transitively, by a shared tax id or a shared e-mail address.

    E-mails are compared trimmed and lower-cased; empty ones link nothing.  Returns every id of a
    group of two or more with the group's smallest id and its size.
    """
    pessoa = raw(spark, source_dir, "pessoa")
    by_tax = _tax_keys(pessoa).select("id_pessoa", F.concat(F.lit("cpf:"), "cpf_digits").alias("key"))
    by_mail = (pessoa.select("id_pessoa", normalized_email("email").alias("e")).where(F.col("e").isNotNull())
               .select("id_pessoa", F.concat(F.lit("email:"), "e").alias("key")))
    comps = connected_components(by_tax.unionByName(by_mail), "id_pessoa", "key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return comps.join(sizes, "component").select("id_pessoa", F.col("component").alias("group_id"), "group_size")


def surviving_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ``id_pessoa`` with ``survivor``, the smallest id of the same person."""
    ids = raw(spark, source_dir, "pessoa").select("id_pessoa").where("id_pessoa IS NOT NULL").distinct()
    groups = person_identity_groups(spark, source_dir).select("id_pessoa", "group_id")
    return ids.join(groups, "id_pessoa", "left").select("id_pessoa", F.coalesce("group_id", "id_pessoa").alias("survivor"))


def merge_person_registrations(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The master person table: one row per real person, made of all their registrations.

    Name, tax id, contacts and birth date each come from the newest registration (largest id) that has them, and the
    address as a whole from the newest that has any part of it.  The lake's layer ``master`` gets the map from every
    id to the surviving one (``pessoa_id``), customers, brokers and policies with surviving ids (``cliente``,
    ``corretor``, ``apolice``; ids of unknown persons stay), and the master table itself (``pessoa``).
    """
    root = lake_root or shared_dir(spark, "lake")

    def written(table: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(snapshot_overwrite(rows, root, "master", table).path)

    ids = written("pessoa_id", surviving_ids(spark, source_dir))
    # Few ids change hands, so large tables meet only those.
    moved = bounded_broadcast(ids.where("survivor <> id_pessoa").select(F.col("id_pessoa").alias("_id"), "survivor"))

    def rewritten(table: str, column: str) -> DataFrame:
        rows = raw(spark, source_dir, table)
        joined = rows.join(moved, F.col(column) == F.col("_id"), "left").withColumn(column, F.coalesce("survivor", column))
        return written(table, joined.select(*rows.columns))

    customers = rewritten("cliente", "id_pessoa").distinct().groupBy("id_pessoa").agg(F.count_distinct("id_cliente").alias("customers"))
    brokers = rewritten("corretor", "id_pessoa").distinct().groupBy("id_pessoa").agg(F.count("id_seguradora").alias("insurers"))
    sold = (rewritten("apolice", "id_corretor_pessoa").select(F.col("id_corretor_pessoa").alias("id_pessoa"), "id_apolice").distinct()
            .groupBy("id_pessoa").agg(F.count("id_apolice").alias("policies_sold")))

    def newest(*columns: str):
        """The columns' values in the registration with the largest id that has any of them."""
        some = F.lit(False)
        for c in columns:
            text = len(columns) == 1 and c != "data_nasc"
            some = some | (F.coalesce(strip_whitespace(c) != "", F.lit(False)) if text else F.col(c).isNotNull())
        return F.max(F.when(some, F.struct("id_pessoa", *columns)))

    alone = ("nome", "cpf", "telefone", "email", "data_nasc")
    people = (raw(spark, source_dir, "pessoa").join(ids, "id_pessoa").groupBy("survivor")
              .agg(F.count_distinct("id_pessoa").alias("registrations"), *[newest(c).alias(f"_{c}") for c in alone], newest(*ADDRESS_COLUMNS).alias("_address"))
              .select(F.col("survivor").alias("id_pessoa"), "registrations", *[F.col(f"_{c}.{c}").alias(c) for c in alone], *[F.col(f"_address.{c}").alias(c) for c in ADDRESS_COLUMNS]))
    master = people
    for counted in (customers, brokers, sold):
        master = master.join(counted, "id_pessoa", "left")
    return written("pessoa", master.fillna(0, ["customers", "insurers", "policies_sold"]))


def pseudonymised_persons(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Persons without names, contacts or tax ids; equal tax ids or e-mails still have equal tokens.

    Tokens are keyed hashes (HMAC-SHA-256), so that nobody without ``key`` can try out values.  Without a key, a random
    one serves this call only.  The key goes to tasks inside a function and so stands in no plan, log or table; on
    a cluster, encrypt what Spark sends and spills (``spark.network.crypto.enabled``, ``spark.io.encryption.enabled``).
    """
    secret = key or secrets.token_bytes(32)
    state = F.upper(strip_whitespace("estado"))
    rows = raw(spark, source_dir, "pessoa").select(
        "id_pessoa", tax_id_key("cpf").alias("cpf_token"), normalized_email("email").alias("email_token"),
        F.year("data_nasc").alias("birth_year"), F.when(state != "", state).alias("estado")).where("id_pessoa IS NOT NULL").distinct()

    def tokens(batches):
        for batch in batches:
            for i, purpose in ((1, b"cpf:"), (2, b"email:")):
                made = [v and hmac.digest(secret, purpose + v.encode(), "sha256").hex() for v in batch.column(i).to_pylist()]
                batch = batch.set_column(i, batch.schema.names[i], pa.array(made, pa.string()))
            yield batch

    return rows.mapInArrow(tokens, rows.schema)


def assign_serial_ids(spark: SparkSession, source_dir: str, base: int = 0) -> DataFrame:
    """Dense ids ``base+1 ..`` for the history rows taken as a batch of new rows, in id order."""
    h = raw(spark, source_dir, "historico").select("id_historico")
    return assign_dense_ids(h, ["id_historico"], base).select("new_id", "id_historico")


# Reference SQL (DuckDB dialect, raw tables as views).
MATCH_PERSONS_BY_TAX_ID_SQL = """
WITH k AS (SELECT DISTINCT regexp_replace(cpf, '[^0-9]', '', 'g') AS d, id_pessoa FROM pessoa WHERE cpf IS NOT NULL),
c AS (SELECT d, id_pessoa FROM k WHERE length(d) = 11 AND d <> repeat(substr(d, 1, 1), 11))
SELECT d AS cpf_digits, id_pessoa, count(*) OVER (PARTITION BY d) AS group_size FROM c QUALIFY group_size >= 2
"""

PERSON_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
k AS (SELECT DISTINCT regexp_replace(cpf, '[^0-9]', '', 'g') AS d, id_pessoa FROM pessoa WHERE cpf IS NOT NULL),
m AS (SELECT DISTINCT id_pessoa AS id, 'cpf:' || d AS key FROM k
        WHERE length(d) = 11 AND d <> repeat(substr(d, 1, 1), 11)
      UNION
      SELECT DISTINCT id_pessoa, 'email:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM pessoa
        WHERE email IS NOT NULL AND regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''),
e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM m a JOIN m b ON a.key = b.key),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src)
SELECT src AS id_pessoa, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM r GROUP BY src HAVING count(DISTINCT dst) >= 2
"""

ASSIGN_SERIAL_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id_historico ASC NULLS LAST) AS BIGINT) AS new_id, id_historico FROM historico
"""
