"""Lake jobs: source discovery, raw (bronze) snapshots, curated (silver) refreshes, the daily run,
source reads and appends, clustered layouts, merges and incremental rebuilds.

Every job takes the source (a folder export here, or a ``JdbcSource``) and a lake root.  Without a
lake root a fresh folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.relational import bounded_broadcast
from lakeward.plans.curated import CURATED_INPUTS, DEFAULT_AS_OF, build_curated, build_policies, build_properties
from lakeward.plans.model import CURATED_ORDER, TABLES
from lakeward.plans.raw import raw
from lakeward.session import checkpoint_dir, shared_dir
from lakeward.sources import fs
from lakeward.sources.database import FolderSource, JdbcSource
from lakeward.sources.lake import (
    Snapshot, clustered_write, commit_snapshot, interleaved_write, snapshot_overwrite, write_snapshot,
)
from lakeward.sources.parts import PART, current_parts, key_range, merge_into, read_parts, replace_parts

# Tables copied at the same time by one snapshot job.  Each copy is itself a distributed job;
# running a few side by side keeps the cluster busy while small tables commit.
PARALLEL_TABLES = 4

COUNTS_SCHEMA = "table_name string, row_count bigint"

# Changed keys of an incremental rebuild are broadcast when at most this many (after a
# check); more changed keys than that are joined by shuffle instead.
MERGE_BROADCAST_KEYS = 5_000_000


def insurance_source(spark: SparkSession, source: str | JdbcSource, tables: Sequence[str] | None = None) -> FolderSource | JdbcSource:
    """The insurance database, exported to a folder or live: every table found there, or only those asked for."""
    if isinstance(source, str):
        return FolderSource(spark, source, tables=tables)
    source.only = tables
    return source


def _lake(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root or shared_dir(spark, "lake")


# ---------------------------------------------------------------------------------------------
# Source reads


def source_catalog(spark: SparkSession, source_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """The source's tables and their columns in declared order; no table rows are read."""
    return insurance_source(spark, source_dir, tables).catalog()


def read_person_contacts(spark: SparkSession, source_dir: str,
                         columns: tuple[str, ...] = ("id_pessoa", "nome", "email")) -> DataFrame:
    """Each person's chosen columns, read without the others (the scan's read schema is pruned)."""
    return insurance_source(spark, source_dir).read("pessoa", columns=list(columns))


def read_claims_in_period(spark: SparkSession, source_dir: str, first: _dt.date = _dt.date(2023, 1, 1),
                          last: _dt.date = _dt.date(2023, 12, 31)) -> DataFrame:
    """Claims with a loss date in ``[first, last]``, chosen columns only; the condition is pushed
    into the source scan."""
    cond = (F.col("data_ocorrencia") >= F.lit(first)) & (F.col("data_ocorrencia") <= F.lit(last))
    return insurance_source(spark, source_dir).read(
        "sinistro", columns=["id_sinistro", "id_imovel", "data_ocorrencia", "valor_prejuizo"], where=cond)


def append_rows_to_source(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Appends the history rows, as new rows, to the ``historico`` table of a target database and
    returns that table read back.  Values travel typed through Spark's writer; nothing is spliced
    into statement text, so quotes, empty text and NULLs are stored exactly."""
    rows = insurance_source(spark, source_dir).read("historico")
    target = FolderSource(spark, target_dir or shared_dir(spark, "target-db"), tables=["historico"])
    target.append("historico", rows)
    return target.read("historico")


# ---------------------------------------------------------------------------------------------
# Raw (bronze) snapshots


def snapshot_tables(source, lake_root: str, layer: str = "bronze", skip_empty: bool = False,
                    tables: list[str] | None = None, on_done: Callable[[Snapshot], None] | None = None) -> list[Snapshot]:
    """Copies every table the source's catalog lists into ``<lake_root>/<layer>/<table>``, whole and
    unchanged, each replacing the previous snapshot only once it has committed."""
    names = tables if tables is not None else sorted(
        {r[0] for r in source.catalog().select("table_name").distinct().collect()})

    def copy(name: str) -> Snapshot:
        snap = snapshot_overwrite(source.read(name), lake_root, layer, name, skip_empty=skip_empty)
        if skip_empty and not snap.written:
            snap = Snapshot(name, snap.path, 0, written=False)
        if on_done:
            on_done(snap)
        return snap

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        return list(pool.map(copy, names))


def bronze_snapshot_all(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        tables: Sequence[str] | None = None) -> DataFrame:
    """Snapshots every source table to the raw layer; returns each table's row count."""
    snaps = snapshot_tables(insurance_source(spark, source_dir, tables), _lake(spark, lake_root))
    return spark.createDataFrame([(s.table, s.rows) for s in snaps], COUNTS_SCHEMA)


def snapshot_skip_empty(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        tables: Sequence[str] | None = None) -> DataFrame:
    """Like the raw snapshot, but an empty source table is not written and keeps any earlier snapshot."""
    snaps = snapshot_tables(insurance_source(spark, source_dir, tables), _lake(spark, lake_root), skip_empty=True)
    return spark.createDataFrame([(s.table, s.rows, s.written) for s in snaps],
                                 "table_name string, row_count bigint, written boolean")


# ---------------------------------------------------------------------------------------------
# Curated (silver) refresh


def refresh_silver(spark: SparkSession, read_raw: Callable[[str], DataFrame], lake_root: str,
                   as_of=DEFAULT_AS_OF, on_done: Callable[[Snapshot], None] | None = None,
                   skip: set[str] | None = None) -> list[Snapshot]:
    """Builds the eight curated tables and makes them current in a fixed order.

    Tables are built and written side by side as new snapshot folders, then made current one by
    one in the fixed order.  The first table that failed stops the run: tables before it are
    current, it and every later table keep their previous snapshots (folders this run wrote for
    them are removed).  One ``as_of`` date serves every age of the run.
    """
    todo = [t for t in CURATED_ORDER if not (skip and t in skip)]

    def build(table: str) -> Snapshot:
        inputs = {name: read_raw(name) for name in CURATED_INPUTS[table]}
        return write_snapshot(build_curated(table, inputs, as_of), lake_root, "silver", table)

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        futures = [(t, pool.submit(build, t)) for t in todo]
        outcomes = []
        for t, fut in futures:
            try:
                outcomes.append((t, fut.result(), None))
            except Exception as exc:
                outcomes.append((t, None, exc))
    done = []
    for i, (table, snap, exc) in enumerate(outcomes):
        if exc is not None:
            for _, later, _ in outcomes[i + 1:]:
                if later is not None:
                    fs.delete_own(spark, later.path)
            raise exc
        commit_snapshot(spark, lake_root, "silver", snap)
        done.append(snap)
        if on_done:
            on_done(snap)
    return done


def silver_refresh_all(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuilds the eight curated tables from the raw snapshots in ``source_dir``; returns row counts."""
    source = insurance_source(spark, source_dir)
    snaps = refresh_silver(spark, source.read, _lake(spark, lake_root), as_of)
    return spark.createDataFrame([(s.table, s.rows) for s in snaps], COUNTS_SCHEMA)


def _next_run(spark: SparkSession, runs: str) -> str:
    """The last run if it never finished, else a new one; names rise with time."""
    started = sorted(name for name, is_dir, _ in fs.list_dir(spark, runs) if is_dir and name.startswith("run-"))
    if started and not fs.exists(spark, fs.join(runs, started[-1], "finished")):
        return started[-1]
    return f"run-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def daily_lake_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                       run_id: str | None = None, as_of=DEFAULT_AS_OF, tables: Sequence[str] | None = None) -> DataFrame:
    """The daily run: snapshot every source table, then rebuild the curated tables from exactly
    those snapshots.

    Progress is recorded per table under ``<lake_root>/_runs/<run_id>/``; started again after a stop,
    even past midnight, the run skips completed tables (leaving them untouched) and resumes with the
    rest.  After a finished run the next call is a new run, on the same day too.  A ``run_id`` names
    the run to start or resume instead.  Returns ``(layer, table_name, row_count)`` for all tables of both layers.
    """
    root = _lake(spark, lake_root)
    runs = fs.join(root, "_runs")
    marks = fs.join(runs, run_id or _next_run(spark, runs))

    def mark(layer: str):
        def record(snap: Snapshot) -> None:
            fs.write_text(spark, fs.join(marks, f"{layer}__{snap.table}"), f"{snap.path}\n{snap.rows}")
        return record

    def recorded(layer: str) -> dict[str, tuple[str, int]]:
        out = {}
        for name, is_dir, _ in fs.list_dir(spark, marks):
            if name.startswith(f"{layer}__") and not is_dir and not name.endswith(".tmp"):
                path, rows = fs.read_text(spark, fs.join(marks, name)).split("\n")
                out[name[len(layer) + 2:]] = (path, int(rows))
        return out

    source = insurance_source(spark, source_dir, tables)
    names = sorted({r[0] for r in source.catalog().select("table_name").distinct().collect()})
    have = recorded("bronze")
    snapshot_tables(source, root, "bronze", tables=[n for n in names if n not in have], on_done=mark("bronze"))
    bronze = recorded("bronze")

    def read_bronze(name: str) -> DataFrame:
        return spark.read.parquet(bronze[name][0])

    refresh_silver(spark, read_bronze, root, as_of, on_done=mark("silver"), skip=set(recorded("silver")))
    silver = recorded("silver")
    fs.write_text(spark, fs.join(marks, "finished"), "")
    rows = [("bronze", n, bronze[n][1]) for n in names] + [("silver", t, silver[t][1]) for t in CURATED_ORDER]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------------------------------------
# Clustered layouts


def _with_parts(schema: T.StructType, *parts: tuple[str, T.DataType]) -> T.StructType:
    """A table schema plus its folder (partition) columns, read with fixed types, never inferred."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in parts])


def cluster_policies_by_start(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Writes the policy table split into year/month folders of the start date, sorted by start date
    inside each file (NULL start dates in their own folder), and returns it read back."""
    apolice = insurance_source(spark, source_dir).read("apolice")
    path = fs.join(_lake(spark, lake_root), "clustered", "apolice")
    laid = apolice.withColumns({"inicio_ano": F.year("data_inicio"), "inicio_mes": F.month("data_inicio")})
    clustered_write(laid, path, ["inicio_ano", "inicio_mes"], ["data_inicio"])
    return spark.read.schema(_with_parts(apolice.schema, ("inicio_ano", T.IntegerType()),
                                         ("inicio_mes", T.IntegerType()))).parquet(path).select(*apolice.columns)


def cluster_policies_for_all_lookups(spark: SparkSession, source_dir: str, lake_root: str | None = None, tasks: int | None = None) -> DataFrame:
    """Writes the policy table once (``<lake_root>/clustered/apolice_all``) so that lookups by property, by broker, by start
    and by end date each skip most files, and returns it read back."""
    apolice = insurance_source(spark, source_dir).read("apolice")
    path = fs.join(_lake(spark, lake_root), "clustered", "apolice_all")
    # Brokers in order of insurer, then person: one number for the pair.
    broker = F.col("id_corretor_seguradora").cast("decimal(38,0)") * (1 << 40) + F.pmod(F.coalesce("id_corretor_pessoa", F.lit(0)), F.lit(1 << 40))
    interleaved_write(apolice, path, {"property": F.col("id_imovel"), "broker": broker, "start": F.unix_date("data_inicio"), "end": F.unix_date("data_fim")}, tasks)
    return spark.read.schema(apolice.schema).parquet(path)


def read_policies_started_in(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Policies started in one month from the clustered layout; only that month's folder is read."""
    schema = _with_parts(TABLES["apolice"].schema, ("inicio_ano", T.IntegerType()), ("inicio_mes", T.IntegerType()))
    return (spark.read.schema(schema).parquet(path)
            .where((F.col("inicio_ano") == year) & (F.col("inicio_mes") == month)).drop("inicio_ano", "inicio_mes"))


def cluster_persons_by_state(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Writes the person table split by state exactly as stored (NULL and the empty text each have their own folder), sorted by
    birth date inside each file, and returns it read back."""
    pessoa = insurance_source(spark, source_dir).read("pessoa")
    path = fs.join(_lake(spark, lake_root), "clustered", "pessoa")
    clustered_write(pessoa.withColumn("estado_part", F.concat(F.lit("="), "estado")), path, ["estado_part"], ["data_nasc"])
    schema = _with_parts(pessoa.schema, ("estado_part", T.StringType()))
    return spark.read.schema(schema).parquet(path).select(*pessoa.columns)


def read_persons_in_state(spark: SparkSession, path: str, estado: str | None) -> DataFrame:
    """Persons of one state from the clustered layout; only that state's folder is read."""
    schema = _with_parts(TABLES["pessoa"].schema, ("estado_part", T.StringType()))
    part = F.col("estado_part").isNull() if estado is None else F.col("estado_part") == f"={estado}"
    return spark.read.schema(schema).parquet(path).where(part).drop("estado_part")


# ---------------------------------------------------------------------------------------------
# Merges and incremental rebuilds


def upsert_policies(spark: SparkSession, batch: DataFrame, target_path: str) -> DataFrame:
    """Merges raw policy rows, curated on the way, into the curated policy table keyed by id.

    Merging the same batch again changes nothing.
    """
    return merge_into(spark, build_policies(batch), target_path, "id_apolice")


def upsert_curated_policies(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Merges the raw policy table, as an incoming batch, into the curated policy table
    (``<lake_root>/merged/apolice``, in parts by id range) and returns the table after the merge."""
    target = fs.join(_lake(spark, lake_root), "merged", "apolice")
    return upsert_policies(spark, insurance_source(spark, source_dir).read("apolice"), target)


def _fingerprints(df: DataFrame, key: str) -> DataFrame:
    """Per key, an order-independent fingerprint of its rows (repeated rows included)."""
    # The hash passes over NULLs, so a value that moves to a neighbouring column shows in the flags only.
    h = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h"))


def _changed_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys whose fingerprints differ between two runs, or that only one of them has."""
    same = F.col("c.n").eqNullSafe(F.col("o.n")) & F.col("c.h").eqNullSafe(F.col("o.h"))
    return new.alias("c").join(old.alias("o"), key, "full").where(~same).select(key)


PROPERTY_INPUTS = {"imovel": "id_imovel", "cliente": "id_cliente", "pessoa": "id_pessoa", "seguradora": "id_seguradora"}


def incremental_property_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                                 inputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keeps the curated property table current by rebuilding only properties whose own, owner,
    person or insurer rows changed since the previous run.

    The table lies in parts by range of property ids (``<lake_root>/keyed/imovel``).  Each run fingerprints
    its inputs once, compares them with what the last run saw, maps changed customers, persons and insurers to
    their properties, and writes only the parts that hold such properties; vanished ones drop out.  The new
    parts and the fingerprints that they were built from become current in one step, so a run that stops leaves
    both as they were.  A run with unchanged inputs writes nothing.
    """
    path = fs.join(_lake(spark, lake_root), "keyed", "imovel")
    src = inputs or {n: insurance_source(spark, source_dir).read(n) for n in PROPERTY_INPUTS}
    before = current_parts(spark, path)
    seen = fs.join(path, f"seen-{uuid.uuid4().hex[:12]}")
    for table, key in PROPERTY_INPUTS.items():
        _fingerprints(src[table], key).write.parquet(fs.join(seen, table))
    memory = {"seen": seen.rsplit("/", 1)[-1]}
    rebuilt = build_properties(*(src[t] for t in PROPERTY_INPUTS))
    if before is None:
        replace_parts(rebuilt.withColumn(PART, key_range("id_imovel")), path, [], "id_imovel", memory)
        return read_parts(spark, path)

    changed = {t: _changed_keys(spark.read.parquet(fs.join(seen, t)), spark.read.parquet(fs.join(path, before.memory["seen"], t)), k)
               for t, k in PROPERTY_INPUTS.items()}
    links = (src["imovel"].select("id_imovel", "id_cliente", "id_seguradora")
             .unionByName(read_parts(spark, path).select("id_imovel", F.col("imovel_id_cliente").alias("id_cliente"),
                                                         F.col("imovel_id_seguradora").alias("id_seguradora"))))
    via_person = src["cliente"].select("id_cliente", "id_pessoa").join(changed["pessoa"], "id_pessoa").select("id_cliente")
    dirty_clients = changed["cliente"].unionByName(via_person).distinct()
    checkpoint_dir(spark)
    dirty = (changed["imovel"]
             .unionByName(links.join(dirty_clients, "id_cliente").select("id_imovel"))
             .unionByName(links.join(changed["seguradora"], "id_seguradora").select("id_imovel"))
             .distinct().withColumn(PART, key_range("id_imovel")).checkpoint(eager=True))
    touched = [r[0] for r in dirty.select(PART).distinct().collect()]
    if touched:
        ids = bounded_broadcast(dirty.select("id_imovel"), MERGE_BROADCAST_KEYS)
        new = build_properties(src["imovel"].join(ids, "id_imovel", "left_semi"), *(src[t] for t in list(PROPERTY_INPUTS)[1:]))
        kept = read_parts(spark, path, touched).join(ids, "id_imovel", "left_anti")
        replace_parts(kept.unionByName(new).withColumn(PART, key_range("id_imovel")), path, touched, "id_imovel", memory)
    elif any(not c.isEmpty() for c in changed.values()):
        replace_parts(rebuilt.limit(0).withColumn(PART, key_range("id_imovel")), path, [], "id_imovel", memory)
    else:
        fs.delete_own(spark, seen)
    return read_parts(spark, path)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that only one of two snapshots has, with ``_old`` and ``_new`` telling which.

    Both snapshots are grouped by whole rows together, so each row moves once.
    """
    columns = new.columns
    both = (old.select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new"))
            .unionAll(new.select(*columns, F.lit(False), F.lit(True))))
    return both.groupBy(*columns).agg(F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new")).where("_old <> _new")


def person_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in the persons' table since the snapshot before (``pessoa_anterior``), by person id."""
    return change_capture(raw(spark, source_dir, "pessoa_anterior"), raw(spark, source_dir, "pessoa"), "id_pessoa")


def take_in_snapshot(snapshot: DataFrame, path: str, key: str, day: _dt.date) -> DataFrame:
    """Updates the history at ``path`` with a table's snapshot of ``day`` and returns the history.

    Every version of a row has the days it was valid: ``valid_from``, the day of its first snapshot, and ``valid_to``,
    that of the first later one with another row for its key, or none (NULL while current).  Repeated rows count once.
    Current versions lie in parts by range of keys, and versions that a day ends in a part of that day, which is
    never written again.  So a snapshot costs what it changes, and an unchanged one writes nothing.  Snapshots
    are taken in by rising day.
    """
    spark = snapshot.sparkSession
    before = current_parts(spark, path)
    if before is not None and before.memory["day"] >= day.isoformat():
        same = row_changes(_valid_on(read_parts(spark, path), day).select(*snapshot.columns), snapshot).isEmpty()
        if same:
            return read_parts(spark, path)
        raise ValueError(f"the history already holds changes of {before.memory['day']}, so {day} comes too late")
    opened = {"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")}
    if before is None:
        versions = snapshot.distinct().withColumns(opened).withColumn(PART, key_range(key))
        replace_parts(versions, path, [], key, {"day": day.isoformat()})
        return read_parts(spark, path)

    current = read_parts(spark, path, [p for p in before.folders if not p.startswith("until-")])
    checkpoint_dir(spark)
    changes = row_changes(current.select(*snapshot.columns), snapshot).withColumn(PART, key_range(key)).checkpoint(eager=True)
    touched = [r[0] for r in changes.select(PART).distinct().collect()]
    if not touched:
        return read_parts(spark, path)
    columns = snapshot.columns
    ended = changes.where("_old").select(*[F.col(c).alias(f"_{c}") for c in columns], F.lit(True).alias("_ended"))
    same_row = F.lit(True)
    for c in columns:
        same_row = same_row & F.col(c).eqNullSafe(F.col(f"_{c}"))
    kept = (read_parts(spark, path, touched).join(ended, same_row, "left")
            .withColumn("valid_to", F.when(F.col("_ended"), F.lit(day)))
            .withColumn(PART, F.when(F.col("_ended"), F.lit(f"until-{day}")).otherwise(key_range(key))))
    new = changes.where("_new").select(*columns, PART).withColumns(opened)
    kept = kept.select(*columns, "valid_from", "valid_to", PART)
    replace_parts(kept.unionByName(new), path, touched, key, {"day": day.isoformat()})
    return read_parts(spark, path)


def _valid_on(history: DataFrame, day: _dt.date) -> DataFrame:
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def person_version_history(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                           days: tuple[_dt.date, _dt.date] = (_dt.date(2025, 12, 30), _dt.date(2025, 12, 31))) -> DataFrame:
    """Every version of each person with the days it was valid, from two successive daily snapshots."""
    path = fs.join(_lake(spark, lake_root), "history", "pessoa")
    take_in_snapshot(raw(spark, source_dir, "pessoa_anterior"), path, "id_pessoa", days[0])
    return take_in_snapshot(raw(spark, source_dir, "pessoa"), path, "id_pessoa", days[1])


def change_capture(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows inserted, deleted and changed by key between two snapshots of a table.

    Both snapshots are reduced to distinct rows; rows present in only one of them are paired by
    key.  Returns ``change`` ('insert', 'delete' or 'update'), the key, and the old and new rows as
    structs (NULL where absent).  Unchanged rows are not reported.
    """
    cols = list(new.columns)
    rows = row_changes(old, new)
    gone = rows.where("_old").select(F.col(key).alias("_k"), F.struct(*cols).alias("old_row"))
    came = rows.where("_new").select(F.col(key).alias("_k"), F.struct(*cols).alias("new_row"))
    j = gone.join(came, gone["_k"].eqNullSafe(came["_k"]), "full")
    change = (F.when(F.col("old_row").isNull(), F.lit("insert")).when(F.col("new_row").isNull(), F.lit("delete"))
              .otherwise(F.lit("update")))
    return j.select(change.alias("change"), F.coalesce(gone["_k"], came["_k"]).alias(key), "old_row", "new_row")


# Reference SQL (DuckDB dialect, raw tables as views) for the jobs whose result is a table.
READ_PERSON_CONTACTS_SQL = "SELECT id_pessoa, nome, email FROM pessoa"

READ_CLAIMS_IN_PERIOD_SQL = """
SELECT id_sinistro, id_imovel, data_ocorrencia, valor_prejuizo FROM sinistro
WHERE data_ocorrencia BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

APPEND_ROWS_TO_SOURCE_SQL = "SELECT id_historico, id_imovel, data_atualizacao, descricao FROM historico"

CLUSTER_POLICIES_BY_START_SQL = "SELECT * FROM apolice"

CLUSTER_POLICIES_FOR_ALL_LOOKUPS_SQL = CLUSTER_POLICIES_BY_START_SQL

CLUSTER_PERSONS_BY_STATE_SQL = "SELECT * FROM pessoa"

UPSERT_CURATED_POLICIES_SQL = """
SELECT DISTINCT id_apolice, id_imovel, id_corretor_pessoa, id_corretor_seguradora, data_inicio,
       CASE WHEN data_fim < data_inicio THEN NULL ELSE data_fim END AS data_fim,
       TRY_CAST(CASE WHEN valor_cobertura < 0 THEN NULL ELSE round(valor_cobertura, 2) END AS DECIMAL(10,2))
         AS valor_cobertura
FROM apolice WHERE id_apolice IS NOT NULL
"""


def seed_roundtrip(spark: SparkSession, rows: list, schema, lake_root: str, table: str = "seed") -> DataFrame:
    """Writes a typed seed table to the lake and returns it read back from its snapshot."""
    from lakeward.sources.database import table_from_rows

    snap = snapshot_overwrite(table_from_rows(spark, rows, schema), lake_root, "seed", table)
    return spark.read.parquet(snap.path)
