"""Loads and refreshes of the warehouse tables.

* ``ingest_extracts``: read CSV extracts with quarantine.
* ``load_seed_tables``: the hand-maintained lookups from literal rows.
* ``append_movements``: dense movement IDs after the current maximum.
* ``replace_table``: validate, then switch a snapshot table atomically.
* ``export_missing_materials``: the list of materials to re-extract.
* ``repair``: stub backfills and the foreign-key audit.
* ``initial_load`` and ``refresh``: the whole first deployment and the
  scheduled refresh, as steps that each commit atomically and are skipped
  when already done, so an interrupted run can simply be started again.
* ``load_master_supplement`` and ``load_valuation_batch``: real rows replacing stubs.

All tables live in a :class:`~stockflow.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import norm_code
from ..operators.enrich import bounded_broadcast
from ..operators.scan import rank_rows
from ..schema import ARCHIVES, DECLARED, EXTRACT_TABLES, SEED_TABLES, STUB_MATERIAL_GROUP, STUB_MATERIAL_TYPE, TABLES
from ..session import scratch_dir, shared_dir
from ..sources.extracts import StagedExtract, extract_path, stage_extract
from ..sources.store import PARTS, TableStore
from ..sources.tables import normalise
from . import integrity
from .views import VIEWS, register_views

def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """A store at ``root``, or a fresh one below the shared checkpoint folder."""
    return TableStore(spark, root or scratch_dir(spark, "stockflow-store"))


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --- validation ----------------------------------------------------------------


#: Repeated key hashes that are broadcast: single numbers, so more than of other rows.
HASHES_BROADCAST = 2_000_000


def split_key_conflicts(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Identical rows once (movements excepted), then every row of a key held
    by two or more different rows set aside. Returns (clean, conflicting).

    Keys are counted by their hash at once, movement IDs as they are. Only rows whose hash occurs twice are
    shuffled and compared as a whole; without any, ``df`` is clean as it is."""
    key = list(TABLES[table].key)
    several = F.count(F.lit(1)).alias("__n")
    hashed = df.withColumn("__key", F.col("movement_id") if table == "mb51" else F.xxhash64(*key))
    shared_dir(df.sparkSession)
    repeated = hashed.groupBy("__key").agg(several).where("__n > 1").select("__key").checkpoint()
    if repeated.isEmpty():
        return df, df.where(F.lit(False))
    repeated = bounded_broadcast(repeated, max_rows=HASHES_BROADCAST)
    alone = hashed.join(repeated, "__key", "left_anti").drop("__key")
    rows = hashed.join(repeated, "__key", "left_semi").drop("__key")
    differing = rows.distinct()
    conflicts = differing.groupBy(*key).agg(several).where("__n > 1").select(*key)
    rows = rows if table == "mb51" else differing
    return alone.unionByName(rows.join(conflicts, key, "left_anti")), rows.join(conflicts, key, "left_semi")


def invalid_rows(df: DataFrame, table: str) -> F.Column:
    """Reason a typed row breaks the key-null or width rules, else null."""
    t = TABLES[table]
    reasons = [F.when(F.col(k).isNull(), F.lit(f"{k}: required")) for k in t.key]
    reasons += [
        F.when(F.length(F.rtrim(F.col(c.name))) > c.width, F.lit(f"{c.name}: longer than {c.width}"))
        for c in t.columns
        if c.width is not None and isinstance(c.dtype, T.StringType)
    ]
    reason = F.concat_ws("; ", *reasons)
    return F.when(reason != "", reason)


def _quarantine(df: DataFrame, table: str, reason: F.Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.to_csv(F.struct(*[F.col(c).cast("string") for c in TABLES[table].names])).alias("raw_line"),
        reason.alias("reject_reason"),
    )


@dataclass
class LoadResult:
    table: str
    rows_read: int
    rows_rejected: int
    rows_loaded: int


# --- extracts ----------------------------------------------------------------------


def stage(store: TableStore, csv_dir: str, table: str, tag: str, max_errors=None, multiline=False) -> StagedExtract:
    staging = store.new_output_path(f"staging/{table}", tag)
    return stage_extract(store.spark, extract_path(csv_dir, table), table, staging, max_errors, multiline)


def rejected_rows(store: TableStore, table: str, tag: str) -> int:
    """Rows that an earlier load with this tag put into quarantine."""
    path = store.output(f"quarantine/{table}", tag)
    return store.spark.read.parquet(path).count() if path else 0


def load_extract(
    store: TableStore, csv_dir: str, table: str, tag: str, max_errors=None, keyed=True, multiline=False
) -> LoadResult:
    """Load one extract as the table's new content (a replace).

    ``multiline`` lets quoted fields hold line breaks. With ``keyed``, identical
    rows count once (movements excepted) and rows of a key held by different rows
    are rejected with the unparsable ones, each with its text in the extract.
    Skipped when ``tag`` is already committed for the table.
    """
    spark = store.spark
    staged = stage(store, csv_dir, table, tag, max_errors, multiline)
    quarantine = staged.rejects(spark)
    loaded = rows = staged.loaded(spark)
    rejected = staged.rows_rejected
    if keyed:
        loaded, conflicting = split_key_conflicts(rows, table)
        conflicting = conflicting.cache()
        n_conflicting = conflicting.count()
        if n_conflicting:
            texts = staged.raw_lines(conflicting.select(*TABLES[table].key))
            quarantine = quarantine.unionByName(
                texts.select(F.lit(table).alias("table_name"), "raw_line", F.lit("key held by different rows").alias("reject_reason"))
            )
        rejected += n_conflicting
    quarantine.write.mode("errorifexists").parquet(store.new_output_path(f"quarantine/{table}", tag))
    if keyed:
        conflicting.unpersist()
    if staged.rows_loaded and (not keyed or (loaded is rows and table not in PARTS)):
        # The staged rows are already typed Parquet: link them, no copy.
        store.attach(table, staged.loaded_path, tag)
    else:
        store.replace(table, loaded, tag)
    return LoadResult(table, staged.rows_read, rejected, staged.rows_read - rejected)


def ingest_extracts(
    spark: SparkSession, csv_dir: str, store: TableStore, tag: str = "ingest", max_errors=None, multiline=False
) -> DataFrame:
    """Read one CSV extract per table into the store, quarantining rows that
    break type, width or required rules (repeated rows kept). Returns
    (table_name, rows_read, rows_rejected, rows_loaded)."""
    rows = []
    for table in TABLES:
        r = load_extract(store, csv_dir, table, tag, max_errors, keyed=False, multiline=multiline)
        rows.append((table, r.rows_read, r.rows_rejected, r.rows_loaded))
    return _counts(spark, rows, "table_name string, rows_read bigint, rows_rejected bigint, rows_loaded bigint")


def load_seed_tables(spark: SparkSession, seeds: dict[str, DataFrame], store: TableStore, tag: str = "seed"):
    """Load the location and movement-type lookups from literal rows, with
    the validation of any extract. Returns (table_name, rows_loaded, rows_rejected)."""
    out = []
    for table in SEED_TABLES:
        if store.has(table, tag):
            n = store.read(table).count()
            out.append((table, n, rejected_rows(store, table, tag)))
            continue
        rows = normalise(seeds[table].select(*TABLES[table].names), table)
        rows = rows.withColumn("__reason", invalid_rows(rows, table)).cache()
        bad = rows.where(F.col("__reason").isNotNull())
        good = rows.where(F.col("__reason").isNull()).drop("__reason")
        clean, conflicting = split_key_conflicts(good, table)
        quarantine = bad.select(
            F.lit(table).alias("table_name"),
            F.to_csv(F.struct(*[F.col(c).cast("string") for c in TABLES[table].names])).alias("raw_line"),
            F.col("__reason").alias("reject_reason"),
        )
        quarantine = quarantine.unionByName(_quarantine(conflicting, table, F.lit("key held by different rows")))
        quarantine = quarantine.cache()
        n_rejected = quarantine.count()
        quarantine.write.mode("errorifexists").parquet(store.new_output_path(f"quarantine/{table}", tag))
        store.replace(table, clean, tag)
        out.append((table, store.read(table).count(), n_rejected))
        rows.unpersist()
        quarantine.unpersist()
    return _counts(spark, out, "table_name string, rows_loaded bigint, rows_rejected bigint")


# --- movements -------------------------------------------------------------------

# Order in which a batch of new movements is numbered.
MOVEMENT_ORDER = (
    "entry_date",
    "plant_id",
    "warehouse_id",
    "material_id",
    "movement_type",
    "quantity",
    "movement_value",
    "requisition_date",
    "reservation_id",
)


def number_movements(batch: DataFrame, start_after) -> DataFrame:
    """Give a batch dense movement IDs from ``start_after + 1`` upward in
    ``MOVEMENT_ORDER`` (nulls first). The numbering is a distributed prefix
    count, not a single-task window."""
    ranked = rank_rows(batch, [], [F.col(c).asc_nulls_first() for c in MOVEMENT_ORDER], "__n")
    return ranked.select(
        (F.lit(start_after) + F.col("__n")).cast("bigint").alias("movement_id"),
        *[c for c in TABLES["mb51"].names if c != "movement_id"],
    )


def append_movements(store: TableStore, batch: DataFrame, batch_id: str) -> DataFrame:
    """Append a batch of movements (values as given), numbered densely after
    the current highest movement_id. A batch_id already applied changes nothing.
    Returns the whole table after the append."""
    tag = f"{batch_id}.append_mb51"
    if not store.has("mb51", tag):
        current = store.read("mb51")
        top = current.agg(F.coalesce(F.max("movement_id"), F.lit(0)).alias("m")).collect()[0]["m"]
        store.append("mb51", number_movements(batch, top), tag)
        renew_views(store)
    return store.read("mb51")


def append_movement_extract(store: TableStore, csv_dir: str, batch_id: str, max_errors=None) -> DataFrame:
    """Load a movement extract that lacks the movement_id field: validate it
    like any extract, then append it numbered after the current maximum.
    A batch_id already applied changes nothing."""
    tag = f"{batch_id}.append_mb51"
    if not store.has("mb51", tag):
        staged = stage_extract(
            store.spark,
            extract_path(csv_dir, "mb51"),
            "mb51",
            store.new_output_path("staging/mb51", tag),
            max_errors,
            has_identity=False,
        )
        staged.rejects(store.spark).write.parquet(store.new_output_path("quarantine/mb51", tag))
        append_movements(store, staged.loaded(store.spark).drop("movement_id"), batch_id)
    return store.read("mb51")


# --- snapshots ---------------------------------------------------------------------


class ReplaceRefused(ValueError):
    pass


def replace_table(store: TableStore, table: str, extract: DataFrame, tag: str) -> DataFrame:
    """Replace a snapshot table with a new extract. Rows with a null key part
    or an over-wide code are quarantined; identical rows count once; if two
    different rows share a key, nothing is written and :class:`ReplaceRefused`
    is raised. The old content stays readable until the new one is committed."""
    if store.has(table, tag):
        return store.read(table)
    rows = normalise(extract.select(*TABLES[table].names), table)
    rows = rows.withColumn("__reason", invalid_rows(rows, table))
    good = rows.where(F.col("__reason").isNull()).drop("__reason")
    bad = rows.where(F.col("__reason").isNotNull())
    _, conflicting = split_key_conflicts(good, table)
    if not conflicting.isEmpty():
        raise ReplaceRefused(f"{table}: different rows share a key; the table is unchanged")
    bad.select(
        F.lit(table).alias("table_name"),
        F.to_csv(F.struct(*[F.col(c).cast("string") for c in TABLES[table].names])).alias("raw_line"),
        F.col("__reason").alias("reject_reason"),
    ).write.mode("errorifexists").parquet(store.new_output_path(f"quarantine/{table}", tag))
    store.replace(table, good.distinct(), tag)
    renew_views(store)
    return store.read(table)


def _accepted(store: TableStore, table: str, rows: DataFrame, tag: str) -> DataFrame:
    """Normalised rows that may be loaded, identical ones once. Rows without a
    key, over-wide codes and different rows of one key go to quarantine."""
    rows = normalise(rows, table).distinct()
    rows = rows.withColumn("__reason", invalid_rows(rows, table))
    bad = rows.where(F.col("__reason").isNotNull())
    good, conflicting = split_key_conflicts(rows.where(F.col("__reason").isNull()).drop("__reason"), table)
    _quarantine(bad, table, F.col("__reason")).unionByName(
        _quarantine(conflicting, table, F.lit("key held by different rows"))
    ).write.mode("errorifexists").parquet(store.new_output_path(f"quarantine/{table}", tag))
    return good


def restate_history(store: TableStore, extract: DataFrame, months: list[str], tag: str) -> DataFrame:
    """Replace whole ``months`` of the stock history with a corrected extract.

    Positions that the extract lacks are gone from these months afterwards; other
    months stay as stored. Extract rows of other months are ignored. The extract
    is validated before anything changes, and readers see the old months until
    all new ones are complete. Returns the whole history."""
    if not store.has("mcba", tag):
        rows = extract.select(*TABLES["mcba"].names).where(F.col("month_of_stock").isin(*months))
        store.replace_parts("mcba", months, _accepted(store, "mcba", rows, tag), tag)
        renew_views(store)
    return store.read("mcba")


def archive_reservations(store: TableStore, month: str, tag: str) -> DataFrame:
    """Keep the current reservation lines in the archive as ``month``, which is
    replaced if the archive holds it already. Returns the whole archive."""
    if not store.has("zmb25_history", tag):
        lines = _accepted(store, "zmb25", store.read("zmb25"), tag).withColumn("month_of_snapshot", F.lit(month))
        archive = ARCHIVES["zmb25_history"]
        rows = lines.select(*[F.col(c.name).cast(c.dtype) for c in archive.columns])
        store.replace_parts("zmb25_history", [month], rows, tag)
    return store.read("zmb25_history")


def renew_views(store: TableStore) -> None:
    """Point the application's views, if it has any, at the tables as they are now."""
    if store.spark.catalog.tableExists(f"global_temp.{next(iter(VIEWS))}"):
        register_views(store.spark, store.tables())


# --- export and repair ---------------------------------------------------------------


def export_missing_materials(store: TableStore, tag: str) -> str:
    """Write the exportable missing materials as text, one ID per line, to a
    new output folder (the latest folder replaces earlier ones). Returns it."""
    if not store.output_done("missing_materials", tag):
        path = store.new_output_path("missing_materials", tag)
        integrity.exportable_missing_materials(store.tables()).write.mode("errorifexists").text(path)
    return store.latest_output("missing_materials")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("material_id"))


class OrphansRemain(ValueError):
    pass


def repair(store: TableStore, tag: str, strict: bool = False) -> DataFrame:
    """The five stub backfills in order, each appended to its table as one
    committed segment, then the foreign-key audit written beside the tables.
    Returns the audit; with ``strict``, raises :class:`OrphansRemain` when any
    constraint still has orphans (those without a backfill can)."""
    for name, table, stubs in integrity.REPAIRS:
        step = f"{tag}.{name}"
        if not store.has(table, step):
            store.append(table, stubs(store.tables()), step)
    renew_views(store)
    audit = integrity.foreign_key_audit(store.spark, store.tables())
    if not store.output_done("foreign_key_audit", tag):
        audit.write.mode("errorifexists").parquet(store.new_output_path("foreign_key_audit", tag))
    if strict:
        left = [r.constraint_name for r in audit.where(F.col("orphan_rows") > 0).collect()]
        if left:
            raise OrphansRemain("orphans remain in " + ", ".join(left))
    return audit


def attach_tables(spark: SparkSession, base: str, store_root: str | None = None) -> TableStore:
    """A store whose tables are the Parquet tables in ``base``, linked, not copied."""
    store = open_store(spark, store_root)
    for table in DECLARED:
        if store.current_generation(table) is None:
            store.attach(table, f"{base.rstrip('/')}/{table}.parquet", "attach")
    return store


def repair_integrity(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Repair the tables in ``base`` with stubs, written beside them in a
    store, and return the audit of the fourteen foreign keys after repair."""
    return repair(attach_tables(spark, base, store_root), "repair")


def backfill(spark: SparkSession, base: str, repair_name: str, store_root: str | None = None) -> DataFrame:
    """Append the stubs of one repair to its table and return the table read
    back. The table in ``base`` itself is linked and stays as it is."""
    store = attach_tables(spark, base, store_root)
    table, stubs = next((table, stubs) for name, table, stubs in integrity.REPAIRS if name == repair_name)
    if not store.has(table, repair_name):
        store.append(table, stubs(store.tables()), repair_name)
    return store.read(table)


def backfill_materials(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Add a stub master row for every material used in facts but absent
    from the master, whatever its prefix."""
    return backfill(spark, base, "backfill_materials", store_root)


def backfill_material_groups(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Make every master material without a similarity group the only member of its own group."""
    return backfill(spark, base, "backfill_material_groups", store_root)


def backfill_mono_categories(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Label every master material without a mono category as NOT MONO."""
    return backfill(spark, base, "backfill_mono_categories", store_root)


def backfill_valuations(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Add an empty plant valuation for every plant, material and month of
    the stock history that sp99 lacks."""
    return backfill(spark, base, "backfill_valuations", store_root)


def backfill_planning(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Add an empty planning row for every warehouse and material held in
    current stock but not planned (one row even when several plants hold it)."""
    return backfill(spark, base, "backfill_planning", store_root)


def export_missing_materials_file(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Write the missing-materials export for the tables in ``base`` and
    return the IDs read back from the written text file."""
    store = attach_tables(spark, base, store_root)
    return read_export(spark, export_missing_materials(store, "export"))


def archive_reservation_snapshot(spark: SparkSession, base: str, month: str = "2022-01", store_root: str | None = None) -> DataFrame:
    """Month-end job: keep the reservation lines in ``base`` as ``month`` of the
    archive before a refresh replaces them. Returns the archive."""
    return archive_reservations(attach_tables(spark, base, store_root), month, f"archive-{month}")


def seed_lookups(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Load the locations and movement types found in ``base`` as seed rows."""
    seeds = {t: store_table(spark, base, t) for t in SEED_TABLES}
    return load_seed_tables(spark, seeds, open_store(spark, store_root))


def store_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table].schema).parquet(f"{base.rstrip('/')}/{table}.parquet")


# --- whole runs --------------------------------------------------------------------------


def create_tables(store: TableStore) -> None:
    """Create the twelve tables empty where they do not exist yet."""
    for table in TABLES:
        if store.current_generation(table) is None:
            store.create_empty(table, "create")


def initial_load(
    spark: SparkSession,
    csv_dir: str,
    seeds: dict[str, DataFrame] | None,
    store: TableStore,
    max_errors=None,
    multiline=False,
) -> DataFrame:
    """First deployment: create the tables, load the seed lookups and the ten
    extracts, export missing materials, repair with stubs, audit the keys
    and register the views. Without ``seeds``, the lookups are extracts too.
    Returns (table_name, rows_rejected, rows_final)."""
    create_tables(store)
    rejected = {}
    if seeds is not None:
        for r in load_seed_tables(spark, seeds, store, "initial.seed").collect():
            rejected[r["table_name"]] = r["rows_rejected"]
    for table in TABLES if seeds is None else EXTRACT_TABLES:
        tag = "initial.load"
        if store.has(table, tag):
            rejected[table] = rejected_rows(store, table, tag)
        else:
            rejected[table] = load_extract(store, csv_dir, table, tag, max_errors, multiline=multiline).rows_rejected
    export_missing_materials(store, "initial.export")
    repair(store, "initial")
    register_views(spark, store.tables())
    rows = [(t, rejected.get(t, 0), store.read(t).count()) for t in TABLES]
    return _counts(spark, rows, "table_name string, rows_rejected bigint, rows_final bigint")


SP99_MEASURES = ("quantity", "unit", "total_euro_value", "currency")


def _sp99_stub() -> F.Column:
    return F.coalesce(*[F.col(m).cast("string") for m in SP99_MEASURES]).isNull()


def split_held_keys(store: TableStore, table: str, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incoming rows whose key the table does not hold yet, and those it
    does. In sp99 a key held only by a stub (all measures null) is free: the
    real row replaces the stub. Whole rows are shuffled only if many keys are held."""
    key = list(TABLES[table].key)
    current = normalise(store.read(table), table)
    if table == "sp99":
        current = current.where(~_sp99_stub())
    shared_dir(store.spark)
    held = bounded_broadcast(incoming.select(*key).join(current.select(*key), key, "left_semi").distinct().checkpoint())
    return incoming.join(held, key, "left_anti"), incoming.join(held, key, "left_semi")


def append_new_rows(store: TableStore, table: str, accepted: DataFrame, tag: str) -> None:
    """Append rows with new keys; in sp99, rows that replace stubs rewrite their months."""
    if table == "sp99":
        key = list(TABLES[table].key)
        current = normalise(store.read(table), table)
        stubs = current.where(_sp99_stub()).select(*key).distinct()
        if not accepted.join(stubs, key, "left_semi").isEmpty():
            months = [r[0] for r in accepted.select("month_of_stock").distinct().collect()]  # a row for each month
            kept = current.where(F.col("month_of_stock").isin(*months)).join(accepted.select(*key), key, "left_anti")
            store.replace_parts(table, months, kept.unionByName(accepted).select(*TABLES[table].names), tag)
            return
    store.append(table, accepted, tag)


def refresh_steps(
    spark: SparkSession, csv_dir: str, store: TableStore, batch_id: str, max_errors=None, multiline=False
) -> list[tuple[str, Callable[[], None]]]:
    """The steps of a refresh, in order. Each commits atomically and is
    skipped when the store shows it done for ``batch_id``."""
    steps = []

    def append_step(table):
        def run():
            tag = f"{batch_id}.append_{table}"
            if store.has(table, tag):
                return
            staged = stage(store, csv_dir, table, tag, max_errors, multiline)
            rows, conflicting = split_key_conflicts(staged.loaded(spark), table)
            accepted, held = split_held_keys(store, table, rows)
            staged.rejects(spark).unionByName(
                _quarantine(conflicting, table, F.lit("key held by different rows"))
            ).unionByName(_quarantine(held, table, F.lit("key already in the table"))).write.mode(
                "errorifexists"
            ).parquet(store.new_output_path(f"quarantine/{table}", tag))
            append_new_rows(store, table, accepted, tag)

        return run

    def replace_step(table):
        def run():
            tag = f"{batch_id}.replace_{table}"
            if not store.has(table, tag):
                load_extract(store, csv_dir, table, tag, max_errors, multiline=multiline)

        return run

    for table in ("mb51", "mcba", "sp99"):
        steps.append((f"append_{table}", append_step(table)))
    for table in ("mb52", "zmrp", "zfi", "zmb25"):
        steps.append((f"replace_{table}", replace_step(table)))
    steps.append(("export", lambda: export_missing_materials(store, f"{batch_id}.export")))
    for name, table, stubs in integrity.REPAIRS:

        def run(name=name, table=table, stubs=stubs):
            tag = f"{batch_id}.{name}"
            if not store.has(table, tag):
                store.append(table, stubs(store.tables()), tag)

        steps.append((name, run))

    def audit():
        if not store.output_done("foreign_key_audit", batch_id):
            integrity.foreign_key_audit(spark, store.tables()).write.mode("errorifexists").parquet(
                store.new_output_path("foreign_key_audit", batch_id)
            )

    steps.append(("audit", audit))
    return steps


def refresh(
    spark: SparkSession, csv_dir: str, store: TableStore, batch_id: str, max_errors=None, multiline=False
) -> DataFrame:
    """Scheduled refresh: append movements, history and valuations, replace
    the four snapshot tables, export newly missing materials, repair, audit
    and re-register the views. Rerunning a batch_id completes what an
    interrupted run left and repeats nothing. Returns (table_name, rows_final)."""
    for _, run in refresh_steps(spark, csv_dir, store, batch_id, max_errors, multiline):
        run()
    register_views(spark, store.tables())
    return table_sizes(store)


def table_sizes(store: TableStore) -> DataFrame:
    rows = [(t, store.read(t).count()) for t in TABLES]
    return _counts(store.spark, rows, "table_name string, rows_final bigint")


# --- stub replacement --------------------------------------------------------------


def is_stub_material() -> F.Column:
    return (F.col("material_group") == STUB_MATERIAL_GROUP) & (F.col("material_type") == STUB_MATERIAL_TYPE)


def top_up_master(zmm001: DataFrame, supplement: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add re-extracted master rows. A supplement row replaces the stub of
    its material and is inserted for a new material; for a material with a
    real row it is rejected and the real row kept. Returns (master, rejected)."""
    key = F.upper(F.rtrim(F.col("material_id")))
    current = zmm001.withColumn("__id", key)
    incoming = supplement.select(*TABLES["zmm001"].names).withColumn("__id", key)
    real = current.where(~F.coalesce(is_stub_material(), F.lit(False))).select("__id").distinct()
    rejected = incoming.join(real, "__id", "left_semi").drop("__id")
    accepted = incoming.join(real, "__id", "left_anti")
    kept = current.join(accepted.select("__id").distinct(), "__id", "left_anti")
    master = kept.unionByName(accepted).drop("__id")
    return master, rejected


def merge_valuations(sp99: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge plant valuations: a batch row replaces the stub (all measures
    null) holding its key, is inserted for a new key, and is rejected when a
    real row holds the key. Identical current rows count once. Returns
    (merged, rejected)."""
    keys = ["__plant", "__material", "month_of_stock"]
    measures = ["quantity", "unit", "total_euro_value", "currency"]

    def keyed(df):
        return df.withColumn("__plant", norm_code("plant_id")).withColumn("__material", norm_code("material_id"))

    current = keyed(sp99.distinct())
    incoming = keyed(batch.select(*TABLES["sp99"].names))
    is_stub = F.coalesce(*[F.col(m).cast("string") for m in measures]).isNull()
    real = current.where(~is_stub).select(*keys).distinct()
    rejected = incoming.join(real, keys, "left_semi")
    accepted = incoming.join(real, keys, "left_anti")
    kept = current.join(accepted.select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(accepted).drop("__plant", "__material")
    return merged, rejected.drop("__plant", "__material")


def _replace_merged(store: TableStore, table: str, merge: Callable, incoming: DataFrame, tag: str) -> DataFrame:
    """Switch ``table`` to its merge with ``incoming`` and keep the rejected
    rows beside it. A tag already applied changes nothing."""
    if not store.has(table, tag):
        merged, rejected = merge(store.read(table), incoming)
        rejected.write.mode("errorifexists").parquet(store.new_output_path(f"rejected/{table}", tag))
        store.replace(table, merged, tag)
        renew_views(store)
    return store.read(table)


def load_master_supplement(store: TableStore, supplement: DataFrame, tag: str) -> DataFrame:
    """Apply :func:`top_up_master` to the stored master and return it."""
    return _replace_merged(store, "zmm001", top_up_master, supplement, tag)


def load_valuation_batch(store: TableStore, batch: DataFrame, tag: str) -> DataFrame:
    """Apply :func:`merge_valuations` to the stored valuations and return them."""
    return _replace_merged(store, "sp99", merge_valuations, batch, tag)
