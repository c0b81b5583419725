"""Reading sources and storing layers as catalog tables.

Layers are stored as tables in the session catalog, in the format given
(Parquet by default). Replacing a table writes the new rows to a staging
table first and swaps names only after that write has succeeded, so a
failed write leaves the previous table readable and intact, and a retried
write leaves the same table as a single successful one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from refinery.sources.names import name_parts, plain_name, quote_name

log = logging.getLogger(__name__)

#: A schema of the current catalog, or catalog and schema (any number of parts).
Namespace = str | Sequence[str]

_SELF_DESCRIBING = {"parquet", "orc"}


def _as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def conform(df: DataFrame, schema: StructType, keep_unread: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order and types.

    A column stored with another type is converted with ``try_cast``, so a
    value that cannot be read as the declared type becomes NULL and its row
    stays. A missing column is all NULL. Columns already matching are
    passed through untouched and keep scan pruning and filter pushdown.

    For every column in ``keep_unread`` follows a text column ``unread_<name>``
    with the values that could not be read, NULL for all others.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols, unread = [], dict.fromkeys(keep_unread, F.lit(None).cast("string"))
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            read = F.col(field.name).try_cast(field.dataType)
            cols.append(read.alias(field.name))
            if field.name in unread:
                unread[field.name] = F.when(read.isNull(), F.col(field.name).cast("string"))
    return df.select(*cols, *(text.alias(f"unread_{name}") for name, text in unread.items()))


def files_by_schema(
    spark: SparkSession, paths: Sequence[str], fmt: str = "parquet", **options: str
) -> list[tuple[list[str], StructType]]:
    """Files whose columns agree in their types, each group with all its columns.

    Spark merges the schemas of all files at once. Only where types
    contradict each other is the list of files halved, so feeds that changed a
    few times take a few more looks, however many files they have.
    """
    try:
        return [(list(paths), spark.read.options(**options, mergeSchema="true").format(fmt).load(list(paths)).schema)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    if len(paths) == 1:  # a folder
        # Any schema will do for listing files, whose names come URL-encoded.
        listed = spark.read.schema("any STRING").options(**options).format(fmt).load(list(paths)).inputFiles()
        paths = sorted(map(unquote, listed))
    half = len(paths) // 2
    return [group for part in (paths[:half], paths[half:]) for group in files_by_schema(spark, part, fmt, **options)]


def _read_self_describing(
    spark: SparkSession, paths: list[str], schema: StructType, fmt: str, keep_unread: Sequence[str], options: dict[str, str]
) -> DataFrame:
    """Files read by their own schemas, one scan for all that store the declared columns alike."""
    alike: dict[tuple, list[str]] = {}
    groups = files_by_schema(spark, paths, fmt, **options)
    if len(groups) > 1 and len(paths) == 1:  # columns that a folder's structure gives
        options = {"basePath": paths[0], **options}
    for files, found in groups:
        stored = {f.name: f.dataType for f in found}
        alike.setdefault(tuple(stored.get(f.name, f.dataType) for f in schema), []).extend(files)
    scans = []
    for types, files in alike.items():
        as_stored = StructType([StructField(f.name, kind) for f, kind in zip(schema, types)])
        scans.append(conform(spark.read.schema(as_stored).options(**options).format(fmt).load(files), schema, keep_unread))
    return reduce(DataFrame.unionAll, scans)


def ingest_typed(
    spark: SparkSession,
    source: str | Sequence[str] | Iterable,
    schema: StructType | str,
    fmt: str = "parquet",
    keep_unread: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Load raw records under a declared schema, keeping every record.

    ``source`` is a path (or list of paths) in format ``fmt``, or an iterable
    of in-memory records (tuples in schema order, or dicts by field name) for
    small samples; whole numbers given for DOUBLE fields are widened. Nothing
    is parsed, trimmed, filtered or deduplicated; text formats read malformed
    values as NULL rather than dropping the row.

    Parquet and ORC files are read by their own schemas, which may differ. The
    declared fields are taken from every file: one that a file lacks is NULL
    for its rows, and one that it stores with another type is converted. The
    order of the files makes no difference. ``keep_unread`` names fields whose
    unreadable values are kept as text (see :func:`conform`).
    """
    struct = _as_struct(spark, schema)
    if isinstance(source, str) or (isinstance(source, (list, tuple)) and source and isinstance(source[0], str)):
        paths = [source] if isinstance(source, str) else list(source)
        if fmt in _SELF_DESCRIBING:
            return _read_self_describing(spark, paths, struct, fmt, keep_unread, options)
        reader = spark.read.schema(struct).options(mode="PERMISSIVE", **options).format(fmt)
        return conform(reader.load(paths), struct, keep_unread)
    return spark.createDataFrame([_coerce_record(r, struct) for r in source], struct)


def _coerce_record(record, struct: StructType) -> tuple:
    """A record as a tuple in schema order, whole numbers in DOUBLE fields widened to floats."""
    values = [record.get(f.name) for f in struct.fields] if isinstance(record, dict) else list(record)
    return tuple(
        float(v) if isinstance(f.dataType, DoubleType) and isinstance(v, int) and not isinstance(v, bool) else v
        for f, v in zip(struct.fields, values)
    )


def read_table_file(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, conformed to ``schema`` when given."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return spark.read.parquet(path) if schema is None else ingest_typed(spark, path, schema)


def scan_table(spark: SparkSession, namespace: Namespace, name: str) -> DataFrame:
    """Read a stored table by namespace and name; parts are trimmed and quoted.

    If a replacement of the table was cut off between its two renames, the
    rows from before it are read.
    """
    if not table_exists(spark, namespace, name):
        if cut_off := _cut_off(spark, namespace, name):
            return spark.table(quote_name(namespace, _aside_name(name, cut_off)))
    return spark.table(quote_name(namespace, name))


# A replacement writes its rows to a stage, sets the old table aside, and renames the stage to the
# table. All names carry the same token, so a table set aside belongs to a replacement that was cut
# off exactly if its stage is still there.


def _stage_name(name: str, token: str) -> str:
    return f"{name.strip()}__stage_{token}"


def _aside_name(name: str, token: str) -> str:
    return f"{name.strip()}__prev_{token}"


def _tokens(spark: SparkSession, namespace: Namespace, prefix: str) -> set[str]:
    if not _namespace_exists(spark, namespace):
        return set()
    tables = spark.sql(f"SHOW TABLES IN {quote_name(namespace)}").where(F.lower("tableName").startswith(prefix.lower()))
    return {r.tableName[len(prefix) :] for r in tables.collect()}


def _cut_off(spark: SparkSession, namespace: Namespace, name: str) -> str | None:
    """The token of a replacement of ``name`` that stopped between its two renames, if there is one."""
    aside = _tokens(spark, namespace, _aside_name(name, ""))
    return next(iter(aside & _tokens(spark, namespace, _stage_name(name, ""))), None) if aside else None


def _namespace_exists(spark: SparkSession, namespace: Namespace) -> bool:
    parts = name_parts(namespace)
    return spark.catalog.databaseExists(parts[0] if len(parts) == 1 else quote_name(parts))


def ensure_namespace(spark: SparkSession, namespace: Namespace, location: str | None = None) -> None:
    """Create the namespace when it does not exist.

    A new namespace gets its own directory under the session's warehouse,
    named uniquely, unless ``location`` is given. Managed tables created in
    it therefore never collide with directories left behind by a catalog
    that has since been discarded, such as a previous session's in-memory
    catalog. An existing namespace keeps its location.
    """
    if _namespace_exists(spark, namespace):
        return
    if location is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{name_parts(namespace)[-1]}-{uuid.uuid4().hex[:12]}.db"
    text = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)} LOCATION '{text}'")


def table_exists(spark: SparkSession, namespace: Namespace, name: str) -> bool:
    return spark.catalog.tableExists(quote_name(namespace, name))


def is_stored(spark: SparkSession, namespace: Namespace, name: str) -> bool:
    """Whether :func:`scan_table` finds a table, be it in the middle of its replacement."""
    return table_exists(spark, namespace, name) or _cut_off(spark, namespace, name) is not None


@dataclass(frozen=True)
class WriteResult:
    """What one table write stored: the table (``namespace.name``), its name, the row count."""

    table: str
    rows_written: int

    @property
    def name(self) -> str:
        return self.table.rsplit(".", 1)[1]


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (underscores for dots) that hold within a block only."""
    keys = {key.replace("_", "."): value for key, value in values.items()}
    before = {key: spark.conf.get(key, None) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# In a partitioned write a file costs more than its rows while these are few. Without a least size,
# Spark deals small partitions out to all cores rather than having one task write file after file.
_SPREAD_SMALL = {"spark_sql_adaptive_coalescePartitions_minPartitionSize": "1b"}


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for. Rebalancing lets adaptive execution give each partition value few
    files while still splitting a value that holds a large share of rows.
    """
    return df.hint("rebalance", *partition_by)


def _write(df: DataFrame, target: str, fmt: str, partition_by: Sequence[str] | None) -> None:
    if not partition_by:
        df.write.mode("overwrite").format(fmt).saveAsTable(target)
        return
    with _settings(df.sparkSession, **_SPREAD_SMALL):
        _clustered(df, partition_by).write.mode("overwrite").format(fmt).partitionBy(*partition_by).saveAsTable(target)


def run_statement(spark: SparkSession, statement: str) -> None:
    """Make one change in the catalog; each leaves every table readable."""
    spark.sql(statement)


def _rename(spark: SparkSession, namespace: Namespace, old: str, new: str) -> None:
    # A new name without a schema stays in the old one's, in any catalog.
    run_statement(spark, f"ALTER TABLE {quote_name(namespace, old)} RENAME TO {quote_name(new)}")
    renamed = quote_name(namespace, new)
    if _partition_columns(spark, renamed):
        _resync_partitions(spark, renamed)


def _drop_quietly(spark: SparkSession, ident: str) -> None:
    try:
        run_statement(spark, f"DROP TABLE IF EXISTS {ident}")
    except Exception:  # best effort: the original error matters more
        log.exception("could not drop %s", ident)


def overwrite_table(
    df: DataFrame,
    namespace: Namespace,
    name: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    comment: str | None = None,
    retries: int = 0,
) -> WriteResult:
    """Replace a table's rows and schema with ``df``; create the namespace if needed.

    The rows are counted on the write itself with an ``Observation``, so the
    plan is not evaluated a second time. They go to a uniquely named staging
    table, and only after that write succeeds is the old table renamed aside,
    the staging table renamed in, and the old one dropped. Whenever a job
    dies, :func:`scan_table` reads the old table or the new one, whole.
    ``retries`` repeats a failed attempt; each attempt stages afresh, so
    a retry cannot leave partial or doubled rows.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    target = quote_name(namespace, name)
    attempt = 0
    while True:
        try:
            rows = _overwrite_once(spark, df, namespace, name, fmt, partition_by)
            break
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("write to %s failed, retrying (%d of %d)", target, attempt, retries, exc_info=True)
    if comment is not None:
        set_description(spark, namespace, name, comment)
    log.info("wrote %d rows to %s", rows, target)
    return WriteResult(plain_name(namespace, name), rows)


def _overwrite_once(
    spark: SparkSession,
    df: DataFrame,
    namespace: Namespace,
    name: str,
    fmt: str,
    partition_by: Sequence[str] | None,
) -> int:
    token = uuid.uuid4().hex[:12]
    observation = Observation(f"rows_{token}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    stage, aside = _stage_name(name, token), _aside_name(name, token)
    try:
        _write(observed, quote_name(namespace, stage), fmt, partition_by)
        rows = _rows_written(observation, spark, quote_name(namespace, stage))
    except Exception:
        _drop_quietly(spark, quote_name(namespace, stage))
        raise
    if not table_exists(spark, namespace, name):
        cut_off = _cut_off(spark, namespace, name)
        if cut_off is None:
            _rename(spark, namespace, stage, name)
            return rows
        _rename(spark, namespace, _aside_name(name, cut_off), name)
        _drop_quietly(spark, quote_name(namespace, _stage_name(name, cut_off)))
    _rename(spark, namespace, name, aside)
    try:
        _rename(spark, namespace, stage, name)
    except Exception:
        _rename(spark, namespace, aside, name)
        _drop_quietly(spark, quote_name(namespace, stage))
        raise
    drop_superseded(spark, namespace, name)
    return rows


def drop_superseded(spark: SparkSession, namespace: Namespace, name: str) -> None:
    """Drop what finished replacements of a table set aside, also if a job died before it came to that."""
    superseded = _tokens(spark, namespace, _aside_name(name, "")) - {_cut_off(spark, namespace, name)}
    for token in superseded:
        run_statement(spark, f"DROP TABLE IF EXISTS {quote_name(namespace, _aside_name(name, token))}")


def _rows_written(observation: Observation, spark: SparkSession, ident: str) -> int:
    """Rows a write stored, as observed on the write itself.

    A write of an empty input can run no task at all, and then no metrics
    are reported; only in that case is the stored table counted instead.
    """
    try:
        return int(observation.get["rows"])
    except Exception:
        return spark.table(ident).count()


def _partition_columns(spark: SparkSession, ident: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(ident) if c.isPartition]


def _resync_partitions(spark: SparkSession, ident: str) -> None:
    """Point a renamed table's partition entries at its own directory.

    Some catalogs keep partition locations unchanged when a table is
    renamed; dropping the old table would then remove the files of the
    partitions that moved in. Resynchronizing from the directory avoids it.
    """
    spark.sql(f"MSCK REPAIR TABLE {ident} SYNC PARTITIONS")


def overwrite_partitions(df: DataFrame, namespace: Namespace, name: str) -> WriteResult:
    """Replace only the partitions of a partitioned table that ``df`` holds rows for.

    Uses dynamic partition overwrite: partitions without rows in ``df`` stay
    untouched. Columns are matched to the table by name.
    """
    spark = df.sparkSession
    target = quote_name(namespace, name)
    table_cols = spark.table(target).columns
    token = uuid.uuid4().hex[:12]
    observation = Observation(f"rows_{token}")
    ordered = _clustered(df.select(*table_cols), _partition_columns(spark, target))
    observed = ordered.observe(observation, F.count(F.lit(1)).alias("rows"))
    with _settings(spark, spark_sql_sources_partitionOverwriteMode="dynamic", **_SPREAD_SMALL):
        observed.write.insertInto(target, overwrite=True)
    # An empty write runs no task and so reports nothing.
    rows = int(observation.get.get("rows", 0))
    return WriteResult(plain_name(namespace, name), rows)


def drop_partitions(spark: SparkSession, namespace: Namespace, name: str, column: str, values: Iterable) -> None:
    """Remove the partitions of a table whose ``column`` has one of ``values``, with their rows."""
    for value in values:
        run_statement(spark, f"ALTER TABLE {quote_name(namespace, name)} DROP IF EXISTS PARTITION ({quote_name(column)} = '{value}')")


def set_description(spark: SparkSession, namespace: Namespace, name: str, description: str) -> None:
    """Attach a description to a stored table."""
    text = description.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {quote_name(namespace, name)} IS '{text}'")


def table_description(spark: SparkSession, namespace: Namespace, name: str) -> str | None:
    """The stored description of a table, or None."""
    return spark.catalog.getTable(quote_name(namespace, name)).description


def materialize_dataset(df: DataFrame, namespace: Namespace, name: str, comment: str, **kwargs) -> WriteResult:
    """Publish a derived dataset as a named, described table for later steps."""
    if not comment or not comment.strip():
        raise ValueError("a published dataset needs a non-empty description")
    return overwrite_table(df, namespace, name, comment=comment, **kwargs)


def publish_described(df: DataFrame, namespace: Namespace, name: str, description: str) -> DataFrame:
    """Store ``df`` as a described table; one row with its name, description and row count."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    materialize_dataset(df, namespace, name, description)
    text = table_description(spark, namespace, name)
    return scan_table(spark, namespace, name).agg(
        F.lit(plain_name(namespace, name)).alias("table_name"),
        F.lit(text).cast("string").alias("description"),
        F.count(F.lit(1)).alias("row_count"),
    )


AUDIT_SCHEMA = "source STRING, target STRING, run_id STRING, rows_written BIGINT"


def audit_rows(spark: SparkSession, entries: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """Audit rows ``(source, target, run_id, rows_written)``, one per write."""
    return spark.createDataFrame([tuple(e) for e in entries], AUDIT_SCHEMA)


def audit_write(df: DataFrame, source: str, namespace: Namespace, name: str, run_id: str, **kwargs) -> DataFrame:
    """Replace a table with ``df`` and return its audit row.

    The row count is observed on the write itself, so the plan runs once.
    Keyword arguments go to :func:`overwrite_table`.
    """
    result = overwrite_table(df, namespace, name, **kwargs)
    log.info("audit source=%s target=%s run_id=%s rows_written=%d", source, result.table, run_id, result.rows_written)
    return audit_rows(df.sparkSession, [(source, result.name, run_id, result.rows_written)])
