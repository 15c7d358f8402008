"""Detect schema drift in landed files. Loading drops unknown fields and nulls missing ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from poolscope.functions.columns import let
from poolscope.functions.object_keys import run_of
from poolscope.runtime import literal_frame, in_parallel, materialize, union_all
from poolscope.sources.json_arrays import scan_files
from poolscope.sources.landing import ATTEMPT_KEY, Landing, Run, attempts_in_turn
from poolscope.sources.schemas import RAW_TABLES, RAYDIUM_TICK_ARRAYS_DDL, RawTable
from poolscope.sources.uploads import Batch, UploadFolder, Uploads

_FINDINGS_DDL = """raw_table string, object_key string, fault string, path string, drift string,
    count bigint"""
# An extension holds either a decoded account or only an error, so all of its fields are optional.
_ALL_OPTIONAL_STRUCTS = {"extension"}


def schema_drift(uploads: Uploads) -> DataFrame:
    """Summarize schema drift per raw table, ``path`` and ``drift`` ('unknown' or 'missing').

    Each row counts the affected records and loadable files, with the first and last landing times.

    Paths are dot-separated field names. Arrays add no segment, and map keys appear as ``*``. A key
    with a null value counts as present. Fields nested under a null or unknown key are not checked.
    For an upload folder, the files of the current runs are audited along with the uploads.
    """
    spark = uploads.listing.sparkSession
    ddl = f"{_FINDINGS_DDL}, landed_at timestamp_ntz"
    file_findings = [
        literal_frame(spark, [], ddl),
        *map(_detect_upload_drift, uploads.batches()),
    ]
    if isinstance(uploads, UploadFolder):
        run_batches = attempts_in_turn(uploads.landing.current_runs())
        file_findings += [
            _detect_run_drift(uploads.landing, runs) for _, runs in run_batches if runs
        ]
    return (
        union_all(file_findings)
        .groupBy("raw_table", "path", "drift")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def _detect_upload_drift(batch: Batch) -> DataFrame:
    spark = batch.files.sparkSession
    scan = scan_files(batch.blocks)

    def audit_table(name: str) -> DataFrame:
        explode_sql = "explode_outer(if(fault IS NULL, from_json(body, 'array<string>'), NULL)) AS text"
        return _count_findings(
            scan.parsed(RAW_TABLES[name]).selectExpr("*", explode_sql), RAW_TABLES[name]
        )

    table_findings = in_parallel(spark, audit_table, scan.raw_tables)
    findings = materialize(
        union_all([literal_frame(spark, [], _FINDINGS_DDL), *table_findings]), "drift"
    )
    return (
        findings.filter("path IS NOT NULL")
        .join(findings.filter("fault IS NOT NULL"), "object_key", "left_anti")
        .join(batch.files.select("object_key", "landed_at"), "object_key")
    )


def _detect_run_drift(landing: Landing, runs: list[Run]) -> DataFrame:
    def audit_table(name: str) -> DataFrame:
        return _count_findings(landing.lines(RAW_TABLES[name], runs), RAW_TABLES[name])

    table_findings = in_parallel(
        landing.spark, audit_table, {run.raw_table for run in runs}
    )
    findings = materialize(union_all(table_findings), "drift").withColumns(
        run_of(F.col("object_key"))
    )
    return (
        findings.filter("path IS NOT NULL")
        .join(findings.filter("fault IS NOT NULL"), ATTEMPT_KEY, "left_anti")
        .join(landing.files(runs).select("object_key", "landed_at"), "object_key")
    )


def _count_findings(records: DataFrame, table: RawTable) -> DataFrame:
    """Check each record's ``text`` for drift and count records per file, ``fault`` and finding."""
    drifts = F.inline_outer(
        _detect_json_drift(F.col("text"), _expected_schema(table), "")
    )
    findings = records.select(
        F.lit(table.name).alias("raw_table"), "object_key", "fault", drifts
    )
    return findings.groupBy(findings.columns).count()


def _expected_schema(table: RawTable) -> StructType:
    overrides = {"tickArrays": DataType.fromDDL(RAYDIUM_TICK_ARRAYS_DDL)}
    return StructType(
        [StructField(f.name, overrides.get(f.name, f.dataType)) for f in table.schema]
    )


def _contains_objects(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_objects(data_type.elementType)
    return isinstance(data_type, StructType | MapType)


def _detect_json_drift(json_text: Column, data_type: DataType, path: str) -> Column:
    """Compare JSON to ``data_type`` one nesting level at a time and return distinct findings."""
    prefix = f"{path}." if path else ""

    def flatten_distinct(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.array_compact(arrays)))

    if isinstance(data_type, ArrayType):
        items = F.array_distinct(F.from_json(json_text, "array<string>"))
        return flatten_distinct(
            F.transform(
                items, lambda x: _detect_json_drift(x, data_type.elementType, path)
            )
        )
    if isinstance(data_type, MapType):
        items = F.map_values(F.from_json(json_text, "map<string, string>"))
        return flatten_distinct(
            F.transform(
                items,
                lambda x: _detect_json_drift(x, data_type.valueType, f"{prefix}*"),
            )
        )

    def build_findings(names: Column, drift_type: str) -> Column:
        def to_finding(name: Column) -> Column:
            full_path = F.concat(F.lit(prefix), name)
            return F.struct(full_path.alias("path"), F.lit(drift_type).alias("drift"))

        return F.transform(names, to_finding)

    def detect_struct_drift(members: Column) -> Column:
        actual_keys = F.map_keys(members)
        expected_keys = F.split(F.lit(" ".join(data_type.names)), " ")
        findings = [
            build_findings(F.array_except(actual_keys, expected_keys), "unknown")
        ]
        if path not in _ALL_OPTIONAL_STRUCTS:
            findings.append(
                build_findings(F.array_except(expected_keys, actual_keys), "missing")
            )
        for field in (
            field for field in data_type if _contains_objects(field.dataType)
        ):
            findings.append(
                _detect_json_drift(
                    members[field.name], field.dataType, prefix + field.name
                )
            )
        return flatten_distinct(F.array(*findings))

    return let(F.from_json(json_text, "map<string, string>"), detect_struct_drift)
