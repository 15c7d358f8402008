"""The manifest of a landing folder: the files of each upload, and whether all have landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.object_keys import key_table, stamp_time
from poolscope.plans.announce import UPLOAD_KEY, entity_count, with_key_parts
from poolscope.runtime import union_all
from poolscope.sources.landing import Landing
from poolscope.sources.logs import LogTable
from poolscope.sources.schemas import RAW_TABLES
from poolscope.sources.store import Store
from poolscope.sources.uploads import UploadFolder, Uploads

_KEY_COLUMNS = {
    "pool": "pool_key",
    "tick": "tick_key",
    "position": "position_key",
    "protocol_position": "protocol_pos_key",
    "personal_position": "personal_pos_key",
}

MANIFEST = LogTable(
    "snapshot_manifest",
    f"""venue string, token string, stamp timestamp_ntz,
    {", ".join(f"{column} string" for column in _KEY_COLUMNS.values())},
    complete boolean, landed_at timestamp_ntz""",
    keys=tuple(UPLOAD_KEY),
)


def update_manifest(uploads: Uploads, store: Store) -> DataFrame:
    """Upsert the files in ``uploads`` into the manifest in ``store`` and return the full manifest.

    The manifest has one row per venue, token and stamp, with each entity's object key and a
    ``complete`` flag. Only changed rows are written, so ``uploads`` may be any subset of a folder,
    such as one prefix or newly landed files. A late-arriving file completes its existing row.

    A completed snapshot run is recorded like an upload, with its folder paths as the object keys.
    """
    with store.writing() as version:
        existing, files = MANIFEST.read(store), _parse_valid_keys(uploads.listing)
        if isinstance(uploads, UploadFolder):
            files = union_all([files, _run_folders(uploads.landing)])
        # Run folders are not carried over from the manifest, as a later attempt replaces them all.
        existing_files = existing.join(files, UPLOAD_KEY, "left_semi").select(
            F.explode(F.array(*_KEY_COLUMNS.values())).alias("object_key"), "landed_at"
        )
        merged = _group_by_upload(union_all([files, _parse_valid_keys(existing_files)]))
        MANIFEST.add(
            version, merged.subtract(existing) if MANIFEST.exists(store) else merged
        )
    return MANIFEST.read(store)


def _parse_valid_keys(files: DataFrame) -> DataFrame:
    return with_key_parts(files.filter(key_table(F.col("object_key")).isNotNull()))


def _group_by_upload(files: DataFrame) -> DataFrame:
    return files.groupBy(*UPLOAD_KEY).agg(
        *(
            F.max(F.when(F.col("entity") == entity, F.col("object_key"))).alias(column)
            for entity, column in _KEY_COLUMNS.items()
        ),
        (F.size(F.collect_set("entity")) == entity_count()).alias("complete"),
        F.max("landed_at").alias("landed_at"),
    )


def _run_folders(landing: Landing) -> DataFrame:
    table_entity_pairs = ", ".join(
        f"'{name}', '{table.entity}'" for name, table in RAW_TABLES.items()
    )
    runs = landing.current_runs().filter("raw_table IS NOT NULL")
    path_columns = "venue", "entity", "token", "stamp", "attempt"
    return runs.withColumn(
        "entity", F.expr(f"map({table_entity_pairs})[raw_table]")
    ).select(
        F.format_string("%s/%s/token=%s/stamp=%s/attempt=%s", *path_columns).alias(
            "object_key"
        ),
        F.col("finished_at").alias("landed_at"),
        "venue",
        "entity",
        "token",
        stamp_time(F.col("stamp")).try_cast("timestamp_ntz").alias("stamp"),
    )
