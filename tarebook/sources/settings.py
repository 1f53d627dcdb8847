"""JSON configuration files: the shared column list and one config document per tenant."""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, to_json

from tarebook.columns import MAX_DECIMALS, ColumnList
from tarebook.functions import naming
from tarebook.operators.picks import first_per_key, format_row_sample
from tarebook.operators.tasks import Rows, map_rows
from tarebook.registry.tenants import TENANT_SCHEMA, Registry
from tarebook.sources.file_stores import WHOLE_FILE, FileStore, FolderStore
from tarebook.storage.filesystem import Folder
from tarebook.storage.scratch import materialize

COLUMN_LIST_FILE = "main_config.json"
DOCUMENT_FOLDER = "customer_config/"

_DOCUMENT_SCHEMA = (
    f"doc_path string, saved_at timestamp_ntz, status string, {TENANT_SCHEMA}"
)
_TEXT_FIELDS = (
    "name",
    "source_container",
    "destination_container",
    "file_format",
    "file_encoding",
)
_REQUIRED_FIELDS = {*_TEXT_FIELDS, "enabled", "konserni", "extra_columns"}


class SettingsError(ValueError):
    """Raised in strict mode when a tenant document is corrupt or invalid."""


def read_documents(store: FileStore, strict: bool = False) -> DataFrame:
    """Return one row per tenant document, with its ``status`` and, if ``ok``, its typed settings.

    A document is ``corrupt`` unless it is a single JSON object, and ``invalid`` if a field is unknown,
    missing or of the wrong type. ``strict`` raises on either. Documents are parsed in Python because
    Spark's JSON reader would coerce wrong types, accept trailing text and sort object keys.
    """
    files = store.files().filter(
        col("file_path").startswith(DOCUMENT_FOLDER)
        & naming.has_extension("file_path", "json")
    )
    documents = map_rows(
        store.blocks(files, WHOLE_FILE), _parse_documents, _DOCUMENT_SCHEMA
    )
    if strict:
        documents = materialize(documents)
        invalid_df = documents.filter("status != 'ok'")
        if errors := format_row_sample(
            invalid_df, "doc_path", lambda row: f"{row.doc_path} is {row.status}"
        ):
            raise SettingsError(errors)
    return documents


def latest_settings(documents: DataFrame) -> DataFrame:
    """Return one registry row per tenant, from its most recently saved valid document."""
    valid_df = documents.filter("status = 'ok'")
    latest_df = first_per_key(
        valid_df, ["tenant"], [desc("saved_at"), desc("doc_path")]
    )
    return latest_df.drop("doc_path", "saved_at", "status")


def apply_documents(tenants: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the registry rows with each tenant's latest valid document upserted."""
    combined_df = tenants.withColumn("saved", lit(False)).unionByName(
        latest_settings(documents).withColumn("saved", lit(True))
    )
    return first_per_key(combined_df, ["tenant"], [desc("saved")]).drop("saved")


def changed_settings(tenants: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the old and new value of each setting that :func:`apply_documents` would change.

    All settings of a new tenant are listed. Arrays are serialized as JSON, with null treated as empty.
    """

    def to_string(name: str, dtype: str) -> Column:
        return (
            coalesce(to_json(name), lit("[]"))
            if dtype.startswith("array")
            else col(name).cast("string")
        )

    def unpivot_settings(registry_df: DataFrame, value_name: str) -> DataFrame:
        string_columns = [
            to_string(name, dtype).alias(name)
            for name, dtype in registry_df.drop("tenant").dtypes
        ]
        return registry_df.unpivot("tenant", string_columns, "setting", value_name)

    return (
        unpivot_settings(tenants, "old_value")
        .join(
            unpivot_settings(latest_settings(documents), "new_value"),
            ["tenant", "setting"],
            "right",
        )
        .filter("NOT old_value <=> new_value")
    )


def read_registry(spark: SparkSession, folder: str, strict: bool = True) -> Registry:
    """Load the registry from a settings folder, including every source column that any tenant requests."""
    store = FolderStore(spark, folder)
    columns = ColumnList.from_document(Folder(store.root).read(COLUMN_LIST_FILE))
    return Registry(
        materialize(latest_settings(read_documents(store, strict))), columns
    ).with_all_sources()


def _parse_documents(files: Rows) -> Rows:
    for file in files:
        yield {
            "doc_path": file["file_path"],
            "saved_at": file["modified_at"],
            **_parse(file["content"] or b""),
        }


def _parse(content: bytes) -> dict:
    try:
        document = json.loads(content.decode(), parse_constant=_refuse_constant)
    except (ValueError, RecursionError):
        return {"status": "corrupt"}
    if not isinstance(document, dict):
        return {"status": "corrupt"}
    if document.keys() - {"exclude_columns"} != _REQUIRED_FIELDS:
        return {"status": "invalid"}
    try:
        return {"status": "ok", **_parse_settings(document)}
    except TypeError:
        return {"status": "invalid"}


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _require_type[T](
    value: object, expected_type: type[T], default: T | None = None
) -> T:
    """Return the value if its type matches exactly. Lone surrogates aren't valid UTF-8, so they are replaced."""
    if value is None and default is not None:
        return default
    if type(value) is not expected_type or (
        expected_type is int and not -(2**63) <= value < 2**63
    ):
        raise TypeError(f"Expected {expected_type.__name__}")
    return re.sub(r"[\ud800-\udfff]", "�", value) if expected_type is str else value


def _parse_settings(document: dict) -> dict:
    text_fields = {name: _require_type(document[name], str) for name in _TEXT_FIELDS}
    extras = _require_type(document["extra_columns"], dict, {})
    return {
        **text_fields,
        "tenant": text_fields["name"],
        "enabled": _require_type(document["enabled"], bool),
        "konserni": [
            _require_type(number, int)
            for number in _require_type(document["konserni"], list)
        ],
        "extra_columns": [
            _parse_extra_column(source, _require_type(entry, dict))
            for source, entry in extras.items()
        ],
        "exclude_columns": [
            _require_type(name, str)
            for name in _require_type(document.get("exclude_columns"), list, [])
        ],
    }


def _parse_extra_column(source_name: str, entry: dict) -> dict:
    decimals = _require_type(entry.get("decimals"), int, -1)
    return {
        "source_name": _require_type(source_name, str),
        "output_name": _require_type(entry.get("name"), str),
        "dtype": _require_type(entry.get("dtype"), str),
        "decimals": decimals if 0 <= decimals <= MAX_DECIMALS else None,
    }
