"""Schema definitions for the request table and all inputs."""

from collections.abc import Mapping

KEY = "unique_key"

# The twelve request columns, in table order. Timestamps are local wall-clock times without a time zone.
REQUEST_TYPES = {
    "unique_key": "bigint",
    "created_date": "timestamp_ntz",
    "closed_date": "timestamp_ntz",
    "agency": "string",
    "complaint_type": "string",
    "descriptor": "string",
    "location_type": "string",
    "borough": "string",
    "incident_zip": "string",
    "status": "string",
    "latitude": "double",
    "longitude": "double",
}
COLUMNS = tuple(REQUEST_TYPES)
VALUE_COLUMNS = tuple(name for name in COLUMNS if name != KEY)
RAW_TYPES = dict.fromkeys(COLUMNS, "string")

INPUT_TYPES = {
    "service_requests": REQUEST_TYPES,
    "api_pages": {
        "page_id": "bigint",
        "run_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "start_date": "date",
        "end_date": "date",
        "page_offset": "bigint",
        "page_limit": "int",
        "http_status": "int",
        "body": "string",
    },
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "staged_rows": {"row_no": "bigint", **RAW_TYPES},
    "request_feed": {
        "arrival_id": "bigint",
        "landed_at": "timestamp_ntz",
        "observed_at": "timestamp_ntz",
        **REQUEST_TYPES,
    },
    "boroughs": {"borough": "string", "population": "bigint"},
    "zip_areas": {
        "zip": "string",
        "borough": "string",
        "population": "bigint",
        "boundary": "array<struct<latitude:double,longitude:double>>",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
