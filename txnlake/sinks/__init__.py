"""Writers: idempotent batch appends, table versions and keyed upserts."""
from txnlake.sinks.tables import (
    append_batch,
    append_batches,
    complete_versions,
    create_or_overwrite,
    read_latest,
    upsert,
    write_version,
)

__all__ = [
    "append_batch",
    "append_batches",
    "complete_versions",
    "create_or_overwrite",
    "read_latest",
    "upsert",
    "write_version",
]
