"""Table schemas, readers and the store that jobs write to."""

from .tables import (
    SCHEMAS,
    read_movies,
    read_panel_ratings,
    read_ratings,
    read_review_corpus,
    read_review_dump,
    read_service_requests,
    read_table,
    read_tags,
    table_path,
)
from .storage import dataset_key, ensure_checkpoint_dir, store_root, table_location, write_table

__all__ = [
    "SCHEMAS",
    "dataset_key",
    "ensure_checkpoint_dir",
    "read_movies",
    "read_panel_ratings",
    "read_ratings",
    "read_review_corpus",
    "read_review_dump",
    "read_service_requests",
    "read_table",
    "read_tags",
    "store_root",
    "table_location",
    "table_path",
    "write_table",
]
