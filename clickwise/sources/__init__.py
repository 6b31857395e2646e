"""Reading the action log: raw text lines and the typed action table."""

from clickwise.sources.action_log import (
    FIELD_NAMES,
    INTEGER_FIELDS,
    TYPED_COLUMNS,
    classify_lines,
    field_columns,
    invalid_lines,
    parse_actions,
    read_log_folder,
    read_log_text,
    split_action_fields,
    split_lines,
    valid_actions,
)
from clickwise.sources.tables import read_table

__all__ = [
    "FIELD_NAMES",
    "INTEGER_FIELDS",
    "TYPED_COLUMNS",
    "classify_lines",
    "field_columns",
    "invalid_lines",
    "parse_actions",
    "read_log_folder",
    "read_log_text",
    "read_table",
    "split_action_fields",
    "split_lines",
    "valid_actions",
]
