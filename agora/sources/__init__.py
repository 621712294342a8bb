"""Readers and writers for the speech corpus and its side tables."""

from agora.sources.tables import (
    PARTIES_SCHEMA,
    SPEECHES_SCHEMA,
    STOP_WORDS_SCHEMA,
    SchemaMismatch,
    read_parties,
    read_speeches,
    read_stop_words,
    table_path,
)

__all__ = [
    "PARTIES_SCHEMA", "SPEECHES_SCHEMA", "STOP_WORDS_SCHEMA", "SchemaMismatch",
    "read_parties", "read_speeches", "read_stop_words", "table_path",
]
