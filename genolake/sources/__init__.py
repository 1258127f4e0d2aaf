"""Readers for the inputs: catalog, taxonomy, species list, held files and remote source."""

from genolake.sources.catalog import (
    catalog_from_table,
    check_columns,
    read_catalog_table,
    read_catalog_tsv,
    read_saved_catalog,
)
from genolake.sources.inventory import held_from_table, list_collection
from genolake.sources.species import read_species_file, selection_from_lines, selection_from_names
from genolake.sources.tables import InputTables
from genolake.sources.taxonomy import read_names_dump, read_saved_names, taxonomy_from_table

__all__ = [
    "InputTables",
    "catalog_from_table",
    "check_columns",
    "held_from_table",
    "list_collection",
    "read_catalog_table",
    "read_catalog_tsv",
    "read_names_dump",
    "read_saved_catalog",
    "read_saved_names",
    "read_species_file",
    "selection_from_lines",
    "selection_from_names",
    "taxonomy_from_table",
]
