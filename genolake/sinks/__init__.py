"""Writers: versioned snapshots, the catalog TSV, the manifest, payloads and the FASTA tree."""

from genolake.sinks.fasta_tree import export_fasta_tree
from genolake.sinks.payloads import read_payloads, spread_for_store, store_payloads
from genolake.sinks.tables import read_catalog_export, write_catalog_tsv, write_snapshot

__all__ = [
    "export_fasta_tree",
    "read_catalog_export",
    "read_payloads",
    "spread_for_store",
    "store_payloads",
    "write_catalog_tsv",
    "write_snapshot",
]
