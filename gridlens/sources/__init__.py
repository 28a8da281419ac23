"""Sources and sinks: the raw landing-zone tables, the landing-zone listing,
spreadsheet and preamble-CSV decoders, and headed-CSV exports."""

from gridlens.sources.raw import RAW_TABLES, RawInputs, read_raw_table

__all__ = ["RAW_TABLES", "RawInputs", "read_raw_table"]
