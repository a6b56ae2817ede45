"""Readers and writers for the research tables."""

from alphaloom.sources.tables import (
    read_company_pages,
    read_factor_list,
    read_filing_docs,
    read_filing_feed,
    read_market,
    read_panel,
    read_table,
    read_tone_lexicon,
    read_tone_model_pieces,
    read_tone_model_units,
    table_path,
    write_table,
)
