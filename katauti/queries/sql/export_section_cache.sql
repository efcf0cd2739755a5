SELECT ledger, section, in_use, ledger_norm FROM $refresh_section_cache
