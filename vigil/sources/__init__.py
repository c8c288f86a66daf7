"""Where data comes from and where it goes: tables, broker records, sinks."""
