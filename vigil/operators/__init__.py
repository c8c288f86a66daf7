"""DataFrame -> DataFrame transforms. No I/O happens here."""
