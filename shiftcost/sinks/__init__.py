"""Writers: full replace, append, clustered replace and the keyed replace of the main table."""
