"""Sources: table scans, CSV captures, dictionaries, catalogues and streams."""
