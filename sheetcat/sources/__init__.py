"""sources layer of sheetcat."""
