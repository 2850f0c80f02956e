"""streaming layer of sheetcat."""
