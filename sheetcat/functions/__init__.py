"""functions layer of sheetcat."""
