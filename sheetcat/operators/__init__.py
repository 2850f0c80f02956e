"""operators layer of sheetcat."""
