"""plans layer of sheetcat."""
