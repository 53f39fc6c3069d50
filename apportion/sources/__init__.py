"""Declared input schemas, readers, workbook ingest and result sinks."""
