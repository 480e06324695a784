"""Readers and writers: article CSV, landed files, CSV output data sets, the chunked store."""
