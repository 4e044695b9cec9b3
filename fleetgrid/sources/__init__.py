"""Readers and writers: delivered tables, CSV files, the density store, forecast and weather files."""
