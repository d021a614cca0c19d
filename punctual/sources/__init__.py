"""Readers and writers: input tables, schedule feeds, weather documents, GeoJSON and stored results."""
