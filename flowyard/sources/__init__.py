"""Scans, sinks, extracts and keyed warehouse tables."""
