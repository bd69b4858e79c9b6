"""Readers and writers for tables, landing directories and exports."""
