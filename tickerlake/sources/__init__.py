"""Readers of landed inputs and the stored-table warehouse."""
