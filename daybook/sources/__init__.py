"""Readers and writers of the lake: landing tables, inbox, ledger, cursor log, reports."""
