"""Readers and writers: snapshot tables, the versioned retry ledger, plan tables."""
