"""Maintenance jobs for the published table: batch upserts, catalog corrections, orphan recovery and exports."""
