"""The batch job that builds the merged table from the three study inputs, and its audits."""
