"""Writing results: tables, partitioned tables and text reports."""
