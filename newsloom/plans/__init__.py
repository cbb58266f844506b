"""End-to-end batch jobs that chain sources, enrichment, warehouse and reports."""
