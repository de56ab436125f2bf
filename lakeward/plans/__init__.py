"""The property-insurance model: declared tables, curated tables, reports, checks and jobs."""
