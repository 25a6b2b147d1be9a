"""DataFrame operators: role inference, cleaning, enrichment, audits and reports."""
