"""DataFrame-to-DataFrame operators: normalisation, shared joins, reports and audits."""
