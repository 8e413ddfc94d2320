"""DataFrame operators: period selection, enrichment, latest rows, reshaping, layout and audits."""
