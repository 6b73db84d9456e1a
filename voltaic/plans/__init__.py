"""Jobs that chain operators and write results, and the catalogue of ready-to-run queries."""
