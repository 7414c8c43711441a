"""Table operators: deduplication, shift repair, roster join, costs and audits."""
