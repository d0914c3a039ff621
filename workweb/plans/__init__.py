"""Jobs built from the operators: loading, auditing, analysis, named queries."""
