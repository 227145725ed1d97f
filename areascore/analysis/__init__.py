"""Score audits and supplementary analyses. Each takes and returns DataFrames."""
