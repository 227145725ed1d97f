"""Pipeline stages from raw records to a ranked shortlist. Each takes and returns DataFrames."""
