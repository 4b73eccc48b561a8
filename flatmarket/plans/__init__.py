"""Pipeline steps from raw registers to error tables, each implemented as a DataFrame transformation."""
