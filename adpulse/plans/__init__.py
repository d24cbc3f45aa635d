"""Jobs and reports, each a function of DataFrames returning a DataFrame."""
