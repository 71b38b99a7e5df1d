"""The reports and curation jobs, as functions of DataFrames, with their reference SQL."""
