"""Clinical encounter analytics on Spark: checked loading, domain rules, reports and curation jobs."""
