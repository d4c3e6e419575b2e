"""Jobs over the landing tables: each function takes (spark, base_dir) and returns a
DataFrame; ``orderly.plans.jobs`` writes results and quarantines as tables."""
