"""General-purpose DataFrame operators for cohorts, cleaning, descriptive statistics and inference."""
