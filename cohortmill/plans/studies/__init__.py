"""Study extraction jobs that transform warehouse tables into one analysis-ready row per patient, visit or delivery."""
