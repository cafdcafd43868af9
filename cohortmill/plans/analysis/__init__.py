"""Analytic dataset jobs: preparation, descriptive statistics, hypothesis tests, prediction, survival, causal effects."""
