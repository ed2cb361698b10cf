"""Models fitted to the reports: triage, imputation, clustering, forecasts and signal priors."""
