"""Data quality: validation rules, reports, quality gates and drift detection."""
