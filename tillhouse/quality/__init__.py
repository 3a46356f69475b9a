"""Data quality profiles and audits that explain how a load will handle, or has handled, dirty input."""
