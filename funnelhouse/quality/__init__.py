"""Data quality audits for source data, records dropped during loads, and changes caused by reloads."""
