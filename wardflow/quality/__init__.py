"""Data quality audits of the records that builds drop, supersede or accept without validation."""
