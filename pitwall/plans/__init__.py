"""The lakehouse layers, reports, audits, approximations and the refresh."""
